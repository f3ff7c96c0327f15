"""License statements by SPDX id. Words in brackets tell a license from others and must stand together as they are."""

from __future__ import annotations

#: Names that statements use, by SPDX id.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "MIT": ("MIT License", "MIT licence"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "LicenseRef-BSD": ("BSD License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
}
for _id, _name, _short, _versions in (
    ("GPL", "GNU General Public License", "GPL", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", "AGPL", ("3",)),
):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        NAMES[f"{_id}-{_full}"] = tuple(
            f"{name}{version}" for name in (_name, _short) for version in (f" version {_v}", f" version {_full}", f" v{_v}", f" v{_full}", f" {_v}", f" {_full}")
        ) + (f"{_short}v{_v}", f"{_short}-{_full}")
for _id, _name in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_id}-{_v}"] = (f"CC {_id} {_v}", f"CC-{_id}-{_v}", f"Creative Commons {_name} {_v}")

#: Choices between licenses that packages state in this form, with or without a tag before them.
EITHER = ("MIT OR Apache-2.0", "Apache-2.0 OR MIT")

#: Notices of files, full texts of short licenses, and title and opening of long ones.
TEXTS = {
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0].",
        """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at""",
        "[Apache License Version 2.0, January 2004] http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "GPL-3.0": (
        "This work is licensed under the [GNU General Public License, version 3].",
        "[GNU GENERAL PUBLIC LICENSE Version 3], 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    ),
    "GPL-2.0": ("[GNU GENERAL PUBLIC LICENSE Version 2], June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.",),
    "LGPL-2.1": ("[GNU LESSER GENERAL PUBLIC LICENSE Version 2.1], February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc.",),
    "LGPL-3.0": ("[GNU LESSER GENERAL PUBLIC LICENSE Version 3], 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",),
    "AGPL-3.0": ("[GNU AFFERO GENERAL PUBLIC LICENSE Version 3], 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.",),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not
        distributed with this file, You can obtain one at""",
        "[Mozilla Public License Version 2.0] 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates",
    ),
    "EPL-2.0": (
        """This program and the accompanying materials are made available under the terms of the [Eclipse Public License 2.0]
        which is available at""",
        "[Eclipse Public License - v 2.0] THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ),
    "CC-BY-NC-4.0": ("Licensed under [CC BY-NC 4.0].",),
    "CC0-1.0": ("[CC0 1.0 Universal]", "under [CC0 1.0]", "under [CC0]"),
    "MIT": (
        "Released under the [MIT License].",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this [permission notice shall be included] in all copies or substantial portions of the Software.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above [copyright notice and this permission notice appear] in all copies.""",
    ),
    "0BSD": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is [hereby
        granted. THE SOFTWARE IS PROVIDED] "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""",
    ),
    "BSD-2-Clause": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided [with the
        distribution. THIS SOFTWARE IS PROVIDED] BY""",
    ),
    "BSD-3-Clause": (
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or
        promote products] derived from this software without specific prior written permission.""",
    ),
    "Zlib": (
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
        for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
        purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: The [origin of this software must not be misrepresented]; you must not claim that you wrote the original
        software.""",
    ),
    "Unlicense": (
        """This is free and unencumbered software [released into the public domain]. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    ),
    "BSL-1.0": (
        """[Boost Software License - Version 1.0] - August 17th, 2003 Permission is hereby granted, free of charge, to any person or
        organization obtaining a copy of the software and accompanying documentation covered by this license""",
    ),
}


def file_header(name: str, version: str) -> tuple[str, str]:
    """The notice that GNU licenses ask for at the start of each file, with and without later versions."""
    start = f"is free software: you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free Software Foundation"
    return f"{start}, either [version {version} of the License], or (at your option) any later version.", f"{start}, [version {version}]."


def all_templates() -> dict[str, tuple[str, ...]]:
    """All statements by SPDX id: texts, file headers, ``under the`` with each name, SPDX tags, and fields of package files."""
    found = {name: list(texts) for name, texts in TEXTS.items()}
    for license_id, names in NAMES.items():
        article = "" if license_id.startswith("CC") else "the "
        found.setdefault(license_id, []).extend(f"under {article}[{name}]" for name in names)
        if license_id.split("-")[0] in ("GPL", "LGPL", "AGPL"):
            name, _, version = names[0].partition(" version ")
            found[license_id] += file_header(name, version)
            found[license_id] += [f"[SPDX-License-Identifier: {license_id}-{end}]" for end in ("only", "or-later")]
        elif license_id.startswith("CC"):
            name = license_id.removeprefix("CC-").rpartition("-")
            found[license_id] += [f"under a [{names[2]}]", f"[creativecommons.org/licenses/{name[0]}/{name[2]}]"]
    for license_id, texts in found.items():
        short = license_id.removeprefix("LicenseRef-")
        texts += [f"[SPDX-License-Identifier: {license_id}]", f"[License: {short}]", f"[Licence: {short}]"]
        texts += [f"[{either}]" for either in EITHER if license_id in either.split(" OR ")]
    return {license_id: tuple(texts) for license_id, texts in found.items()}
