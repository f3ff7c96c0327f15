"""Text expressions: stripping, name cleaning, code parsing and literal quoting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing runs of Unicode white space ((?U) makes \s Unicode-aware in Java regex).
_OUTER_WHITE = r"(?U)^\s+|\s+\z"
_OUTER_SPACES = r"^ +| +\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like Python's ``str.strip``)."""
    return F.regexp_replace(_col(c), _OUTER_WHITE, "")


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only, as SQL ``TRIM`` does."""
    return F.regexp_replace(_col(c), _OUTER_SPACES, "")


def pad_flag(c: Column | str) -> Column:
    """True when a non-NULL value starts or ends with a U+0020 space."""
    c = _col(c)
    return c.startswith(" ") | c.endswith(" ")


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL."""
    c = _col(c)
    return F.when(c != "", c)


def is_integer_text(c: Column | str) -> Column:
    """An optional sign followed by ASCII digits, nothing else."""
    return _col(c).rlike(r"^[+-]?[0-9]+\z")


def int_or_null(c: Column | str, type_: str = "bigint") -> Column:
    """Cast integer text to ``type_``; any other text (or an overflow) gives NULL."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(type_))


def is_numeric_code(c: Column | str) -> Column:
    """Digits with an optional fraction, such as '3', '0.10' or '12.5'."""
    return _col(c).rlike(r"^[0-9]+(\.[0-9]+)?\z")


def clean_name(c: Column | str) -> Column:
    """Replace each parenthesised part with a space, trim, then collapse white-space runs."""
    no_parens = F.regexp_replace(_col(c), r"\([^)]*\)", " ")
    return F.regexp_replace(F.trim(no_parens), r"\s+", " ")


def name_words(c: Column | str, n: int) -> Column:
    """The first ``n`` space-separated words, joined by spaces; a missing word counts as empty."""
    c = _col(c)
    parts = [F.split_part(c, F.lit(" "), F.lit(i + 1)) for i in range(n)]
    return F.concat_ws(" ", *parts) if n > 1 else parts[0]


def word_count(c: Column | str) -> Column:
    """Number of space-separated words (empty words between double spaces count)."""
    return F.size(F.split(_col(c), " "))


def release_header(column: str) -> str:
    """Column name as a release header: ``aust_rli_1990`` gives ``austRli1990``.

    Letters and digits up to the first separator turn small; each run of separators goes and the next letter is a capital.
    """
    header = re.sub("^[^A-Za-z0-9]+", "", column)
    header = re.sub("^[A-Za-z0-9]+", lambda start: start[0].lower(), header)
    return re.sub("[^A-Za-z0-9]+(.?)", lambda gap: gap[1].upper(), header)


def csv_field(c: Column | str, data_type: T.DataType) -> Column:
    """One CSV field: text double-quoted with inner quotes doubled, numbers bare, NULL empty."""
    c = _col(c)
    if isinstance(data_type, T.StringType):
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def sql_literal(c: Column | str, data_type: T.DataType) -> Column:
    """A SQL literal for one value: NULL, bare numbers, quoted text, TRUE/FALSE, timestamps to the second."""
    c = _col(c)
    if isinstance(data_type, T.StringType):
        text = F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("'"))
    elif isinstance(data_type, T.DateType):
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    elif isinstance(data_type, (T.FloatType, T.DoubleType)):
        text = F.when(F.isnan(c), F.lit("NULL")).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL"))
