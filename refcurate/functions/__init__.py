"""Column-expression helpers built only from Spark's built-in functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation: no Python runs per row.
"""

from refcurate.functions.text import (
    blank_to_null,
    release_header,
    clean_name,
    csv_field,
    int_or_null,
    is_integer_text,
    is_numeric_code,
    name_words,
    pad_flag,
    sql_literal,
    strip_spaces,
    strip_white,
    word_count,
)
from refcurate.functions.values import (
    decode,
    first_by_order,
    half_up_percent,
    last_by_order,
    nulls_last,
    one_or_null,
)

__all__ = [
    "blank_to_null",
    "release_header",
    "clean_name",
    "csv_field",
    "decode",
    "first_by_order",
    "half_up_percent",
    "int_or_null",
    "is_integer_text",
    "is_numeric_code",
    "last_by_order",
    "name_words",
    "nulls_last",
    "one_or_null",
    "pad_flag",
    "sql_literal",
    "strip_spaces",
    "strip_white",
    "word_count",
]
