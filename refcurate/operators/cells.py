"""Edited copies compared with the live list cell by cell, and their changes merged into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A number as text: digits with an optional sign, fraction and exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z"


def is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def plain_decimal(value: Column) -> Column:
    """A number as plain decimal digits without needless zeros; NULL for any other text."""
    return _digits(F.when(value.rlike(NUMBER), value.try_cast("decimal(38,10)")))


def _digits(number: Column) -> Column:
    number = number.cast("decimal(38,10)")
    return F.when(number == 0, F.lit("0")).otherwise(F.regexp_replace(number.cast("string"), r"\.?0+\z", ""))


def cell_changes(rows: DataFrame, live: DataFrame, key: str = "taxon_id") -> DataFrame:
    """One row per cell in which an edited copy differs from the live list.

    ``rows`` has ``file_name, row_number`` and ``cells``, a map from the columns that the copy has to texts. Text
    compares exactly; in a number column, text that is a number compares as that number. Returns ``file_name,
    row_number, key, column_name, old_value, new_value`` as text, ``valid`` (can the live column hold the new value?) and
    ``known``. A row whose key is NULL or not on the list gives one row, for the key column, with ``known`` false.
    """
    fields = [f for f in live.schema.fields if f.name != key]
    old = live.select(F.col(key).alias("_key"), *[
        (F.col(f.name) if is_text(f) else _digits(F.col(f.name))).alias(f"_old_{f.name}") for f in fields
    ])
    joined = rows.withColumn("_id", F.col("cells")[key]).join(old, F.col("_id") == F.col("_key"), "left")
    differing = []
    for f in fields:
        cell, before = F.col("cells")[f.name], F.col(f"_old_{f.name}")
        number = None if is_text(f) else plain_decimal(cell)
        value = cell if is_text(f) else F.coalesce(number, cell)
        fits = F.lit(True) if is_text(f) else cell.isNull() | F.coalesce(
            number == _digits(number.try_cast("decimal(38,10)").try_cast(f.dataType)), F.lit(False)
        )
        change = F.struct(F.lit(f.name).alias("column_name"), before.alias("old_value"), value.alias("new_value"), fits.alias("valid"))
        differing.append(F.when(F.map_contains_key("cells", F.lit(f.name)) & ~value.eqNullSafe(before), change))
    unknown = F.struct(
        F.lit(key).alias("column_name"), F.lit(None).cast("string").alias("old_value"), F.col("_id").alias("new_value"), F.lit(True).alias("valid")
    )
    known = F.col("_key").isNotNull()
    changes = F.when(known, F.filter(F.array(*differing), lambda x: x.isNotNull())).otherwise(F.array(unknown))
    return joined.select("file_name", "row_number", F.col("_id").alias(key), known.alias("known"), F.inline(changes)).select(
        "file_name", "row_number", key, "column_name", "old_value", "new_value", "valid", "known"
    )


def proposals(changes: DataFrame, key: str = "taxon_id") -> DataFrame:
    """What the valid changes propose for each cell: ``key, column_name, value``, whether they ``agree``, and all of them.

    ``proposed`` lists the different values with the files that propose them; only cells in dispute keep that list.
    """
    value = F.struct("new_value")  # so that NULL counts as a value
    cells = changes.filter("known and valid").groupBy(key, "column_name")
    return cells.agg(
        F.min(value)["new_value"].alias("value"), F.min(value).eqNullSafe(F.max(value)).alias("agree"),
        F.collect_set(F.struct("new_value", "file_name")).alias("proposed"),
    ).withColumn("proposed", F.when(~F.col("agree"), F.sort_array("proposed")))


def merge_proposals(live: DataFrame, proposed: DataFrame, key: str = "taxon_id") -> DataFrame:
    """``live`` with the values on which all proposals agree; every other cell keeps its own."""
    agreed = proposed.filter("agree").groupBy(F.col(key).alias("_key")).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("_new"))
    joined = live.join(agreed, F.col(key) == F.col("_key"), "left")
    return joined.select(*[
        F.col(f.name) if f.name == key else F.when(F.map_contains_key("_new", F.lit(f.name)), F.col("_new")[f.name].try_cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        for f in live.schema.fields
    ])
