"""Sinks: the release CSV, plain CSV, and the SQL dump, all written by executors.

Ordered text outputs are written with ``orderBy`` before ``write.text``: Spark
range-partitions the rows, so the part files, taken in name order, hold the
records in order and concatenate into one valid file with its header first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refcurate.functions.text import csv_field, release_header, sql_literal


def release_csv_header(columns: Sequence[str]) -> str:
    """The header record: camelCase names, each in double quotes."""
    return ",".join(f'"{release_header(c)}"' for c in columns)


def release_csv_records(df: DataFrame, pos: str = "pos") -> DataFrame:
    """The release file's records as (pos, record): 0 for the header, then each row's ``pos``.

    Text is double-quoted with inner quotes doubled (newlines kept inside the
    quotes), numbers are bare, NULL is an empty field. ``pos`` is not written.
    """
    fields = [f for f in df.schema.fields if f.name != pos]
    header = release_csv_header([f.name for f in fields])
    body = df.select(
        F.col(pos).cast("long").alias("pos"),
        F.concat_ws(",", *[csv_field(F.col(f"`{f.name}`"), f.dataType) for f in fields]).alias("record"),
    )
    head = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("pos"), F.lit(header).alias("record"))
    return head.unionByName(body)


def write_ordered_text(records: DataFrame, path: str, order_by: Sequence[Column | str], text: str = "record") -> None:
    """Write one text column in order; the part files concatenate in name order into one file."""
    records.orderBy(*order_by).select(text).write.mode("errorifexists").text(path)


def write_release_csv(df: DataFrame, path: str, pos: str = "pos") -> None:
    """Write a release CSV (UTF-8, camelCase headers, quoted text, bare numbers) in ``pos`` order."""
    write_ordered_text(release_csv_records(df, pos), path, [F.col("pos")])


def write_csv(df: DataFrame, path: str) -> None:
    """Plain CSV with a header, the frame's column order, quotes escaped by doubling, no trimming."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


_SQL_TYPES = {
    T.StringType: "text",
    T.LongType: "bigint",
    T.IntegerType: "integer",
    T.ShortType: "smallint",
    T.ByteType: "smallint",
    T.BooleanType: "boolean",
    T.DoubleType: "double precision",
    T.FloatType: "real",
    T.DateType: "date",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp",
}


def _sql_type(dt: T.DataType) -> str:
    if isinstance(dt, T.DecimalType):
        return f"numeric({dt.precision},{dt.scale})"
    return _SQL_TYPES.get(type(dt), "text")


def create_table_statement(schema: T.StructType, table: str) -> str:
    """A CREATE TABLE statement for the frame's schema (NOT NULL for non-nullable fields)."""
    cols = ",\n".join(
        f'    "{f.name}" {_sql_type(f.dataType)}{"" if f.nullable else " NOT NULL"}' for f in schema.fields
    )
    return f'CREATE TABLE "{table}" (\n{cols}\n);'


def insert_statements(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """One ``INSERT INTO`` statement per row, built by executors from the schema's literal rules."""
    fields = df.schema.fields
    names = ", ".join(f'"{f.name}"' for f in fields)
    prefix = f'INSERT INTO "{table}" ({names}) VALUES ('
    values = F.concat_ws(", ", *[sql_literal(F.col(f"`{f.name}`"), f.dataType) for f in fields])
    return df.select(*keep, F.concat(F.lit(prefix), values, F.lit(");")).alias("statement"))


def write_sql_dump(df: DataFrame, table: str, path: str, order_by: Sequence[str]) -> None:
    """Write the table definition, then the inserts in ``order_by`` order (NULL last), as text parts."""
    ddl = create_table_statement(df.schema, table)
    inserts = insert_statements(df, table, keep=list(order_by)).select(
        F.lit(1).alias("_part"), *[F.col(c) for c in order_by], "statement"
    )
    head = df.sparkSession.range(1).select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order_by], F.lit(ddl).alias("statement")
    )
    order = [F.col("_part")] + [F.col(c).asc_nulls_last() for c in order_by]
    write_ordered_text(head.unionByName(inserts), path, order, text="statement")
