"""Sources: delimited files into a declared schema, outside lists of unknown shape, and edited full
copies of the list.

Every reader keeps the work on executors: files are parsed by Spark's CSV source
and types are inferred with one aggregate pass.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refcurate.functions.text import blank_to_null
from refcurate.operators.clean import column_names, first_of_repeated, normalize_header, with_aliases
from refcurate.plans.common import stored

log = logging.getLogger(__name__)

# A NULL marker that never occurs in text, so that a quoted empty field ("") reads as ''
# while an empty unquoted field reads as NULL.
_NO_NULL_TEXT = "\u0001"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ";",
    header: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Load delimited text by position into a declared schema; any malformed record fails the load.

    Fields are double-quoted with inner quotes doubled; an empty unquoted field
    is NULL and a quoted empty field is ''. ``multi_line`` keeps newlines inside
    quotes (a file is then read by one task, so split large inputs into files).
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .csv(path)
    )


#: A line, begun outside quotes, that ends inside a quoted field. A quote opens a field only at its start.
_OPEN = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+\z'

#: Lines of one stretch, the unit in which a file's lines are dealt to tasks, as a power of two.
_STRETCH_BITS = 16


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of comma-separated files as text (``record``), without each file's header, read by many tasks however large a file is.

    A quoted field may hold line breaks, so whether a line begins a record depends on all lines before it. Each line
    turns 'outside quotes' and 'inside quotes' into one of the two; these steps are chained within each stretch of
    lines, then over the stretches, of which there is one row each. Stretches are much smaller than a file's blocks, so
    that tasks get about equal shares of a large file. Only lines of longer records are shuffled again to be joined.
    """
    first = spark.read.text(path, lineSep="\n").first()
    # Files with bare carriage returns look like one line.
    end = "\r" if first and "\r" in re.sub('"[^"]*"', "", first[0]).rstrip("\r") else "\n"
    stretch = ["file", "at", "part"]
    lines = spark.read.text(path, lineSep=end).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), F.monotonically_increasing_id().alias("n"), "value",
    )
    lines = lines.withColumn("part", F.shiftright("n", _STRETCH_BITS))
    # Where a line ends that begins outside quotes, and where if it begins inside.
    lines = lines.withColumn("outside", F.col("value").rlike(_OPEN)).withColumn("inside", F.concat(F.lit('"'), "value").rlike(_OPEN))
    before = Window.partitionBy(*stretch).orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.count_if(F.col("outside") & ~F.col("inside")).over(before) % 2 == 1, F.lit(False))
    settled = F.when(F.col("outside") == F.col("inside"), F.col("outside") != F.col("swapped"))
    lines = lines.withColumn("swapped", swaps).withColumn("settled", F.last(settled, True).over(before))
    lines = stored(lines, "csv-lines")

    filled = ~F.col("value").isin("", "\r")
    last = F.max_by(F.struct("outside", "inside", "swapped", "settled"), "n")
    stretches = lines.groupBy(*stretch).agg(last.alias("last"), F.min(F.when(filled, F.col("n"))).alias("header")).orderBy(*stretch).collect()
    begun, file, within, header = [], None, False, None
    for b in stretches:
        if b.file != file:
            file, within, header = b.file, False, None
        header = b.header if header is None else header
        begun.append((b.file, b["at"], b.part, within, header))
        state = (within if b.last.settled is None else b.last.settled) != b.last.swapped
        within = b.last.inside if state else b.last.outside
    begun = F.broadcast(spark.createDataFrame(begun, "file string, at long, part long, within boolean, header long"))
    lines = lines.join(begun, stretch).withColumn("continues", F.coalesce("settled", "within") != F.col("swapped"))
    lines = lines.withColumn("goes_on", F.when(F.col("continues"), F.col("inside")).otherwise(F.col("outside")))
    whole = lines.filter(~F.col("continues") & ~F.col("goes_on")).select("n", "header", F.col("value").alias("record"))

    pieces = lines.filter(F.col("continues") | F.col("goes_on"))
    begins = F.when(~F.col("continues"), F.col("n"))
    left_open, opened = [], None
    for b in pieces.groupBy(*stretch).agg(F.max(begins).alias("opened")).orderBy(*stretch).collect():
        left_open.append((b.file, b["at"], b.part, opened))
        opened = opened if b.opened is None else b.opened
    left_open = F.broadcast(spark.createDataFrame(left_open, "file string, at long, part long, opened long"))
    key = F.coalesce(F.last(begins, True).over(Window.partitionBy(*stretch).orderBy("n")), "opened")
    # Line breaks in fields are read as line feeds if they are like the first one of the file.
    value = F.regexp_replace("value", r"\r\z", "") if first and first[0].endswith("\r") else F.col("value")
    text = F.array_join(F.sort_array(F.collect_list(F.struct("at", "n", value.alias("value"))))["value"], "\n")
    joined = pieces.join(left_open, stretch).withColumn("first", key).groupBy("first", "header").agg(text.alias("record"))
    records = whole.union(joined.select(F.col("first").alias("n"), "header", "record")).filter("n <> header")
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).filter("record <> ''")


@dataclass
class Imported:
    """An outside list loaded from CSV: the rows, their count, the repeated headers dropped and the name of each header."""

    rows: DataFrame
    n_rows: int
    repeated: list[str]
    names: list[tuple[str, str]]


_INT_TEXT = r"^[+-]?[0-9]+\z"
_DEC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def import_feed(
    spark: SparkSession, path: str, multi_line: bool = True, aliases: Mapping[str, str] | None = None, known: Iterable[str] = ()
) -> Imported:
    """Load a CSV of unknown shape: sanitise headers, keep the first of repeated columns,
    infer bigint, decimal(38,10) or text per column, and count the rows.

    Headers are read from the file itself; values are read as text with
    positional names, so repeated or odd headers cannot clash. One aggregate
    pass decides each column's type: a column with values that all parse as
    integers is bigint, else if all parse as decimals decimal(38,10), else
    text kept exactly. Empty values are NULL in typed columns. ``aliases`` renames sanitised headers to columns in
    ``known`` that no earlier header has.
    """
    raw_header = (
        spark.read.option("header", False).option("multiLine", multi_line).option("escape", '"').csv(path).first()
    )
    names = with_aliases(column_names(raw_header), aliases or {}, known)
    log.info("headers and their names: %s", list(zip(raw_header, names)))
    keep, repeated = first_of_repeated(names)
    if repeated:
        log.warning("repeated headers, keeping the first of each: %s", sorted(set(repeated)))
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    options = {"escape": '"', "nullValue": _NO_NULL_TEXT, "mode": "FAILFAST", "multiLine": str(multi_line).lower()}
    if multi_line:
        parsed = csv_records(spark, path).select(F.from_csv("record", positional.toDDL(), options).alias("row")).select("row.*")
    else:
        parsed = spark.read.schema(positional).options(**options, header=True).csv(path)
    text = parsed.select(*[F.col(f"_c{i}").alias(names[i]) for i in keep])
    kept = [names[i] for i in keep]
    present = {c: F.col(c).isNotNull() & (F.col(c) != "") for c in kept}
    stats = text.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(present[c]).alias(f"{c}__n") for c in kept],
        *[
            F.count_if(present[c] & F.col(c).rlike(_INT_TEXT) & F.col(c).try_cast("bigint").isNotNull()).alias(f"{c}__i")
            for c in kept
        ],
        *[
            F.count_if(present[c] & F.col(c).rlike(_DEC_TEXT) & F.col(c).try_cast("decimal(38,10)").isNotNull()).alias(
                f"{c}__d"
            )
            for c in kept
        ],
    ).first()
    typed = []
    for c in kept:
        n, i, d = stats[f"{c}__n"], stats[f"{c}__i"], stats[f"{c}__d"]
        value = blank_to_null(F.col(c))
        if n > 0 and i == n:
            typed.append(value.try_cast("bigint").alias(c))
        elif n > 0 and d == n:
            typed.append(value.try_cast("decimal(38,10)").alias(c))
        else:
            typed.append(F.col(c))
    log.info("loaded %d rows from %s", stats["_rows"], path)
    return Imported(text.select(*typed), stats["_rows"], repeated, list(zip(raw_header, names)))


def read_edited_copy(spark: SparkSession, path: str) -> DataFrame:
    """An edited full copy of the list as text: headers normalised (trim, lower case, spaces to '_').

    Empty cells are NULL; every other value is kept exactly, outer spaces included.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    header = spark.read.option("header", False).option("multiLine", True).option("escape", '"').csv(path).first()
    names = [normalize_header(h or "") for h in header]
    keep, repeated = first_of_repeated(names)
    if repeated:
        log.warning("repeated headers in the edited copy, keeping the first: %s", sorted(set(repeated)))
    cols = raw.columns
    return raw.select(*[F.col(f"`{cols[i]}`").alias(names[i]) for i in keep])
