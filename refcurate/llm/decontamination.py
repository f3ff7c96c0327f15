"""Benchmark decontamination by winnowing: which documents hold passages of benchmark items, and how much of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refcurate.llm.common import store
from refcurate.operators.lookup import bounded_broadcast
from refcurate.session import read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of ASCII characters other than digits and small letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a fingerprinted run. Any ``WINDOW`` words hold ``WINDOW - GRAM + 1`` such runs, and the least hash is kept.
GRAM = 5
WINDOW = 10


def with_words(df: DataFrame, exact: bool = True) -> DataFrame:
    """Replace ``text`` by its ``words``, ASCII letters in lower case; NULL has none.

    ``exact=False`` takes all letters in lower case, which is faster. As many words result, and equal words stay equal;
    the two forms of the small sigma, which depend on the letters around, are made one for that.
    """
    text = F.coalesce("text", F.lit(""))
    text = F.translate(text, CAPITALS, CAPITALS.lower()) if exact else F.replace(F.lower(text), F.lit("\u03c2"), F.lit("\u03c3"))
    first, last = (F.element_at("pieces", 1) == "").cast("int"), (F.element_at("pieces", -1) == "").cast("int")
    words = F.slice("pieces", 1 + first, F.greatest(F.lit(0), F.size("pieces") - first - last))
    return df.withColumn("pieces", F.split(text, SEPARATORS)).withColumn("words", words).drop("pieces", "text")


def runs(values: Column, length: int) -> Column:
    """The elements of an array that begin a run of ``length``."""
    return F.slice(values, 1, F.greatest(F.lit(0), F.size(values) - (length - 1)))


def run_hashes(values: Column, length: int) -> Column:
    """The hash of every run of ``length`` elements, in order."""
    return F.transform(runs(values, length), lambda x, i: F.xxhash64(x, *[F.get(values, i + k) for k in range(1, length)]))


def with_fingerprints(df: DataFrame, short_lengths: list[int]) -> DataFrame:
    """Add ``prints``: the least run hash of every window, and all run hashes of the given shorter lengths.

    Unfold them with ``explode_outer``: ``explode`` makes Spark filter on their number, which repeats all the work
    above for each element.
    """
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("grams", run_hashes(F.col("hashes"), GRAM))
    rest = range(1, WINDOW - GRAM + 1)
    least = F.transform(runs(F.col("grams"), WINDOW - GRAM + 1), lambda x, i: F.least(x, *[F.get("grams", i + k) for k in rest]))
    prints = F.concat(least, *[run_hashes(F.col("hashes"), n) for n in short_lengths]) if short_lengths else least
    return df.withColumn("prints", F.array_distinct(prints)).drop("hashes", "grams")


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How many words of each document lie in passages of benchmark items.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns are ignored. A passage is ``WINDOW``
    consecutive words of an item, or the whole item if it is shorter. Returns ``doc_id, n_words, n_hit, item_ids``
    (sorted as strings). NULL and empty texts have no words; rows equal in ``doc_id`` and ``text`` are reported once.

    Fingerprints find every document with a shared passage: equal windows keep equal least hashes. Only for those
    documents are all windows then compared, so hits extend as far as the texts agree.
    """
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items = store(with_words(texts).filter(F.size("words") > 0), "benchmark-words")
    length = F.least(F.size("words"), F.lit(WINDOW))
    short = sorted(r[0] for r in items.select(length).distinct().collect() if r[0] < WINDOW)  # at most nine lengths
    prints = with_fingerprints(with_words(texts, exact=False), short).select(F.explode_outer("prints").alias("print")).filter("print is not null").distinct()
    passages = (
        items.withColumn("length", length)
        .select("item_id", "length", F.explode(windows("words", [*short, WINDOW])).alias("window"))
        .filter(F.col("window.length") == F.col("length"))
        .groupBy("window.length", "window.hash").agg(F.collect_set("item_id").alias("items"))
    )

    keyed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    counted = with_words(keyed, exact=False).withColumn("n_words", F.size("words").cast("long"))
    printed = with_fingerprints(counted, short).drop("words").select("doc_id", "version", "n_words", F.explode_outer("prints").alias("print"))
    found = bounded_broadcast(store(prints.withColumn("known", F.lit(True)), "benchmark-prints"))
    checked = store(
        printed.join(found, "print", "left").groupBy("doc_id", "version", "n_words").agg(F.max("known").alias("suspect")), "contamination-suspects"
    )

    suspects = checked.filter("suspect").select("doc_id", "version")
    hits = (
        with_words(keyed.join(bounded_broadcast(suspects), ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"]))
        .select("doc_id", "version", F.explode(windows("words", [*short, WINDOW])).alias("window"))
        .select("doc_id", "version", "window.*")
        .join(bounded_broadcast(store(passages, "benchmark-passages")), ["length", "hash"])
        .groupBy("doc_id", "version")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .select("doc_id", "version", covered(F.col("spans")).alias("n_hit"), "item_ids")
    )
    return checked.join(hits, ["doc_id", "version"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def windows(words: str, lengths: list[int]) -> Column:
    """All runs of the given lengths as ``start, length, hash``."""

    def of(length: int) -> Column:
        return F.transform(
            runs(F.col(words), length),
            lambda x, i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.xxhash64(x, *[F.get(words, i + k) for k in range(1, length)]).alias("hash")),
        )

    return F.concat(*[of(n) for n in lengths])


def covered(spans: Column) -> Column:
    """How many places sorted spans cover together."""
    state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        spans, state,
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n"), F.greatest(s["end"], x["end"]).alias("end")
        ),
        lambda s: s["n"],
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items they come from."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
