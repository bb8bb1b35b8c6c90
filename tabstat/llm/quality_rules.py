"""Quality rules: plain document counts, and lines that recur across the documents of one host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.exact_copies import WHITE_SPACE
from tabstat.llm.storage import stored
from tabstat.sources import read_table

SYMBOLS = "[#*$%&|<>]"
#: A line found in more separate documents of one host than this is boilerplate.
MAX_DOCUMENTS = 20
#: A document is depleted when less than this share of its characters is left without boilerplate.
MIN_SHARE_LEFT = 0.2


def normal_lines(text: Column) -> Column:
    """The text's lines without case, digits and white space."""
    return F.split(F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D0-9]+", "")), "\n")


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add `n_repeat_words`: how many of `words` lie in a three-word run that occurs twice or more.

    A run's hash with its position in the low bits is one number.  Sorted, runs that
    may be equal lie side by side; only those are compared by their whole hash.
    """
    word = lambda i: F.get("words", i)
    run = lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))
    low = F.col("low_bits")
    apart = lambda a, b: F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(low)) != 0, F.lit(True))
    differ = lambda a, b: F.coalesce(a["hash"] != b["hash"], F.lit(True))
    near = lambda name, k: F.get(name, k)
    return (
        docs.withColumn("low_bits", F.expr("shiftleft(1L, length(bin(size(words)))) - 1L"))
        .withColumn(
            "runs",
            F.sort_array(
                F.transform(
                    F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                    lambda _, i: run(i).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint")),
                )
            ),
        )
        .withColumn(
            "runs", F.filter("runs", lambda x, k: ~(apart(x, near("runs", k + 1)) & apart(x, near("runs", k - 1))))
        )
        .withColumn("runs", F.transform("runs", lambda x: x.bitwiseAND(low).cast("int")))
        .withColumn("runs", F.array_sort(F.transform("runs", lambda i: F.struct(run(i).alias("hash"), i.alias("at")))))
        .withColumn(
            "runs", F.filter("runs", lambda x, k: ~(differ(x, near("runs", k + 1)) & differ(x, near("runs", k - 1))))
        )
        .withColumn("runs", F.array_sort(F.transform("runs", lambda x: x["at"])))
        .withColumn(
            "n_repeat_words",
            F.aggregate(
                F.transform("runs", lambda at, k: F.least(F.lit(3), F.coalesce(near("runs", k + 1) - at, F.lit(3)))),
                F.lit(0),
                lambda total, n: total + n,
            ).cast("bigint"),
        )
        .drop("runs", "low_bits")
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text (see `quality_rules`), its lines as (key, chars) and a `body` key, equal for copies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = docs.select(
        "doc_id",
        F.col("source").alias("host"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("raw_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.transform(
            F.array_remove(normal_lines(text), ""),
            lambda line: F.struct(F.xxhash64(line).alias("key"), F.char_length(line).alias("chars")),
        ).alias("lines"),
        F.xxhash64(F.array_join(normal_lines(text), "")).alias("body"),
        F.xxhash64("text").alias("text_key"),
    )
    return with_repeated_words(plain).select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        "lines",
        "body",
        "text_key",
    )


def boilerplate(counts: DataFrame, max_documents: int) -> DataFrame:
    """(doc_id, host, boilerplate): the lines of each document that over `max_documents` documents of its host hold.

    Copies of a document, equal but for case, digits and white space, count as one, so
    the prose of a much copied document is not taken for boilerplate.
    """
    lines = counts.select("doc_id", "host", "body", F.explode("lines.key").alias("line"))
    holders = lines.select("host", "line", "body").distinct()
    common = holders.groupBy(F.col("host").alias("_host"), F.col("line").alias("_line")).agg(F.count("*").alias("n"))
    common = common.filter(F.col("n") > max_documents)
    return (
        lines.join(common, (F.col("line") == F.col("_line")) & F.col("host").eqNullSafe(F.col("_host")), "left_semi")
        .groupBy("doc_id", "host")
        .agg(F.collect_set("line").alias("boilerplate"))
    )


def _verdicts(docs: DataFrame, max_documents: int, min_share_left: float) -> DataFrame:
    """The columns of `quality_rules`, with each row's `host` and the key of its text."""
    counts = stored(document_counts(docs), "quality-counts")
    found = boilerplate(counts, max_documents).select(F.col("doc_id").alias("_id"), F.col("host").alias("_host"), "boilerplate")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("bigint"), lambda total, line: total + line["chars"])
    common = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    left = F.when(F.size(common) == 0, F.col("lines")).otherwise(F.filter("lines", lambda line: ~F.array_contains(common, line["key"])))
    same = counts["doc_id"].eqNullSafe(found["_id"]) & counts["host"].eqNullSafe(found["_host"])
    return counts.join(found, same, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (chars(left) >= min_share_left * chars("lines"))).alias("kept"),
        common.alias("boilerplate"),
        "host",
        "text_key",
    )


def quality_rules(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_share_left: float = MIN_SHARE_LEFT
) -> DataFrame:
    """Counts and verdict for each row of `docs`; words are runs without ASCII white space.

    `n_dup_lines` counts lines equal to an earlier one, `n_repeat_words` the words
    inside three-word runs that occur twice or more.  A document fails the base rules
    with fewer than 50 words or when over half of them are repeated, and is dropped
    too when hardly any text is left without its host's boilerplate lines.

    A null text has no words and fails; documents without a source share a host of
    their own.  Every row is judged by its own lines, also where rows are repeated, share a
    doc_id or have none.  Other columns are ignored.  An empty table gives no rows.
    """
    return _verdicts(docs, max_documents, min_share_left).drop("host", "text_key")


def apply_quality_rules(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_share_left: float = MIN_SHARE_LEFT
) -> DataFrame:
    """`docs` without the documents that `quality_rules` drops and without their hosts' boilerplate lines.

    All columns of `docs` stay; `n_chars`, if it is one of them, follows the text.  Rows with a null text
    are dropped, repeated rows are kept or dropped together.  An empty table gives no rows.
    """
    verdicts = _verdicts(docs, max_documents, min_share_left).filter("kept")
    verdicts = verdicts.groupBy(F.col("doc_id").alias("_id"), F.col("host").alias("_host"), F.col("text_key").alias("_key"))
    verdicts = verdicts.agg(F.first("boilerplate").alias("_lines"))
    text = F.col("text")
    raw, keys = F.split(text, "\n"), F.transform(normal_lines(text), lambda line: F.xxhash64(line))
    left = F.filter(F.arrays_zip(raw.alias("raw"), keys.alias("key")), lambda line: ~F.array_contains("_lines", line["key"]))
    clean = F.when(F.size("_lines") == 0, text).otherwise(F.array_join(F.transform(left, lambda line: line["raw"]), "\n"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_host")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    kept = docs.join(verdicts, same).withColumn("text", clean)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts for the documents table."""
    return quality_rules(read_table(spark, data_dir, "documents"))
