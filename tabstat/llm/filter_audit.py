"""What each filter of a chain removes, and how that depends on the order of the filters.

The documents of a part are counted by the set of filters that they fail.  Those
counts are the leaves of a decision diagram with one level per filter.  The
path that passes every level tells what each filter removes when the filters
run in the order of the levels; exchanging two neighbouring levels gives the
next order, until all orders have been seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.words import WHITE_SPACE, word_lists
from tabstat.sources import read_table

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
# The filters by their letters: short, repetitive, shouting, symbols, and copies of an earlier text.
FILTERS = "ABCDE"

STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)

# A diagram is a pair (what passes, what fails) per level, or at the bottom the counts
# (documents, good ones, toxic ones).  Equal parts of a diagram are one object.
NOTHING = (0, 0, 0)


def text_failures(text: str | None) -> int:
    """The filters A to D that a text fails, as bits from the lowest; a null is an empty text."""
    text = text or ""
    n, distinct = 0, set()
    for words in word_lists(text, WHITE_SPACE):
        n += len(words)
        distinct.update(words)
    data = text.encode(errors="surrogatepass")
    capitals = len(data) - len(data.translate(None, CAPITALS))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (
        (n < MIN_WORDS)
        | (100 * len(distinct) < MIN_DISTINCT_PERCENT * n) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2
        | (symbols > 0) << 3
    )


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() for t in batch.column("text")]
        digests = [hashlib.blake2b((t or "").encode(errors="surrogatepass"), digest_size=16).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array([text_failures(t) for t in texts], pa.int32()), pa.array(digests, pa.binary())],
            names=["doc_id", "part", "fails", "digest"],
        )


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and set of failed filters: part, fails, n, good, toxic.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which is the part (null: empty); other columns of
    either table are ignored.  A document fails E if its text is also that of a smaller ``doc_id``.  Rows
    that share an id and a text don't make each other copies, nor does a row without an id.  Where an
    id has several labels, any 1 among them counts.
    """
    facts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    facts = facts.mapInArrow(_failures, "doc_id bigint, part string, fails int, digest binary")
    marks = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    facts = facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts fail the same filters A to D, so only the text's first document has to be told from the rest.
    kinds = facts.groupBy("digest", "doc_id", "part", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    firsts = (
        kinds.filter(F.col("doc_id").isNotNull())
        .groupBy("digest", "doc_id", "fails").agg(F.collect_list(F.struct("part", "good", "toxic", "n")).alias("rows"))
        .groupBy("digest").agg(F.min_by(F.struct("fails", "rows"), "doc_id").alias("first"))
        .select("first.fails", F.inline("first.rows"))
    )
    copy = F.lit(1 << FILTERS.index("E"))

    def signed(rows: DataFrame, fails, sign: int) -> DataFrame:
        n = F.col("n") * sign
        return rows.select("part", fails.alias("fails"), n.alias("n"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))

    # Every document with an id counts as a copy, but the firsts move to those that are none.
    moved = signed(kinds, F.when(F.col("doc_id").isNull(), F.col("fails")).otherwise(F.col("fails") + copy), 1)
    moved = moved.unionByName(signed(firsts, F.col("fails") + copy, -1)).unionByName(signed(firsts, F.col("fails"), 1))
    counts = moved.groupBy("part", "fails").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n", "good", "toxic")])
    return counts.filter(F.col("n") > 0)


def diagram(counts: dict[int, tuple[int, int, int]], filters: int) -> tuple:
    """The decision diagram of counts by failure mask; the lowest bit is the top level."""
    known: dict[tuple, tuple] = {}
    level = [counts.get(mask, NOTHING) for mask in range(1 << filters)]
    for _ in range(filters):
        half = len(level) // 2
        level = [known.setdefault(pair, pair) for pair in zip(level[:half], level[half:])]
    return level[0]


def exchange(node: tuple, level: int) -> tuple:
    """The same counts with this level and the next one exchanged; only nodes of these two levels change."""
    if level:
        return exchange(node[0], level - 1), exchange(node[1], level - 1)
    (pass_pass, pass_fail), (fail_pass, fail_fail) = node
    return (pass_pass, fail_pass), (pass_fail, fail_fail)


@lru_cache(maxsize=1 << 12)
def total(node: tuple) -> tuple[int, int, int]:
    """All counts below a node."""
    if not isinstance(node[0], tuple):
        return node
    return tuple(a + b for a, b in zip(total(node[0]), total(node[1])))


def neighbour_exchanges(n: int) -> Iterator[int]:
    """Positions whose exchange with the next one, in turn, leads through all orders of n things."""
    if n < 2:
        return
    inner, down = neighbour_exchanges(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + 1 if down else step
        down = not down


def order_steps(counts: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """For every order of the filters, what each step keeps and removes (columns ``STEPS`` without the part)."""
    node, order = diagram(counts, len(filters)), list(filters)
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, NOTHING)[0] for i, f in enumerate(filters)}
    removed_ever = dict.fromkeys(filters, 0)
    rows = []
    moves = neighbour_exchanges(len(filters))
    while True:
        rest = node
        for step, f in enumerate(order, 1):
            rest, failed = rest
            removed, good, toxic = total(failed)
            removed_ever[f] += removed
            rows.append(("".join(order), step, total(rest)[0], removed, failing[f] - removed, alone[f], good, toxic))
        at = next(moves, None)
        if at is None:
            break
        node = exchange(node, at)
        order[at], order[at + 1] = order[at + 1], order[at]
    return [(*row, removed_ever[row[0][row[1] - 1]]) for row in rows]


def interactions(counts: DataFrame) -> DataFrame:
    """Each part's steps for every order of the filters, from its counts by failure mask."""
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("counts"))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STEPS.split(", ")]
        for part, masks in (row for pdf in batches for row in zip(pdf["part"], pdf["counts"])):
            found = order_steps({m["fails"]: (m["n"], m["good"], m["toxic"]) for m in masks})
            yield pd.DataFrame([(part, *row) for row in found], columns=names)

    return parts.mapInPandas(steps, STEPS)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters interact on the documents of every source, in all 120 orders."""
    return interactions(failure_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
