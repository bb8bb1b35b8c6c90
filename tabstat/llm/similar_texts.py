"""Texts whose sets of word n-grams overlap: a Jaccard join by prefix filtering, and its connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.llm.components import components
from tabstat.llm.spans import Rolling, mix, shingles, text_chunks, word_spans
from tabstat.llm.storage import discard, stored
from tabstat.sources import read_table

#: n-grams are counted in 2**COUNTER_BITS counters that share the load evenly; only their order matters.
COUNTER_BITS = 18
#: Parts of the hash range by which two sets are compared before they are fetched.
PARTS = 16


def _sets(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in rising order, and their bounds."""
    starts, ends, at = word_spans(data, bounds)
    grams, at = shingles(Rolling(data, fold_case=True).spans(starts, ends), at, length)
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    return grams[new], np.searchsorted(doc[new], np.arange(len(at)))


def _set_keys(grams: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each whole set."""
    keys = []
    for salt in (1, 2):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(salt)))])
        keys.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
    return keys


def gram_counts(docs: DataFrame, length: int) -> np.ndarray:
    """How many texts hold the n-grams of each counter."""
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, data, bounds in text_chunks(batch):
                grams, _ = _sets(data, bounds, length)
                total += np.bincount((grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        parts = [part.tobytes() for part in total.reshape(slices, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def add(key, pdf):
        import pandas as pd

        total = sum(np.frombuffer(counts, np.int64) for counts in pdf["counts"])
        return pd.DataFrame({"slice": [key[0]], "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInPandas(add, schema).collect()
    if not rows:
        return np.zeros(1 << COUNTER_BITS, np.int64)
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["slice"])])


def text_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """A row for each text: its set's size, keys and parts, and its rarest n-grams.

    Two sets that overlap by `percent` share one of their rarest n-grams, taken in one
    order for all texts: as many as may be missing from the other set, and one more.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gram_counts(docs, length))  # of fixed size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                grams, at = _sets(data, bounds, length)
                n = np.diff(at)
                doc = np.repeat(np.arange(len(n)), n)
                rare = np.lexsort((grams, counts[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], doc))
                take = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                chosen = np.repeat(at[:-1] - (np.cumsum(take) - take), take) + np.arange(take.sum())
                cuts = np.concatenate([[0], np.cumsum(take)]).astype(np.int32)
                part = (grams >> np.uint64(60)).astype(np.int64)
                parts = np.bincount(doc * PARTS + part, minlength=len(n) * PARTS).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows],
                        pa.array(n),
                        *(pa.array(key) for key in _set_keys(grams, at)),
                        pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * PARTS, parts),
                        pa.ListArray.from_arrays(cuts, grams[rare][chosen].view(np.int64)),
                    ],
                    ["doc_id", "n_shingles", "key1", "key2", "parts", "rarest"],
                )

    schema = "doc_id bigint, n_shingles bigint, key1 bigint, key2 bigint, parts array<int>, rarest array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, schema)


def _whole_sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(class, grams) for the classes of `wanted`, read from the text of one document each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_chunks(batch):
                grams, at = _sets(data, bounds, length)
                lists = pa.ListArray.from_arrays(at.astype(np.int32), grams.view(np.int64))
                yield pa.RecordBatch.from_arrays([*map(pa.array, _set_keys(grams, at)), lists], ["key1", "key2", "grams"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("_id"), "text")
    texts = texts.join(wanted.select("doc_id"), F.col("_id").eqNullSafe(F.col("doc_id")), "left_semi").select("text")
    found = texts.mapInArrow(read, "key1 bigint, key2 bigint, grams array<bigint>")
    return found.join(wanted, ["key1", "key2"]).select("class", "grams").dropDuplicates(["class"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets overlap enough."""

    def check(frames):
        for pdf in frames:
            keep = []
            for a, b in zip(pdf.pop("grams_a"), pdf.pop("grams_b")):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pdf[np.array(keep, bool)]

    side = lambda k: sets.select(F.col("class").alias(k), F.col("grams").alias(f"grams_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "grams_a", "grams_b").mapInPandas(check, "a bigint, b bigint")


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles and component_id, the least doc_id reachable by links.

    A text's set is its distinct runs of `length` words, A-Z lower-cased, words being runs
    without ASCII white space; a shorter text has one, its whole sequence.  Two texts are
    linked when their sets' intersection is at least `percent` % of their union.  A text
    without words has an empty set and is linked with nothing.

    Texts with equal sets are one class from the start.  Classes that share a rare n-gram
    are compared first with one of them, then with more in growing steps, but only while
    they are in different groups: a large group of near copies costs few comparisons
    each, and no link between groups is missed.  Length, position and parts of the sets
    rule out most pairs before their sets are fetched; each pair is compared once.
    """
    sets = stored(text_sets(docs, length, percent).withColumn("row", F.monotonically_increasing_id()), "text-sets")
    keys = ["key1", "key2"]
    classes = sets.filter("n_shingles > 0").groupBy(*keys).agg(
        F.min("row").alias("class"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id"))["doc_id"].alias("doc_id")
    )
    classes = stored(classes, "text-classes")
    grams = sets.join(classes.select(F.col("class").alias("row")), "row", "left_semi")
    grams = grams.select(F.col("row").alias("class"), F.col("n_shingles").alias("n"), F.posexplode("rarest").alias("at", "gram"))
    # Most n-grams stand in one text only; counting them where they are dealt to moves each once.
    several = F.count("*").over(Window.partitionBy("gram")) > 1
    places = stored(grams.withColumn("several", several).filter("several").drop("several"), "shared-grams")
    parts = sets.select("row", "parts")

    links, tried, groups = None, None, None
    done, step = 0, 1
    while True:
        own = places.withColumn("group", F.col("class")) if groups is None else (
            places.join(groups.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("group", F.coalesce("component", "class")).drop("component")
        )
        mixed = own.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
        own = own.join(mixed.select("gram"), "gram", "left_semi")
        ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("gram").orderBy("class")))
        first = ranked.filter(F.col("rank") <= done + step).filter(F.col("rank") > done)
        a, b = first.alias("a"), own.alias("b")
        need = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent) - 1e-9)
        pairs = a.join(b, F.col("a.gram") == F.col("b.gram")).filter(
            (F.col("a.class") < F.col("b.class"))
            & (F.col("a.group") != F.col("b.group"))
            & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            & (F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= need)
        )
        pairs = pairs.select(F.col("a.class").alias("a"), F.col("b.class").alias("b"), need.alias("need")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        part = lambda k: parts.select(F.col("row").alias(k), F.col("parts").alias(f"parts_{k}"))
        most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
        pairs = stored(pairs.join(part("a"), "a").join(part("b"), "b").filter(most >= F.col("need")).select("a", "b"), "pairs")
        found = pairs
        if not pairs.isEmpty():
            members = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
            whole = stored(_whole_sets(docs, classes.join(members, "class", "left_semi"), length), "gram-sets")
            found = stored(_verified(pairs, whole, percent), "similar-pairs")
            discard(whole)
        tried = pairs if tried is None else tried.unionByName(pairs)
        if groups is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            groups = stored(components(links), "groups")
        done, step = done + step, 8 * step
        if ranked.filter(F.col("rank") > done).isEmpty():
            break

    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("group", F.coalesce("component", "class"))
    lowest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "group").select(*keys, "component_id")
    plain = sets.select("doc_id", "n_shingles", *keys)
    return (
        plain.filter("n_shingles > 0").join(named, keys).select("doc_id", "n_shingles", "component_id")
        .unionByName(plain.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def drop_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document left of each group of similar texts: the one with the least doc_id.

    Texts without words stay, and so do rows without an id.
    """
    gone = similar_groups(docs, length, percent).filter("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % overlap of their four-word runs."""
    return similar_groups(read_table(spark, data_dir, "documents"), length=4, percent=85)
