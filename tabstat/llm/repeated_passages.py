"""Passages that occur more than once in a corpus, found by sorting suffixes only as deep as a threshold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.spans import Rolling, text_chunks
from tabstat.llm.storage import discard, stored
from tabstat.sources import read_table

#: Bytes that a repeated passage has at least.
LENGTH = 400
#: Bytes of the first digit that suffixes are sorted by.
DIGIT = 128

#: Suffixes that the second digit keeps together at most.
BLOCK = 16

RUNS = "doc_id bigint, digit bigint, rest bigint, first int, last int, place int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    rows = -(-len(values) // width) + 1
    grid = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    grid[: len(values)] = values
    grid = grid.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _suffix_runs(data: np.ndarray, bounds: np.ndarray, length: int, digit: int) -> tuple[np.ndarray, ...]:
    """Neighbouring suffixes that share their first digit: document, digit, hash of all their bytes, first, last, place.

    A suffix's first digit is, of the `digit`-byte strings in its first `length` bytes,
    the one with the least hash.  Equal passages have it at the same place, and about
    two in `length - digit` places of a text are one, so a run stands for many suffixes.
    """
    rolling = Rolling(data)
    grams = rolling.windows(digit)
    least = _least((grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64), length - digit + 1)
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(doc)) + np.repeat(bounds[:-1] - (np.cumsum(sizes) - sizes), sizes)
    place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(doc, prepend=-1)) if len(doc) else doc
    last = np.append(new[1:], len(doc)) - 1 if len(doc) else doc
    first, last, doc, place = start[new], start[last], doc[new], place[new]
    return doc, grams[place], rolling.spans(first, last + length), first - bounds[doc], last - bounds[doc], place - bounds[doc]


def suffix_runs(docs: DataFrame, length: int = LENGTH, digit: int = DIGIT) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                doc, digits, rest, *places = _suffix_runs(data, bounds, length, digit)
                ids = batch.column("doc_id")[rows].take(pa.array(doc))
                columns = [ids, *(pa.array(x.view(np.int64)) for x in (digits, rest)), *(pa.array(x.astype(np.int32)) for x in places)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digit", "rest", "first", "last", "place"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, RUNS)


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What one pass decides: runs that repeat whole, and runs that need a further digit.

    `runs` is a stored table, which is discarded.

    A digit met once ends there: its suffixes are unlike all others.  Of runs that are
    equal in all bytes, only one goes on, and only if its digit holds other runs too.
    """
    often = runs.groupBy("digit").agg(F.count("*").alias("n")).filter("n > 1").select("digit")
    shared = stored(runs.join(often, "digit", "left_semi").select(runs.columns), "shared-digits")
    discard(runs)
    runs = shared
    alike = runs.groupBy("digit", "rest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", *runs.columns[3:])).alias("one")
    )
    whole = runs.join(alike.filter("n > 1").select("digit", "rest"), ["digit", "rest"], "left_semi")
    whole = stored(whole.select("doc_id", "first", "last"), "repeated-runs")
    several = alike.groupBy("digit").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("digit")
    rest = stored(alike.join(several, "digit", "left_semi").select("digit", "one.*"), "open-runs")
    discard(runs)
    return whole, rest


def _split_runs(docs: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The suffixes of open runs in blocks whose second digit is all the bytes that the block's suffixes share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("runs")
            for rows, data, bounds in text_chunks(batch):
                own = lists[rows]
                doc = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                flat = own.flatten()
                first, last, place = (flat.field(k).to_numpy() + bounds[doc] for k in range(3))
                sizes = last - first + 1
                run = np.repeat(np.arange(len(first)), sizes)
                start = np.arange(len(run)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
                block = (place[run] - start) // BLOCK
                new = np.flatnonzero(np.diff(run, prepend=-1) | np.diff(block, prepend=-1)) if len(run) else run
                stop = np.append(new[1:], len(run)) if len(run) else run
                a, b, at = start[new], start[stop - 1], doc[run[new]]
                shared = place[run[new]] - block[new] * BLOCK  # the last start that a whole block would have
                rolling = Rolling(data)
                hashes = rolling.spans(start, start + length).view(np.int64)
                columns = [
                    batch.column("doc_id")[rows].take(pa.array(at)),
                    pa.array(rolling.spans(shared, shared - BLOCK + 1 + length).view(np.int64)),
                    pa.array(rolling.spans(a, b + length).view(np.int64)),
                    *(pa.array((x - bounds[at]).astype(np.int32)) for x in (a, b)),
                    pa.ListArray.from_arrays(np.append(new, len(run)).astype(np.int32), hashes),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digit", "rest", "first", "last", "suffixes"])

    by_doc = open_runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("first", "last", "place")).alias("runs"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    texts = texts.join(by_doc, texts["doc_id"].eqNullSafe(by_doc["_id"])).select("doc_id", "text", "runs")
    return texts.mapInArrow(read, "doc_id bigint, digit bigint, rest bigint, first int, last int, suffixes array<bigint>")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, first, last): starts of `length`-byte strings that also start anywhere else in `docs`.

    A radix sort from the most significant digit that goes no deeper than `length` bytes.
    Its groups of equal suffixes are the repeated strings.  The first digit already
    parts most suffixes from all others; only open groups are read further, and a
    common passage goes on as one run for each surrounding, however many texts hold it.
    """
    runs = stored(suffix_runs(docs, length), "suffix-runs")
    whole, rest = _settle(runs)
    blocks = stored(_split_runs(docs, rest, length), "suffix-blocks")
    whole_blocks, rest = _settle(blocks)
    single = rest.select("digit", "doc_id", "first", F.posexplode("suffixes").alias("at", "suffix"))
    single = single.select("digit", "suffix", "doc_id", (F.col("first") + F.col("at")).alias("first"))
    twice = single.groupBy("digit", "suffix").agg(F.count("*").alias("n")).filter("n > 1").select("digit", "suffix")
    single = single.join(twice, ["digit", "suffix"], "left_semi")
    return whole.unionByName(whole_blocks).unionByName(single.select("doc_id", "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each row's text as UTF-8 bytes without those covered by a string of `length` bytes that also starts elsewhere.

    Columns: doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256 and
    kept (the bytes left).  Elsewhere is any other place of the table, the same text
    included, and overlaps count.  Strings are judged on the input and never reach from
    one text into the next.  A null text is empty; a text below `length` bytes stays
    whole.  Of a row repeated whole nothing is left in either place, if it is long
    enough.  Rows that share an id, or have none, are texts of their own.  Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ranges")
            for rows, data, bounds in text_chunks(batch):
                own = lists[rows]
                doc = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy())
                flat = own.flatten()
                first, last = (flat.field(k).to_numpy() for k in range(2))
                size = np.diff(bounds)[doc]
                change = np.bincount(bounds[doc] + np.minimum(first, size), minlength=len(data) + 1)
                change -= np.bincount(bounds[doc] + np.minimum(last + length, size), minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                out = []
                for a, b in zip(bounds, bounds[1:]):
                    kept = data[a:b][~gone[a:b]].tobytes()
                    spans = int(np.count_nonzero(np.diff(gone[a:b].view(np.int8), prepend=0) == 1))
                    out.append((int(b - a), int(b - a) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], *columns], names)

    # Places belong to a text, not to an id that several texts may share.
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("_key"))
    ranges = repeated_ranges(texts.select(F.col("_key").alias("doc_id"), "text"), length).groupBy(F.col("doc_id").alias("_id"))
    ranges = ranges.agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    texts = texts.join(ranges, F.col("_key") == F.col("_id"), "left").select("doc_id", "text", "ranges")
    return texts.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in the documents table."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
