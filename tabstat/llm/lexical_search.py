"""The best documents for each of many short queries by their words, found with two trees.

Documents are scored by their frequent and rare words in common with a query
(BM25 in whole numbers).  Within a task, documents and queries each stand in a
tree whose nodes hold, per word, the largest weight found below them.  The
product of two nodes bounds every score between their members, so when it is
below the weakest kth score among the node's queries, the whole batch of
pairs is left out, and nothing that belongs in the result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.llm.words import NOT_ALPHANUMERIC, word_lists
from tabstat.sources import read_table

TOP = 20
# Queries that one pass over the documents answers; more take more passes.
ITEMS_A_PASS = 2000
# Documents searched together, and the members of a lowest node of either tree.
BLOCK = 2048
LEAF = 16
ITEM_LEAF = 4


class Hierarchy:
    """A tree over the rows of a table of weights: each node is a span of rows with their largest weight per column."""

    def __init__(self, leaves: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.most, self.starts, self.ends, self.left = [*leaves], [*starts], [*ends], [-1] * len(starts)
        level = list(range(len(starts)))
        self.right = self.left.copy()
        while len(level) > 1:
            above = []
            for a, b in zip(level[::2], level[1::2]):
                above.append(len(self.most))
                self.most.append(np.maximum(self.most[a], self.most[b]))
                self.starts.append(self.starts[a])
                self.ends.append(self.ends[b])
                self.left.append(a)
                self.right.append(b)
            level = above + level[len(above) * 2:]
        self.root = level[0]


def words_of(text: str | None) -> list[bytes]:
    return [w for words in word_lists(text, NOT_ALPHANUMERIC) for w in words]


def counted(text: str | None, known: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """How many words a text has, and which of the known ones how often."""
    n, found = 0, []
    for words in word_lists(text, NOT_ALPHANUMERIC):
        n += len(words)
        found += [i for i in map(known.get, words) if i is not None]
    return n, *np.unique(np.array(found, np.int64), return_counts=True)


def corpus_counts(documents: DataFrame, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a word, all their words, and how many documents hold each known word."""
    size = len(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                n, ids, _ = counted(text.as_py(), known)
                sums[ids] += 1
                sums[size:] += (n > 0, n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(sums)], names=["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    sums = np.zeros(size + 2, np.int64)
    for word, n in rows.collect():  # one row per word of the queries
        sums[word] = n
    return int(sums[size]), int(sums[size + 1]), sums[:size]


class Best:
    """The k best documents of each query so far, by score and then by smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = np.zeros((items, k), np.int64)
        self.ids = np.full((items, k), np.iinfo(np.int64).max)

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[item], ids]), np.concatenate([self.scores[item], scores])
        order = np.lexsort([ids, -scores])
        ids, scores = ids[order], scores[order]
        if len(np.unique(ids[scores > 0])) < (scores > 0).sum():  # rows that share an id count once, by their best score
            first = np.zeros(len(ids), bool)
            first[np.unique(ids, return_index=True)[1]] = True
            order = np.argsort(~(first & (scores > 0)), kind="stable")
            scores = np.where(first, scores, 0)[order]
            ids = np.where(scores > 0, ids[order], np.iinfo(np.int64).max)
        self.scores[item], self.ids[item] = scores[: self.k], ids[: self.k]


def search_block(ids: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, items: Hierarchy, best: Best) -> int:
    """Add a block's documents to the best ones; returns how many pairs of a query and a document were scored.

    ``rows`` has each document's words and their weights, ``wanted`` how often each query has each word.
    """
    # Documents whose weightiest word is the same come to stand together, so that nodes have few large weights.
    order = sorted(range(len(ids)), key=lambda i: (int(rows[i][0][rows[i][1].argmax()]), int(ids[i])))
    starts = np.arange(0, len(order), LEAF)
    ends = np.minimum(starts + LEAF, len(order))
    most = np.zeros((len(starts), wanted.shape[1]))
    for place, i in enumerate(order):
        words, weights = rows[i]
        most[place // LEAF, words] = np.maximum(most[place // LEAF, words], weights)
    docs = Hierarchy(most, starts, ends)
    tables: dict[int, np.ndarray] = {}
    scored = 0
    pairs = [(items.root, docs.root)]
    while pairs:
        item, doc = pairs.pop()
        first, last = items.starts[item], items.ends[item]
        bound = items.most[item] @ docs.most[doc]
        if bound <= 0 or bound < best.scores[first:last, -1].min():
            continue
        if docs.left[doc] >= 0:
            # The more promising half is searched first, as that raises the bar for the other.
            halves = sorted((docs.left[doc], docs.right[doc]), key=lambda d: items.most[item] @ docs.most[d])
            pairs += [(item, d) for d in halves]
        elif items.left[item] >= 0:
            pairs += [(items.left[item], doc), (items.right[item], doc)]
        else:
            members = order[docs.starts[doc]:docs.ends[doc]]
            if doc not in tables:
                tables[doc] = np.zeros((len(members), wanted.shape[1]))
                for row, i in enumerate(members):
                    tables[doc][row, rows[i][0]] = rows[i][1]
            scores = (wanted[first:last] @ tables[doc].T).astype(np.int64)
            scored += scores.size
            for at in np.flatnonzero((scores >= np.maximum(best.scores[first:last, -1:], 1)).any(axis=1)):
                good = scores[at] >= max(best.scores[first + at, -1], 1)
                best.add(first + at, ids[members][good], scores[at][good])
    return scored


def item_tree(wanted: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, Hierarchy]:
    """The order in which queries stand in their tree (those led by the same word together), and the tree."""
    order = np.lexsort([np.arange(len(wanted)), (wanted * weights).argmax(axis=1)])
    starts = np.arange(0, len(order), ITEM_LEAF)
    most = np.maximum.reduceat(wanted[order], starts, axis=0)
    return order, Hierarchy(most, starts, np.minimum(starts + ITEM_LEAF, len(order)))


def search_pass(documents: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """The best documents of up to ``ITEMS_A_PASS`` queries: item (place in ``items``), doc_id, score."""
    texts = [words_of(t) for t in items["text"]]
    known = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}))}
    spark = documents.sparkSession
    if not known:
        return spark.createDataFrame([], "item int, doc_id bigint, score bigint")
    n_docs, n_words, holding = corpus_counts(documents, known)
    wanted = np.zeros((len(texts), len(known)))
    for i, words in enumerate(texts):
        np.add.at(wanted[i], [known[w] for w in words], 1)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    # Scores are whole numbers; doubles add them without error up to 2**53.
    if wanted.sum(axis=1).max() * int(weight.max()) * 1_000_000 >= 2**53:
        raise ValueError("a query is too long to be scored exactly")
    order, tree = item_tree(wanted, weight)
    shared = spark.sparkContext.broadcast((known, weight, wanted[order], order, tree))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight, wanted, order, tree = shared.value
        best = Best(len(order), k)
        ids, rows = [], []

        def flush() -> None:
            if ids:
                search_block(np.array(ids), rows, wanted, tree, best)
            ids.clear()
            rows.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                n, words, often = counted(text.as_py(), known)
                if len(words):
                    length = 75 + 25 * n * n_docs // n_words
                    ids.append(doc_id.as_py())
                    rows.append((words, weight[words] * (1_000_000_000 * often // (1000 * often + 12 * length))))
                if len(ids) == BLOCK:
                    flush()
        flush()
        item, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(order[item].astype(np.int32)), pa.array(best.ids[item, place]), pa.array(best.scores[item, place])],
            names=["item", "doc_id", "score"],
        )

    return documents.filter(F.col("doc_id").isNotNull()).mapInArrow(search, "item int, doc_id bigint, score bigint")


def best_documents(documents: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """For each query its ``k`` best documents with a score above 0: item_id, rank (from 1), doc_id, score.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    Equal scores rank by smaller doc_id.  Texts without a word, empty or null, are found by nothing and
    find nothing.  Documents without an id count for the statistics but are not returned; several rows
    under one doc_id give it their best score.  Of several texts under one item_id the first in text
    order is searched.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    named = items.groupBy("item_id").agg(F.min("text").alias("text")).filter(F.col("text").isNotNull())
    passes = max(1, -(-named.count() // ITEMS_A_PASS))
    found = None
    for i in range(passes):
        part = named.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow().to_pandas()
        part = part.sort_values("item_id", ignore_index=True)
        hits = search_pass(texts, part, k)
        names = spark.createDataFrame([(n, None if pd.isna(v) else int(v)) for n, v in enumerate(part["item_id"])], "item int, item_id bigint")
        hits = hits.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
        found = hits if found is None else found.unionByName(hits)
    # Tasks have each kept their own best; a document whose rows lie in several of them counts once.
    found = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item by their words."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
