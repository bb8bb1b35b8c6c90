"""Toxicity from document labels alone: sentences are scored, and a document is toxic if any of them is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.quality_model import held_out
from tabstat.llm.spans import NOT_LETTER, Rolling, mix, sums, text_chunks, word_spans
from tabstat.sources import read_table

#: Labelled documents that the sentence model is fitted on at most, taken by a hash of their id.
SAMPLE = 40_000
#: Word parts that the model knows at most, the most telling ones.
FEATURES = 20_000
#: How much likelier a word part is in toxic documents than in others, at least, to count as telling.
LIFT = 5
#: A word counts whole and by its first letters.
STEMS = (4, 5, 6)

_ENDS = np.zeros(256, bool)
_ENDS[[10, 33, 46, 63]] = True


def _sentence_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word parts with their sentence, and the sentences' starts and bounds by document."""
    starts, ends, at = word_spans(data, bounds, NOT_LETTER)
    cut = _ENDS[data].copy()
    cut[bounds[1:][np.diff(bounds) > 0] - 1] = True
    last = np.flatnonzero(cut)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    sentence = np.searchsorted(last, starts)
    rolling = Rolling(data, fold_case=True)
    parts, owners = [rolling.spans(starts, ends)], [sentence]
    for k in STEMS:
        long = ends - starts > k
        parts.append(mix(rolling.spans(starts[long], starts[long] + k) + np.uint64(k)))
        owners.append(sentence[long])
    return np.concatenate(parts), np.concatenate(owners), first, np.searchsorted(first, bounds)


def _noisy_or(logits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log of the probability that none of a document's sentences is toxic."""
    return -sums(np.logaddexp(0, logits), bounds)


def telling_features(sample: DataFrame) -> np.ndarray:
    """Hashes of the word parts that toxic documents hold far more often than others, however rare these documents are."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for rows, data, bounds in text_chunks(batch):
                parts, sentence, _, by_doc = _sentence_features(data, bounds)
                doc = np.searchsorted(by_doc, sentence, "right") - 1
                _, first = np.unique(mix(parts + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
                keys, which = np.unique(parts[first], return_inverse=True)
                toxic = np.bincount(which, labels[rows][doc[first]], len(keys)).astype(np.int64)
                total = np.bincount(which, minlength=len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(total)], ["part", "toxic", "total"])

    counts = sample.select("label", "text").mapInArrow(read, "part bigint, toxic bigint, total bigint")
    toxic, rows = sample.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    # One more document without the part, so that parts never met there have a ratio too.
    others = (F.col("total") - F.col("toxic") + 1) / (rows - toxic + 1)
    lift = F.col("toxic") / max(toxic, 1) / others
    return (
        counts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .filter((F.col("toxic") >= 4) & (lift > LIFT))
        .orderBy((F.log(lift) * F.sqrt("toxic")).desc(), "part")
        .limit(FEATURES)
        .select("part")
        .toPandas()["part"]
        .to_numpy(np.int64)
    )


class SentenceModel:
    """Logistic sentence scores joined by noisy-or."""

    def __init__(self, parts: np.ndarray):
        self.parts = np.sort(parts.view(np.uint64))
        self.weights, self.bias = np.zeros(len(parts) + 1), -6.0
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.parts & np.uint64((1 << 22) - 1)] = True

    def known(self, parts: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known ones among word parts, as numbers, with their sentence."""
        near = np.flatnonzero(self.maybe[parts & np.uint64((1 << 22) - 1)])
        k = np.searchsorted(self.parts, parts[near])
        hit = self.parts[np.minimum(k, len(self.parts) - 1)] == parts[near] if len(self.parts) else np.zeros(0, bool)
        return k[hit], sentence[near[hit]]

    def logits(self, known: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        return self.bias + np.bincount(sentence, self.weights[known], n)

    def fit(self, known: np.ndarray, sentence: np.ndarray, bounds: np.ndarray, labels: np.ndarray, passes: int = 300) -> None:
        """Raise the likelihood of the documents' labels by gradient steps with a small L2 penalty (Adam)."""
        doc = np.repeat(np.arange(len(labels)), np.diff(bounds))
        state = np.zeros((2, len(self.weights) + 1))
        for step in range(1, passes + 1):
            z = self.logits(known, sentence, int(bounds[-1]))
            none = np.clip(_noisy_or(z, bounds), -700, -1e-9)
            pull = np.where(labels == 1, np.exp(none) / -np.expm1(none), -1.0)[doc] / (1 + np.exp(-z))
            slope = np.append(np.bincount(known, pull[sentence], len(self.weights)) - 0.02 * self.weights, pull.sum())
            state[0] += 0.1 * (slope - state[0])
            state[1] += 0.01 * (slope**2 - state[1])
            move = 0.1 * state[0] / (1 - 0.9**step) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
            self.weights += move[:-1]
            self.bias += move[-1]


def fit_sentence_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Fit on at most `sample` rows of (doc_id, label 0/1); only their telling word parts reach the driver."""
    chosen = labels.filter("label in (0, 1)").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `sample` rows at most
    model = SentenceModel(telling_features(texts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                parts, sentence, first, by_doc = _sentence_features(data, bounds)
                known, sentence = model.known(parts, sentence)
                doc = np.searchsorted(by_doc, sentence, "right") - 1
                order = np.argsort(doc, kind="stable")
                cuts = np.searchsorted(doc[order], np.arange(len(bounds))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, x[order].astype(np.int32)) for x in (known, sentence - by_doc[doc])]
                counts = pa.array(np.diff(by_doc).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("label")[rows], counts, *lists], ["label", "sentences", "known", "at"])

    found = texts.select(F.col("label").cast("int"), "text").mapInArrow(read, "label int, sentences int, known array<int>, at array<int>").toPandas()
    if found["label"].nunique() < 2:
        raise ValueError("training needs labelled documents of both classes")
    bounds = np.concatenate([[0], np.cumsum(found["sentences"])])
    sizes = found["known"].str.len()
    known = np.concatenate(found["known"].to_list()).astype(np.int64)
    model.fit(known, np.concatenate(found["at"].to_list()).astype(np.int64) + np.repeat(bounds[:-1], sizes), bounds, found["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted, sentences) for each row of `docs`; `labels` is (doc_id, label 0/1).

    The score is the chance that at least one sentence is toxic; `sentences` lists those
    that are likelier than not to be, as (start, end, score) in bytes of the text.  An
    empty or null text scores 0.  Labels of held-out ids are never read.  Without
    labelled documents of both classes there is an error, except that an empty `docs`
    gives no rows.
    """
    schema = "doc_id bigint, score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    if rows.isEmpty():
        return _with_verdict(rows.sparkSession.createDataFrame([], schema), threshold)
    shared = docs.sparkSession.sparkContext.broadcast(fit_sentence_model(rows, labels.filter(~held_out())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                parts, sentence, first, by_doc = _sentence_features(data, bounds)
                logits = model.logits(*model.known(parts, sentence), len(first))
                bad = np.flatnonzero(logits > 0)
                doc = np.searchsorted(by_doc, bad, "right") - 1
                ends = np.append(first[1:], len(data))
                places = pa.StructArray.from_arrays(
                    [pa.array(first[bad] - bounds[doc]), pa.array(ends[bad] - bounds[doc]), pa.array(1 / (1 + np.exp(-logits[bad])))],
                    ["start", "end", "score"],
                )
                lists = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(bounds))).astype(np.int32), places)
                scores = -np.expm1(_noisy_or(logits, by_doc))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(scores), lists], ["doc_id", "score", "sentences"])

    return _with_verdict(rows.mapInArrow(score, schema), threshold)


def _with_verdict(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "sentences")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the documents table, learnt from the toxic column of labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(read_table(spark, data_dir, "documents"), labels)
