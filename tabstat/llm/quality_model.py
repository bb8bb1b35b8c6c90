"""Quality scores from a quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.spans import NOT_LETTER, Rolling, mix, sums, text_chunks, word_spans
from tabstat.llm.storage import stored
from tabstat.sources import read_table

STATISTICS = (
    "words", "word_length", "distinct_words", "doubled_words", "repeated_pairs", "upper_case", "digits",
    "stops", "symbols", "line_length", "non_ascii",
)
#: How far each class's covariance is drawn to the pooled one, and that to a multiple of the identity.
POOLED, ROUND = 0.1, 0.02


def held_out(doc_id: str | Column = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """True for the rows kept from training: their id's checksum falls in `part`.  A null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(True))


def _statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, ends, at = word_spans(data, bounds)
    n_words, n_bytes = np.diff(at), np.diff(bounds)
    words = np.maximum(n_words, 1)
    letters = np.maximum(sums(~NOT_LETTER[data], bounds), 1)
    hashes = Rolling(data, fold_case=True).spans(starts, ends)
    doc = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)

    def distinct(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
        keys = np.unique(mix(values + docs * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        return np.bincount(docs[keys].astype(np.int64), minlength=len(n_words))

    same = doc[1:] == doc[:-1]
    pairs = (mix(hashes[1:]) + hashes[:-1])[same]
    count = lambda low, high: sums((data >= low) & (data <= high), bounds)
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>!", np.uint8))
    root = lambda share: np.sqrt(np.maximum(share, 0))
    return np.stack(
        [
            np.log1p(n_words),
            np.log1p(sums(ends - starts, at) / words),
            distinct(hashes, doc) / words,
            root(np.bincount(doc[1:][same & (hashes[1:] == hashes[:-1])].astype(np.int64), minlength=len(words)) / words),
            root(1 - distinct(pairs, doc[1:][same]) / np.maximum(n_words - 1, 1)),
            root(count(65, 90) / letters),
            root(count(48, 57) / np.maximum(n_bytes, 1)),
            root(count(46, 46) / words),
            root(sums(symbols, bounds) / words),
            np.log1p(n_bytes / (1 + count(10, 10))),
            root(count(128, 255) / np.maximum(n_bytes, 1)),
        ],
        axis=1,
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics): one number per name in STATISTICS, on scales near to normal."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                values = _statistics(data, bounds)
                offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.ListArray.from_arrays(offsets, values.ravel())], ["doc_id", "statistics"]
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, "doc_id bigint, statistics array<double>")


class QuadraticDiscriminant:
    """Two normal densities with shrunken covariances; their factors are kept, so a score is two triangular products."""

    def __init__(self, counts: np.ndarray, means: np.ndarray, covariances: np.ndarray):
        pooled = np.tensordot(counts, covariances, 1) / counts.sum()
        self.scale = np.sqrt(np.maximum(np.diag(pooled + np.cov(means.T, aweights=counts)), 1e-9))
        self.means = means / self.scale
        whole = np.outer(self.scale, self.scale)
        self.roots, self.constants = [], []
        for covariance, count in zip(covariances, counts):
            shrunk = ((1 - POOLED) * covariance + POOLED * pooled) / whole
            shrunk = (1 - ROUND) * shrunk + ROUND * np.eye(len(shrunk))
            factor = np.linalg.cholesky(shrunk)
            self.roots.append(np.linalg.inv(factor).T)
            self.constants.append(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum())

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        logs = [
            constant - 0.5 * np.square((rows / self.scale - mean) @ root).sum(1)
            for mean, root, constant in zip(self.means, self.roots, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on (doc_id, label 0/1); class means and covariances are summed by the cluster over every labelled row."""
    rows = statistics.join(labels, "doc_id").select("label", *(F.col("statistics")[k].alias(f"x{k}") for k in range(len(STATISTICS))))
    size = range(len(STATISTICS))
    pairs = [(i, j) for i in size for j in size if i <= j]
    found = rows.groupBy("label").agg(
        F.count("*").alias("n"),
        *(F.avg(f"x{i}").alias(f"m{i}") for i in size),
        *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in pairs),
    )
    found = sorted(found.filter("label in (0, 1)").collect(), key=lambda row: row["label"])
    if len(found) < 2:
        raise ValueError("training needs labelled documents of both classes")
    covariances = np.zeros((2, len(size), len(size)))
    for k, row in enumerate(found):
        for i, j in pairs:
            covariances[k, i, j] = covariances[k, j, i] = row[f"c{i}_{j}"]
    return QuadraticDiscriminant(
        np.array([row["n"] for row in found], float), np.array([[row[f"m{i}"] for i in size] for row in found]), covariances
    )


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of `docs`; `labels` is (doc_id, label 0/1).

    The score is the probability of label 1, from the text's statistics alone; an empty
    or null text gets one too.  Labels of held-out ids are never read.  Rows repeated
    whole get the same score; without labelled rows of both classes there is an error,
    except that an empty `docs` gives no rows.
    """
    statistics = stored(document_statistics(docs), "document-statistics")
    schema = "doc_id bigint, score double"
    if statistics.isEmpty():
        scored = statistics.sparkSession.createDataFrame([], schema)
    else:
        model = fit_discriminant(statistics, labels.filter(~held_out()).dropDuplicates(["doc_id"]))

        def apply(frames):
            for pdf in frames:
                pdf["score"] = model.scores(np.stack(pdf.pop("statistics"))) if len(pdf) else []
                yield pdf

        scored = statistics.mapInPandas(apply, schema)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the documents table, learnt from the quality column of labels."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(read_table(spark, data_dir, "documents"), labels)
