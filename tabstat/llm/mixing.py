"""Mixing documents so that their domains' shares of all tokens match targets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.spans import sums, text_chunks, word_spans
from tabstat.llm.storage import stored
from tabstat.sources import read_table

#: Shares of all tokens that the documents table is mixed to, by language.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
#: Neighbouring letters say much the same, so a text's evidence counts as that of so many pairs at most.
EVIDENCE = 40


def _pairs(data: np.ndarray) -> np.ndarray:
    """Each byte with the next one, A-Z lower-cased."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint16)
    return low * np.uint16(256) + np.append(low[1:], np.uint16(32))


def fit_domains(labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-odds table (byte pair, domain) from labelled texts (domain, text), counted over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(domains), 1 << 16), np.int64)
        for batch in batches:
            codes = batch.column("domain").to_numpy()
            for rows, data, bounds in text_chunks(batch):
                pairs, own = _pairs(data), np.repeat(codes[rows], np.diff(bounds))
                for k in range(len(domains)):
                    total[k] += np.bincount(pairs[own == k], minlength=1 << 16)
        domain, pair = np.nonzero(total)
        columns = [pa.array(domain, pa.int32()), pa.array(pair, pa.int32()), pa.array(total[domain, pair])]
        yield pa.RecordBatch.from_arrays(columns, ["domain", "pair", "n"])

    code = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    rows = labelled.select(code.alias("domain"), "text").filter("domain >= 0")
    found = rows.mapInArrow(count, "domain int, pair int, n bigint").groupBy("domain", "pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((1 << 16, len(domains)), 0.5)
    counts[found["pair"], found["domain"]] += found["n"]
    return np.log(counts / counts.sum(0))


def domain_posteriors(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """(row, doc_id, n_tokens, posteriors): how likely each text belongs to each domain; an empty one to all alike."""
    shared = docs.sparkSession.sparkContext.broadcast(table)  # of fixed size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for rows, data, bounds in text_chunks(batch):
                pairs, n = _pairs(data), np.maximum(np.diff(bounds), 1)
                logs = np.stack([sums(table[:, k][pairs], bounds) for k in range(table.shape[1])], 1)
                logs *= (np.minimum(n, EVIDENCE) / n)[:, None]
                chances = np.exp(logs - logs.max(1, keepdims=True))
                chances /= chances.sum(1, keepdims=True)
                words = np.diff(word_spans(data, bounds)[2])
                cuts = np.arange(len(n) + 1, dtype=np.int32) * chances.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(words), pa.ListArray.from_arrays(cuts, chances.ravel())],
                    ["doc_id", "n_tokens", "posteriors"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, "doc_id bigint, n_tokens bigint, posteriors array<double>")


def _rates(posteriors: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the steps so far, never below zero."""
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(0, rates - posteriors @ step)
    return rates


def fit_rates(rows: DataFrame, shares: np.ndarray, tolerance: float = 1e-4) -> list[np.ndarray]:
    """Projected-gradient steps to the rates whose expected domain totals are closest to the targets.

    A rate says how often a document is taken.  A step needs only the domains' totals, which
    the cluster sums; each task works out its documents' rates anew from the few steps.  The
    targets add up to the least budget at which no domain has to give up tokens.
    """

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        def add(frames):
            import pandas as pd

            for pdf in frames:
                p = np.stack(pdf["posteriors"]) if len(pdf) else np.zeros((0, len(shares)))
                tokens = pdf["n_tokens"].to_numpy()
                total = p.T @ (tokens * _rates(p, steps))
                size = p.T @ tokens
                yield pd.DataFrame({"domain": np.arange(len(shares)), "total": total, "size": size})

        found = rows.mapInPandas(add, "domain int, total double, size double").groupBy("domain").agg(F.sum("total"), F.sum("size"))
        out = np.zeros((2, len(shares)))
        for k, total, size in found.collect():
            out[:, k] = total, size
        return out[0], out[1]

    steps: list[np.ndarray] = []
    total, size = totals(steps)
    if not size.any():
        return steps
    budget = (size / shares).max()
    error = np.inf
    while True:
        gap = total - shares * budget
        now = np.abs(gap).max() / budget
        if now < tolerance or now > 0.9 * error:  # met, or as close as the documents allow
            return steps if now <= error else steps[:-1]
        error = now
        steps.append(gap / np.maximum(size, 1e-9 * budget))
        total, _ = totals(steps)


def mix_domains(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """(doc_id, n_tokens, posteriors, rate, copies) for each row of `docs`.

    `labelled` (domain, text) teaches the domains named in `shares`; every document then
    belongs to each of them to some degree, whatever its own label.  `rate` is how often it
    is taken so that the domains' expected shares of all words match `shares`, `copies` that
    rate rounded up or down by a hash of the id, so that it holds on average.  Empty and
    null texts hold no words and keep a rate near one.  An empty table gives no rows.
    """
    domains = sorted(shares)
    target = np.array([shares[d] for d in domains], float)
    rows = stored(domain_posteriors(docs, fit_domains(labelled, domains)), "domain-posteriors")
    steps = fit_rates(rows, target / target.sum())

    def rate(frames):
        for pdf in frames:
            yield pdf.assign(rate=_rates(np.stack(pdf["posteriors"]), steps) if len(pdf) else [])

    rated = rows.mapInPandas(rate, "doc_id bigint, n_tokens bigint, posteriors array<double>, rate double")
    draw = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(1 << 20)) / (1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def take_mixed(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """`docs` with each row as often as `mix_domains` says; a row without an id is taken once."""
    copies = mix_domains(docs, labelled, shares).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    rows = docs.join(copies, docs["doc_id"] == copies["_id"], "left")
    times = F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))
    return rows.select(*docs.columns, F.explode(times).alias("_turn")).select(docs.columns)


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents table to LANGUAGE_SHARES, the languages being learnt from its lang column."""
    docs = read_table(spark, data_dir, "documents")
    return mix_domains(docs, docs.select(F.col("lang").alias("domain"), "text"), LANGUAGE_SHARES)
