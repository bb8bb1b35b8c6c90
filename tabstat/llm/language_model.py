"""Scoring documents with an n-gram language model counted over the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.ngram_trie import STEP, NgramTrie
from tabstat.llm.quality_model import held_out
from tabstat.llm.spans import Rolling, sums, text_chunks, word_spans
from tabstat.llm.storage import discard, stored
from tabstat.sources import read_table

#: Word runs of two and three are part of the model from this count on, whatever the size of the corpus.
MIN_COUNT = 2
#: N-grams that make up this share of all training tokens are sent to every task; the others are joined.
COMMON_SHARE = 2e-7
#: Taken off each count of a pair or triple, for those never seen.
DISCOUNT = 0.75
#: N-grams are counted and joined in so many parts, one after another, to need less disk at a time.
PASSES = 2
#: An n-gram's counts are added up in a group of about so many others.
GROUP_GRAMS = 1 << 20
#: Bits of the filters that tell n-grams outside the model; a full filter costs time, not results.
FILTER_BITS = 27
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x243F6A8885A308D3)


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words as hashes, each text closed by END, and the texts' bounds among them."""
    starts, ends, at = word_spans(data, bounds)
    places = at + np.arange(len(at))
    out = np.full(int(places[-1]), END)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(at) - 1), np.diff(at))] = Rolling(data, fold_case=True).spans(starts, ends)
    return out, places


#: An n-gram's key is its first part's key, rotated by this many bits, XOR its last part's key.
_TURNS = (21, 30)


def _joined(first: np.ndarray, last: np.ndarray, level: int) -> np.ndarray:
    turn = _TURNS[level]
    return ((first << np.uint64(turn)) | (first >> np.uint64(64 - turn))) ^ last


def _joined_column(level: int) -> Column:
    turn = _TURNS[level]
    return F.shiftleft("first", turn).bitwiseOR(F.shiftrightunsigned("first", 64 - turn)).bitwiseXOR(F.col("last"))


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _filter(grams: DataFrame) -> np.ndarray:
    """A bit for each range of keys, set if the table has one in it."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS).bitwiseAND(F.lit(63)).cast("int")
    rows = grams.select(F.shiftrightunsigned("key", 70 - FILTER_BITS).alias("at"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bit"))
    rows = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).withColumn("slice", F.shiftright("at", FILTER_BITS - 12))
    size = 1 << (FILTER_BITS - 12)

    def pack(key, pdf):
        import pandas as pd

        out = np.zeros(size, np.int64)
        out[pdf["at"].to_numpy() % size] = pdf["bits"]
        return pd.DataFrame({"slice": [key[0]], "bits": [out.tobytes()]})

    out = np.zeros((64, size), np.uint64)
    for row in rows.groupBy("slice").applyInPandas(pack, "slice bigint, bits binary").toLocalIterator():  # 64 rows at most
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint64)
    return out.ravel()


def _keys(tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token: the word before, the pair and the pair before, the triple, and whether it has one."""
    before = np.concatenate([[END], tokens[:-1]])
    before[at[:-1]] = END
    pair = _joined(before, tokens, 0)
    pair_before = np.concatenate([[END], pair[:-1]])
    inner = np.ones(len(tokens), bool)
    inner[at[:-1]] = False
    return before, pair, pair_before, _joined(pair_before, pair, 1), inner


def _word_counts(texts: DataFrame) -> DataFrame:
    """(key, n): how often each word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tokens(data, bounds)[0] for _, data, bounds in text_chunks(batch)]
            values, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _gram_counts(texts: DataFrame, level: int, total: int, pairs: np.ndarray | None = None) -> list[DataFrame]:
    """PASSES tables (first, last, n) of the pairs (level 0) or triples (1) that occur MIN_COUNT times or more.

    A triple is as rare as its rarer pair, so only those whose pairs pass the filter are counted.
    Each batch of texts sends its n-grams, counted, as one block of numbers to each range of
    keys; there are more ranges the more tokens (`total`) there are.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)
    ranges = 64 + total // (PASSES * GROUP_GRAMS)
    low = (np.arange(ranges + 1) * (1 << 32) // ranges).astype(np.uint64)

    def add(blocks: pa.Table) -> pa.Table:
        join = lambda column, kind: np.frombuffer(b"".join(blocks.column(column).to_pylist()), kind)
        first, last, n = join("first", np.uint64), join("last", np.uint64), join("n", np.uint32)
        key = _joined(first, last, level)
        order = np.argsort(key)
        new = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        n = np.add.reduceat(n[order], new, dtype=np.int64)
        at, n = order[new][n >= MIN_COUNT], n[n >= MIN_COUNT]
        return pa.table({"first": first[at].view(np.int64), "last": last[at].view(np.int64), "n": n})

    found = []
    for turn in range(PASSES):

        def count(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [np.zeros((3, 0), np.uint64)]
                for _, data, bounds in text_chunks(batch):
                    tokens, at = _tokens(data, bounds)
                    before, pair, pair_before, triple, inner = _keys(tokens, at)
                    first, last, key = (pair_before, pair, triple) if level else (before, tokens, pair)
                    take = key % np.uint64(PASSES) == turn
                    if level:
                        kept = _in_filter(shared.value, pair)
                        take &= inner & kept & np.concatenate([[False], kept[:-1]])
                    parts.append(np.stack([first[take], last[take], key[take]]))
                first, last, key = np.concatenate(parts, axis=1)
                keys, at, n = np.unique(key, return_index=True, return_counts=True)
                cuts = np.append(np.searchsorted(keys >> np.uint64(32), low[:-1]), len(keys))
                full = np.flatnonzero(np.diff(cuts))
                blocks = lambda values: pa.array([values[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary())
                columns = [pa.array(full, pa.int32()), blocks(first[at]), blocks(last[at]), blocks(n.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays(columns, ["range", "first", "last", "n"])

        rows = texts.select("text").mapInArrow(count, "range int, first binary, last binary, n binary")
        found.append(stored(rows.groupBy("range").applyInArrow(add, "first bigint, last bigint, n bigint"), "gram-counts"))
    shared.unpersist()
    return found


def _with_plain(grams: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add the probability of each n-gram's last part."""
    return grams.join(shorter.select(F.col("key").alias("last"), F.col("p").alias("plain")), "last")


def _with_backoffs(shorter: DataFrame, grams: DataFrame) -> DataFrame:
    """`shorter` with the weight of backing off to it as a context of `grams`, which are one word longer."""
    used = grams.groupBy(F.col("first").alias("key"))
    used = used.agg(F.sum(F.col("n") - DISCOUNT).alias("mass"), F.sum("plain").alias("plain"))
    left = F.greatest(1 - F.col("mass") / F.col("n"), F.lit(1e-6)) / F.greatest(1 - F.col("plain"), F.lit(1e-6))
    shorter = shorter.join(used, "key", "left").withColumn("backoff", F.coalesce(F.log10(left), F.lit(0.0)))
    return stored(shorter.withColumn("weight", F.col("weight") + F.col("backoff")).drop("mass", "plain"), "gram-weights")


def _with_chances(grams: DataFrame, shorter: DataFrame, level: int) -> DataFrame:
    """`grams` with their keys, probabilities `p` and weights.

    A text's score is the sum of the weights of all its n-grams: the weight of a longer one
    replaces what its last part and its context's backoff have added.
    """
    contexts = shorter.select(F.col("key").alias("first"), F.col("n").alias("times"), "backoff")
    grams = grams.join(contexts, "first").withColumn("p", (F.col("n") - DISCOUNT) / F.col("times"))
    grams = grams.withColumn("weight", F.log10("p") - F.log10("plain") - F.col("backoff"))
    return stored(grams.select("first", "last", _joined_column(level).alias("key"), "n", "p", "weight"), "gram-chances")


def _steps() -> Column:
    return F.rint(F.col("weight") / STEP).cast("int").alias("weight")


def common_trie(words: DataFrame, pairs: DataFrame, triples: DataFrame, least: float) -> tuple[NgramTrie, np.ndarray]:
    """The n-grams that occur `least` times or more, as a trie, and its words' counts."""

    def common(grams: DataFrame, *columns: str) -> list[np.ndarray]:
        rows = grams.filter(F.col("n") >= least).select(*columns, _steps()).toArrow()  # 1 / COMMON_SHARE rows at most
        return [rows[c].to_numpy().view(np.uint64) for c in columns] + [rows["weight"].to_numpy()]

    keys, n, weights = common(words, "key", "n")
    order = np.argsort(keys)
    trie = NgramTrie(keys[order], weights[order])
    counts = n[order].astype(np.int64)

    def grow(contexts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        order = np.lexsort((ends, contexts))
        trie.grow(contexts[order], ends[order], weights[order])
        return order

    first, last, keys, weights = common(pairs, "first", "last", "key")
    ends = trie.number(last)
    order = grow(trie.number(first), ends, weights)
    keys, ends = keys[order], ends[order]
    by_key = np.argsort(keys)
    place = lambda wanted: by_key[np.searchsorted(keys[by_key], wanted)]
    first, last, weights = common(triples, "first", "last")
    grow(place(first), ends[place(last)], weights)
    return trie, counts


def score_texts(docs: DataFrame, training: Column, common_share: float = COMMON_SHARE) -> DataFrame:
    """log10 probability of each row's text under a trigram model learnt from the rows where `training` holds.

    Words are runs without ASCII white space, A-Z lower-cased; each text ends with an end
    sign that counts as a token, so an empty or null text is one token long.  The model
    has all words, and all pairs and triples that occur MIN_COUNT times, in tables of the
    cluster.  The most common ones are also in a trie of bounded size that every task
    gets; texts join the others.  `common_share` moves n-grams between the two and leaves
    the scores alone.  `base_score` is that of add-one smoothed single words.  Rows
    repeated whole count as often as they occur.  Without training rows every word is unknown.
    """
    texts = docs.filter(training).select("text")
    counts = stored(_word_counts(texts), "word-counts")
    facts = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.count("*").alias("distinct"),
        F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") == 2).alias("twice"),
    ).first()
    total, distinct = facts["total"], facts["distinct"]
    discount = min(0.95, max(0.05, facts["once"] / max(1, facts["once"] + 2 * facts["twice"])))
    unknown = max(discount * distinct, 1) / max(total, 1)
    words = counts.withColumn("p", F.greatest(F.col("n") - discount, F.lit(0.01)) / max(total, 1)).withColumn("weight", F.log10("p"))
    tables, filters, old = [words], [], counts
    for level in range(2):
        parts = _gram_counts(texts, level, total, *filters)
        grams = stored(_with_plain(reduce(DataFrame.unionByName, parts), tables[-1]), "plain-chances")
        for part in parts:
            discard(part)
        tables[-1] = _with_backoffs(tables[-1], grams)
        discard(old)
        old = _with_chances(grams, tables[-1], level)
        discard(grams)
        tables.append(old)
        filters.append(_filter(old))
    least = max(MIN_COUNT, common_share * total)
    shared = docs.sparkSession.sparkContext.broadcast((*common_trie(*tables, least), *filters))
    words, *longer = (table.filter(F.col("n") < least) for table in tables)
    model = words.select("key", "n", _steps())
    for grams in longer:
        model = model.unionByName(grams.select("key", F.lit(0).cast("bigint").alias("n"), _steps()))
    model = stored(model, "uncommon-grams")
    for table in tables:
        discard(table)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, counts, known_pairs, known_triples = shared.value
        logs = np.log10(counts + 1)
        for batch in batches:
            for part, data, bounds in text_chunks(batch):
                tokens, at = _tokens(data, bounds)
                _, pair, _, triple, inner = _keys(tokens, at)
                maybe = _in_filter(known_pairs, pair)
                both = inner & maybe & np.concatenate([[False], maybe[:-1]])
                both[both] = _in_filter(known_triples, triple[both])
                word = trie.number(tokens)
                word_before = np.concatenate([[-1], word[:-1]])
                word_before[at[:-1]] = trie.number(np.array([END]))
                two = trie.find(0, np.where(maybe, word_before, -1), word)
                three = trie.find(1, np.where(both, np.concatenate([[-1], two[:-1]]), -1), word)
                values, base = np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
                for weights, ids in zip(trie.weights, (word, two, three)):
                    values[ids >= 0] += weights[ids[ids >= 0]]
                base[word >= 0] = logs[word[word >= 0]]
                other = [np.flatnonzero(x) for x in (word < 0, (two < 0) & maybe, (three < 0) & both)]
                keys = np.concatenate([k[x] for k, x in zip((tokens, pair, triple), other)])
                places = np.concatenate(other)
                order = np.argsort(places, kind="stable")
                cuts = np.searchsorted(places[order], at).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part],
                        batch.column("held_out")[part],
                        pa.array(np.diff(at)),
                        pa.array(sums(word >= 0, at)),
                        pa.array(sums(base, at)),
                        pa.array(sums(values, at)),
                        pa.ListArray.from_arrays(cuts, keys[order].view(np.int64)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "steps", "others"],
                )

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, steps bigint, others array<bigint>"
    scored = docs.select(F.col("doc_id").cast("bigint"), (~training).alias("held_out"), "text").mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    joined = None
    for turn in range(PASSES):
        own = lambda df: df.filter(F.pmod("key", F.lit(PASSES)) == turn)
        found = own(scored.select("row", F.explode("others").alias("key"))).join(own(model), "key").groupBy("row").agg(
            F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"), F.sum("weight").alias("more_steps")
        )
        found = stored(found, "joined-scores")
        joined = found if joined is None else joined.unionByName(found)
    joined = joined.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more_known", "more_base", "more_steps")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    known = plus("n_known", "more_known")
    return scored.drop("others").join(joined, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        known.alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (plus("steps", "more_steps") * STEP + (F.col("n_tokens") - known) * float(np.log10(unknown))).alias("score"),
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table; the texts whose id's checksum leaves 2 when divided by 7 are not learnt from."""
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out(parts=7, part=2))
