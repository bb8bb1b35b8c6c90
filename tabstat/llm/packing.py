"""Packing documents into sequences of a fixed token length by repeated length patterns."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.llm.spans import CHUNK_BYTES
from tabstat.llm.storage import stored
from tabstat.sources import read_table

SEQUENCE_TOKENS = 4096
#: Written after each document's tokens.
END_TOKEN = 1
#: Words whose token ids a task remembers; beyond it, the memory starts anew.
REMEMBERED_WORDS = 1_500_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Token ids of whole texts, worked out once per distinct word.

    For tokenizers that never join what white space parts: the ids of a text are
    then those of its words, one after another.  Where the tokenizer lower-cases, words that differ
    in case are worked out once, and where it parts stops from letters, so are words before one.
    """

    #: Stands between the words that are encoded together; its ids tell them apart.
    MARK = "\x01"
    LETTERS = "abcdefghijklmnopqrstuvwxyz"

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        prepare = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        parts = lambda text: [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else []
        self.lowers = prepare(self.LETTERS.upper()) == self.LETTERS
        self.parts_stops = all(parts(self.LETTERS + stop) == [self.LETTERS, stop] for stop in ".,")
        # Words of plain letters pass the steps before the model unchanged, if the alphabet does.
        # Their last tokens close them, where the vocabulary knows word ends, so they need no marks between them.
        self.plain = None
        end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if end and prepare(self.LETTERS) == self.LETTERS and parts(self.LETTERS) == [self.LETTERS]:
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = WhitespaceSplit()
            vocabulary = self.tokenizer.get_vocab()
            self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
            self.closes[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
        self.forget()

    def forget(self) -> None:
        self.ids: dict[bytes, bytes] = {}

    def _stem(self, word: bytes) -> tuple[bytes, bytes]:
        """What the word's ids are made of: the word in lower case, and a stop after it."""
        stem = word.lower() if self.lowers else word
        if self.parts_stops and stem.endswith((b".", b",")) and stem[-2:-1].isalpha():
            return stem[:-1], stem[-1:]
        return stem, b""

    def learn(self, words: list[bytes]) -> None:
        """Remember the words' ids as little-endian 32-bit numbers."""
        stems = [self._stem(w) for w in words]
        new = {part for stem in stems for part in stem if part and part not in self.ids}
        plain = {w for w in new if w.isalpha() and w.islower()} if self.plain else set()
        self._encode_plain(list(plain))
        self._encode(list(new - plain))
        self.ids.update((w, self.ids[stem] + self.ids[stop] if stop else self.ids[stem]) for w, (stem, stop) in zip(words, stems))

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        found = ids.tobytes()
        self.ids.update(zip(words, map(found.__getitem__, map(slice, (4 * starts).tolist(), (4 * ends).tolist()))))

    def _encode_plain(self, words: list[bytes]) -> None:
        for k in range(0, len(words), 500):
            part = words[k : k + 500]
            (encoded,) = self.plain.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            self._remember(part, ids, np.concatenate([[0], ends[:-1]]), ends)

    def _encode(self, words: list[bytes]) -> None:
        mark = self.MARK.encode()
        for w in [w for w in words if mark in w]:
            self.ids[w] = np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        words = [w for w in words if mark not in w]
        for k in range(0, len(words), 500):
            part = words[k : k + 500]
            (encoded,) = self.tokenizer.encode_batch_fast([(b" %s " % mark).join(part).decode()], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            cuts = np.flatnonzero(ids == self.mark)
            self._remember(part, ids, np.concatenate([[0], cuts + 1]), np.append(cuts, len(ids)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids."""
        words = [text.split() for text in texts]
        distinct = set().union(*words)
        new = [w for w in distinct if w not in self.ids]
        if len(self.ids) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = list(distinct)
        self.learn(new)
        return [b"".join(map(self.ids.__getitem__, own)) for own in words]


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, so that its tasks share the words it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Each document's tokens and the end token, cut every `length` tokens: place, length and checksum of each piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer)
        last, step = struct.pack("<I", end), 4 * length
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            size = pc.binary_length(texts).to_numpy(zero_copy_only=False).cumsum() // CHUNK_BYTES
            cuts = [0, *np.flatnonzero(np.diff(size)) + 1, len(texts)]
            for first, stop in zip(cuts, cuts[1:]):
                rows = []
                ids = batch.column("doc_id").slice(first, stop - first).to_pylist()
                for doc_id, tokens in zip(ids, encode(texts.slice(first, stop - first).to_pylist())):
                    tokens += last
                    for k, start in enumerate(range(0, len(tokens), step)):
                        piece = tokens[start : start + step]
                        rows.append((doc_id, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
                if rows:
                    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                    names = ("doc_id", "piece", "start", "length", "ids_crc32")
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def few_document_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to four lengths that fill a sequence as far as the lengths at hand allow; 0 pads short ones.

    For each length that occurs, the pattern takes next to it every choice out of a
    spread of companions, then the largest length that still fits.
    """
    present = np.flatnonzero(counts[: capacity + 1])
    present = present[present > 0]
    largest = np.zeros(capacity + 1, np.int64)  # largest length present that is at most this one
    largest[present] = present
    largest = np.maximum.accumulate(largest)
    spread = np.unique(present[np.linspace(0, len(present) - 1, min(24, len(present))).astype(int)])
    found = [np.stack([present, largest[capacity - present], 0 * present, 0 * present], 1)]
    for companion in spread:
        left = capacity - present - companion
        first, left = present[left >= 0], left[left >= 0]
        third = largest[left]
        found.append(np.stack([first, np.full_like(first, companion), third, largest[left - third]], 1))
    return np.unique(np.sort(np.concatenate(found), 1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, passes: int = 400) -> np.ndarray:
    """Whole repeat counts near the non-negative least-squares fit of the patterns to the length histogram.

    Projected gradient with momentum; the fit is then rounded down, and so far that
    no length is used more often than it occurs.
    """
    sizes = len(counts)
    use = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), sizes) * (np.arange(sizes) > 0)
    back = lambda r: np.where(patterns > 0, r[patterns], 0).sum(1)
    x = y = np.zeros(len(patterns))
    probe = np.ones(len(patterns))
    for _ in range(30):  # the largest eigenvalue bounds the step
        probe = back(use(probe))
        scale = np.linalg.norm(probe)
        probe /= scale
    momentum = 1.0
    for _ in range(passes):
        step = np.maximum(0, y - back(use(y) - counts) / scale)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = step + (momentum - 1) / following * (step - x)
        x, momentum = step, following
    repeats = np.floor(x + 1e-6).astype(np.int64)
    left = counts.astype(np.int64).copy()
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] == 0:
            break
        lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        repeats[k] = min(repeats[k], (left[lengths] // times).min())
        left[lengths] -= repeats[k] * times
    return repeats


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, sequence, times, offset, repeats).

    The pieces of a length are ranked from 0.  A row places `times` pieces, one after
    another from `offset`, in each of `repeats` sequences from `sequence` on.  Few-document
    patterns take what they fit; what is left is packed by best fit, largest first,
    each packing repeated as often as its lengths allow.  Work depends on the number of
    distinct lengths, not of documents.
    """
    left, used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    left[0] = 0
    rows, sequence = [], 0

    def place(lengths: list[int], times: list[int], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for n, k in zip(lengths, times):
            rows.append((n, used[n], sequence, k, offset, repeats))
            used[n] += k * repeats
            left[n] -= k * repeats
            offset += n * k
        sequence += repeats

    if left.any():
        patterns = few_document_patterns(left, capacity)
        for pattern, repeats in zip(patterns, fit_repeats(patterns, left)):
            if repeats:
                place(*(x.tolist() for x in np.unique(pattern[pattern > 0], return_counts=True)), int(repeats))
    while left.any():
        present = np.flatnonzero(left)
        room, lengths, times = capacity, [], []
        while room and (k := np.searchsorted(present, room, "right")):
            n = int(present[k - 1])
            take = min(room // n, int(left[n]))
            lengths.append(n)
            times.append(take)
            room -= n * take
            present = present[: k - 1]
        place(lengths, times, int((left[lengths] // np.array(times)).min()))
    return np.array(rows, np.int64).reshape(-1, 6)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of at most `capacity` tokens, in as few sequences as can be found.

    Only the histogram of lengths reaches the planner.  Pieces learn their rank among
    those of their length from small keyed buckets and the buckets' row counts, so a
    length that a third of all pieces share is still ranked by many tasks.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = plan[:, 0] * (1 << 48) + plan[:, 1]
    shared = spark.sparkContext.broadcast((plan, starts))  # rows per distinct length, not per document

    buckets = 1 + int(counts.sum()) // rows_per_bucket
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).select(*pieces.columns, "_rank")

    def placed(frames):
        plan, starts = shared.value
        for pdf in frames:
            rank = pdf.pop("_rank").to_numpy()
            length = pdf["length"].to_numpy()
            row = plan[np.searchsorted(starts, length * (1 << 48) + rank, "right") - 1]
            turn = rank - row[:, 1]
            yield pdf.assign(sequence_id=row[:, 2] + turn // row[:, 3], offset=row[:, 4] + turn % row[:, 3] * length)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(placed, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document: its tokens' place in the document and in the packed sequences.

    A document is its tokens and an end token, so an empty or null text is one token
    long.  Only documents over `capacity` are cut.  Rows repeated whole are packed as
    often as they occur; an empty table gives no rows.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity), "token-pieces"), capacity)


def default_tokenizer() -> str:
    """word_bpe_49k.json of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
