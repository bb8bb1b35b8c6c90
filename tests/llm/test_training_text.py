"""The text operators against brute-force versions, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.llm import exact_copies, language_model, licences, mixing, packing, quality_model, quality_rules
from tabstat.llm import repeated_passages, similar_texts, toxicity
from tabstat.llm.ngram_trie import EliasFano
from tests.oracle import assert_matches_sql

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, row int"


def _texts() -> dict:
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    shared, base = prose(110), prose(120)
    texts = {k: prose(draw.randint(60, 200)) for k in range(8)}
    texts |= {10: base, 11: base, 12: base.upper(), 13: base + " end", 14: "start " + base, 15: base.replace(" ", "\n")}
    texts |= {20: prose(90) + "\n" + shared + "\n" + prose(40), 21: prose(30) + "\n" + shared, 22: "ab" * 500}
    return texts | {30: None, 31: "", 32: " \n\t", 33: "one two", 34: "one two", 35: "one two three one two three one two three"}


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", f"s{k % 2}", len(t or ""), "x", 1) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(None, None, None, None, None, None, None), (None, "a b", "en", "s", 3, "x", 1)] + [(7, "a b c d e f", "en", None, 11, "x", 1)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def _by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_copies_match_sql(spark, sf001):
    assert_matches_sql(exact_copies.exact_copy_groups(spark, sf001), sf001, exact_copies.EXACT_COPY_GROUPS_SQL)


def test_one_copy_of_each_text_stays(docs):
    left = {row["doc_id"] for row in exact_copies.drop_exact_copies(docs).collect()}
    assert 10 in left and not left & {11, 15, 32, 31} - {min(left & {30, 31, 32}, default=None)} - {32}
    assert len(left & {30, 31, 32}) == 1 and len(left & {33, 34}) == 1


def test_quality_counts(docs, texts):
    found = _by_id(quality_rules.quality_rules(docs))
    for k, text in texts.items():
        words = WORD.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(runs)
        covered = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        assert found[k]["n_words"] == len(words) and found[k]["n_repeat_words"] == len(covered)
        assert found[k]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_common_lines_go_and_their_documents_stay(spark):
    prose = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    letters = lambda k: "".join(chr(97 + int(c)) for c in str(k))
    rows = [(k, f"Subscribe to our letter\n{prose(letters(k))}", "en", "s", 1, "x", 1) for k in range(30)]
    left = quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(left) == 30 and not any("Subscribe" in row["text"] for row in left)


def test_boilerplate_is_counted_by_documents(spark):
    prose = lambda k: " ".join(f"{chr(97 + k // 26)}{chr(97 + k % 26)}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60))
    footer, copied = "\nAbout us\nContact\nTerms of use", f"{prose(100)}\n{prose(101)}"
    talk = "\n".join(f"Answer:\n{prose(200 + k)}" for k in range(30))
    texts = [prose(k) + footer for k in range(21)] + [copied] * 30 + [talk]
    rows = [(k, text, "en", "s", 1, "x", 1) for k, text in enumerate(texts)]
    left = {row["doc_id"]: row["text"] for row in quality_rules.apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == {k: prose(k) if k < 21 else text for k, text in enumerate(texts)}


def test_rows_that_share_an_id_are_judged_alone(spark):
    """Rows repeated, without an id, and different texts under one id, for boilerplate and for repeats."""
    prose = lambda seed, n=60: " ".join(random.Random(seed).choices([f"{a}{b}word" for a in "abcdefgh" for b in "ijklmnop"], k=n))
    footer = "the same footer stands below every page of this host"
    good, poor = prose(1) + "\n" + prose(2) + "\n" + footer, prose(3, 3) + "\n" + footer
    rows = [(k, prose(100 + k) + "\n" + footer, "h") for k in range(25)] + [(50, good, "h")] * 2 + [(None, good, "h"), (None, prose(5), "h")]
    rows += [(60, good, "h"), (60, poor, "h"), (60, good, "other")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = collections.Counter((r["doc_id"], r["n_words"], r["kept"]) for r in quality_rules.quality_rules(docs).collect())
    n = len(WORD.findall(good))
    assert kept[50, n, True] == 2 and kept[None, n, True] == 1 and kept[60, n, True] == 2
    assert kept[60, len(WORD.findall(poor)), False] == 1 and kept[None, 60, True] == 1
    clean = collections.Counter((r["doc_id"], r["source"], r["text"]) for r in quality_rules.apply_quality_rules(docs).collect())
    assert clean[50, "h", good.removesuffix("\n" + footer)] == 2 and clean[60, "other", good] == 1 and clean[60, "h", poor] == 0

    shared = prose(7, 90)
    rows = [(1, shared + " one"), (1, "x" * 500 + prose(8, 70)), (1, "short"), (None, "two " + shared), (None, prose(9, 200)), (3, None)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    left = [(1, " one"), (1, prose(8, 70)), (1, "short"), (0, "two "), (0, prose(9, 200)), (3, "")]
    assert got == sorted(left)  # of the x's every 400 in a row also start one place later


def test_rare_toxic_documents_are_found(spark):
    draw = random.Random(9)
    plain, telling = [f"w{i}x" for i in range(800)], [f"bad{c}{d}" for c in "abcdef" for d in "ghijk"]
    rows, labels = [], []
    for k in range(6000):
        toxic = int(k % 50 == 7)
        odds = 0.6 if toxic else 0.03
        sentences = [" ".join(draw.choices(plain, k=8)) for _ in range(4)]
        if draw.random() < odds:
            sentences[draw.randrange(4)] += " " + " ".join(draw.sample(telling, 4 if toxic else 1))
        elif toxic:
            sentences[0] += " " + " ".join(draw.sample(telling, 3))
        rows.append((k, ". ".join(sentences)))
        labels.append((k, toxic))
    docs, marks = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, label int")
    found = [r for r in toxicity.score_toxicity(docs, marks).collect() if r["held_out"]]
    toxic = [r["predicted"] for r in found if r["doc_id"] % 50 == 7]
    assert len(toxic) > 15 and sum(toxic) > 0.8 * len(toxic)
    assert sum(r["predicted"] for r in found if r["doc_id"] % 50 != 7) < 0.01 * len(found)


def test_repeats_match_brute_force(docs, texts):
    size = repeated_passages.LENGTH
    data = {k: (t or "").encode() for k, t in texts.items()}
    times = collections.Counter(d[i : i + size] for d in data.values() for i in range(len(d) - size + 1))
    found = _by_id(repeated_passages.remove_repeats(docs))
    for k, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - size + 1):
            if times[d[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(1 for g, _ in itertools.groupby(gone) if g)
        row = found[k]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(d), int(gone.sum()), spans)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest() and bytes(row["kept"]) == kept
    assert found[20]["n_removed"] > 400 and found[0]["n_removed"] == 0


def test_similar_groups_match_brute_force(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {k: k for k in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = _by_id(similar_texts.similar_groups(docs, 4, 85))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == {k: (len(sets[k]), group[k]) for k in texts}


def test_pieces_are_packed_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, packing.default_tokenizer(), capacity=256).toPandas()
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == k].sort_values("piece")
        expected = [(i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes())) for i in range(0, len(ids), 256)]
        assert list(zip(own.start, own.length, own.ids_crc32)) == expected
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1


def test_word_ids_are_the_tokenizers():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    whole, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    draw = random.Random(11)
    parts = [*"abcXYZ.,'*&\x01 \n\t19éÉßİ", "I\u0307", "e\u0301", "it's", "WE'LL", "...", "the", "word", "日本", "\u00a0", "</w>", "<|endoftext|>"[:5]]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(4000)]
    for text, ids in zip(texts, words([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_elias_fano_reads_and_finds():
    draw = np.random.default_rng(3)
    for top in (40, 10**4, 10**10):
        values = np.unique(draw.integers(0, top, 900))
        coded, asked = EliasFano(values), draw.integers(0, top + 9, 2000)
        assert (coded[np.arange(len(values))] == values).all()
        found = coded.find(asked, np.zeros(2000, int), np.full(2000, len(values)))
        assert (found >= 0).tolist() == np.isin(asked, values).tolist() and (values[found[found >= 0]] == asked[found >= 0]).all()


def test_base_scores_match_brute_force(docs, texts):
    counts, tokens = collections.Counter(), {}
    for k, text in texts.items():
        tokens[k] = [*WORD.findall((text or "").translate(LOWER)), None]
        if zlib.crc32(str(k).encode()) % 7 != 2:
            counts.update(tokens[k])
    total = sum(counts.values())
    found = _by_id(language_model.score_texts(docs, ~quality_model.held_out(parts=7, part=2)))
    for k, own in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert found[k]["base_score"] == pytest.approx(base) and found[k]["n_known"] == sum(counts[w] > 0 for w in own)
        assert found[k]["train_tokens"] == total and found[k]["score"] < 0


def _trigram_score(tokens, training, unknown, single):
    """Sum of log10 probabilities with backoff, from n-grams that occur twice or more in the training texts."""
    padded = lambda own: ["end", *own]
    grams = lambda own, k: [tuple(own[i : i + k]) for i in range(len(own) - k + 1)]
    count = collections.Counter((w,) for own in training for w in own)
    for k in (2, 3):
        found = collections.Counter(g for own in training for g in grams(padded(own), k))
        count.update({g: n for g, n in found.items() if n > 1})
    plain = lambda g: single(count[g]) if len(g) == 1 else (count[g] - 0.75) / count[g[:-1]]
    follow = collections.defaultdict(list)
    for g in count:
        follow[g[:-1]].append(g)
    weight = lambda c: max(1 - sum(map(plain, follow[c])), 1e-6) / max(1 - sum(plain(g[1:]) for g in follow[c]), 1e-6) if follow[c] else 1
    chance = lambda g: plain(g) if g in count else unknown if len(g) == 1 else weight(g[:-1]) * chance(g[1:])
    own = padded(tokens)
    return sum(np.log10(chance(tuple(own[max(0, i - 2) : i + 1]))) for i in range(1, len(own)))


@pytest.mark.parametrize("common_share", [2e-7, 0.004, 1.0])
def test_scores_use_every_repeated_word_run(docs, texts, common_share):
    tokens = {k: [*WORD.findall((text or "").translate(LOWER)), "end"] for k, text in texts.items() if k != 13}
    training = [own for k, own in tokens.items() if k % 3]
    count = collections.Counter(w for own in training for w in own)
    total, times = sum(count.values()), collections.Counter(count.values())
    discount = min(0.95, max(0.05, times[1] / max(1, times[1] + 2 * times[2])))
    single = lambda n: max(n - discount, 0.01) / total
    found = _by_id(language_model.score_texts(docs.filter("doc_id <> 13"), F.col("doc_id") % 3 != 0, common_share))
    for k, own in tokens.items():
        expected = _trigram_score(own, training, max(discount * len(count), 1) / total, single)
        assert found[k]["score"] == pytest.approx(expected, abs=len(own) * 1e-3)


@pytest.mark.parametrize("scores, label", [(quality_model.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_root, scores, label):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = scores(spark, folder).filter("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.95


def test_licence_notices_are_named(spark):
    rows = [(1, "Some words here\nReleased under the MIT License."), (2, "The license of the driver was lost"), (3, None)]
    rows += [(k, f"Plain prose about nothing much, written to fill line number {k} of the table") for k in range(4, 60)]
    found = _by_id(licences.licence_scan(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert found[1]["families"] == ["mit"] and found[2]["families"] == [] and found[3]["n_notices"] == 0


def test_frequent_notices_are_named(spark):
    header = "# Licensed under the Apache License, Version 2.0 (the License);"
    texts = [f"{header}\n# part {k}" for k in range(300)]
    texts += [f"Plain prose about nothing much, written to fill line number {k} of the table" for k in range(60)]
    found = _by_id(licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert all(found[k]["families"] == ["apache"] for k in range(300))


def test_short_notices_are_named(spark):
    short = {
        "SPDX-License-Identifier: MIT": ["mit"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache"],
        "MIT License": ["mit"],
        "License: CC BY 4.0": ["cc-by"],
        "Er kam mit dem Wagen und ohne license": [],
    }
    texts = [*short, *[f"Plain prose about nothing much, written to fill line number {k} of the table" for k in range(60)]]
    found = _by_id(licences.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert {text: found[k]["families"] for k, text in enumerate(short)} == short


def test_every_known_notice_holds_a_telling_part(spark):
    texts = [text for texts in licences.NOTICES.values() for text in texts] + ["Any other line", " "]
    docs = spark.createDataFrame([(1, "\n".join(texts))], "doc_id bigint, text string")
    passed = {r["paragraph"] for r in licences.paragraphs(docs).collect()}
    assert passed == set(range(len(texts) - 1))  # all that have words are judged


def test_notice_without_usual_terms_is_named(spark):
    # Lines made up for the test: the first is a notice in words of its own.
    rows = [(1, "No part of this publication may be reproduced without written consent."), (2, "Part of this may be true.")]
    found = _by_id(licences.licence_scan(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert found[1]["families"] == ["reserved"] and found[2]["families"] == []


def test_mix_reaches_target_shares(spark, sf01):
    rows = mixing.language_mix(spark, sf01).select("n_tokens", "rate", "posteriors").toPandas()
    totals = np.stack(rows.posteriors).T @ (rows.n_tokens * rows.rate).to_numpy()
    expected = [mixing.LANGUAGE_SHARES[k] for k in sorted(mixing.LANGUAGE_SHARES)]
    assert totals / totals.sum() == pytest.approx(expected, abs=1e-3)


OPERATORS = [
    exact_copies.exact_copies,
    quality_rules.quality_rules,
    repeated_passages.remove_repeats,
    similar_texts.similar_groups,
    licences.licence_scan,
    lambda docs: packing.pack_documents(docs, packing.default_tokenizer()),
    lambda docs: language_model.score_texts(docs, F.lit(True)),
    lambda docs: mixing.mix_domains(docs, docs.select(F.col("lang").alias("domain"), "text"), {"en": 0.5, "de": 0.5}),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_and_empty_tables(odd, operator):
    assert operator(odd).count() == odd.count()
    assert operator(odd.filter("false")).count() == 0


@pytest.mark.parametrize("score", [quality_model.score_quality, toxicity.score_toxicity])
def test_scores_of_odd_rows_need_both_classes(spark, odd, score):
    labels = spark.createDataFrame([(7, 1)], "doc_id bigint, label int")
    assert score(odd.filter("false"), labels).count() == 0
    with pytest.raises(ValueError, match="both classes"):
        score(odd, labels).count()
