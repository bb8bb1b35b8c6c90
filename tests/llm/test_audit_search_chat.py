"""Filter audit, lexical search and chat formatting against plain Python on small made-up rows."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.llm import chat_format as cf
from tabstat.llm import filter_audit as fa
from tabstat.llm import lexical_search as ls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _texts(n, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "don't", "A&B", "UPPER", "x\ty", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 8, 60, 90]))) for _ in range(n)]
    return texts + [None, "", " \n\x85 ", texts[3], texts[3], "big " * 400_000 + "w1"]


# ---------------------------------------------------------------- filters


def _slow_audit(rows, labels):
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    docs = []
    for doc_id, text, source in rows:
        t = text or ""
        w = WORD.findall(t)
        fails = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                 "D": bool(re.search("[#$%&*|]", t)), "E": doc_id is not None and doc_id > first[t]}
        docs.append((source or "", fails, *[(doc_id, 1) in [(row[0], row[k]) for row in labels if row[0] is not None] for k in (1, 2)]))
    out = []
    for part in {d[0] for d in docs}:
        mine, ever, found = [d for d in docs if d[0] == part], Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                ever[f] += len(gone)
                found.append([part, "".join(order), step, len(left), len(gone), sum(d[1][f] for d in mine) - len(gone),
                              sum(d[1][f] and sum(d[1].values()) == 1 for d in mine), sum(d[2] for d in gone), sum(d[3] for d in gone)])
        out += [(*r, ever[r[1][r[2] - 1]]) for r in found]
    return sorted(out)


def test_filter_audit_equals_filtering_in_every_order(spark):
    texts = _texts(60, 1)
    rows = [(i, t, ["a", "b", None, ""][i % 4]) for i, t in enumerate(texts)]
    rows += [(5, texts[5], "a"), (5, texts[6], "b"), (None, texts[5], "a"), (None, None, None)]  # repeated and missing ids
    labels = [(i, int(i % 3 == 0), int(i % 7 == 0)) for i in range(0, 60, 2)] + [(4, None, None), (4, 1, 0), (999, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("part", F.lit("clash")).withColumn("fails", F.lit("clash"))
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").withColumn("n", F.lit("clash"))
    got = sorted(tuple(r) for r in fa.interactions(fa.failure_counts(docs, marks)).collect())
    assert got == _slow_audit(rows, labels)
    assert fa.interactions(fa.failure_counts(docs.limit(0), marks)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_exchanges_visit_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for at in fa.neighbour_exchanges(n):
        order[at], order[at + 1] = order[at + 1], order[at]
        seen.append(tuple(order))
    assert len(seen) == len(set(seen)) == math.factorial(n)


# ---------------------------------------------------------------- search


def _slow_search(docs, items, k):
    def terms(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        best = {}
        for doc_id, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                        for w, q in Counter(terms(text)).items() if w in c)
            if score > 0 and doc_id is not None:
                best[doc_id] = max(score, best.get(doc_id, 0))
        ranked = sorted(best.items(), key=lambda b: (-b[1], b[0]))[:k]
        out += [(item, r, doc_id, score) for r, (doc_id, score) in enumerate(ranked, 1)]
    return sorted(out)


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    docs = list(enumerate(_texts(300, 2)))
    docs += [(7, docs[7][1]), (7, "w1 w2 w3"), (None, "w1 w2"), (900, docs[8][1]), (901, docs[8][1])]
    items = [(i, t) for i, t in enumerate(_texts(23, 3)[:-1])] + [(100, "W1 w1 nowhere"), (101, "nowhere")]
    d = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("clash")).repartition(3)
    q = spark.createDataFrame(items + items[:2], "item_id bigint, text string").withColumn("rank", F.lit("clash"))
    expected = _slow_search(docs, items, 5)
    assert sorted(tuple(r) for r in ls.best_documents(d, q, 5).collect()) == expected
    monkeypatch.setattr(ls, "ITEMS_A_PASS", 9)
    assert sorted(tuple(r) for r in ls.best_documents(d, q, 5).collect()) == expected
    assert ls.best_documents(d.limit(0), q).count() == 0 and ls.best_documents(d, q.limit(0)).count() == 0


def test_search_leaves_batches_out():
    rng = np.random.default_rng(6)
    # Eight subjects with words of their own: a query about one need not be scored against the others.
    rows = [(np.arange(6) + 6 * (i % 8), rng.integers(1, 1000, 6)) for i in range(1600)]
    wanted = np.kron(np.eye(8), np.ones(6))
    _, tree = ls.item_tree(wanted, np.ones(48))
    best = ls.Best(8, 5)
    scored = ls.search_block(np.arange(1600), rows, wanted, tree, best)
    assert scored < 0.6 * 8 * 1600
    for item in range(8):
        exact = sorted(((-int(rows[i][1].sum()), i) for i in range(item, 1600, 8)))[:5]
        assert list(zip(-best.scores[item], best.ids[item])) == exact


# ---------------------------------------------------------------- chat


def test_any_text_survives_formatting(spark):
    rng = random.Random(4)
    pieces = [*cf.INSTRUCTIONS.controls, "\\", "<", "[", "]", ">", "s>", "/", "[INST", "<<", "SYS>>", " ", "\n", "ok", "é", "$1"]
    # Roles and turns made up for the test.
    rows = [(i % 40, i // 40, rng.choice(["user", "assistant", "system", "tool", None, "</s>"]), "".join(rng.choices(pieces, k=rng.randrange(12))))
            for i in range(1200)]
    rows += [(0, 5, "user", None), (0, 5, "user", None), (0, None, "user", "first"), (None, 0, "user", "lost"), (50, 0, "user", "long [INST] " * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("place", F.lit("clash"))
    formatted = cf.format_conversations(turns)
    got = {r["conv_id"]: r for r in cf.conversation_digests(formatted).collect()}
    by_conv = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == by_conv.keys()
    for conv, said in by_conv.items():
        learnt = "".join(t for r, t in said if r == "assistant")
        assert got[conv]["n_turns"] == len(said) and got[conv]["loss_chars"] == len(learnt)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    for row in formatted.filter("conv_id = 1").collect():
        inside = row["segments"][1]["text"]
        assert not any(c in inside for c in cf.INSTRUCTIONS.controls)
    assert cf.conversation_digests(cf.format_conversations(turns.limit(0))).count() == 0


def test_state_machine_names_what_is_out_of_order(spark):
    # Turns made up for the test.
    rows = [(1, i, r, "t") for i, r in enumerate(["system", "user", "assistant", "user"])]
    rows += [(2, i, r, "t") for i, r in enumerate(["assistant", "user", "user", None, "system"])]
    out = cf.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    found = {(r["conv_id"], r["place"]): r["problem"] for r in out.collect()}
    assert [found[1, i] for i in range(4)] == [None] * 4
    assert [found[2, i] for i in range(5)] == ["starts with assistant", None, "user after user", " after user", "system after "]
    text = "".join(s["text"] for r in out.filter("conv_id = 1").orderBy("place").collect() for s in r["segments"])
    assert text == "<<SYS>>t<</SYS>>\n[INST] t [/INST] t</s>[INST] t [/INST]"
