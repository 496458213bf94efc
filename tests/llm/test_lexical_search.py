"""Ranked search against scoring every document, over small rows made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from driftline.llm import lexical_search
from driftline.llm.lexical_search import ImpactTree, search_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scoring_all(docs, items, kept):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    number, length = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms(t))
    out = []
    for item, own in wanted.items():
        scored = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if c[t])
            if score > 0:
                scored.append((-score, doc))
        out += [(str(item), rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:kept], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    """Made-up texts: frequent and rare words, many ties by copies, nulls, repeats, odd characters, a long text."""
    rng = random.Random(9)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(500)] + ["Éa", "ß1", "don't", "X|y", "\xa0", "日本"]
    docs = [(i * 7 - 20, " ".join(rng.choices(vocabulary, k=rng.randint(1, 80)))) for i in range(500)]
    docs += [(5000 - i, docs[3][1]) for i in range(60)] + [docs[5], docs[5], (None, "w1 w2"), (8000, None), (8001, " .,"), (8002, "w1 long " * 40000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 25)))) for i in range(25)]
    items += [(100, docs[3][1]), (101, None), (102, ""), (103, "unheard"), (104, "w1 W1 w1"), (4, "w7 w8"), (None, "w3"), items[2]]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_all(spark, made_up, monkeypatch, small):
    if small:
        for name, value in {"BLOCK_DOCUMENTS": 40, "OPENED": 3, "FIRST_BLOCKS": 2, "PASS_BYTES": 1200}.items():
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = made_up
    found = search_documents(
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(12 if small else 3), spark.createDataFrame([(*r, 1) for r in items], "item_id int, text string, rank int"), 20
    )
    assert sorted((str(r.item_id), r.rank, r.doc_id, r.score) for r in found.collect()) == by_scoring_all(docs, items, 20)


def test_unpromising_ranges_stay_closed(monkeypatch):
    """One strong document among many weak ones: few squares are opened."""
    places = np.arange(4096)
    tree = ImpactTree(np.zeros(4096, np.int64), places, np.where(places == 77, 1000, 1))
    opened = []
    whole = tree.halves
    monkeypatch.setattr(lexical_search, "OPENED", 1)
    monkeypatch.setattr(tree, "halves", lambda level, squares, terms: opened.append(len(squares)) or whole(level, squares, terms))
    ids, scores = tree.best(np.array([0]), np.array([2]), places, 1, 1)
    assert (ids.tolist(), scores.tolist()) == ([77], [2000]) and sum(opened) < 40


def test_no_rows(spark):
    some = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    assert search_documents(some.limit(0), some.toDF("item_id", "text")).count() == 0
    assert search_documents(some, some.toDF("item_id", "text").limit(0)).count() == 0
