"""Operators on documents against plain Python over small rows made up for these tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from driftline.llm import bpe
from driftline.llm.language_model import score_texts
from driftline.llm.licences import TEMPLATES, compile_template, matches, plain_words, scan_licences
from driftline.llm.minhash import Similarity, near_duplicates
from driftline.llm.mixing import mixed
from driftline.llm.quality import fit_quality, raw_counts, score_quality
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size int"


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies of a few originals, odd characters, nulls, repeats and a long text."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "ß", "don't", "X|y", " ", "日本"]
    rows = []
    for i in range(60):
        original = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        for copy in range(rng.choice([1, 1, 2, 6])):
            changed = [rng.choice(vocabulary) if rng.random() < 0.02 * copy else w for w in original]
            rows.append((len(rows) * 3 - 5, rng.choice([" ", "\n", "\t "]).join(changed), f"s{i % 4}", copy))
    rows += [(9001, None, "s1", 0), (9002, "", None, 0), (9003, " \n ", "s1", 0), (9004, "one", "s2", 0), (9005, "ONE", None, 0), (9006, "again " * 30000, "s0", 0)]
    rows += [(None, "no id here", "s1", 0), rows[4], rows[4]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def test_near_duplicates_equal_all_pairs(docs):
    frame, rows = docs
    sets = {}
    for i, text, *_ in rows:
        w = word_list(text)
        sets[i] = {tuple(w[j : j + 2]) for j in range(max(1, len(w) - 1))} if w else set()
    ids = sorted(i for i in sets if i is not None)
    part = {i: i for i in ids}
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    found = near_duplicates(frame, like=Similarity(2, 80)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(sets[i]), part.get(i), i is None or part[i] == i) for i in sets}


def test_large_groups_are_compared_block_by_block(spark, monkeypatch, docs):
    import driftline.llm.minhash as minhash

    frame, _ = docs
    whole = sorted(near_duplicates(frame, like=Similarity(2, 80)).collect(), key=str)
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 2)
    assert sorted(near_duplicates(frame, like=Similarity(2, 80)).collect(), key=str) == whole


@pytest.mark.parametrize("rounds", [1, 3])
def test_alike_documents_meet_behind_an_unlike_smallest_id(spark, monkeypatch, rounds):
    """Made-up sketches in one bucket whose smallest id is like none of the others."""
    import driftline.llm.minhash as minhash

    monkeypatch.setattr(minhash, "TIE_ROUNDS", rounds)
    monkeypatch.setattr(minhash, "BLOCK_SKETCHES", 2)
    kinds = {1: 0, 2: 1, 3: 2, 4: 1, 5: 2, 6: 3, 7: 4, 8: 5, 9: 5}
    sketches = spark.createDataFrame([(i, bytearray([k] * 240)) for i, k in kinds.items()], "id long, sketch binary")
    ties = minhash.proposed_ties(sketches.select("id", F.lit(7).cast("long").alias("band")), sketches)
    found = {(r.id, r.component) for r in minhash.connected_components(ties).collect()}
    assert found == {(2, 2), (4, 2), (3, 3), (5, 3), (8, 8), (9, 8)}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == mixed(none).count() == scan_licences(none).count() == 0
    assert score_texts(none, F.lit(True)).count() == 0


def test_mix_meets_targets_and_repeats(docs):
    frame, rows = docs
    clashing = ["epochs", "ranges", "cut_range", "key", "range", "order", "mix_copies"]
    assert mixed(frame.withColumns({c: F.lit("kept") for c in clashing})).where(" and ".join(f"{c} = 'kept'" for c in clashing[:-1])).count() == len(rows)
    found = mixed(frame).collect()
    assert len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, mixed(frame.repartition(7)).collect()))
    longest, taken, target = {}, {}, {}
    for r in found:
        size = len(word_list(r.text))
        longest[r.source] = max(longest.get(r.source, 0), size)
        taken[r.source] = taken.get(r.source, 0) + size * r.mix_copies
        target[r.source] = r.mix_target
        assert 0 <= r.mix_copies <= 3
    assert sum(target.values()) == pytest.approx(sum(len(word_list(r.text)) for r in found))
    assert all(abs(taken[s] - target[s]) <= 3 * longest[s] for s in taken)


def test_encoding_equals_reference_library_and_round_trips(spark, docs):
    import os

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_merges(path).ids, special_tokens={})
    frame, rows = docs
    odd = spark.createDataFrame([(1, "aaaa aaaaaaa\x1c\x1d \x85 <|endoftext|>  \n x'll 12345", "s", 1)], SCHEMA)
    found = bpe.decode_ids(bpe.encode_texts(frame.union(odd), path), path).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert r.token_ids == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_pieces_whose_merges_go_back_in_rank():
    """Ranks made up so that joining b and c makes a pair of lower rank."""
    ids = {bytes([i]): i + 10 for i in range(256)} | {b"bc": 500, b"abc": 3, b"abcabc": 4}
    tokens = [b""] * 501
    for token, i in ids.items():
        tokens[i] = token
    pairs = sorted((ids[t[:i]] << 32 | ids[t[i:]], r) for t, r in ids.items() for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids)
    merges = bpe.Merges(tokens, ids, np.array([p for p, _ in pairs]), np.array([r for _, r in pairs]), np.arange(256) + 10)
    pieces = [b"abcabc", b"bcbc", b"xabc", b"a"]
    found, bounds = bpe.encode_pieces(merges, pieces)
    assert [found[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [bpe.encode_piece(merges, p) for p in pieces]


def test_language_model_counts_and_probabilities(spark, docs):
    import math
    from collections import Counter

    frame, rows = docs
    frame = frame.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {i: [*word_list(t), None] for i, t, *_ in rows if i is not None}
    counts = Counter(w for i, ws in texts.items() if i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    found = score_texts(frame, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(texts)
    for r in found:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert r.score < 0
    held_out = [r for r in found if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_rare_words_have_bigrams_of_their_own(docs, monkeypatch):
    """Whatever share makes a word frequent, counts and scores stay the same."""
    import driftline.llm.language_model as model

    frame, _ = docs
    scores = []
    for share in (2.0**-20, 0.01, 0.2):
        monkeypatch.setattr(model, "LEAST_SHARE", share)
        scores.append({r.doc_id: (r.n_known, r.base_score, r.score) for r in score_texts(frame, F.col("doc_id") % 5 != 0).collect()})
    for other in scores[1:]:
        assert other.keys() == scores[0].keys()
        assert all(other[i] == pytest.approx(scores[0][i]) for i in other)


def test_language_model_equals_plain_mixture(spark, monkeypatch):
    """Texts made up for this test; the mixture weights are given, so that every probability can be computed by hand."""
    import math
    from collections import Counter

    import numpy as np

    import driftline.llm.language_model as model

    texts = ["red fox runs", "red fox sleeps", "a red hen", "the hen runs", "red fox", "", "new words only"]
    monkeypatch.setattr(model, "LEAST_SHARE", 0.1)
    monkeypatch.setattr(model, "learn_weights", lambda *_: np.tile([0.2, 0.3, 0.5], (65, 1)))
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") < 5).collect()}
    tokens = [[*t.split(), None] for t in texts]
    words = Counter(w for t in tokens[:5] for w in t)
    pairs = Counter(p for t in tokens[:5] for p in zip([None, *t], t))
    n, v = sum(words.values()), len(words)
    for i, t in enumerate(tokens):
        chances = (0.2 / (v + 1) + 0.3 * words[w] / n + 0.5 * pairs[h, w] / max(words[h], 1) for h, w in zip([None, *t], t))
        assert found[i] == pytest.approx(sum(map(math.log10, chances)))


def test_licence_templates(spark):
    """Made-up notices around real licence names."""
    texts = {
        1: "x Released under the MIT License.",
        2: "released under the terms of the MIT license and, licensed under the Apache License, version 2.0",
        3: "released under the old MIT License",
        4: "This is licensed under the GNU General Public License, version 3.",
        5: "mit\u00a0license mit licenses",
        6: None,
        7: "",
    }
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    labels = {i: [n.label for n in r.notices] for i, r in found.items()}
    assert labels == {1: ["mit-notice"], 2: ["mit-notice", "apache-2.0"], 3: [], 4: ["gpl-3.0"], 5: [], 6: [], 7: []}
    assert found[3].phrases == ["mit"] and found[3].places == [4]
    assert found[2].places == [6, 12] and found[5].places == [] and found[6].n_words == 0
    assert (found[1].notices[0].first, found[1].notices[0].last) == (1, 5)


@pytest.mark.parametrize("label", ["mit-text", "bsd", "isc"])
def test_full_licence_texts_are_compared_to_their_end(label):
    """Licence texts from the templates, whole and with terms made up for this test."""
    text = re.sub(r"<<(begin|end)Optional>>", "", TEMPLATES[label])
    text = re.sub(r"<<var;match=([^|>]*)[^>]*>>", r"\1", text)
    text = re.sub(r"<<var;words=[^>]*>>", "someone", text)
    automaton, own = compile_template(TEMPLATES[label]), plain_words(text)
    assert matches(automaton, own) == [(0, len(own) - 1)]
    assert not matches(automaton, own[:60])
    assert not matches(automaton, plain_words(re.sub("(?i)in no event", "Not for use by banks. In no event", text)))


def test_quality_on_held_out_texts(spark):
    """Made-up prose against made-up junk with marks after each word."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        own = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(60)]
        rows.append((i, (" " if i % 3 else "$$$ ").join(own), "s", int(i % 3 > 0)))
    frame = spark.createDataFrame([*rows, (900, None, "s", 0), (901, "", None, 0), (902, "x", "s", 0)], SCHEMA)
    known = frame.where("doc_id < 200").select(F.col("doc_id").alias("id"), F.col("size").alias("label"))
    model = fit_quality(frame.select(F.col("doc_id").alias("id"), "text"), known)
    scores = {r.doc_id: r.quality_score for r in score_quality(frame, model).collect()}
    assert all((scores[i] >= 0.7) == bool(label) for i, _, _, label in rows if i >= 200)
    assert all(0 <= scores[i] <= 1 for i in (900, 901, 902))
    texts = [r.text for r in frame.where("text is not null").orderBy("doc_id").limit(40).collect()] + ["ok", "", "a", "ok"]
    alone = np.concatenate([raw_counts(pa.array([t])) for t in texts])
    assert (raw_counts(pa.array(texts)) == alone).all() and (raw_counts(pa.array(texts[::-1]))[::-1] == alone).all()
    empty = fit_quality(frame.select(F.col("doc_id").alias("id"), "text"), known.limit(0))
    assert score_quality(frame, empty).count() == frame.count()
