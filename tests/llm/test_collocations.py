"""Collocations against plain counting over small rows made up for these tests."""

import random
import re
from collections import Counter

from driftline.llm import collocations as mined
from driftline.llm.collocations import collocations


def by_counting(rows, least, kept, covered=80, longest=4):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        around[p[i:j]] = max(around[p[i:j]], a)
        for p, a in frequent.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if not around[p] or 100 * around[p] < covered * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:kept], 1):
            out.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def made_up_rows():
    """Made-up texts with fixed phrases, odd characters, nulls, repeats and one long text without a border."""
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "Éa", "ß", "日本", "don't", "x-y", "\xa0", *(f"w{i}" for i in range(30))]
    phrases = ["new york city hall", "of the", "a b c d e", "aa aa aa aa aa"]
    rows = []
    for i in range(400):
        parts = [rng.choice(phrases if rng.random() < 0.3 else words) for _ in range(rng.randint(0, 60))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!"]) for p in parts), rng.choice(["en", "EN", "fr", None, "und"])))
    return rows + [(None, "en"), ("", None), (" \n.", "de"), ("again and " * 30000, "en"), rows[3], rows[3]]


def collected(frame):
    return sorted(tuple(r) for r in frame.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, phrase int, a int").repartition(5)
    wanted = by_counting(rows, 5, 40)
    assert {len(r[2].split()) for r in wanted} >= {2, 3, 4}
    assert collected(collocations(frame, least=5, kept=40)) == wanted
    for name, small in {"ROW_ITEMS": 7, "ROWS_AT_ONCE": 3, "PHRASES_AT_ONCE": 5, "TALLY_ITEMS": 10, "FILTER_BITS": mined.PAGE_BITS, "BITS_EACH": 1}.items():
        monkeypatch.setattr(mined, name, small)
    assert collected(collocations(frame, least=5, kept=40)) == wanted


def test_few_tasks_describe_a_phrase(spark, monkeypatch):
    """Made-up texts: the same phrase stands in each of 40 tasks, among other words."""
    tables, stored = {}, mined.stored
    monkeypatch.setattr(mined, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    texts = spark.range(0, 40, 1, 40).selectExpr("concat('w', id, ' new york city') as text", "'en' as lang")
    assert [r.phrase for r in collocations(texts).collect()] == ["new york city"]
    for name in ("occurrences-1", "occurrences-2", "occurrences-3"):
        described = tables[name].where("phrase is not null").groupBy("phrase").count().collect()
        assert described and all(r["count"] < 10 for r in described)


def test_scores_are_exact_beyond_64_bits(spark):
    """Made-up counts whose products pass 64 bits."""
    n = 3 * 10**18 + 1
    row = spark.createDataFrame([(n, [n + 5, n], [n + 9, n])], "a long, starts array<long>, ends array<long>")
    found = row.select(mined._weakest_cut(2).alias("cut")).first().cut
    assert found.score == 2000000 * n // (2 * n + 14)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
