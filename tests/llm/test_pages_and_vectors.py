"""Operators on pages and embeddings against plain Python over small rows made up for these tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm.embedding_dedup import near_vectors
from driftline.llm.main_text import main_text, page_blocks
from driftline.llm.vector_search import top_matches
from driftline.llm.warc import page_of, read_archives, record_uri, write_archives

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + 0.12 * rng.standard_normal(16) * (i % 5)], i % 2) for i in range(200)]
    rows += [(500, rows[3][1], 1), (501, None, 1), (502, [], 1), (503, [0.0] * 16, 1), (504, [math.nan] * 16, 1), (505, [None] * 16, 1), (506, rows[3][1], None), (507, [math.inf, *rows[3][1][1:]], 1)]
    return spark.createDataFrame(rows, VECTORS).repartition(3), rows


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("block", [1024, 4])
def test_near_vectors_equal_all_pairs(vectors, monkeypatch, block):
    import driftline.llm.embedding_dedup as dedup

    monkeypatch.setattr(dedup, "BLOCK", block)
    frame, rows = vectors
    good = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, v, label in rows if usable(v) and any(v) and label is not None}
    links = {i: {j for j in good if j != i and good[i][1] == good[j][1] and good[i][0] @ good[j][0] >= 0.98} for i in good}
    part = {i: i for i, *_ in rows}
    for _ in rows:
        part = {i: min([part[i], *(part[j] for j in links.get(i, ()))]) for i in part}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()}
    assert found == {i: (len(links.get(i, ())), part[i], part[i] == i) for i in part}


@pytest.mark.parametrize("block,shard_blocks,asked", [(1024, 64, 256), (8, 3, 2)])
def test_top_matches_equal_all_scores(vectors, monkeypatch, block, shard_blocks, asked):
    import driftline.llm.vector_search as search

    for name, size in (("BLOCK", block), ("SHARD_BLOCKS", shard_blocks), ("QUERIES", asked)):
        monkeypatch.setattr(search, name, size)
    frame, rows = vectors
    whole = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v, _ in rows if usable(v)}
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_matches(frame, F.col("vec_id") % 100 == 0, k=7).collect()}
    expected = {}
    for q in (i for i in whole if i % 100 == 0):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:7]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(order)}
    assert found == expected


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0], 1)], VECTORS)
    assert [(r.vec_id, r.score) for r in top_matches(few, F.col("vec_id") == 0).collect()] == [(1, 1 << 20)]
    none = spark.createDataFrame([], VECTORS)
    assert top_matches(none, F.lit(True)).count() == near_vectors(none).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>é " * 400
    rows = [(1, "http://a/x y", long), (5, "http://b", long), (3, None, long), (-7, "u", "short"), (8, "u", "short"), (9, "v", None), (10, "v", ""), (None, "w", "no id"), (11, "z", "<b>" * 200000)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    runs = []
    for run in ("one", "two"):
        folder = f"{scratch_dir}/{run}"
        manifest = write_archives(frame.repartition(len(run) + len(runs)), folder, shard_bytes=4000, file_bytes=500)
        runs.append({f: open(f"{folder}/{f}", "rb").read() for f in (r.file for r in manifest.collect())})
        found = {r.page_id: r for r in read_archives(manifest, folder).collect()}
    assert runs[0] == runs[1] and len(runs[0]) > 1
    for i, _, text in rows:
        data = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = i in (1, 3)
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert found[i].payload is None if revisit else bytes(found[i].payload) == data
    assert all(page_of(record_uri(i)) == i for i in (0, -1, 2**63 - 1, -(2**63), None))


def test_main_text_by_markup(spark):
    pages = {
        1: '<html><head><title>T</title></head><body><nav>Menu</nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p><b>x<br><p>one\n two</p><div class="comments">bad</div><ul><li>l1<li>l2</ul></article><footer>f</footer>',
        2: "<article><p>cut off here <a hre",
        3: None,
        4: "plain &lt;text&gt;<script>var t='</p>'</script> more",
        5: "<p>a</b></i></p></div><form>no</form><!-- c --><p>z",
    }
    frame = spark.createDataFrame([(i, f"http://h{i}/", x) for i, x in pages.items()], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(frame).collect()}
    assert found == {1: "A & B\nx\none two\nl1\nl2", 2: "cut off here", 3: "", 4: "plain <text> more", 5: "a\nz"}


def test_passages_shared_by_a_host_are_dropped_outside_articles(spark):
    """Made-up pages without an article element that share a long line, and copies of one of them."""
    line = " ".join(f"shared{i}" for i in range(20))
    rows = [(i, f"http://host/{i}", f"<div>{line}</div><div>only{i} here " + " ".join(f"w{i}x{j}" for j in range(15)) + "</div>") for i in range(3)]
    rows += [(10, "http://host/copy", rows[0][2]), (11, "http://other/1", f"<div>{line}</div>"), (12, "http://host/article", f"<article>{line}</article>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].startswith(f"only{i} here") for i in range(3)) and found[10] == found[0]
    assert found[11] == found[12] == line


def test_near_copies_keep_their_text(spark):
    """Made-up pages without an article element: two versions of one text, and a line that other pages have too."""
    line = " ".join(f"menu{i}" for i in range(15))
    body = {k: " ".join(f"{k}{i}" for i in range(90)) for k in "abc"}
    pages = [("a", "1 May"), ("a", "2 June"), ("b", "3 May"), ("c", "4 May")]
    rows = [(i, "http://h/", f"<p>{line}</p><p>{body[k]}</p><p>{day}</p>") for i, (k, day) in enumerate(pages)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{body[k]}\n{day}" for i, (k, day) in enumerate(pages)}
    alone = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows[:2], "page_id long, url string, html string")).collect()}
    assert alone == {i: f"{line}\n{body[k]}\n{day}" for i, (k, day) in enumerate(pages[:2])}


def test_layout_names_do_not_hide_main_text():
    """Made-up pages with class names that blog themes use."""
    page = '<body class="home right-sidebar"><div class="site_header">menu</div><article class="post comments"><header class="entry-header">Title</header><p>Text</p><div class="x share">Share</div></article></body>'
    assert page_blocks(page) == [("Title", True), ("Text", True)]
    assert page_blocks('<body class="sidebar"><div class="no-sidebar">Text</div>') == [("Text", False)]
