"""Main text of web pages: article markup first, then passages that a host's pages share.

Blocks in menus, headers, footers, sidebars, notices, adverts, forms and comments are dropped by
their markup, and blocks inside an article element are kept whole.  Other text is held against
the other pages of its host: its word suffixes are put in order by their first words, which brings
shared passages together, and words under a long shared passage are dropped as boilerplate.  Near-copies of a
page count as one page, so a dated or printed version doesn't erase the text it repeats.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.minhash import near_duplicates
from driftline.llm.storage import stored
from driftline.llm.tokens import mix, words

#: Words that two pages of a host must share in a row for them to count as boilerplate.
SHARED_WORDS = 12

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold no main text, and whole class names, ids and roles that say the same.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "iframe", "object", "head"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "footer", "sidebar", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share", "social", "related", "comment", "comments", "disqus", "complementary", "contentinfo"}
ASIDE_NAMES |= {"site-header", "site-footer", "site-navigation", "main-header", "main-footer", "main-menu", "main-nav", "main-navigation", "main-sidebar", "nav-menu", "widget-area", "ad-banner", "ad-container", "ad-slot", "cookie-banner", "cookie-consent", "cookie-notice", "newsletter-signup", "share-buttons", "social-links", "social-share", "related-posts", "related-articles", "comment-list", "comments-area"}
#: Elements around main text, whose names tell of the page's layout.
FRAMES = {"html", "body", "main", "article"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """Blocks of text outside side matter, in page order, and whether each is inside an article."""
    blocks: list[tuple[str, bool]] = []
    text: list[str] = []
    open_: list[tuple[str, bool, bool]] = []  # open elements with what held before them
    counts: dict[str, int] = {}
    aside = article = False

    def end_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            blocks.append((block, article))
        text.clear()

    def close_from(i: int) -> tuple[bool, bool]:
        for name, _, _ in open_[i:]:
            counts[name] -= 1
        before = open_[i][1:]
        del open_[i:]
        return before

    at = 0
    for mark in _MARKUP.finditer(page):
        if not aside:
            text.append(page[at : mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if name in VOID:
            text.append(" ")
        if not name or name in VOID:
            continue
        if name not in INLINE:
            end_block()
        if mark[2]:
            if counts.get(name):
                aside, article = close_from(max(i for i, e in enumerate(open_) if e[0] == name))
            continue
        if name not in INLINE and counts.get("p"):  # a new block ends an open paragraph
            i = len(open_) - 1
            while open_[i][0] in INLINE:
                i -= 1
            if open_[i][0] == "p":
                aside, article = close_from(i)
        open_.append((name, aside, article))
        counts[name] = counts.get(name, 0) + 1
        named = {w for found in _NAMES.findall(mark[4]) for w in "".join(found).lower().replace("_", "-").split()}
        aside = aside or (name in ASIDE and not (name == "header" and article)) or (name not in FRAMES and not ASIDE_NAMES.isdisjoint(named))
        article = article or name in ("article", "main") or any("main" in w.split("-") for w in named)
    if not aside:
        text.append(page[at:])
    end_block()
    return blocks


def shared_windows(blocks: list[str]) -> np.ndarray:
    """Hash of every run of ``SHARED_WORDS`` words in the joined blocks, by its first word."""
    hashes = words(pa.array([" ".join(blocks)])).hashes
    n = max(len(hashes) - SHARED_WORDS + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(SHARED_WORDS):
        out = mix(out * np.uint64(3) + hashes[j : j + n])
    return out.view(np.int64)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            pages = [page_blocks(x or "") for x in part.column("html").to_pylist()]
            loose = [shared_windows([b for b, inside in page if not inside]) for page in pages]
            columns = [[[b for b, _ in page] for page in pages], [[inside for _, inside in page] for page in pages], [list(x) for x in loose]]
            kinds = pa.list_(pa.string()), pa.list_(pa.bool_()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["html"]).columns, *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", "url", "host", "blocks", "inside", "windows"])


def unique_runs(blocks: list[str], inside: list[bool], windows: np.ndarray, shared: set[int]) -> list[str]:
    """Blocks without the words that shared passages cover; article blocks stay whole."""
    covered = np.zeros(len(windows) + SHARED_WORDS, bool)
    for i in np.flatnonzero([w in shared for w in windows.tolist()]):
        covered[i : i + SHARED_WORDS] = True
    out, at = [], 0
    for block, kept in zip(blocks, inside):
        if kept:
            out.append(block)
            continue
        own = block.split(" ")
        rest = [w for w, c in zip(own, covered[at : at + len(own)]) if not c] if covered.any() else own
        at += len(own)
        if rest:
            out.append(" ".join(rest))
    return out


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for row in batch.select(["blocks", "inside", "windows", "shared"]).to_pylist():
            blocks = row["blocks"]
            if row["shared"]:
                blocks = unique_runs(blocks, row["inside"], np.array(row["windows"], np.int64), set(row["shared"]))
            texts.append("\n".join(blocks))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def shared_passages(loose: DataFrame) -> DataFrame:
    """Runs of words that different pages of a host share, by page: ``host, print, shared``.

    ``loose`` has a row for every page with ``host``, ``print`` (hash of its loose text), ``windows`` and ``text``.
    """
    suffixes = loose.select("host", "print", F.explode("windows").alias("window"))
    repeated = suffixes.groupBy("host", "window").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a <> b").select("host", "window")
    found = stored(suffixes.join(repeated, ["host", "window"]).distinct(), "passages")
    texts = loose.join(found.select("print").distinct(), "print", "left_semi").groupBy("print").agg(F.min("text").alias("text"))
    page = near_duplicates(texts, "print").select("print", F.col("component_id").alias("page"))
    found = found.join(page, "print")
    apart = found.groupBy("host", "window").agg(F.min("page").alias("a"), F.max("page").alias("b")).where("a <> b").select("host", "window")
    return found.join(apart, ["host", "window"]).groupBy("host", "print").agg(F.collect_set("window").alias("shared"))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: ``id_column, url_column, text, n_chars``.

    Character references are decoded, white space within a block becomes one space, blocks are joined
    by one line feed.  Null and empty pages have an empty text.  Pages of one host whose loose text is
    equal or nearly so (80 % of all runs of five words) count as one page, so copies of a page don't erase
    each other.  Pages without a URL form a host of their own.  Rows that repeat an id come out as often as they came in.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    parsed = stored(source.mapInArrow(_parse, f"id {kind}, url string, host string, blocks array<string>, inside array<boolean>, windows array<long>"), "blocks")
    parsed = parsed.withColumn("print", F.when(F.size("windows") > 0, F.xxhash64("windows")))

    # Pages without loose text have nothing to look up, so they are not shuffled.
    settled = parsed.where("print is null").withColumn("shared", F.lit(None).cast("array<long>"))
    loose = parsed.where("print is not null")
    if not loose.isEmpty():
        text = F.array_join(F.filter("blocks", lambda _, i: ~F.get("inside", i)), " ")
        settled = settled.unionByName(loose.join(shared_passages(loose.withColumn("text", text)), ["host", "print"], "left"))
    cleaned = settled.mapInArrow(_clean, f"id {kind}, url string, text string")
    return cleaned.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))
