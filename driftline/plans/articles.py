"""Article store from crawled news pages: extraction, watermark cuts, store, listings and digests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions.text import article_body, article_title, byline_date, prefix
from driftline.schema import NO_CONTENT, NO_TITLE
from driftline.sources.tables import read_table

ARTICLE_COLUMNS = ["url", "date", "title", "content", "page_id"]
PRICE_MOVE_WORDS = ["price hike", "price cut"]


def extract_articles(pages: DataFrame) -> DataFrame:
    """Title, body text and article date of every crawled page (crawled_at kept for ordering)."""
    return pages.select(
        "url",
        byline_date("list_line").alias("date"),
        article_title("html", NO_TITLE).alias("title"),
        article_body("html", NO_CONTENT).alias("content"),
        "page_id",
        "crawled_at",
    )


def first_crawl_per_url(articles: DataFrame) -> DataFrame:
    """One row per url: the page crawled first (ties: smaller page_id)."""
    best = articles.groupBy("url").agg(
        F.min(F.struct("crawled_at", "page_id", "date", "title", "content")).alias("w")
    )
    return best.select("url", "w.date", "w.title", "w.content", "w.page_id", "w.crawled_at")


def article_extract(spark: SparkSession, root: str) -> DataFrame:
    """Extracted title, content and date of every crawled page."""
    return extract_articles(read_table(spark, root, "news_pages")).select(*ARTICLE_COLUMNS)


def article_store(spark: SparkSession, root: str) -> DataFrame:
    """The article store: one row per url from its first crawl (undated articles kept)."""
    return first_crawl_per_url(extract_articles(read_table(spark, root, "news_pages")))


def watermark_cut(articles: DataFrame, watermark, inclusive: bool = False) -> DataFrame:
    """Articles newer than the watermark plus the new watermark (max kept date, or the old one)."""
    w = watermark if isinstance(watermark, F.Column) else F.lit(watermark).cast("date")
    dated = articles.filter(F.col("date").isNotNull())
    if inclusive:
        kept = first_crawl_per_url(dated.filter(F.col("date") >= w))
    else:
        kept = dated.filter(F.col("date") > w)
    new_mark = F.coalesce(kept.select(F.max("date")).scalar(), w)
    return kept.select(*ARTICLE_COLUMNS, new_mark.alias("new_watermark"))


def default_watermark(articles: DataFrame) -> F.Column:
    """Thirty days before the newest article date: the cut a daily run with a month's backlog makes."""
    return F.date_sub(articles.select(F.max("date")).scalar(), 30)


def article_watermark_cut(spark: SparkSession, root: str, watermark: dt.date | None = None, inclusive: bool = False) -> DataFrame:
    """Extracted articles past the stored high-watermark, with the new watermark."""
    articles = extract_articles(read_table(spark, root, "news_pages"))
    w = watermark if watermark is not None else default_watermark(articles)
    return watermark_cut(articles, w, inclusive)


def new_articles(pages: DataFrame, watermark=None, existing_urls: DataFrame | None = None) -> DataFrame:
    """Articles to insert: dated after the watermark, not yet stored, first crawl per url."""
    a = extract_articles(pages).filter(F.col("date").isNotNull())
    if watermark is not None:
        a = a.filter(F.col("date") > (watermark if isinstance(watermark, F.Column) else F.lit(watermark).cast("date")))
    if existing_urls is not None:
        a = a.join(existing_urls.select("url").distinct(), on="url", how="left_anti")
    return first_crawl_per_url(a)


def article_incremental_crawl(spark: SparkSession, root: str, watermark: dt.date | None = None) -> DataFrame:
    """Articles an incremental crawl adds to an empty store (no watermark: every dated page)."""
    return new_articles(read_table(spark, root, "news_pages"), watermark).select(*ARTICLE_COLUMNS)


def page_listing(articles: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the article list, newest first (NULL dates last, then url), with total count.

    The first page·size rows come from a distributed top-k (TakeOrderedAndProject); only that
    bounded slice is numbered.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be >= 1")
    order = [F.col("date").desc_nulls_last(), F.col("url").asc()]
    top = articles.orderBy(*order).limit(page * size)
    w = Window.orderBy(*order)
    numbered = top.withColumn("pos", F.row_number().over(w).cast("long")).filter(F.col("pos") > (page - 1) * size)
    total = articles.select(F.count(F.lit(1))).scalar()
    content = F.coalesce(F.col("content"), F.lit(NO_CONTENT))
    preview = F.when(F.length(content) > 120, F.concat(prefix(content, 120), F.lit("..."))).otherwise(content)
    return numbered.select(
        "pos", "url", "date", F.coalesce("title", F.lit(NO_TITLE)).alias("title"), preview.alias("preview"), total.alias("total")
    )


def article_page_listing(spark: SparkSession, root: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the article list with previews and the total count."""
    return page_listing(article_store(spark, root), page, size)


def article_daily_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored articles per article date."""
    a = article_store(spark, root).filter(F.col("date").isNotNull())
    return a.groupBy("date").agg(F.count(F.lit(1)).alias("n_articles"))


def newest_titles(articles: DataFrame, n: int = 6, width: int = 20) -> DataFrame:
    w = Window.partitionBy("date").orderBy(F.col("crawled_at").desc(), F.col("url").asc())
    ranked = articles.filter(F.col("date").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("date", "rank", "url", prefix("title", width).alias("short_title"))


def newest_titles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The six newest article titles per date, cut to twenty characters."""
    return newest_titles(article_store(spark, root))


def daily_digest(articles: DataFrame) -> DataFrame:
    a = articles.filter(F.col("date").isNotNull())
    low = F.lower(F.col("title"))
    moves = F.lit(False)
    for word in PRICE_MOVE_WORDS:
        moves = moves | low.contains(word)
    counts = a.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count_if(F.col("title") == NO_TITLE).alias("n_untitled"),
        F.count_if(F.col("content") == NO_CONTENT).alias("n_no_content"), F.count_if(moves).alias("n_price_moves"),
    )
    titles = newest_titles(articles).groupBy("date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "short_title"))), lambda s: s["short_title"]).alias("titles")
    )
    j = counts.join(titles, on="date", how="left")
    return j.select("date", "n_articles", "n_untitled", "n_no_content", "titles", "n_price_moves")


def news_daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per article date: counts, untitled and empty pages, newest titles and price-move keyword hits."""
    return daily_digest(article_store(spark, root))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results.

_TRIM = r"regexp_replace({x}, '^[\s\x0B\x85\p{{Z}}]+|[\s\x0B\x85\p{{Z}}]+$', '', 'g')"
EXTRACT_SQL = rf"""SELECT url,
  CASE WHEN regexp_matches(w, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime(w, '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN contains(html, '<div class="article-head-title">')
       THEN {_TRIM.format(x="regexp_extract(html, '(?s)<div class=\"article-head-title\">(.*?)</div>', 1)")} ELSE '{NO_TITLE}' END AS title,
  CASE WHEN contains(html, '<div id="article-view-content-div">')
       THEN array_to_string(list_transform(regexp_extract_all(regexp_extract(html, '(?s)<div id="article-view-content-div">(.*?)</div>', 1), '(?s)<p(?:\s[^>]*)?>(.*?)</p>', 1), lambda p: {_TRIM.format(x="p")}), ' ')
       ELSE '{NO_CONTENT}' END AS content,
  page_id, crawled_at
FROM (SELECT *, string_split_regex({_TRIM.format(x="CASE WHEN len(string_split(list_line, '|')) >= 3 THEN string_split(list_line, '|')[3] ELSE list_line END")}, '\s+')[1] AS w
      FROM news_pages)"""

STORE_SQL = f"""SELECT url, w.date AS date, w.title AS title, w.content AS content, w.p AS page_id, w.c AS crawled_at
FROM (SELECT url, min({{'c': crawled_at, 'p': page_id, 'date': date, 'title': title, 'content': content}}) AS w FROM ({EXTRACT_SQL}) GROUP BY url)"""

ARTICLE_EXTRACT_SQL = f"SELECT url, date, title, content, page_id FROM ({EXTRACT_SQL})"

WATERMARK_CUT_SQL = f"""WITH a AS ({EXTRACT_SQL}), w AS (SELECT max(date) - INTERVAL 30 DAY AS w FROM a),
k AS (SELECT a.* FROM a, w WHERE a.date > w.w)
SELECT url, date, title, content, page_id, coalesce((SELECT max(date) FROM k), (SELECT CAST(w AS DATE) FROM w)) AS new_watermark FROM k"""

INCREMENTAL_SQL = f"""SELECT url, w.date AS date, w.title AS title, w.content AS content, w.p AS page_id
FROM (SELECT url, min({{'c': crawled_at, 'p': page_id, 'date': date, 'title': title, 'content': content}}) AS w
      FROM ({EXTRACT_SQL}) WHERE date IS NOT NULL GROUP BY url)"""

LISTING_SQL = f"""WITH a AS ({STORE_SQL})
SELECT * FROM (SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, url) AS pos, url, date, coalesce(title, '{NO_TITLE}') AS title,
  CASE WHEN length(coalesce(content, '{NO_CONTENT}')) > 120 THEN substring(coalesce(content, '{NO_CONTENT}'), 1, 120) || '...' ELSE coalesce(content, '{NO_CONTENT}') END AS preview,
  (SELECT count(*) FROM a) AS total FROM a) WHERE pos <= 10"""

DAILY_COUNT_SQL = f"SELECT date, count(*) AS n_articles FROM ({STORE_SQL}) WHERE date IS NOT NULL GROUP BY date"

NEWEST_TITLES_SQL = f"""SELECT date, CAST(rank AS INTEGER) AS rank, url, substring(title, 1, 20) AS short_title
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY crawled_at DESC, url) AS rank FROM ({STORE_SQL}) WHERE date IS NOT NULL) WHERE rank <= 6"""

DIGEST_SQL = f"""WITH a AS ({STORE_SQL}), t AS ({NEWEST_TITLES_SQL})
SELECT a.date, count(*) AS n_articles, count(*) FILTER (WHERE title = '{NO_TITLE}') AS n_untitled,
  count(*) FILTER (WHERE content = '{NO_CONTENT}') AS n_no_content,
  (SELECT list(short_title ORDER BY rank) FROM t WHERE t.date = a.date) AS titles,
  count(*) FILTER (WHERE contains(lower(title), 'price hike') OR contains(lower(title), 'price cut')) AS n_price_moves
FROM a WHERE a.date IS NOT NULL GROUP BY a.date"""

ARTICLE_STORE_SQL = f"SELECT url, date, title, content, page_id FROM ({STORE_SQL})"
