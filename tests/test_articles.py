import datetime as dt

import pytest

from driftline.plans import articles
from tests.oracle import assert_same, data_dir, duck

KEYED = [
    (articles.article_extract, articles.ARTICLE_EXTRACT_SQL, ["page_id"]),
    (articles.article_watermark_cut, articles.WATERMARK_CUT_SQL, ["page_id"]),
    (articles.article_incremental_crawl, articles.INCREMENTAL_SQL, ["url"]),
    (articles.article_page_listing, articles.LISTING_SQL, ["pos"]),
    (articles.article_daily_count, articles.DAILY_COUNT_SQL, ["date"]),
    (articles.newest_titles_per_day, articles.NEWEST_TITLES_SQL, ["date", "rank"]),
    (articles.news_daily_digest, articles.DIGEST_SQL, ["date"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", KEYED, ids=[q.__name__ for q, _, _ in KEYED])
def test_keyed_against_sql(spark, sf, query, sql, key):
    root = data_dir(sf)
    assert_same(query(spark, root), duck(root, sql), key)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, crawled_at timestamp_ntz, list_line string, html string")


def test_extraction_edge_cases(spark):
    # Made-up pages for the test: missing blocks, stray white space, odd bylines.
    t = dt.datetime(2024, 3, 6, 8, 0)
    html_full = '<div class="article-head-title">\n  Zinc price hike </div><div id="article-view-content-div"><p>  one </p>\n<p>two\t</p></div>'
    rows = [
        (1, "u1", t, "Market | desk-01 | 2024-03-05 10:00", html_full),
        (2, "u2", t, "2024-03-05 10:00", "<p>orphan</p>"),
        (3, "u3", t, "Market | desk | date pending", '<div id="article-view-content-div"></div>'),
        (4, "u4", t, "2024.03.05", html_full),
        (5, "u5", t, None, html_full),
        (6, "u6", t, "a | b | 2024-02-30", html_full),
    ]
    got = {r.page_id: r for r in articles.extract_articles(_pages(spark, rows)).collect()}
    assert got[1].title == "Zinc price hike" and got[1].content == "one two" and got[1].date == dt.date(2024, 3, 5)
    assert got[2].title == "제목 없음" and got[2].content == "내용 없음" and got[2].date == dt.date(2024, 3, 5)
    assert got[3].content == "" and got[3].date is None
    assert got[4].date is None and got[5].date is None and got[6].date is None


def test_watermark_keeps_strictly_newer_and_persists_old_mark(spark):
    t = dt.datetime(2024, 1, 9)
    page = '<div class="article-head-title">t</div>'
    rows = [(1, "a", t, "2024-01-05", page), (2, "b", t, "2024-01-06", page), (3, "b", t + dt.timedelta(hours=1), "2024-01-06", page)]
    a = articles.extract_articles(_pages(spark, rows))
    strict = articles.watermark_cut(a, dt.date(2024, 1, 5)).collect()
    assert sorted(r.page_id for r in strict) == [2, 3]
    assert {r.new_watermark for r in strict} == {dt.date(2024, 1, 6)}
    inclusive = articles.watermark_cut(a, dt.date(2024, 1, 5), inclusive=True).collect()
    assert sorted(r.page_id for r in inclusive) == [1, 2]
    assert articles.watermark_cut(a, dt.date(2024, 2, 1)).count() == 0
