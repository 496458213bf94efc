import datetime as dt

from driftline.plans import history
from tests.oracle import assert_same, data_dir, duck

KEY = ["market_id", "date", "feature_name"]


def test_known_indicators_against_sql(spark):
    root = data_dir("odd")
    assert_same(history.known_indicators(spark, root), duck(root, history.KNOWN_INDICATORS_SQL), KEY)


def test_revisions_count_from_the_day_they_were_fetched(spark):
    """Deliveries made up for this test: a revision, a withdrawn value and a value dated ahead."""

    def day(n):
        return dt.date(2024, 1, n)

    def row(obs, fetched, batch, text, rank=1):
        return (1, "f", day(obs), text, rank, batch, dt.datetime(2024, 1, fetched, 12))

    rows = [row(1, 2, 1, "1"), row(3, 3, 2, "3"), row(3, 5, 3, "3.5"), row(3, 7, 4, ""), row(9, 4, 5, "9"), row(1, 8, 6, "2", 2), row(1, 9, 6, "1.5", 1)]
    obs = spark.createDataFrame(rows + rows[:2], "market_id long, feature_name string, obs_date date, value_text string, source_rank int, batch_id long, fetched_at timestamp_ntz")
    dates = spark.createDataFrame([(1, day(n)) for n in range(1, 11)], "market_id long, date date")
    found = {(r.feature_name, r.date.day): (r.value, r.obs_date and r.obs_date.day) for r in history.values_known_on(dates, obs, ["f", "g"]).collect()}
    assert [found["f", n] for n in range(1, 11)] == [(None, None), (1, 1), (3, 3), (3, 3), (3.5, 3), (3.5, 3), (1, 1), (2, 1), (9, 9), (9, 9)]
    assert {v for (name, _), v in found.items() if name == "g"} == {(None, None)}
