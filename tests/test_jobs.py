import pytest

from driftline.plans import prices


def test_schema_check_reports_missing(spark):
    df = spark.createDataFrame([(1, 2.0)], "market_id long, price_standard double")
    rows = {r.column_name: r for r in prices.schema_report(df).collect()}
    assert rows["market_id"].present and not rows["price_ts"].present and not rows["market_id"].ok
    with pytest.raises(ValueError):
        prices.require_columns(df)
