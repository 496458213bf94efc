from driftline.functions.numeric import parse_decimal


def test_unusual_white_space_is_trimmed(spark):
    """Numbers made up for this test, with line ends and spaces beyond ASCII around them."""
    texts = ["5\u0085", "  7.5 ", " 1e3", "1 2", "\u0085", "８"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_decimal("t").alias("v")).orderBy("i").collect()
    assert [r.v for r in found] == [5.0, 7.5, 1000.0, None, None, None]
