from panelcast.functions.timeparts import hour_from_text
from panelcast.models.binning import quantile_edges


def test_edges_of_every_feature_in_order(spark):
    df = spark.createDataFrame([(float(x), None, x % 2) for x in range(5)], "a double, `all null` double, c int")
    assert quantile_edges(df, ["c", "all null", "a"], max_bins=5) == [[0.0, 1.0], [], [0.0, 1.0, 2.0, 3.0]]
    assert quantile_edges(df.where("a < 0"), ["a", "c"]) == [[], []]


def test_hours_with_leading_zeros_and_out_of_range(spark):
    texts = ["007", "024", "24:00", "25", "0", "00:00", "", "99999999999", "-1", "19", "20 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(hour_from_text("t").alias("h")).collect()
    assert [r["h"] for r in rows] == [7, 24, 24, None, 0, 0, None, None, None, 19, 20]


def test_edges_stay_within_the_rank_error(spark):
    # 1009 is prime, so the values are well mixed over many partitions of unequal content.
    df = spark.range(100_000, numPartitions=13).selectExpr("CAST(id * 1009 % 100000 AS DOUBLE) AS a", "CAST(id AS DOUBLE) AS b")
    for edges in quantile_edges(df, ["a", "b"]):
        assert len(edges) == 254
        assert all(abs(edge - 100_000 * k / 255) <= 2 * 100_000 / 2000 + 1 for k, edge in enumerate(edges, 1))
