"""Every campaign paired with every subscriber."""

from collections import Counter

from pingcast.operators.campaigns import match_everyone


def test_all_pairs_come_out_with_repeats_and_nulls(spark):
    campaigns = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "name string, n int")
    clients = ["x", "x", None, "y", "z"]
    pairs = match_everyone(campaigns, spark.createDataFrame([(c,) for c in clients], "client_id string"), block=2)
    assert pairs.columns == ["name", "n", "client_id"]
    assert Counter(map(tuple, pairs.collect())) == Counter((*c, s) for c in [("a", 1), ("a", 1), (None, 2)] for s in clients)


def test_the_product_takes_little_room_on_disk(spark, tmp_path):
    # Filtered, so that Spark takes the campaigns for the larger side.
    campaigns = spark.range(200_000).where("id < 40").selectExpr("sha2(string(id), 256) AS text")
    match_everyone(campaigns, spark.range(40_000).selectExpr("sha2(string(id), 256) AS client_id")).write.parquet(f"{tmp_path}/pairs")
    size = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    # The ids are 64 bytes long and come 40 times. Each of the four parts of the campaigns has them once in its files.
    assert size < 5 * 64 * 40_000
