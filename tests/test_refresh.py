"""Refreshed map layers against layers made from all transcriptions."""

import datetime as dt

from pyspark.sql import functions as F

from quire.plans.exports import LAYERS, map_layers
from quire.plans.refresh import layers_refresh
from quire.sources.buckets import change_rows, read_buckets, rows_with_keys, save_buckets, saved_table
from tests.conftest import data_dir
from tests.traffic import shuffled_rows


def rows(df):
    return sorted(map(repr, df.drop("lon", "lat").collect()))


def test_refreshed_layers_equal_a_full_run(spark, scratch):
    tables, since = data_dir("sf0.001"), dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    report = {row["layer"]: row.asDict() for row in layers_refresh(spark, tables, since, scratch, bucket_rows=20).collect()}
    old = map_layers(spark, tables, spark.read.parquet(f"{tables}/ads.parquet").where(F.col("transcribed_at") < F.lit(since)), escape=True)
    new = map_layers(spark, tables, escape=True)
    for name, (key, _, _) in LAYERS.items():
        before, after = ({tuple(row[k] for k in key): row for row in state[name].drop("lon", "lat").collect()} for state in (old, new))
        assert rows(read_buckets(spark, f"{scratch}/{name}")) == rows(new[name])
        assert report[name] == {
            "layer": name, "n_before": len(before), "n_added": len(after.keys() - before.keys()), "n_removed": len(before.keys() - after.keys()),
            "n_changed": sum(before[k] != after[k] for k in before.keys() & after.keys()), "n_after": len(after)}
    assert report["ad_points"]["n_added"] and report["ad_points"]["n_changed"] and report["ads_per_town"]["n_changed"]

    folders = {name: saved_table(spark, f"{scratch}/{name}")["folders"] for name in LAYERS}
    for row in layers_refresh(spark, tables, since, scratch).collect():
        assert (row["n_added"], row["n_changed"], row["n_removed"]) == (0, 0, 0)
    assert folders == {name: saved_table(spark, f"{scratch}/{name}")["folders"] for name in LAYERS}


def test_a_change_rewrites_its_buckets_only(spark, scratch):
    table = spark.range(1000).withColumn("text", F.lit("old"))
    save_buckets(table, scratch, ["id"], bucket_rows=20)
    before = saved_table(spark, scratch)["folders"]
    changed = spark.createDataFrame([(3, "new"), (2000, "new")], "id long, text string")
    assert change_rows(changed, spark.createDataFrame([(4,)], "id long"), scratch) <= 3
    after = saved_table(spark, scratch)["folders"]
    assert sum(after.get(number) != folder for number, folder in before.items()) <= 3
    got = dict(map(tuple, read_buckets(spark, scratch).collect()))
    assert got == {i: "old" for i in range(1000) if i != 4} | {3: "new", 2000: "new"}
    assert [tuple(row) for row in rows_with_keys(changed.select("id").where("id = 3"), scratch).collect()] == [(3, "new")]
    assert change_rows(changed.where("false"), changed.select("id").where("false"), scratch) == 0


def test_saved_rows_are_found_without_a_shuffle(spark, scratch):
    save_buckets(spark.range(1000), scratch, ["id"], bucket_rows=100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_with_keys(spark.range(990, 1010), scratch)
        assert found.count() == 10
        assert shuffled_rows(found) == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_table_can_be_empty(spark, scratch):
    save_buckets(spark.range(0), scratch, ["id"])
    assert read_buckets(spark, scratch).collect() == []
    change_rows(spark.range(2), spark.range(0), scratch)
    change_rows(spark.range(0), spark.range(2), scratch)
    assert read_buckets(spark, scratch).collect() == []


def test_a_table_that_grows_gets_more_buckets(spark, scratch):
    save_buckets(spark.range(10), scratch, ["id"], bucket_rows=10)
    change_rows(spark.range(10, 200), spark.range(0), scratch)
    assert saved_table(spark, scratch)["buckets"] == 21
    assert sorted(row[0] for row in read_buckets(spark, scratch).collect()) == list(range(200))
