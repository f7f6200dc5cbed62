"""Ordered tables: numbers without gaps, and files that follow each other."""

from pyspark.sql import functions as F

from quire.operators.ordering import numbered_in_order


def test_files_in_order_of_their_names_give_the_whole_order(spark, scratch):
    hot = F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string"))
    table = spark.range(5000).repartition(7).select(F.when(F.col("id") % 11 > 0, hot).alias("town"), "id")
    order = [F.asc_nulls_last("town"), F.desc("id")]
    # So little data would otherwise end in one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_in_order(table, order).write.parquet(scratch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted({row[0] for row in spark.read.parquet(scratch).select("_metadata.file_path").distinct().collect()})
    assert len(files) > 1
    read = [tuple(row) for file in files for row in spark.read.parquet(file).coalesce(1).collect()]
    expected = sorted(((row["town"], row["id"]) for row in table.collect()), key=lambda row: (row[0] is None, row[0] or "", -row[1]))
    assert read == [(i, *row) for i, row in enumerate(expected, 1)]


def test_empty_table(spark):
    assert numbered_in_order(spark.range(0), [F.col("id")]).collect() == []
