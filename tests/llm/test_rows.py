import corpus_pipeline

LONG = " ".join(f"w{i}" for i in range(60))


def test_stages_decide_by_row(spark, scratch):
    # The credential is made up for the test.
    item, secret = " ".join(f"item{i}" for i in range(20)), "password = hunter2hunter2"
    given = [(1, LONG), (1, LONG), (None, LONG), (None, "no id"), (None, "no id"), (2, "one text"), (2, f"other text, {secret}"),
             (None, f"lost {secret}"), (3, item), (3, "namesake of a leak"), (None, f"{item} again")]
    docs = spark.createDataFrame([(*row, "web") for row in given], "doc_id long, text string, source string")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.mask_secrets):
        docs = stage(spark, docs, scratch)
    assert sorted(map(tuple, docs.select("doc_id", "text").collect()), key=str) == sorted(
        [(1, LONG), (None, "no id"), (2, "one text"), (2, "other text, <secret>"), (None, "lost <secret>"),
         (3, "namesake of a leak")], key=str)
