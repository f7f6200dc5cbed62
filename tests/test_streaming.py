import datetime as dt

from quire import schemas
from quire.plans.ads import current_ads_of
from quire.sources.buckets import saved_table
from quire.streaming.ingest import ingest_ads, maintain_counts, title_contributions


def ad(record_id, minute, title, city="Harborton"):
    """An invented transcription row."""
    ts = dt.datetime(2020, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
    return (record_id, "Ann Test", title, None, city, "MA", None, None, None, None, None, 1830, None,
            f"Test {record_id}", f"Test {record_id}", ts)


BATCHES = [
    [ad(1, 5, "Milliner"), ad(2, 5, "dressmaker; Tailor")],
    [ad(1, 9, "Tailoress"), ad(3, 1, " NA ")],
    # Late: an older version of record 1 and an exact re-send of record 2.
    [ad(1, 2, "Milliner"), ad(2, 5, "dressmaker; Tailor")],
]


def write_batches(spark, folder, batches):
    """Append one file per batch to the source folder, as arriving files would."""
    for rows in batches:
        spark.createDataFrame(rows, schemas.ADS).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_restart_and_late_rows(spark, scratch):
    source = f"{scratch}/source"
    write_batches(spark, source, BATCHES[:2])
    ingest_ads(spark, source, f"{scratch}/state", max_files_per_trigger=1)
    write_batches(spark, source, BATCHES[2:])
    current = ingest_ads(spark, source, f"{scratch}/state", max_files_per_trigger=1)
    expected = current_ads_of(spark.createDataFrame([r for b in BATCHES for r in b], schemas.ADS))
    assert sorted(current.collect()) == sorted(expected.collect())
    folders = saved_table(spark, f"{scratch}/state/table")["folders"]
    # What came last was old or known, so nothing was written.
    write_batches(spark, source, BATCHES[2:])
    ingest_ads(spark, source, f"{scratch}/state")
    assert saved_table(spark, f"{scratch}/state/table")["folders"] == folders
    write_batches(spark, source, [[ad(3, 30, "Tailor")]])
    titles = {row.record_id: row.job_title for row in ingest_ads(spark, source, f"{scratch}/state").collect()}
    assert titles == {1: "Tailoress", 2: "dressmaker; Tailor", 3: "Tailor"}


def test_counts_withdraw_superseded(spark, scratch):
    source = f"{scratch}/source"
    write_batches(spark, source, BATCHES)
    stream = spark.readStream.schema(schemas.ADS).option("maxFilesPerTrigger", 1).parquet(source)
    counts = maintain_counts(spark, title_contributions(stream), f"{scratch}/state")
    got = {r.value: r.n for r in counts.collect()}
    assert got == {"Tailoress": 1, "Dressmaker": 1, "Tailor": 1, None: 1}


def test_stream_counts_equal_batch_counts(spark, scratch):
    from quire.plans.ads import title_frequency
    from quire.plans.towns import counts_per_key
    from quire.streaming.ingest import title_counts_stream, town_counts_stream
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    titles = {r.job_title: r.n for r in title_counts_stream(spark, root, f"{scratch}/titles").collect()}
    assert titles == {r.job_title: r.n for r in title_frequency(spark, root).collect()}
    towns = {r.city: r.number for r in town_counts_stream(spark, root, f"{scratch}/towns").collect()}
    assert towns == {r.place_key: r.number for r in counts_per_key(spark, root).collect()}
