"""Review lists, trade regions and the codebook on small tables with known answers. All rows are made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from quire import schemas
from quire.plans import curation, history, runs
from quire.sources.store import read_published
from tests.conftest import data_dir
from tests.traffic import shuffled_rows


def test_suggestions_allow_one_letter(spark):
    ads = spark.createDataFrame(
        [(1, "Ann  Lee", None, "Salem"), (2, "ann lee", None, "salem"), (3, "Anne Lee", "Lee 1", "Salem"),
         (4, "Ann Lea", "Lea 2", "Salem"), (5, "Anna Lea", "Lea 3", "Salem"), (6, "Ann Lee", "Lee 4", "Lynn"),
         (7, "Ann Lee", "Lee 5; Lee 6", "Salem"), (8, "Patched", None, "Salem"), (9, None, None, "Salem"), (10, "B", None, "Old Town")],
        "record_id long, name string, name_id string, city string")
    people = spark.createDataFrame([("Ann Lee", "Lee 1", "Salem"), ("C", "C 1", "Salem"), ("", "D 1", None), ("C", "C 1", "New Town")],
                                   "name string, name_id string, city string")
    patches = spark.createDataFrame([(1, "Patched", "P 1", None)], "patch_id long, name string, name_id string, issued_at timestamp")
    aliases = spark.createDataFrame([("Old Town", "New Town")], "alias string, city string")
    got = {tuple(row) for row in curation.patch_suggestions_of(ads, people, patches, aliases).collect()}
    assert got == {("ann lee", "SALEM", "Lee 1", 0, 2, 2), ("ann lee", "SALEM", "Lea 2", 1, 2, 1), ("b", "NEW TOWN", "C 1", 1, 1, 1)}


def test_suggestions_compare_a_name_once_for_all_towns(spark):
    towns = spark.range(2000).select(F.format_string("Town %d", "id").alias("city"))
    ads = towns.limit(20).select(F.lit(1).alias("record_id"), F.lit("Submit Penridge").alias("name"), F.lit(None).cast("string").alias("name_id"), "city")
    people = towns.select(F.lit("Submit Penridg").alias("name"), F.concat(F.lit("P "), "city").alias("name_id"), "city")
    patches = spark.createDataFrame([], "patch_id long, name string, name_id string, issued_at timestamp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = curation.patch_suggestions_of(ads, people, patches, spark.createDataFrame([], "alias string, city string"))
        assert found.count() == 20
        assert 2000 < shuffled_rows(found) < 3 * 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_records_transcribed_once_are_not_shuffled_for_corrections(spark):
    ads = spark.range(3000).select(
        F.when(F.col("id") < 2990, F.col("id")).otherwise(F.col("id") - 2990).alias("record_id"),
        F.timestamp_seconds("id").alias("transcribed_at"),
        *[(F.col("id").cast("int") if name == "year" else F.lit("same")).alias(name) for name in schemas.AD_CONTENT])
    log = curation.corrections_of(ads)
    assert sorted(tuple(row)[0:1] + tuple(row)[2:] for row in log.collect()) == [(i, "year", str(i), str(2990 + i)) for i in range(10)]
    assert shuffled_rows(log) == 20


def square(x, y):
    return [[{"x": float(x + i), "y": float(y + j)} for i, j in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]]


def test_regions_need_a_shared_segment(spark):
    rows = [("A", [square(0, 0)], "Tailor", 1), ("B", [square(1, 0)], "Tailor", 2), ("C", [square(2, 1)], "Tailor", 4),
            ("D", [square(2, 0)], "Milliner", 8), ("E", [square(9, 9), square(3, 1)], "Tailor", 16), ("F", [square(0, 1)], None, None),
            ("G", None, "Tailor", 32)]
    towns = spark.createDataFrame(rows, "TOWN string, geometry array<array<array<struct<x: double, y: double>>>>, job_title string, n long")
    got = {row.city: tuple(row)[2:] for row in history.trade_regions_of(towns).collect()}
    assert got == {"A": ("A", 2, 3), "B": ("A", 2, 3), "C": ("C", 2, 20), "E": ("C", 2, 20), "D": ("D", 1, 8), "G": ("G", 1, 32)}


def test_codebook_counts(spark):
    table = spark.createDataFrame([("b", None, 1), ("a; c", None, 1), ("b", None, 2), ("a; c", None, None), (None, None, 3)],
                                  "text string, blank string, number int")
    facts = {row.column_name: tuple(row)[2:] for row in history.describe_columns(table, "t").collect()}
    assert facts == {"text": (1, 5, 1, 2, 2, 4, "a; c", 2), "blank": (2, 5, 5, 0, 0, None, None, None),
                     "number": (3, 5, 1, 3, None, None, None, None)}
    empty = history.describe_columns(table.limit(0), "t").collect()
    assert [tuple(row)[3:7] for row in sorted(empty, key=lambda row: row.position)] == [(0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, None)]


def test_codebook_of_the_tables(spark):
    folder = data_dir("sf0.001")
    got = {row.column_name: row for row in history.codebook(spark, folder).where("table_name = 'people'").collect()}
    cells = [(row.city or "").strip() for row in spark.read.parquet(f"{folder}/people.parquet").select("city").collect()]
    counts = Counter(cell for cell in cells if cell not in ("", "NA"))
    most = max(counts.values())
    row = got["city"]
    assert (row.n_rows, row.n_missing, row.n_distinct) == (len(cells), len(cells) - sum(counts.values()), len(counts))
    assert (row.top_value, row.top_n) == (min(city for city, n in counts.items() if n == most), most)


def test_curation_run_writes_the_lists_that_the_jobs_give(spark, scratch):
    folder = data_dir("sf0.001")
    jobs = {"correction_log": curation.correction_log, "impossible_links": curation.impossible_links,
            "patch_suggestions": curation.patch_suggestions, "geocode_review": curation.geocode_review}
    first = {row.output: row.row_count for row in runs.curation_run(spark, folder, scratch).collect()}
    assert len(first) == 7
    assert {row.output: row.row_count for row in runs.curation_run(spark, folder, scratch).collect()} == first
    for name, job in jobs.items():
        written, direct = read_published(spark, f"{scratch}/{name}"), job(spark, folder)
        assert written.columns == direct.columns
        assert written.exceptAll(direct).count() == 0 and written.count() == direct.count() == first[name]
