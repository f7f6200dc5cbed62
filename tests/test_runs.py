from quire.plans import points, runs, towns
from quire.sources.store import read_published
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_cleaning_run_outputs_equal_standalone_jobs(spark, scratch):
    root = data_dir("sf0.001")
    counts = {r.output: r.row_count for r in runs.cleaning_run(spark, root, scratch).collect()}
    jobs = {"ads_per_town": towns.ads_per_town, "top_title_per_town": towns.top_title_per_town,
            "directory_points": points.directory_points, "ad_points": points.ad_points,
            "person_points": points.person_points}
    assert set(counts) == set(jobs)
    for name, job in jobs.items():
        written = read_published(spark, f"{scratch}/{name}")
        assert written.count() == counts[name]
        assert spark_rows(written) == spark_rows(job(spark, root)), name


def test_rerun_replaces_outputs(spark, scratch):
    root = data_dir("sf0.001")
    first = {r.output: r.row_count for r in runs.cleaning_run(spark, root, scratch).collect()}
    second = {r.output: r.row_count for r in runs.cleaning_run(spark, root, scratch).collect()}
    assert first == second


def test_report_statistics_agree_with_the_single_reports(spark):
    from quire.plans import ads, reports

    root = data_dir("sf0.001")
    stats = runs.report_statistics(spark, root)
    by_name = {}
    for row in stats.collect():
        by_name.setdefault(row.statistic, []).append(row)
    assert {r.category: r.value for r in by_name["title_frequency"]} == \
        {r.job_title: float(r.n) for r in ads.title_frequency(spark, root).collect()}
    density = {r.grid_index: r.value for r in by_name["age_ad_density"]}
    single = {r.grid_index: r.density for r in reports.age_ad_density(spark, root).collect()}
    assert density.keys() == single.keys()
    assert all(abs(density[k] - single[k]) < 1e-12 for k in single)
    summary = reports.age_summary(spark, root).first().asDict()
    assert {r.category: r.value for r in by_name["age_summary"]} == summary
