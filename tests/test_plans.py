"""Physical plans: Python runs only where a job needs it, and nothing funnels into one partition."""

import pytest

from quire.plans import ads, people, points, reports, towns
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    ads.titles_long, ads.title_frequency, ads.city_frequency, ads.marker_classes, ads.career_spans,
    ads.ad_link_audit, ads.unmatched_patches, ads.title_variants, people.person_ages,
    people.first_marriages, people.marriages_all, people.parse_partial_dates, people.person_ad_links,
    people.people_with_images, towns.place_keys, towns.title_counts_by_town, towns.title_rank_by_town,
    towns.town_fill_classes, towns.towns_wkt_export, points.merged_directory, points.directory_ad_matches,
    reports.which_came_first, reports.approx_age_summary,
]

# Plans that may gather rows into one partition, and why that is bounded.
SINGLE_PARTITION_OK = {
    "town_count_scale": "one row per town of the state",
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def funnels(text: str) -> list[str]:
    """Single-partition exchanges other than the final step of a global aggregate.

    A global aggregate sends one partial row per task to one partition,
    which is bounded; anything else would gather whole data in one task.
    """
    lines = text.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_and_no_single_partition(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    if job.__name__ not in SINGLE_PARTITION_OK:
        assert funnels(text) == []


def test_scans_are_pruned_and_filtered(spark):
    text = plan_text(points.merged_directory(spark, data_dir("sf0.001")))
    assert "StringContains(city,Harborton)" in text
    assert "additional_details" not in text
