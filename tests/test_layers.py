"""Point layers, geocode cache and town checks on a few invented records with known answers."""

import datetime as dt
import html

import pytest

from quire import schemas
from quire.plans import identity, points, reports, towns
from quire.sources import geocode_cache
from quire.sources.shapefile import decode_polygons
from quire.sources.store import publish, read_published

LINK = "http://img/1"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder of small tables, all invented."""
    folder = str(tmp_path_factory.mktemp("tables"))
    when = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

    def ad(record_id, name, title, city, address=None, key=None, ad_id=None):
        return (record_id, name, title, address, city, "MA", None, None, None, None, "The <Sun>", 1830, None, ad_id, key, when)

    square = [[[(0.0, 0.0), (0.0, 9.0), (9.0, 9.0), (9.0, 0.0), (0.0, 0.0)]]]
    rows = {
        "ads": [ad(1, "Ann & Co", "Milliner", "Harborton", "1 Elm St", "Ann1", "Ann 1"), ad(2, "Bea", "Tailor", "Eastham", None, "Bea1; Ann1"),
                ad(3, "Cat", "Milliner", "Nowhere"), ad(4, "Dot", "Milliner", "Farland")],
        "people": [(7, "Ann & Co", "4 May 1800", None, None, "Al", "Amy", "1 Elm St", "Harborton", "MA", "Bob", "1825", "1830",
                    None, None, None, None, None, None, "Ann 1", "Ann2")],
        "directory_listings": [(5, "Eve", "2 Elm St", "Harborton", "MA", "Tailor", 1840, None)],
        "listing_people": [(5, " Eve1 "), (5, "NA"), (6, "Lost1")],
        "ad_links": [("Ann 1", LINK)],
        "identity_patches": [], "town_aliases": [("Farland", "Farland")],
        "gazetteer": [("Harborton, MA", -70.0, 42.0), ("Eastham, MA", -70.5, 41.5), ("1 Elm St, Harborton, MA", -70.01, 42.01),
                      ("Farland, MA", float("inf"), 42.0)],
        "towns": [("HARBORTON", square, "metres"), ("EASTHAM", [[None]], "metres"), ("A", [None], "metres"),
                  ("B", [[[(0.0, 0.0), (0.0, None), (1.0, 1.0), (0.0, 0.0)]]], "metres"), ("C", None, "metres")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_ad_points(spark, root):
    got = {r.record_id: r for r in points.ad_points(spark, root).collect()}
    assert set(got) == {1, 2, 3, 4} and got[3].lon is None and got[4].lon == float("inf")
    assert got[1].lon == pytest.approx(-70, abs=0.001) and got[1].lon != -70
    assert got[1].ma_popup == "<b> Ann &amp; Co </b> <br> 1830 <br> Milliner <br> Harborton, MA <br> The &lt;Sun&gt;"
    drawn = {r.record_id: r for r in points.valid_points(spark, root).collect()}
    assert {i: (r.lon, r.lat) for i, r in drawn.items()} == {i: (got[i].lon, got[i].lat) for i in (1, 2)}
    shapes = {r.record_id: r for r in points.make_points(spark, root).collect()}
    assert shapes[3].geometry is None and shapes[2].geometry == (got[2].lon, got[2].lat) and shapes[2].crs == "EPSG:4326"
    markers = {r.record_id: r for r in points.ad_markers(spark, root).collect()}
    assert set(markers) == {1, 2} and (markers[1].radius, markers[1].fill_opacity) == (6, 0.5)
    assert markers[1].fill_color != markers[2].fill_color and markers[1].popup == got[1].ma_popup


def test_jitter_and_extent(spark, root):
    moved = {r.record_id: r for r in points.jitter_points(spark, root).collect()}
    assert moved[1].amount == pytest.approx(0.002 * (0.5**2 + 0.5**2) ** 0.5)
    assert 0 < abs(moved[2].lon + 70.5) <= moved[1].amount
    box = points.extent_of(spark.createDataFrame([(1.0, 5.0), (1.0, 7.0)], "lon double, lat double")).first()
    assert tuple(box) == pytest.approx((0.994, 1.006, 5.0, 7.0))
    assert points.point_extent(spark, root).first().lon_min == pytest.approx(-70.5, abs=0.001)


def test_directory_and_person_points(spark, root):
    got = {(r.origin, r.row_key): r for r in points.directory_points(spark, root).collect()}
    assert set(got) == {("ad", 1), ("directory", 5)} and got["directory", 5].lon is None
    assert got["directory", 5].popup == "<b> Eve </b> <br> 1840 <br> Tailor <br> 2 Elm St, Harborton, MA <br> Harborton City Directory"
    assert [r.row_key for r in points.directory_markers(spark, root).collect()] == [1]
    person = points.person_points(spark, root).first()
    assert person.genealogy_popup == (
        "<b> Ann &amp; Co </b> <br> Birth Date:  4 May 1800 <br> Parents:  Al  and  Amy <br> Spouse:  Bob <br> Marriage Date:  1825"
        f" <br> Address:  1 Elm St, Harborton, MA <br> Death Date:  NA <br><img src= {LINK}  width = '200'>")
    marker = points.person_markers(spark, root).first()
    assert (marker.person_id, marker.fill_opacity, marker.lon) == (7, 0.75, person.lon)


def test_town_checks(spark, root, scratch):
    assert [r.TOWN for r in towns.towns_load(spark, root, scratch).collect()] == ["HARBORTON"]
    reasons = {r.TOWN: r.reason for r in read_published(spark, f"{scratch}/quarantine").collect()}
    assert reasons == {"EASTHAM": "ring with fewer than 4 vertices", "A": "part without rings",
                       "B": "non-finite coordinate", "C": "no parts"}


def test_resolver_marks_survive_a_second_run(spark, root, scratch):
    for _ in range(2):
        cache = {r.address_key: r.resolved_by for r in geocode_cache.resolve_misses(spark, root, cache_dir=scratch).collect()}
        assert cache["2 elm st, harborton, ma"] == "resolver" and cache["1 elm st, harborton, ma"] == "gazetteer"
        assert {r.address_key for r in read_published(spark, f"{scratch}/_misses").collect()} == {"nowhere, ma"}


def test_approximate_ages(spark, root):
    summary = reports.approx_age_summary(spark, root).first()
    assert (summary.med_ad_age, summary.med_marriage_age) == pytest.approx((29.65, 24.65), abs=0.05)


def test_person_sources(spark, root):
    got = sorted((r.name_id, r.source, r.row_key, r.year, r.cluster_id) for r in identity.person_sources(spark, root).collect())
    assert got == [("Ann1", "ad", 1, 1830, "Ann1"), ("Ann1", "ad", 2, 1830, "Ann1"), ("Ann2", "genealogy", 7, None, "Ann1"),
                   ("Bea1", "ad", 2, 1830, None), ("Eve1", "directory", 5, 1840, None)]


def test_unknown_shapes_are_refused():
    import struct

    record = lambda kind: struct.pack(">ii", 1, 2) + struct.pack("<i", kind)
    assert decode_polygons(bytes(100) + record(0)) == [[]]
    with pytest.raises(ValueError):
        decode_polygons(bytes(100) + record(1))


def test_a_stop_before_the_pointer_keeps_the_old_version(spark, scratch, monkeypatch):
    publish(spark.range(3), scratch)
    monkeypatch.setattr("quire.sources.store.replace_text", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish(spark.range(5), scratch)
    assert read_published(spark, scratch).count() == 3
