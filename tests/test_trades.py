"""Careers, premises and trade words of invented people, and towns around points."""

import pytest

from quire.operators.borders import with_containing_area
from quire.plans.trades import career_survival_of, premises_history_of, trade_vocabulary_of, worker_estimates_of


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_careers_cut_off_by_the_last_year_stay_at_risk(spark):
    ads = spark.createDataFrame([
        ("Milliner", "A; B", 1820), ("milliner", "A", 1822), ("Milliner", "C", 1825), ("Milliner", "C", 1830),
        ("Milliner; Tailoress", "D", 1829), (None, "D", 1815), ("Milliner", None, 1816), ("Tailoress", "D", 1830), ("Milliner", "B", None)],
        "job_title string, name_id string, year int")
    # Lengths of the milliners: A 2, B 0, C 5 (cut off), D 0; the only tailoress is cut off.
    assert rows(career_survival_of(ads)) == [("Milliner", 0, 4, 2, 0.5), ("Milliner", 2, 2, 1, 0.25)]
    assert rows(career_survival_of(ads.where("year IS NULL"))) == []


def test_estimate_is_at_least_the_people_seen(spark):
    sources = spark.createDataFrame([
        ("ad", "A", 1821), ("ad", "A", 1829), ("ad", "B", 1820), ("directory", "B", 1825), ("directory", "C", 1825), ("directory", None, 1825),
        ("ad", "D", 1830)], "source string, name_id string, year int")
    first, second = rows(worker_estimates_of(sources))
    assert first == (1820, 2, 2, 1, 3.5, pytest.approx(0.75 ** 0.5))
    assert second == (1830, 1, 0, 0, 1.0, 0.0)


def test_words_are_letters_with_their_accents(spark):
    ads = spark.createDataFrame([
        ("Milliner; milliner", "Café hats, hats 12"), ("Tailoress", "HATS mended"), (None, "hats"), ("Milliner", None), ("Milliner", "123")],
        "job_title string, additional_details string")
    got = {row[:2]: row[2:] for row in rows(trade_vocabulary_of(ads))}
    assert {key: value[:2] for key, value in got.items()} == {
        ("Milliner", "café"): (1, 0), ("Milliner", "hats"): (1, 1), ("Tailoress", "hats"): (1, 1), ("Tailoress", "mended"): (1, 0)}
    assert got["Milliner", "café"][2] > 0 > got["Milliner", "hats"][2]
    assert rows(trade_vocabulary_of(ads.limit(0))) == []


def test_predecessors_have_left_before(spark):
    stays = [("A", 1810, 1812), ("B", 1805, 1812), ("C", 1812, 1820), ("D", 1821, 1821), ("E", 1813, 1830)]
    occupants = spark.createDataFrame([("1 test st", "testford, ma", key, 1, first, last) for key, first, last in stays]
                                      + [("2 test st", "testford, ma", "A", 3, 1840, 1840)],
                                      "street string, town string, name_id string, n_sources long, first_year int, last_year int")
    got = {(row["street"][0], row["name_id"]): tuple(row)[6:] for row in premises_history_of(occupants).collect()}
    assert got == {("1", "A"): (2, None, None), ("1", "B"): (2, None, None), ("1", "C"): (3, None, None), ("1", "D"): (1, "C", 1),
                   ("1", "E"): (2, "A", 1), ("2", "A"): (0, None, None)}


def test_holes_and_islands(spark):
    def square(x, y, size):
        return [(float(x), float(y)), (x + size + 0.0, float(y)), (x + size + 0.0, y + size + 0.0), (float(x), y + size + 0.0), (float(x), float(y))]

    areas = spark.createDataFrame([
        ("OUTER", [[square(0, 0, 9000), square(3000, 3000, 3000)], [square(20000, -5000, 100)]]),
        ("HOLE", [[square(3000, 3000, 3000)]]), ("OVER", [[square(8000, 8000, 2000)]])],
        "name string, geometry array<array<array<struct<x: double, y: double>>>>")
    places = {(1.0, 1.0): "OUTER", (4000.0, 4500.0): "HOLE", (7000.0, 4500.0): "OUTER", (20050.0, -4950.0): "OUTER", (8500.0, 8500.0): "OUTER",
              (9500.0, 9500.0): "OVER", (-1.0, 4500.0): None, (1.0, 9500.0): None, (None, None): None}
    points = spark.createDataFrame(list(places), "x double, y double")
    got = with_containing_area(points, areas, "name", "town")
    assert {(row["x"], row["y"]): row["town"] for row in got.collect()} == places
