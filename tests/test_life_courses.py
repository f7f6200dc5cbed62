"""Life courses of invented people, and their numbering over a whole table."""

import datetime as dt
from itertools import groupby

from quire import schemas
from quire.plans.history import LIFE_EVENTS, life_courses, life_courses_of
from tests.conftest import data_dir


def person(person_id, name_id, **cells):
    return tuple({"person_id": person_id, "name_id": name_id, **cells}.get(field.name) for field in schemas.PEOPLE.fields)


def test_events_are_in_order_with_ages(spark):
    people = spark.createDataFrame([
        person(1, "Test 1", birth_date="1 July 1800", ad_date="1825", death_date="abt. 1870", spouse="A Test; B Test; C Test", marriage_date="1825; NA"),
        person(2, "Test 1", death_date="1830"), person(3, None, birth_date="March 1790")], schemas.PEOPLE)
    sources = spark.createDataFrame([("ad", 9, "Test 1", 1825), ("ad", 7, "Test 1", 1825), ("directory", 5, "Test 1", 1799), ("ad", 8, "Test 2", 1825)],
                                    "source string, row_key long, name_id string, year int")
    got = sorted(tuple(row)[:5] + (row["age"] and round(row["age"], 3),) for row in life_courses_of(people, sources).collect())
    new_year = lambda year: dt.date(year, 1, 1)
    assert got == [
        (1, 1, "directory", 5, new_year(1799), -1.5), (1, 2, "birth", None, dt.date(1800, 7, 1), 0.0), (1, 3, "marriage", 0, new_year(1825), 24.5),
        (1, 4, "first ad", None, new_year(1825), 24.5), (1, 5, "ad", 7, new_year(1825), 24.5), (1, 6, "ad", 9, new_year(1825), 24.5),
        (2, 1, "directory", 5, new_year(1799), None), (2, 2, "ad", 7, new_year(1825), None), (2, 3, "ad", 9, new_year(1825), None),
        (2, 4, "death", None, new_year(1830), None), (3, 1, "birth", None, dt.date(1790, 3, 1), 0.0)]


def test_positions_have_no_gaps(spark):
    rows = sorted(life_courses(spark, data_dir("sf0.001")).collect())
    for _, own in groupby(rows, key=lambda row: row["person_id"]):
        own = list(own)
        assert [row["position"] for row in own] == list(range(1, len(own) + 1))
        keys = [(row["event_date"], LIFE_EVENTS.index(row["event"]), row["source_key"] or 0) for row in own]
        assert keys == sorted(keys)
