import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions.dates import calendar_age, calendar_period, parse_partial_date
from quire.functions.text import clean_text, html_escape, match_key, split_items


def test_clean_text_tokens(spark):
    rows = [(" x ",), ("NA",), ("NA ",), ("",), ("-",), (None,), ("a  b",)]
    out = spark.createDataFrame(rows, "s string").select(clean_text("s").alias("c")).collect()
    assert [r.c for r in out] == ["x", None, None, None, "-", None, "a  b"]


def test_match_key_and_split(spark):
    df = spark.createDataFrame([("  12  Cedar St,  Harborton ",)], "s string")
    assert df.select(match_key("s")).first()[0] == "12 cedar st, harborton"
    df = spark.createDataFrame([("a; b;c; ",)], "s string")
    assert df.select(split_items("s")).first()[0] == ["a", "b;c", ""]


def test_html_escape(spark):
    df = spark.createDataFrame([("<a href=\"x\">Tom & Jerry's</a>",)], "s string")
    assert df.select(html_escape("s")).first()[0] == \
        "&lt;a href=&quot;x&quot;&gt;Tom &amp; Jerry&#x27;s&lt;/a&gt;"


@pytest.mark.parametrize("text, parsed, precision", [
    ("21 March 1793", dt.date(1793, 3, 21), "day"),
    ("1 Mar 1793", dt.date(1793, 3, 1), "day"),
    ("March 1793", dt.date(1793, 3, 1), "month"),
    ("Sep 1801", dt.date(1801, 9, 1), "month"),
    ("1793", dt.date(1793, 1, 1), "year"),
    ("29 February 1796", dt.date(1796, 2, 29), "day"),
    ("29 February 1797", None, None),
    ("31 April 1801", None, None),
    ("abt. 1790", None, None),
    ("1790?", None, None),
    ("Mar. 1793", None, None),
    ("1793-03-21", None, None),
    ("21 March  1793", None, None),
    ("march 1793", None, None),
    ("MARCH 1793", None, None),
    ("Sept 1793", None, None),
    (None, None, None),
])
def test_parse_partial_date(spark, text, parsed, precision):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_partial_date("t").alias("p")).first().p
    assert (got.parsed, got.precision) == (parsed, precision)


@pytest.mark.parametrize("a, b, expected", [
    (dt.date(1793, 3, 21), dt.date(1831, 2, 16), 454 / 12 + 26 / 365.25),
    (dt.date(1804, 1, 31), dt.date(1804, 2, 29), 0 / 12 + 29 / 365.25),
    (dt.date(1800, 1, 31), dt.date(1800, 3, 31), 2 / 12),
    (dt.date(1831, 2, 16), dt.date(1793, 3, 21), None),
])
def test_calendar_age(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a date, b date")
    got = df.select(calendar_age("a", "b")).first()[0]
    if expected is None:
        # Backwards: negative, and the period law holds (checked below).
        assert got < 0
    else:
        assert got == pytest.approx(expected, abs=1e-9)


def _add(a: dt.date, years: int, months: int, days: int) -> dt.date:
    import calendar

    total = a.year * 12 + (a.month - 1) + years * 12 + months
    y, m = divmod(total, 12)
    day = min(a.day, calendar.monthrange(y, m + 1)[1])
    return dt.date(y, m + 1, day) + dt.timedelta(days=days)


def test_calendar_period_law(spark):
    import random

    rnd = random.Random(7)
    pairs = []
    for _ in range(300):
        a = dt.date(1750, 1, 1) + dt.timedelta(days=rnd.randrange(40000))
        b = dt.date(1750, 1, 1) + dt.timedelta(days=rnd.randrange(40000))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a date, b date").select("a", "b", calendar_period("a", "b").alias("p"))
    for row in df.collect():
        p = row.p
        assert _add(row.a, p.years, p.months, p.days) == row.b
        signs = {(x > 0) - (x < 0) for x in (p.years, p.months, p.days)} - {0}
        assert len(signs) <= 1


def test_null_period(spark):
    df = spark.createDataFrame([(None, dt.date(1800, 1, 1))], "a date, b date")
    assert df.select(calendar_period("a", "b")).first()[0] is None
    assert df.select(F.lit(1)).count() == 1


def test_matches_in_turn(spark):
    from quire.operators.records import in_list, matches_in_turn

    rows = [(i, t) for i, t in enumerate(["A", "B", "A", "C", "B", "B"])]
    df = spark.createDataFrame(rows, "i long, t string")
    turn = [r.i for r in df.where(matches_in_turn("t", ["A", "B"], "i")).collect()]
    member = [r.i for r in df.where(in_list("t", ["A", "B"])).collect()]
    assert sorted(turn) == [0, 1, 2, 5]
    assert sorted(member) == [0, 1, 2, 4, 5]


def test_csv_round_trip_and_quarantine(spark, scratch):
    import datetime as dt

    from quire import schemas
    from quire.sources.csv import read_csv_records, write_csv

    # Invented ads: quotes, commas, a line break, accents, padding and null tokens.
    ts = dt.datetime(2020, 5, 1, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
    rows = [(1, 'Zoë "the elder" Test', "Milliner; dressmaker", "12 Cedar St, rear", " Harborton ", "MA",
             None, "line one\nline two", "NA", "", "Test Gazette", 1830, None, "Test 1", "Test 1", ts),
            (2, "Plain", None, None, "Elsewhere", "MA", None, None, None, None, None, None, None, None, None, ts)]
    df = spark.createDataFrame(rows, schemas.ADS)
    write_csv(df, f"{scratch}/csv")
    good, bad = read_csv_records(spark, f"{scratch}/csv")
    from quire.functions.text import clean_columns

    assert sorted(good.collect()) == sorted(clean_columns(df).collect())
    assert bad.count() == 0
    with open(f"{scratch.replace('file:', '')}/broken.csv", "w", encoding="utf-8", newline="") as out:
        header = ",".join(f.name for f in schemas.ADS.fields)
        out.write(header + "\r\n" + "x1,a,b,c,d,MA,e,f,g,h,i,1830,j,k,l,2020-05-01T12:30:15.123456Z")
    good, bad = read_csv_records(spark, f"{scratch.replace('file:', '')}/broken.csv")
    assert good.count() == 0
    assert [r.raw_line for r in bad.collect()][0].startswith("x1,a,b")
