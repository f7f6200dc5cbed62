"""House numbers placed between the known ones of their street."""

from quire.operators.houses import between_known_houses
from quire.sources.geocode_cache import nearest_places

# Invented gazetteer rows; two spell the same house differently, one has no usable place.
KNOWN = [("10 Cedar St, Harborton, MA", -71.0, 42.0), ("20 Cedar St,  Harborton, MA", -71.1, 42.2), ("20 cedar st, Harborton, MA", 0.0, 0.0),
         ("14 Cedar St, Harborton, MA", float("nan"), 42.0), ("10 Cedar St, Elsewhere, MA", -70.0, 41.0), ("Harborton, MA", -71.05, 42.05),
         ("007 Cedar St, Harborton, MA", 1.0, 1.0)]


def gazetteer(spark):
    return spark.createDataFrame(KNOWN, "location string, lon double, lat double")


def test_houses_lie_between_their_neighbours(spark):
    addresses = ["12 cedar st, harborton, ma", "4 cedar st, harborton, ma", "999999999 cedar st, harborton, ma", "11 cedar st, elsewhere, ma",
                 "3 oak st, harborton, ma", "no. 3 market row, harborton, ma", "012 cedar st, harborton, ma", "10 cedar st, harborton, ma", None]
    df = spark.createDataFrame([(a, i) for i, a in enumerate(addresses)], "address_key string, lon_of int")
    got = {row[0]: tuple(row)[1:4] + tuple(x if x is None else round(x, 6) for x in tuple(row)[4:]) for row in between_known_houses(df, gazetteer(spark)).collect()}
    assert got == {
        addresses[0]: (0, 10, 20, -71.02, 42.04), addresses[1]: (1, None, 10, -71.0, 42.0), addresses[2]: (2, 20, None, -71.1, 42.2),
        addresses[3]: (3, 10, None, -70.0, 41.0), addresses[4]: (4, None, None, None, None), addresses[7]: (7, None, 20, -71.1, 42.2)}


def test_the_town_centre_is_the_last_resort(spark):
    misses = spark.createDataFrame([("12 cedar st, harborton, ma",), ("3 oak st, harborton, ma",), ("nowhere",)], "address_key string")
    got = {row[0]: (round(row[1], 6), round(row[2], 6)) for row in nearest_places(misses, gazetteer(spark)).collect()}
    assert got == {"12 cedar st, harborton, ma": (-71.02, 42.04), "3 oak st, harborton, ma": (-71.05, 42.05)}
