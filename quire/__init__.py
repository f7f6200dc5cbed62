"""quire: Spark jobs for messy archival records.

The library cleans hand-transcribed advertisement, genealogy and city
directory tables, links people across them, parses partial dates, computes
calendar ages, summarises distributions, geocodes against a gazetteer and
builds map-ready point and boundary layers. Every job is a function from
DataFrames (or a folder of Parquet tables) to a DataFrame, planned by
Catalyst and executed by Spark.
"""

__version__ = "0.1.0"
