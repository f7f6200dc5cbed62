"""Category tables: canonical trade names and map style classes.

Lookups are exact and case-sensitive. They are literal maps evaluated inside
generated code, so no join or Python is involved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spelling variants of each canonical trade, as transcribed.
TITLE_VARIANTS: dict[str, tuple[str, ...]] = {
    "Milliner": ("Milliner", "milliner"),
    "Dressmaker": ("Dressmaker", "dressmaker"),
    "Tailor": ("Tailor",),
    "Tailoress": ("Tailoress", "tailoress"),
    "Mantuamaker": ("Mantuamaker", "mantuamaker", "Mantua-Maker"),
    "Apprentices": ("apprentices",),
}

# Marker fill colour of each raw, unsplit job title on the point maps.
MARKER_COLOURS: dict[str, str] = {
    "Dressmaker": "lightskyblue",
    "Milliner": "purple",
    "Tailoress": "yellow",
    "Store Owner": "lightgreen",
    "Store owner": "lightgreen",
    "Milliner; Dressmaker": "blueviolet",
    "Milliner; dressmaker": "blueviolet",
    "Tailor": "blue",
    "Milliner; mantuamaker": "magenta",
    "Milliner; Mantua-Maker": "magenta",
    "Mantuamaker; Milliner": "magenta",
    "Tailoress; apprentices": "orange",
}

# Two more job titles that the map tiles and the slides tell apart.
EXTRA_MARKER_COLOURS: dict[str, str] = {
    "Dressmaker; milliner": "blueviolet",
    "Tailor; tailoress": "darkseagreen3",
}

# Fill colour of a town on the top-trade map, by canonical trade.
TOWN_FILL_COLOURS: dict[str, str] = {
    "Apprentices": "lightpink",
    "Dressmaker": "lightskyblue",
    "Mantuamaker": "lightgoldenrod",
    "Milliner": "thistle",
    "Tailor": "lightslategray",
    "Tailoress": "darkseagreen1",
}
TOWN_FILL_FALLBACK = "white"

# The four main trades compared in the year densities.
MAIN_TRADES = ("Dressmaker", "Mantuamaker", "Milliner", "Tailoress")


def literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])


def lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Exact lookup; null when the value is null or not listed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.try_element_at(literal_map(mapping), col))


def collapse(c: Column | str, variants: Mapping[str, tuple[str, ...]]) -> Column:
    """Map listed variants to their canonical label; others pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    flat = {variant: label for label, names in variants.items() for variant in names}
    return F.coalesce(lookup(col, flat), col)


def canonical_title(c: Column | str) -> Column:
    return collapse(c, TITLE_VARIANTS)


def marker_colour(c: Column | str) -> Column:
    return lookup(c, MARKER_COLOURS)


def town_fill(c: Column | str) -> Column:
    return F.coalesce(lookup(c, TOWN_FILL_COLOURS), F.lit(TOWN_FILL_FALLBACK))
