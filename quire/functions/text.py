"""Column functions for transcribed text: null tokens, keys, separators, HTML."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell values that mean "missing" once the cell is trimmed.
NULL_TOKENS = ("", "NA")

# The separator between items of a multi-valued cell.
ITEM_SEPARATOR = "; "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of a cell.
WHITESPACE = " \t\n\r\f\u000b"


def trim_space(c: Column | str) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE))


def drop_null_tokens(c: Column | str) -> Column:
    """Null for a null token; ``nullif`` evaluates its argument only once."""
    out = _col(c)
    for token in NULL_TOKENS:
        out = F.nullif(out, F.lit(token))
    return out


def clean_text(c: Column | str) -> Column:
    """Trim white space at both ends; the null tokens become null.

    Inner spaces, case, Unicode and ``-`` are kept.
    """
    return drop_null_tokens(trim_space(c))


def clean_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`clean_text` to every text column (or the given ones)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: clean_text(name) for name in columns})


def match_key(c: Column | str) -> Column:
    """Normalised lookup key: trimmed, white-space runs collapsed, lower case."""
    collapsed = F.regexp_replace(trim_space(c), r"\s+", " ")
    return F.lower(collapsed)


def split_items(c: Column | str, separator: str = ITEM_SEPARATOR) -> Column:
    """Split a multi-valued cell on the literal separator; items are not trimmed."""
    return F.split(_col(c), "\\Q" + separator + "\\E", -1)


def na_text(c: Column | str) -> Column:
    """Text of a value for a printed label; null prints as ``NA``."""
    return F.coalesce(_col(c).cast("string"), F.lit("NA"))


def html_escape(c: Column | str) -> Column:
    """Escape ``& < > " '`` so a value cannot break an HTML label."""
    out = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def join_with_spaces(parts: Iterable[Column | str], escape: bool = True) -> Column:
    """Join literal strings and column values with single spaces.

    ``str`` parts are template literals and are not escaped; ``Column``
    parts are values, printed as ``NA`` when null and escaped when asked.
    """
    cols = []
    for part in parts:
        if isinstance(part, str):
            cols.append(F.lit(part))
        else:
            value = na_text(part)
            cols.append(html_escape(value) if escape else value)
    return F.concat_ws(" ", *cols)


def paste_na(separator: str, *cols: Column | str) -> Column:
    """Concatenate values with a separator, printing null as ``NA``."""
    return F.concat_ws(separator, *[na_text(_col(c)) for c in cols])
