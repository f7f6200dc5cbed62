"""Record-level operators: current versions, item splits, content de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import split_items
from quire.session import checkpoint_root

#: So many keys, about a hundred MB at most, are sent to every executor.
FEW_KEYS = 3_000_000


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Rows that tie on key and order must be copies; any of them is kept.
    The aggregate has a map-side partial step, so each task ships at most one
    row per key to the shuffle, whatever the duplication.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in rest]).select(*df.columns)


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Saved ``keys`` for a join, sent to every executor unless there are many, so that the rows they select stay in place."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` no other row has, and the rest.

    Keys are counted first, so whole rows aren't shuffled to tell them apart. If more than
    ``FEW_KEYS`` keys are repeated, all rows are in the second part.
    """
    checkpoint_root(df.sparkSession)
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key).checkpoint()
    if repeated.count() > FEW_KEYS:
        return df.where("false"), df
    return df.join(F.broadcast(repeated), key, "left_anti"), df.join(F.broadcast(repeated), key, "left_semi")


def explode_items(df: DataFrame, column: str, index_name: str = "item_index",
                  item_name: str | None = None, separator: str = "; ") -> DataFrame:
    """One row per item of a multi-valued cell, in order, with a zero-based index.

    A null cell keeps its row as index 0 with a null item; repeated items
    give repeated rows. The item replaces ``column`` unless ``item_name`` is given.
    """
    item_name = item_name or column
    others = [F.col(c) for c in df.columns if c != column]
    items = F.coalesce(split_items(column, separator), F.array(F.lit(None).cast("string")))
    return df.select(*others, F.posexplode(items).alias(index_name, item_name))


def explode_distinct_items(df: DataFrame, column: str) -> DataFrame:
    """One row per different item of a multi-valued cell, in place of ``column``; a null cell keeps its row."""
    items = F.coalesce(split_items(column), F.array(F.lit(None).cast("string")))
    return df.select(*[F.explode(F.array_distinct(items)).alias(c) if c == column else F.col(c) for c in df.columns])


def dedupe_content(df: DataFrame, content: Sequence[str], key: str) -> DataFrame:
    """One row per distinct content: the content, the smallest key and the row count.

    Nulls compare equal to nulls, text exactly.
    """
    return (df.groupBy(*content)
              .agg(F.min(key).alias(f"first_{key}"), F.count(F.lit(1)).alias("n_records")))


def in_list(c: Column | str, values: Sequence[str] | None) -> Column:
    """True when the value is one of ``values``; false for null and for an empty list."""
    col = F.col(c) if isinstance(c, str) else c
    if not values:
        return F.lit(False)
    return F.coalesce(col.isin(*values), F.lit(False))


def matches_in_turn(c: Column | str, values: Sequence[str], ordinal: Column | str) -> Column:
    """Compare row ``ordinal`` (zero-based) with ``values[ordinal % len(values)]``.

    This is positional comparison against a recycled list, kept for
    reproducing analyses written that way; :func:`in_list` is membership.
    """
    col = F.col(c) if isinstance(c, str) else c
    position = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    listed = F.array(*[F.lit(v) for v in values])
    return col == F.element_at(listed, (position % len(values) + 1).cast("int"))
