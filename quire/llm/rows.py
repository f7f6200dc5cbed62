"""Joins and text helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_root

#: Ids that may be broadcast: about 50 MB in an executor.
BROADCAST_IDS = 1_000_000
#: Column that tells rows apart where doc_id is missing, repeated or shared.
ROW_KEY = "row_key"


def with_row_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with a number of its own for each. Only saved numbers last: computed again, they may differ."""
    return rows.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed_rows(rows: DataFrame) -> DataFrame:
    """``rows`` as they are if they were saved with keys, else with new keys and saved here."""
    if ROW_KEY in rows.columns:
        return rows
    checkpoint_root(rows.sparkSession)
    return with_row_keys(rows).checkpoint()


def without_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` whose key isn't among ``ids`` (one column, already computed and saved).

    The ids are counted first: a short list is broadcast, so the texts stay
    where they are; a longer one is joined with a shuffle. Rows without a key stay.
    """
    ids = ids.select(key).distinct()
    short = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if short else ids, key, "left_anti").select(rows.columns)


def text_slices(texts: list[str | None], most_chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about ``most_chars`` characters, each with the index of its first.

    Null texts count as empty. A longer text is a run of its own.
    """
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > most_chars:
            yield first, run
            run, size, first = [], 0, i
        run.append(text)
        size += len(text)
    if run:
        yield first, run
