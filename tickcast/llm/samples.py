"""Samples of whole texts to train on, of a size that a driver can hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled_texts(documents: DataFrame, count: int, text_column: str = "text", having: Column | None = None,
                  max_characters: int = 20_000) -> list[str]:
    """At most `count` whole texts of at most max_characters, chosen by a hash of the row.

    Only hashes are compared to choose, so no more texts reach the driver than are returned, whatever the number of
    partitions. The same table gives the same sample.
    """
    turn = F.xxhash64(*documents.columns)
    fits = F.length(text_column) <= max_characters
    chosen = fits if having is None else fits & having
    last = documents.where(chosen).select(turn.alias("turn")).orderBy("turn").limit(count).agg(F.max("turn")).first()[0]
    if last is None:
        return []
    rows = documents.where(turn <= last).where(chosen).select(F.col(text_column).alias("text"), turn.alias("turn"))
    return [r.text for r in rows.orderBy("turn", "text").limit(count).collect()]
