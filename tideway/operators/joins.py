"""Left joins on a key that many rows lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_known(rows: DataFrame, lookup: DataFrame, key: Column, lookup_key: str, spread: str) -> DataFrame:
    """Left join of `rows` with `lookup` where the text `key` equals `lookup_key`.

    Rows with a NULL key match nothing, yet a plain left join sends all of
    them to one task. Here they travel by a hash of column `spread` instead.
    """
    travels_by = F.coalesce(key, F.xxhash64(spread).cast("string"))
    return rows.join(lookup, (travels_by == F.col(lookup_key)) & key.isNotNull(), "left")
