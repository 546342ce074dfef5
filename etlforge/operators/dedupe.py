"""Removing re-delivered copies.

Re-delivered rows are identical copies that share a key, so keeping any one
row per key is exact.  ``dropDuplicates`` aggregates by the key
within each input partition before the shuffle: copies that sit in the same
input partition collapse before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key, all columns kept."""
    return df.dropDuplicates(list(keys))
