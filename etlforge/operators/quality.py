"""Row validation with reasons, and the split into clean and quarantine.

Each check is a named condition that is true when the row fails.  The
reasons array lists the failed checks in the order given; a row is valid
exactly when the array is empty.  Writing partitions the rows by validity in
one pass, so clean rows and quarantined rows are never computed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_reasons(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons`` (array of failed check codes) and ``is_valid``."""
    flags = [F.when(F.coalesce(failed, F.lit(False)), F.lit(code)) for code, failed in checks]
    reasons = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return (df.withColumn("reasons", reasons)
            .withColumn("is_valid", F.size("reasons") == 0))


def write_split(df: DataFrame, root: str) -> tuple[str, str]:
    """Write rows once, partitioned by ``is_valid``; return the clean and the
    quarantine folder."""
    df.write.mode("overwrite").partitionBy("is_valid").parquet(root)
    return f"{root}/is_valid=true", f"{root}/is_valid=false"
