"""The one-argument aggregate functions a grouping step may name.

A grouping step maps a column to a function name; the output column is
``<column>_<function>``.  Names are looked up here rather than evaluated, so a
job cannot smuggle code through them.  All of these run as Spark's built-in
aggregates with partial (map-side) aggregation, except where noted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Function name -> builder of the aggregate over one column.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    # sums and counts
    "sum": F.sum,
    "count": F.count,
    "avg": F.avg,
    "mean": F.mean,
    "min": F.min,
    "max": F.max,
    "count_distinct": F.count_distinct,
    "countDistinct": F.count_distinct,
    "sum_distinct": F.sum_distinct,
    "sumDistinct": F.sum_distinct,
    "approx_count_distinct": F.approx_count_distinct,
    "try_sum": F.try_sum,
    "try_avg": F.try_avg,
    "product": F.product,
    # spread, shape and centre (the grouping step selects medians and modes without these)
    "stddev": F.stddev,
    "stddev_samp": F.stddev_samp,
    "stddev_pop": F.stddev_pop,
    "std": F.stddev,
    "variance": F.variance,
    "var_samp": F.var_samp,
    "var_pop": F.var_pop,
    "skewness": F.skewness,
    "kurtosis": F.kurtosis,
    "median": F.median,
    "mode": F.mode,
    # gathering and picking values
    "collect_list": F.collect_list,
    "collect_set": F.collect_set,
    "array_agg": F.array_agg,
    "first": F.first,
    "last": F.last,
    "any_value": F.any_value,
    "first_value": F.first_value,
    "last_value": F.last_value,
    "listagg": F.listagg,
    "string_agg": F.string_agg,
    "listagg_distinct": F.listagg_distinct,
    "string_agg_distinct": F.string_agg_distinct,
    # other one-argument aggregates
    "count_if": F.count_if,
    "bool_and": F.bool_and,
    "bool_or": F.bool_or,
    "every": F.every,
    "some": F.some,
    "any": F.some,
    "bit_and": F.bit_and,
    "bit_or": F.bit_or,
    "bit_xor": F.bit_xor,
    "hll_sketch_agg": F.hll_sketch_agg,
    "hll_union_agg": F.hll_union_agg,
    "bitmap_construct_agg": F.bitmap_construct_agg,
    "bitmap_or_agg": F.bitmap_or_agg,
    "bitmap_and_agg": F.bitmap_and_agg,
    "theta_sketch_agg": F.theta_sketch_agg,
    "theta_union_agg": F.theta_union_agg,
    "theta_intersection_agg": F.theta_intersection_agg,
    "kll_sketch_agg_bigint": F.kll_sketch_agg_bigint,
    "kll_sketch_agg_float": F.kll_sketch_agg_float,
    "kll_sketch_agg_double": F.kll_sketch_agg_double,
}

AGGREGATE_NAMES = tuple(AGGREGATES)


class AggregateError(ValueError):
    """An aggregate that is not a known one-argument function."""


def aggregate(column: str, function: str) -> Column:
    """``function(column)`` named ``<column>_<function>``.

    ``"*"`` stands for all columns: ``count`` counts rows, ``count_distinct``
    distinct rows, and the others take it only where there is one column.
    """
    if not isinstance(function, str) or function not in AGGREGATES:
        raise AggregateError(f"unknown aggregate function {function!r}")
    if (column, function) == ("*", "count"):
        return F.count(F.lit(1)).alias("*_count")
    return AGGREGATES[function](F.col(column)).alias(f"{column}_{function}")
