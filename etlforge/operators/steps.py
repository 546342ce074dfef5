"""The seven job steps, each a plain ``DataFrame -> DataFrame`` function.

They can be used on their own (``df.transform(lambda d: filter_rows(d, ...))``)
or through a job.  Each only adds to the lazy plan; Catalyst pushes filters
and column pruning into the scan and merges neighbouring projections.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampType

from etlforge.functions.aggregates import aggregate
from etlforge.operators.quantiles import exact_quantile, most_frequent, same_group

JOIN_TYPES = {
    "inner": "inner",
    "cross": "inner",
    "left": "left", "leftouter": "left", "left_outer": "left",
    "right": "right", "rightouter": "right", "right_outer": "right",
    "full": "full", "outer": "full", "fullouter": "full", "full_outer": "full",
    "semi": "left_semi", "leftsemi": "left_semi", "left_semi": "left_semi",
    "anti": "left_anti", "leftanti": "left_anti", "left_anti": "left_anti",
}


class StepError(ValueError):
    """A step whose fields cannot be applied."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def filter_rows(df: DataFrame, condition: str) -> DataFrame:
    """Keep rows where the SQL predicate is TRUE (FALSE and NULL drop)."""
    if not isinstance(condition, str) or not condition.strip():
        raise StepError("filter needs a non-empty 'condition'")
    return df.filter(F.expr(condition))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order (names, not expressions)."""
    if isinstance(columns, str) or not isinstance(columns, Sequence):
        raise StepError("select needs a list of 'columns'")
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in place, one after another in sorted order of the old name.

    A missing old name is ignored, so ``{a: b, b: c}`` turns ``a`` into ``c``.
    """
    if not isinstance(mapping, Mapping):
        raise StepError("rename_column needs a 'rename_columns' object")
    for old in sorted(mapping):
        df = df.withColumnRenamed(old, mapping[old])
    return df


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the listed columns; names that do not exist are ignored."""
    if isinstance(columns, str) or not isinstance(columns, Sequence):
        raise StepError("drop_column needs a list of 'columns'")
    return df.drop(*columns)


def add_column(df: DataFrame, name: str, expression: str | Column) -> DataFrame:
    """Append a computed column, or replace one of that name in place."""
    if not isinstance(name, str) or not name:
        raise StepError("add_column needs a 'name'")
    if isinstance(expression, str):
        if not expression.strip():
            raise StepError("add_column needs an 'expression'")
        expression = F.expr(expression)
    return df.withColumn(name, expression)


def join_type(how: str) -> str:
    """Spark's join type for any accepted spelling (case-insensitive)."""
    key = str(how or "").strip().lower()
    if key not in JOIN_TYPES:
        raise StepError(f"unknown join type {how!r}")
    return JOIN_TYPES[key]


def shared_keys(left: DataFrame, right: DataFrame, left_columns: Sequence[str],
                right_columns: Sequence[str]) -> set[str]:
    """Lower-case names of the key columns that both sides call the same."""
    same = {lc.lower() for lc, rc in zip(left_columns, right_columns) if lc.lower() == rc.lower()}
    return same & {c.lower() for c in left.columns} & {c.lower() for c in right.columns}


def equi_join(left: DataFrame, right: DataFrame, left_columns: Sequence[str],
              right_columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``left[l_i] == right[r_i]`` for every key pair.

    NULL keys never match.  Output: left columns, then right columns.  A key
    pair with the same name on both sides becomes one column in the left's
    place: the left value for inner and left joins, the right value for right
    joins and the first non-null of the two for full joins.  Key pairs with
    different names are both kept.

    Spark picks the physical join: a broadcast hash join when the planner can
    prove one side small, a sort-merge join otherwise, and adaptive execution
    revises that choice and splits skewed partitions at run time.
    """
    if (isinstance(left_columns, str) or isinstance(right_columns, str)
            or not left_columns or len(left_columns) != len(right_columns)):
        raise StepError("join needs non-empty 'left_columns' and 'right_columns' "
                        "of equal length")
    how = join_type(how)
    if how in ("right", "full"):
        return _keep_right(left, right, left_columns, right_columns, how)
    if how in ("left_semi", "left_anti"):  # one row per key tells as much as all of them
        right = right.select(*[F.col(_quote(c) if c in right.columns else c).alias(f"__k{i}")
                               for i, c in enumerate(right_columns)]).distinct()
        right_columns = right.columns
    lhs, rhs = left.alias("__l"), right.alias("__r")

    # a top-level column is quoted as a whole; other names (such as ``s.x``)
    # are left to Spark, which resolves them as nested fields
    def side(df: DataFrame, alias: str, c: str) -> Column:
        known = c.lower() in {name.lower() for name in df.columns}
        return F.col(f"{alias}.{_quote(c)}" if known else f"{alias}.{c}")

    cond = None
    for lc, rc in zip(left_columns, right_columns):
        term = side(left, "__l", lc) == side(right, "__r", rc)
        cond = term if cond is None else cond & term
    joined = lhs.join(rhs, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    shared = shared_keys(left, right, left_columns, right_columns)
    return joined.drop(*[side(right, "__r", c) for c in sorted(shared)]) if shared else joined


def _keep_right(left: DataFrame, right: DataFrame, left_columns: Sequence[str],
                right_columns: Sequence[str], how: str) -> DataFrame:
    """A right or full join as an inner or left join plus the right rows without a match.

    Spark cannot split the rows of one key across tasks on the left of a right
    join or on either side of a full join; it can in these.  Columns are taken
    by position, so names that both sides bear do no harm.
    """
    matched = equi_join(left, right, left_columns, right_columns, "inner" if how == "right" else "left")
    alone = equi_join(right, left, right_columns, left_columns, "left_anti")
    alone = alone.toDF(*[f"__r{i}" for i in range(len(right.columns))])
    shared = shared_keys(left, right, left_columns, right_columns)
    place = {c.lower(): f"__r{i}" for i, c in enumerate(right.columns)}
    missing = [F.col(place[f.name.lower()]).cast(f.dataType) if f.name.lower() in shared
               else F.lit(None).cast(f.dataType) for f in left.schema]
    own = [F.col(f"__r{i}") for i, c in enumerate(right.columns) if c.lower() not in shared]
    return matched.union(alone.select(*missing, *own))


def groupby_agg(df: DataFrame, groupby_cols: Sequence[str],
                aggregations: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key combination; each entry ``{column: function}`` gives
    ``<column>_<function>``, keys first, then aggregates in the job's order.
    Called directly, ``aggregations`` may also be a list of ``(column,
    function)`` pairs, which allows two functions of one column.

    NULL keys form one group; no keys gives one row for the whole table.
    Aggregation is partial per input partition before the shuffle, so a hot
    key costs one combined row per partition, not all of its rows.  ``median``
    and ``mode`` are selected from counts of values; of equally frequent
    values the greatest is the mode.
    """
    if isinstance(groupby_cols, str) or not isinstance(groupby_cols, Sequence):
        raise StepError("groupby_agg needs a list of 'groupby_cols'")
    pairs = list(aggregations.items()) if isinstance(aggregations, Mapping) else (
        list(aggregations) if isinstance(aggregations, Sequence)
        and not isinstance(aggregations, str) else [])
    if not pairs:
        raise StepError("groupby_agg needs a non-empty 'aggregations' object")
    apart = [i for i, (c, fn) in enumerate(pairs) if fn in ("median", "mode") and c != "*" and _is_plain(df, c, fn)]
    if not apart:
        return df.groupBy(*groupby_cols).agg(*[aggregate(c, fn) for c, fn in pairs])
    return _with_selections(df, groupby_cols, pairs, apart)


def _is_plain(df: DataFrame, column: str, function: str) -> bool:
    """Whether the function can be computed from counts of the column's values."""
    kind = df.select(F.col(column)).schema[0].dataType
    return isinstance(kind, NumericType) or (function == "mode" and isinstance(kind, (StringType, BooleanType, DateType, TimestampType)))


def _with_selections(df: DataFrame, groupby_cols: Sequence[str], pairs: Sequence[tuple[str, str]], apart: Sequence[int]) -> DataFrame:
    """The grouping with medians and modes, which Spark would compute from all values of a group in one task.

    Each is selected from counts of values and joined to its group.
    """
    names = df.groupBy(*groupby_cols).agg(*[aggregate(c, fn) for c, fn in pairs]).columns
    keys = [f"__g{i}" for i in range(len(groupby_cols))] or ["__g"]
    grouped = [F.col(c).alias(k) for c, k in zip(groupby_cols, keys)] or [F.lit(0).alias("__g")]
    rest = [aggregate(c, fn).alias(f"__a{i}") for i, (c, fn) in enumerate(pairs) if i not in apart] or [F.count(F.lit(1)).alias("__n")]
    result = df.groupBy(*grouped).agg(*rest) if groupby_cols else df.agg(*rest).withColumn("__g", F.lit(0))
    for i in apart:
        column, function = pairs[i]
        values = df.select(*grouped, F.col(column).alias("__x"))
        found = exact_quantile(values, keys, "__x", 0.5, f"__a{i}") if function == "median" else most_frequent(values, keys, "__x", f"__a{i}")
        result = result.alias("l").join(found.alias("r"), same_group("l", "r", keys), "left").select("l.*", f"r.__a{i}")
    return result.select(*(keys if groupby_cols else []), *[f"__a{i}" for i in range(len(pairs))]).toDF(*names)
