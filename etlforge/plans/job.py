"""Run a batch ETL job: one source, an ordered list of steps, one target.

A job is a dict (or its JSON text)::

    {"source": endpoint, "transforms": [step, ...], "target": endpoint}

``build`` turns it into one lazy DataFrame plan; ``run`` also replaces the
target with the result.  The steps are those of ``etlforge.operators.steps``;
a join's right side is any endpoint, read on its own.  Nothing is executed
until the single write, so Spark optimises the whole job as one query.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from etlforge.functions.aggregates import AGGREGATES
from etlforge.operators import steps as st
from etlforge.sources import endpoints as ep
from etlforge.sources import io

STEP_TYPES = ("filter", "select", "rename_column", "drop_column", "add_column",
              "join", "groupby_agg")


class JobError(ValueError):
    """A job that cannot run; the message names the failing field or step."""


def parse(job: dict | str) -> dict:
    if isinstance(job, str):
        try:
            job = json.loads(job)
        except json.JSONDecodeError as exc:
            raise JobError(f"job is not valid JSON: {exc.msg}") from None
    if not isinstance(job, dict):
        raise JobError("job must be an object")
    return job


def _sources(job: dict) -> list[tuple[str, dict]]:
    found = [("source", job["source"])]
    for i, step in enumerate(job.get("transforms") or []):
        if isinstance(step, dict) and step.get("type") == "join":
            found.append((f"transforms[{i}].right_source", step.get("right_source")))
    return found


def check(job: dict | str, need_target: bool = True) -> dict:
    """Check a job's structure before anything is read; return the parsed job.

    Fields are checked here, SQL text and column names are not: Spark
    resolves those when the plan is analysed.
    """
    job = parse(job)
    try:
        if "source" not in job:
            raise JobError("missing field 'source'")
        ep.check_endpoint(job["source"], "source")
        transforms = job.get("transforms", [])
        if transforms is None:
            transforms = []
        if not isinstance(transforms, list):
            raise JobError("'transforms' must be a list")
        for i, step in enumerate(transforms):
            _check_step(step, i)
        if need_target:
            if "target" not in job or job["target"] is None:
                raise JobError("missing field 'target'")
            ep.check_endpoint(job["target"], "target")
            for where, source in _sources(job):
                if ep.overlaps(job["target"], source):
                    raise JobError(f"target overlaps {where}; overwriting it would "
                                   "destroy the job's own input")
    except ep.EndpointError as exc:
        raise JobError(str(exc)) from None
    return job


def _check_step(step: Any, i: int) -> None:
    where = f"transforms[{i}]"
    if not isinstance(step, dict):
        raise JobError(f"{where}: a step must be an object")
    kind = step.get("type")
    if kind not in STEP_TYPES:
        raise JobError(f"{where}: unknown step type {kind!r}")
    if kind == "join":
        ep.check_endpoint(step.get("right_source"), f"{where}.right_source")
        lc, rc = step.get("left_columns"), step.get("right_columns")
        if not isinstance(lc, list) or not isinstance(rc, list) or not lc or len(lc) != len(rc):
            raise JobError(f"{where}: join needs non-empty 'left_columns' and "
                           "'right_columns' of equal length")
        try:
            st.join_type(step.get("join_type"))
        except st.StepError as exc:
            raise JobError(f"{where}: {exc}") from None
    elif kind == "groupby_agg":
        aggs = step.get("aggregations")
        if not isinstance(aggs, dict) or not aggs:
            raise JobError(f"{where}: groupby_agg needs a non-empty 'aggregations' object")
        for fn in aggs.values():
            if fn not in AGGREGATES:
                raise JobError(f"{where}: unknown aggregate function {fn!r}")


def apply_step(df: DataFrame, step: dict, right: DataFrame | None = None) -> DataFrame:
    """The step's result on ``df``; a join also needs its right side."""
    kind = step["type"]
    if kind == "join":
        return st.equi_join(df, right, step["left_columns"], step["right_columns"], step.get("join_type"))
    if kind == "filter":
        return st.filter_rows(df, step.get("condition"))
    if kind == "select":
        return st.select_columns(df, step.get("columns"))
    if kind == "rename_column":
        return st.rename_columns(df, step.get("rename_columns"))
    if kind == "drop_column":
        return st.drop_columns(df, step.get("columns"))
    if kind == "add_column":
        return st.add_column(df, step.get("name"), step.get("expression"))
    return st.groupby_agg(df, step.get("groupby_cols") or [], step["aggregations"])


def _right_side(spark: SparkSession, left: DataFrame, step: dict, reader: Callable, where: str) -> DataFrame:
    """The join's right side; of a database marked ``matching_only``, only rows whose keys the left side has."""
    source = step["right_source"]
    needs_match = st.join_type(step.get("join_type")) not in ("right", "full")
    if source.get("matching_only") and source["type"] in ("postgresql", "jdbc") and needs_match:
        return io.read_matching(source, left, dict(zip(step["left_columns"], step["right_columns"])), where)
    return reader(spark, source, where)


def build(spark: SparkSession, job: dict | str,
          reader: Callable[[SparkSession, dict, str], DataFrame] = io.read) -> DataFrame:
    """The job's result as a lazy DataFrame (the target is not needed).

    Only keys for databases marked ``matching_only`` are computed at once.
    """
    job = check(job, need_target=False)
    df = reader(spark, job["source"], "source")
    for i, step in enumerate(job.get("transforms") or []):
        try:
            right = _right_side(spark, df, step, reader, f"transforms[{i}].right_source") if step["type"] == "join" else None
            df = apply_step(df, step, right)
        except st.StepError as exc:
            raise JobError(f"transforms[{i}]: {exc}") from None
    return df


def run(spark: SparkSession, job: dict | str) -> DataFrame:
    """Build the job, analyse the whole plan, then replace the target.

    Analysis happens before the write starts, so a bad column or SQL text
    fails without touching the target.  Returns the target, read back.
    """
    job = check(job, need_target=True)
    df = build(spark, job)
    _ = df.schema  # analysis errors surface here, before the target is touched
    io.write(df, job["target"])
    return io.read(spark, job["target"], "target")
