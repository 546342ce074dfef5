"""Properties of the column steps over random column sets and mappings.

Each case is compared with a plain-Python model of the step: renames apply
one after another in sorted order of the old name (every column of that
name is renamed), drops remove every column of a listed name and ignore
missing ones, and selects keep the listed order.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from etlforge.operators import steps as st

NAMES = st_.sampled_from(["a", "b", "c", "d", "e", "x", "y"])


def _rename_model(columns: list[str], mapping: dict[str, str]) -> list[str]:
    out = list(columns)
    for old in sorted(mapping):
        out = [mapping[old] if c == old else c for c in out]
    return out


@settings(max_examples=40, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(columns=st_.lists(NAMES, min_size=1, max_size=5, unique=True),
       mapping=st_.dictionaries(NAMES, NAMES, max_size=4))
def test_rename_matches_model(spark, columns, mapping):
    df = spark.createDataFrame([tuple(range(len(columns)))], ", ".join(f"{c} int" for c in columns))
    assert st.rename_columns(df, mapping).columns == _rename_model(columns, mapping)


@settings(max_examples=40, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(columns=st_.lists(NAMES, min_size=1, max_size=5, unique=True),
       dropped=st_.lists(NAMES, max_size=4))
def test_drop_matches_model(spark, columns, dropped):
    df = spark.createDataFrame([tuple(range(len(columns)))], ", ".join(f"{c} int" for c in columns))
    assert st.drop_columns(df, dropped).columns == [c for c in columns if c not in dropped]


KEYS = st_.one_of(st_.none(), st_.integers(min_value=1, max_value=3))


def _join_model(left, right, how):
    """Rows of an equi-join on k, the same-name key merged as the steps do."""
    out = []
    matched_right = set()
    for lk, lv in left:
        hits = [(j, rk, rv) for j, (rk, rv) in enumerate(right) if lk is not None and lk == rk]
        if how == "left_semi":
            out += [(lk, lv)] if hits else []
            continue
        if how == "left_anti":
            out += [] if hits else [(lk, lv)]
            continue
        for j, rk, rv in hits:
            matched_right.add(j)
            out.append((lk, lv, rv))
        if not hits and how in ("left", "full"):
            out.append((lk, lv, None))
    if how in ("right", "full"):
        out += [(rk, None, rv) for j, (rk, rv) in enumerate(right) if j not in matched_right]
    return sorted(out, key=repr)


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st_.lists(st_.tuples(KEYS, st_.integers(0, 9)), max_size=6),
       right=st_.lists(st_.tuples(KEYS, st_.integers(10, 19)), max_size=6),
       how=st_.sampled_from(["inner", "left", "right", "full", "left_semi", "left_anti"]))
def test_equi_join_matches_model(spark, left, right, how):
    ldf = spark.createDataFrame(left, "k int, lv int")
    rdf = spark.createDataFrame(right, "k int, rv int")
    out = st.equi_join(ldf, rdf, ["k"], ["k"], how)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == _join_model(left, right, how)


@settings(max_examples=40, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(columns=st_.lists(NAMES, min_size=1, max_size=5, unique=True), data=st_.data())
def test_select_keeps_listed_order_and_values(spark, columns, data):
    picked = data.draw(st_.lists(st_.sampled_from(columns), min_size=1, max_size=4))
    values = tuple(range(len(columns)))
    df = spark.createDataFrame([values], ", ".join(f"{c} int" for c in columns))
    out = st.select_columns(df, picked)
    assert out.columns == picked
    assert tuple(out.first()) == tuple(values[columns.index(c)] for c in picked)
