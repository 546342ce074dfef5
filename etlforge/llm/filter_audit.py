"""How text filters overlap: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlforge.llm.tokens import text_buffer

MOST_FILTERS = 7  # 5,040 orders
SYMBOLS = b"#$%&*|"
MEASURES = "n_words int, n_distinct int, n_capitals int, n_chars int, has_symbol boolean"


def measure_texts(text: Column) -> Column:
    """Words, distinct words, capital letters A-Z, code points, and whether one of ``#$%&*|`` occurs.

    Words are parted by ASCII white space and compared as written.  A NULL text is empty.
    """
    def measured(column: pa.Array) -> pa.Array:
        data, offsets = text_buffer(column)

        def count(marked: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(marked, dtype=np.int64)][offsets - offsets[0]])

        data = data[offsets[0]:offsets[-1]]
        words = pc.ascii_split_whitespace(column.fill_null("").cast(pa.large_string()))
        row, word = pc.list_parent_indices(words), pc.list_flatten(words)
        real = pc.not_equal(word, "")
        row, word = row.filter(real).to_numpy(), word.filter(real).dictionary_encode()
        several = np.unique(row.astype(np.int64) * (len(word.dictionary) + 1) + word.indices.to_numpy())
        symbol = np.isin(np.arange(256), list(SYMBOLS))
        columns = [np.bincount(row, minlength=len(column)),
                   np.bincount(several // (len(word.dictionary) + 1), minlength=len(column)),
                   count((data >= 65) & (data <= 90)), count((data & 0xC0) != 0x80)]
        return pa.StructArray.from_arrays([*[pa.array(c.astype(np.int32)) for c in columns], pa.array(count(symbol[data]) > 0)],
                                          names=[m.split()[0] for m in MEASURES.split(", ")])

    @F.arrow_udf(f"struct<{', '.join(m.replace(' ', ':') for m in MEASURES.split(', '))}>")
    def measure(column: pa.Array) -> pa.Array:
        # A few texts at a time, as their words take several times their room
        return pa.concat_arrays([measured(column.slice(at, 200)) for at in range(0, max(len(column), 1), 200)])

    return measure(text)


def repeats_smaller_id(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``rows`` with ``repeated``: whether a smaller id has the same digest.

    Only the smallest id of each digest is looked up, by id and digest, so a
    digest that most rows share is no hot key.  Rows without an id repeat nothing.
    """
    first = (rows.where(F.col(id_col).isNotNull()).groupBy(digest_col).agg(F.min(id_col).alias(id_col))
             .withColumn("first", F.lit(True)))
    return (rows.join(first, [id_col, digest_col], "left")
            .withColumn("repeated", F.col(id_col).isNotNull() & F.col("first").isNull()).drop("first"))


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The exact solution of linear equations; each row ends with its right side."""
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def fair_shares(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's Shapley value, from what every coalition of filters removes.

    ``removed[c]`` counts the removals of the filters whose bits are set in
    ``c``.  The values are the least-squares fit of a sum over members to all
    coalitions, weighted by the Shapley kernel, under the condition that they
    add up to what all filters together remove.
    """
    size = len(removed).bit_length() - 1
    normal = [[Fraction(0)] * size + [Fraction(1), Fraction(0)] for _ in range(size)]
    for coalition in range(1, len(removed) - 1):
        members = [i for i in range(size) if coalition >> i & 1]
        weight = Fraction(size - 1, comb(size, len(members)) * len(members) * (size - len(members)))
        for i in members:
            for j in members:
                normal[i][j] += weight
            normal[i][-1] += weight * removed[coalition]
    return solve([*normal, [Fraction(1)] * size + [Fraction(0), Fraction(removed[-1])]])[:-1]


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str]) -> DataFrame:
    """What every filter removes at every place of every order of the filters.

    ``rows`` has a row per document with a boolean column for each filter
    (true: the document fails it), the column ``part`` and boolean columns
    ``marks``.  Filters are named by one character each.  Returns a row per
    part, ``filter_order`` (all orders) and ``step`` (from 1):

    * ``kept``, ``removed``: documents left after this step, and removed by it;
    * ``redundant``: documents that fail its filter but were removed earlier;
    * ``unique_fails``: documents that fail its filter only;
    * ``<mark>_lost``: marked documents that this step removes;
    * ``shapley``: what its filter removes, summed over all orders.

    Spark counts documents per part and set of failed filters.  From these few
    rows follows what each coalition of filters removes; steps are differences
    between coalitions.  NULL marks and filters count as false.  An empty
    table gives no rows.
    """
    size = len(filters)
    if not 0 < size <= MOST_FILTERS:
        raise ValueError(f"one to {MOST_FILTERS} filters can be audited, not {size}")
    columns = ["n", *marks]
    failed = sum((F.when(F.col(f), F.lit(1 << i)).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = (rows.groupBy(F.col(part).alias("part"), failed.alias("failed"))
              .agg(F.count("*").alias("n"), *[F.count_if(F.coalesce(m, F.lit(False))).alias(m) for m in marks]))
    # At most 2^filters entries for each part
    tables = counts.groupBy("part").agg(F.collect_list(F.struct("failed", F.array(*columns).alias("counts"))).alias("table"))
    orders = list(permutations(range(size)))
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, table in zip(batch["part"], batch["table"].to_pylist()):
                lost = [[sum(row["counts"][k] for row in table if row["failed"] & coalition) for coalition in range(1 << size)]
                        for k in range(len(columns))]
                total = sum(row["counts"][0] for row in table)
                removed, everything = lost[0], (1 << size) - 1
                shares = [int(share * factorial(size)) for share in fair_shares(removed)]
                found = []
                for order in orders:
                    before = 0
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        here = [counted[after] - counted[before] for counted in lost]
                        found.append(("".join(filters[j] for j in order), step, total - removed[after], here[0],
                                      removed[1 << i] - here[0], removed[everything] - removed[everything ^ 1 << i],
                                      *here[1:], shares[i]))
                        before = after
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(found), name.type), pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.int32()),
                     *[pa.array(values, pa.int64()) for values in list(zip(*found))[2:]]], names=["part", *names])

    kind = rows.schema[part].dataType.simpleString()
    return tables.mapInArrow(follow, f"part {kind}, filter_order string, step int, {', '.join(f'`{n}` long' for n in names[2:])}")
