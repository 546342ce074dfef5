"""Database tables read in balanced ranges or by keys, and replaced in one transaction."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from etlforge.session import saved

PARTITIONS = 16
# Cells that a range of keys is cut into to count its rows.
CELLS = 256
# Fewer rows are not worth a range of their own.
LEAST_ROWS = 1000
MISSING_TABLE = ("42P01", "42S02", "42X05")  # SQL states
INTEGERS = (ByteType, ShortType, IntegerType, LongType)


@contextmanager
def connection(spark: SparkSession, options: Mapping[str, str]) -> Iterator[JavaObject]:
    """A connection of the driver's, for statements that return no rows to Spark."""
    java = spark._jvm.java
    properties = java.util.Properties()
    for key in ("user", "password"):
        if key in options:
            properties.setProperty(key, options[key])
    if "driver" in options:  # jars given to the session are known to its class loader only
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        found = loader.loadClass(options["driver"]).getDeclaredConstructor([]).newInstance([]).connect(options["url"], properties)
    else:
        found = java.sql.DriverManager.getConnection(options["url"], properties)
    try:
        yield found
    finally:
        found.close()


def execute(link: JavaObject, *statements: str) -> None:
    statement = link.createStatement()
    try:
        for sql in statements:
            statement.execute(sql)
    finally:
        statement.close()


def _without_ranges(options: Mapping[str, str], table: str) -> dict[str, str]:
    """The options for another table, without those that part a read."""
    ranges = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    return {**{k: v for k, v in options.items() if k not in ranges}, "dbtable": table}


def _new_name(table: str) -> str:
    """A name that no table bears yet, in the schema of ``table``."""
    parts = re.findall(r'"[^"]*"|[^."]+', table)
    return ".".join([*parts[:-1], f"etl_{uuid.uuid4().hex[:16]}"])


def _exists(link: JavaObject, table: str) -> bool:
    try:
        execute(link, f"SELECT 1 FROM {table} WHERE 1 = 0")
        return True
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() in MISSING_TABLE:
            return False
        raise


def replace_table(df: DataFrame, options: Mapping[str, str]) -> None:
    """Load ``df`` into a new table in parallel, then let it take the old one's name.

    Renaming and dropping the old table is one transaction, so readers find
    either all old or all new rows, and a load that fails leaves the old rows
    in place.  The database must be able to undo changes of tables, as
    PostgreSQL is.  A run that is killed can leave its own unfinished table
    behind, named ``etl_...``.
    """
    spark, table = df.sparkSession, options["dbtable"]
    new, old = _new_name(table), _new_name(table)
    rename = "RENAME TABLE {} TO {}" if options["url"].startswith("jdbc:derby:") else "ALTER TABLE {} RENAME TO {}"
    own_name = lambda name: re.findall(r'"[^"]*"|[^."]+', name)[-1]
    try:
        df.write.format("jdbc").options(**_without_ranges(options, new)).save()
        with connection(spark, options) as link:
            there = _exists(link, table)
            link.setAutoCommit(False)
            try:
                if there:
                    execute(link, rename.format(table, own_name(old)))
                execute(link, rename.format(new, own_name(table)))
                if there:
                    execute(link, f"DROP TABLE {old}")
                link.commit()
            except Exception:
                link.rollback()
                raise
    except Exception:
        with connection(spark, options) as link:
            if _exists(link, new):
                execute(link, f"DROP TABLE {new}")
        raise


# ---------------------------------------------------------------- reading

def _load(spark: SparkSession, options: Mapping[str, str], table: str | None = None) -> DataFrame:
    return spark.read.format("jdbc").options(**_without_ranges(options, table or options["dbtable"])).load()


def primary_key(spark: SparkSession, options: Mapping[str, str]) -> str | None:
    """The first column of the table's primary key, if it has one."""
    parts = [p for p in re.findall(r'"[^"]*"|[^."]+', options["dbtable"])]
    if len(parts) > 2 or options["dbtable"].lstrip().startswith("("):
        return None
    with connection(spark, options) as link:
        about = link.getMetaData()

        def stored(name: str) -> str:
            if name.startswith('"'):
                return name.strip('"')
            return name.upper() if about.storesUpperCaseIdentifiers() else name.lower() if about.storesLowerCaseIdentifiers() else name

        schema = stored(parts[0]) if len(parts) == 2 else link.getSchema()
        rows, found = about.getPrimaryKeys(None, schema, stored(parts[-1])), {}
        while rows.next():
            found[rows.getInt("KEY_SEQ")] = rows.getString("COLUMN_NAME")
    return found.get(1)


def _ends(spark: SparkSession, options: Mapping[str, str], column: str) -> tuple:
    return _load(spark, options, f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {options["dbtable"]}) ends').first()


def balanced_ranges(spark: SparkSession, options: Mapping[str, str], column: str, parts: int) -> list[str]:
    """Conditions that part the table by ranges of an integer column, with about equal numbers of rows.

    The database counts rows in cells of equal width; a cell with over a
    quarter of a range's share is counted again in finer cells.  So no range
    holds over twice the mean unless one value alone does.
    """
    name = f'"{column}"'
    low, high = _ends(spark, options, column)
    if low is None:
        return []
    counted, unclear, share = [], [(int(low), int(high) + 1)], 0
    while unclear:
        start, end = unclear.pop()
        width = -(-(end - start) // CELLS)
        cells = _load(spark, options, f"(SELECT cell, COUNT(*) AS n FROM (SELECT ({name} - {start}) / {width} AS cell FROM {options['dbtable']} "
                                      f"WHERE {name} >= {start} AND {name} < {end}) keys GROUP BY cell) cells").collect()
        share = share or max(sum(n for _, n in cells) / parts, LEAST_ROWS)
        for cell, n in cells:
            first = start + int(cell) * width
            if width > 1 and 4 * n > share:
                unclear.append((first, min(first + width, end)))
            else:
                counted.append((first, n))
    bounds, held = [], 0
    for first, n in sorted(counted):
        if held and held + n > share:
            bounds.append(first)
            held = 0
        held += n
    if not bounds:
        return []
    between = [f"{name} >= {a} AND {name} < {b}" for a, b in zip(bounds, bounds[1:])]
    return [f"{name} < {bounds[0]} OR {name} IS NULL", *between, f"{name} >= {bounds[-1]}"]


def read_table(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """The table as a DataFrame, read in parallel where its rows can be parted.

    Rows are parted by ``partitionColumn`` or else the primary key: integers by
    ranges with about equal numbers of rows, text (PostgreSQL only) by its
    hash, and a date or time named as ``partitionColumn`` by ranges of equal
    length.  With ``lowerBound`` the ranges are the caller's own.  NULLs are
    read with the first part.
    """
    if "lowerBound" in options:
        return spark.read.format("jdbc").options(**options).load()
    whole = _load(spark, options)
    column = (options.get("partitionColumn") or primary_key(spark, options) or "").strip('"')
    kind = {field.name: field.dataType for field in whole.schema}.get(column)
    parts, conditions = int(options.get("numPartitions", PARTITIONS)), []
    if isinstance(kind, INTEGERS):
        conditions = balanced_ranges(spark, options, column, parts)
    elif isinstance(kind, StringType) and options["url"].startswith("jdbc:postgresql:"):
        conditions = hash_parts(column, parts)
    elif "partitionColumn" in options:
        low, high = _ends(spark, options, column)
        if low is not None:
            return spark.read.format("jdbc").options(**{"numPartitions": str(parts), **options, "lowerBound": str(low), "upperBound": str(high)}).load()
    if not conditions:
        return whole
    own = {k: v for k, v in options.items() if k not in ("url", "dbtable", "partitionColumn", "numPartitions")}
    return spark.read.jdbc(options["url"], options["dbtable"], predicates=conditions, properties=own)


def hash_parts(column: str, parts: int) -> list[str]:
    """Conditions that part a PostgreSQL table by the hash of a text column."""
    return [f'(hashtext("{column}"::text) & 2147483647) % {parts} = {i}' + (f' OR "{column}" IS NULL' if i == 0 else "")
            for i in range(parts)]


def read_matching(keys: DataFrame, options: Mapping[str, str], columns: Mapping[str, str]) -> DataFrame:
    """Only those rows of a table whose columns equal some row of ``keys``.

    ``columns`` maps key columns to the table's.  The distinct keys are loaded
    into a table of their own, and the database finds the rows; these are
    written to the shared folder, and the table of keys goes.
    """
    spark, own = keys.sparkSession, _new_name(options["dbtable"])
    wanted = keys.select(*[f"`{key}`" for key in columns]).dropna().distinct()
    try:
        wanted.write.format("jdbc").options(**_without_ranges(options, own)).save()
        equal = " AND ".join(f'k."{key}" = t."{column}"' for key, column in columns.items())
        query = f"(SELECT t.* FROM (SELECT * FROM {options['dbtable']}) t WHERE EXISTS (SELECT 1 FROM {own} k WHERE {equal})) matching"
        return saved(read_table(spark, {**options, "dbtable": query}), "matching-rows")
    finally:
        with connection(spark, options) as link:
            if _exists(link, own):
                execute(link, f"DROP TABLE {own}")
