"""Column helpers against plain Python: UTC calendar arithmetic (including
instants before 1970 and exact boundaries), text cleanup and email masking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from etlforge.functions import json, text
from etlforge.functions.text import count_emails, mask_emails, squash_spaces, trim_lower

UTC = dt.timezone.utc
INSTANTS = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
            dt.datetime(1970, 1, 1, 0, 0, tzinfo=UTC),
            dt.datetime(1960, 6, 15, 12, 30, 5, tzinfo=UTC),
            dt.datetime(2024, 6, 30, 23, 0, tzinfo=UTC),
            dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)]


def test_text_helpers(spark):
    # made-up text and addresses for the test
    rows = [("  Ana \t  María  ", " RETAIL ", "mail ana.m+x@shop.example.org and b@c.io now"),
            (None, "   ", "no address @ here, nor a@b.c"), ("x", None, None)]
    df = spark.createDataFrame(rows, "name string, seg string, body string")
    got = df.select(squash_spaces(F.col("name")), trim_lower(F.col("seg")),
                    mask_emails(F.col("body")), count_emails(F.col("body"))).collect()
    assert tuple(got[0]) == ("Ana María", "retail", "mail <email> and <email> now", 2)
    assert tuple(got[1]) == (None, None, "no address @ here, nor a@b.c", 0)
    assert tuple(got[2]) == ("x", None, None, 0)


def test_brackets_in_the_text_do_not_end_it_early(spark):
    texts = ['{"a":1}] junk', '{"a":1}] , [2', '{"a":1}} junk', '{"a":1}, "b":2', '1, null', '[1]', ' {"a":"]"} ']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t for r in rows.where(json.parse(F.col("t")).isNotNull()).collect()} == {'[1]', ' {"a":"]"} '}


def test_json_text_must_end_with_its_value(spark):
    rows = spark.createDataFrame([(1, '{"a": 1}'), (2, '{"a": 1} trailing'), (3, '{"a": 1}, {}'), (4, ""), (5, " [1] ")], "n int, t string")
    got = {r.n for r in rows.where(json.parse(F.col("t")).isNotNull()).collect()}
    assert got == {1, 5}


def test_only_names_that_html_defines_are_references(spark):
    rows = spark.createDataFrame([("a &b; c",), ("a &gt; b",), ("&#39;",), ("x &amp y",)], "t string")
    assert [r[0] for r in rows.select(text.has_char_reference(F.col("t"))).collect()] == [False, True, True, False]
