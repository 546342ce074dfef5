"""Text helpers: white space, email masking and HTML character references."""

from __future__ import annotations

import html
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An email address: a run of letters, digits and . _ % + -, '@', then a
# domain of letters, digits, '.' and '-' that ends in '.' and two or more
# letters.  ASCII only.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
EMAIL_MASK = "<email>"

# An HTML character reference: named (&gt;) or numeric (&#39;, &#x27;).
CHAR_REFERENCE_PATTERN = r"&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);"


def squash_spaces(c: Column) -> Column:
    """Trim white space at both ends and reduce inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def trim_lower(c: Column) -> Column:
    """Trimmed of white space and lower-cased; an empty result is NULL."""
    v = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(v != "", v)


def trim_upper(c: Column) -> Column:
    """Trimmed of white space and upper-cased; an empty result is NULL."""
    v = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(v != "", v)


def mask_emails(c: Column) -> Column:
    return F.regexp_replace(c, EMAIL_PATTERN, EMAIL_MASK)


def count_emails(c: Column) -> Column:
    return F.coalesce(F.regexp_count(c, F.lit(EMAIL_PATTERN)), F.lit(0)).cast("int")


def has_char_reference(c: Column) -> Column:
    """Whether the text holds a numeric reference or a name that HTML defines."""
    names = [name[:-1] for name in html5 if name.endswith(";")]
    return F.exists(F.regexp_extract_all(c, F.lit(CHAR_REFERENCE_PATTERN), F.lit(1)),
                    lambda name: name.startswith("#") | name.isin(names))


@F.pandas_udf(StringType())
def html_unescape(texts: pd.Series) -> pd.Series:
    """Decode every HTML character reference once, by HTML5 rules.

    Spark has no built-in for the full table of named references, so this
    runs as an Arrow-batched Python function; callers apply it only to the
    few values that hold a reference.
    """
    return texts.map(lambda t: None if t is None else html.unescape(t))
