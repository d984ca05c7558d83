"""HTML character references and the application-shell test."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A <pre> block, case-insensitive, spanning lines (same pattern in Java and Python).
PRE_BLOCK = r"(?is)<pre[^>]*>(.*?)</pre>"
_PRE_RE = re.compile(r"<pre[^>]*>(.*?)</pre>", re.DOTALL | re.IGNORECASE)

UNESCAPED = StructType([StructField("text", StringType()), StructField("pre", StringType())])


def _unescape_one(body: str | None) -> tuple[str | None, str | None]:
    if body is None:
        return None, None
    text = html.unescape(body).strip()
    match = _PRE_RE.search(text)
    pre = html.unescape(match.group(1)).strip() if match else None
    return text, pre


@F.pandas_udf(UNESCAPED)
def _unescape_bodies(bodies: pd.Series) -> pd.DataFrame:
    pairs = [_unescape_one(b) for b in bodies]
    return pd.DataFrame(pairs, columns=["text", "pre"])


def unescaped_body(body: Column) -> Column:
    """Struct ``(text, pre)``: the body with HTML5 character references decoded and
    trimmed, and the decoded, trimmed text of its first ``<pre>`` block (null when
    there is none).  Evaluated in Python (Arrow batches); callers send only bodies
    that hold ``&``, the rest have the same result from ``plain_body``."""
    return _unescape_bodies(body)


def plain_body(body: Column, strip) -> Column:
    """``unescaped_body`` for a body without ``&``, computed in the JVM."""
    text = strip(body)
    # A body that is JSON already never needs its <pre> block, so the regular
    # expression only runs over the other bodies.
    is_json = text.startswith("{") | text.startswith("[")
    pre = F.when(~is_json & text.rlike(PRE_BLOCK), strip(F.regexp_extract(text, PRE_BLOCK, 1)))
    return F.struct(text.alias("text"), pre.alias("pre"))


def looks_like_app_shell(body: Column) -> Column:
    """True when the first 3,000 characters, lower-cased, look like the web
    application's HTML page instead of API data."""
    head = F.lower(F.substring(body, 1, 3000))
    return (
        head.contains("<app-root")
        | head.contains("<!doctype html")
        | (head.contains("<html") & head.contains("main-"))
        | (head.contains("runtime") & head.contains("polyfills"))
    )
