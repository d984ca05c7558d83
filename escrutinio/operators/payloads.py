"""Recover the JSON payload of raw HTTP response bodies.

A body is HTML-unescaped and trimmed, then the first rule that applies decides:

1. it starts with ``{`` or ``[``: the whole text is the JSON;
2. it holds a ``<pre>`` block: the block's text, unescaped again and trimmed;
3. it looks like the web application's HTML shell: rejected as ``app_shell``;
4. it ends with an envelope ``{"success": true|false ...}``: that envelope;
5. otherwise ``no_json``.

A rule that applies but whose text does not parse gives ``bad_json``; later rules
are not tried.  Everything runs in the JVM except entity decoding, which only
touches bodies that contain ``&``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.html import looks_like_app_shell, plain_body, unescaped_body
from escrutinio.functions.jsontext import with_json_value
from escrutinio.functions.text import strip_ws

# Where a response document begins inside other text.
_DOCUMENT_START = r'\{"success"\s*:\s*(?:true|false)'


def flag_app_shell(responses: DataFrame) -> DataFrame:
    """``response_id, app_shell`` for every response with a body."""
    return responses.filter(F.col("body").isNotNull()).select(
        "response_id", looks_like_app_shell(F.col("body")).alias("app_shell")
    )


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (ok, bad_json, app_shell, no_json, no_body) and ``payload``
    (compact JSON text when ok) to every response row."""
    has_amp = F.coalesce(F.col("body").contains("&"), F.lit(False))
    plain = responses.filter(~has_amp).withColumn("__u", plain_body(F.col("body"), strip_ws))
    coded = responses.filter(has_amp).withColumn("__u", unescaped_body(F.col("body")))
    step = plain.unionByName(coded)
    t = F.col("__u.text")
    pre = F.col("__u.pre")
    begins = F.regexp_instr(t, F.lit(_DOCUMENT_START))
    envelope = F.when((begins > 0) & t.endswith("}"), F.substring(t, begins, F.length(t)))
    starts_json = t.startswith("{") | t.startswith("[")
    rule = (
        F.when(F.col("body").isNull(), F.lit("no_body"))
        .when(starts_json, F.lit("direct"))
        .when(pre.isNotNull(), F.lit("pre"))
        .when(looks_like_app_shell(t), F.lit("app_shell"))
        .when(envelope.isNotNull(), F.lit("envelope"))
        .otherwise(F.lit("no_json"))
    )
    candidate = F.when(rule == "direct", t).when(rule == "pre", pre).when(rule == "envelope", envelope)
    step = with_json_value(step.withColumn("__rule", rule), candidate, "payload")
    outcome = (
        F.when(F.col("__rule").isin("no_body", "app_shell", "no_json"), F.col("__rule"))
        .when(F.col("payload").isNull(), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    return step.withColumn("outcome", outcome).drop("__u", "__rule")


def recover_payloads(responses: DataFrame) -> DataFrame:
    """``response_id, outcome, payload`` for every response."""
    return decode_bodies(responses).select("response_id", "outcome", "payload")
