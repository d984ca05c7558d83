"""Message-log records and the shop-event pipeline: decode, filter, enrich,
count.

A log table holds what a broker topic holds: ``topic, partition, offset, key,
value, timestamp``.  A record is known by its topic, partition and offset.  Shop events are JSON objects with seven members; the keyed tally
topic holds ``mesa=<n> votos=<n>`` values, some sent unkeyed as
``DEPARTMENT:value`` text.

Running counts are computed without a window over a whole event type: rows
are numbered within (type, second of arrival) and the counts of earlier
seconds are added from a small per-second table, so a type holding most of
the events is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import variant_kind
from escrutinio.functions.scan import running_count
from escrutinio.functions.text import split_first
from escrutinio.functions.times import utc_instant

SHOP_TOPIC = "eventos-tienda"
TALLY_TOPIC = "votos-mesa"
EVENT_MEMBERS = ("user", "event", "product", "category", "city", "price", "timestamp")
TEXT_MEMBERS = ("user", "event", "product", "category", "city", "timestamp")
PURCHASE_INTENT = ("PURCHASE", "ADD_CART")
VIEW_PRODUCT = "VIEW_PRODUCT"

# ISO local date-time: date, 'T', hours and minutes, optional seconds with an
# optional fraction of one to nine digits; no zone.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def log_records(log: DataFrame, topic: str | None = None) -> DataFrame:
    """Records of ``topic`` (all topics when None) with key and value as UTF-8 text."""
    rows = log if topic is None else log.filter(F.col("topic") == topic)
    return rows.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def read_log_records(log: DataFrame, topic: str) -> DataFrame:
    return log_records(log, topic).select("partition", "offset", "key", "value", "timestamp")


def preview_log(log: DataFrame, topic: str, n: int = 6) -> DataFrame:
    """The first ``n`` records of a topic by offset, then partition."""
    return (
        log_records(log, topic)
        .orderBy("offset", "partition")
        .limit(n)
        .select("partition", "offset", "key", "value")
    )


# ---------------------------------------------------------------- decoding


def _member_kinds(df: DataFrame) -> DataFrame:
    """Stage the parsed document and each member (as a variant and its kind)
    as columns, so the JSON text is parsed once per record."""
    df = df.withColumn("__doc", F.try_parse_json(F.col("value")))
    df = df.withColumns({"__m_" + m: F.try_variant_get(F.col("__doc"), "$." + m, "variant") for m in EVENT_MEMBERS})
    return df.withColumns({"__k_" + m: variant_kind(F.col("__m_" + m)) for m in EVENT_MEMBERS})


def _text_member(name: str) -> tuple[Column, Column]:
    """(text, bad) for a text member: strings as they are, numbers and booleans
    as their text, null or absent null; objects and arrays are bad."""
    kind = F.col("__k_" + name)
    text = F.when(kind.isin("string", "number", "boolean"), F.try_variant_get(F.col("__m_" + name), "$", "string"))
    return text, kind.isin("array", "object")


def _price() -> tuple[Column, Column]:
    """(price, bad): absent or null 0; a number or numeric text truncated
    toward zero; anything else, or a value outside 32 bits, is bad."""
    member = F.col("__m_price")
    kind = F.col("__k_price")
    numeric = (kind == "number") | (
        (kind == "string") & F.try_variant_get(member, "$", "string").rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    )
    number = F.when(numeric, F.try_variant_get(member, "$", "double"))
    price = F.when(kind.isin("absent", "null"), F.lit(0)).otherwise(number.try_cast("int"))
    return price, price.isNull()


def decode_shop_events(records: DataFrame) -> DataFrame:
    """Decode each shop-event record (``value`` text).

    Adds ``reason`` (null when the record decodes) and the seven event
    columns, which hold the decoded values on rows whose reason is null;
    the event's ``timestamp`` member replaces any column of that name.  A value
    decodes when it begins with one JSON object holding only the seven members;
    text after the object is ignored and the last of repeated members wins.
    """
    value = F.col("value")
    staged = _member_kinds(records)
    doc = F.col("__doc")
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    keys = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(m) for m in EVENT_MEMBERS]))) > 0
    texts = {m: _text_member(m) for m in TEXT_MEMBERS}
    price, bad_price = _price()
    bad_text = F.lit(False)
    for _, bad in texts.values():
        bad_text = bad_text | bad
    reason = (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~is_object, F.lit("not_json_object"))
        .when(unknown, F.lit("unknown_member"))
        .when(bad_text, F.lit("bad_member"))
        .when(bad_price, F.lit("bad_price"))
    )
    out = staged.withColumn("reason", reason)
    # Member values are meaningful only where ``reason`` is null; callers
    # keep those rows.
    members = [(price if m == "price" else texts[m][0]).alias(m) for m in EVENT_MEMBERS]
    keep = [c for c in records.columns if c not in EVENT_MEMBERS]
    return out.select(*keep, "reason", *members)


def decoding_outcomes(log: DataFrame) -> DataFrame:
    """Every record of the shop-event topic, decoded; ``value`` is kept only beside a ``reason``."""
    decoded = decode_shop_events(log_records(log, SHOP_TOPIC).withColumnRenamed("timestamp", "arrival"))
    value = F.when(F.col("reason").isNotNull(), F.col("value"))
    return decoded.select("partition", "offset", value.alias("value"), "reason", *EVENT_MEMBERS)


def decode_events(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) of the shop-event topic."""
    return split_outcomes(decoding_outcomes(log))


def split_outcomes(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) from ``decoding_outcomes``.

    events: ``partition, offset, user, event, product, category, city, price,
    timestamp``; rejects: ``partition, offset, value, reason``.
    """
    events = decoded.filter(F.col("reason").isNull()).select("partition", "offset", *EVENT_MEMBERS)
    rejects = decoded.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    return events, rejects


def decoded_with_arrival(log: DataFrame) -> DataFrame:
    """Decoded events with the log append time as ``arrival``."""
    decoded = decode_shop_events(log_records(log, SHOP_TOPIC).withColumnRenamed("timestamp", "arrival"))
    return decoded.filter(F.col("reason").isNull()).select("partition", "offset", "arrival", *EVENT_MEMBERS)


def received_events(events: DataFrame) -> DataFrame:
    return events.select("partition", "offset", "event", "product", "user")


def purchase_intent_events(events: DataFrame) -> DataFrame:
    """Events whose type is exactly PURCHASE or ADD_CART."""
    return events.filter(F.col("event").isin(*PURCHASE_INTENT)).select("partition", "offset", "event", "product", "user")


def local_datetime(text: Column) -> Column:
    """An ISO local date-time (see ``ISO_LOCAL``) as a timestamp without zone;
    null for any other text or an impossible date."""
    return F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))


def enrich(events: DataFrame) -> DataFrame:
    """Add ``hour, day, month, weekend`` (and ``valid_time``) from the local timestamp."""
    ts = local_datetime(F.col("timestamp"))
    return events.withColumn("__ts", ts).select(
        "*",
        F.hour("__ts").cast("int").alias("hour"),
        F.dayofmonth("__ts").cast("int").alias("day"),
        F.month("__ts").cast("int").alias("month"),
        F.dayofweek("__ts").isin(1, 7).alias("weekend"),
        F.col("__ts").isNotNull().alias("valid_time"),
    ).drop("__ts")


def enrich_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched, rejects): events with calendar fields, and events whose
    timestamp is null or not an ISO local date-time."""
    rows = enrich(events)
    enriched = rows.filter("valid_time").select(
        "partition", "offset", "event", "timestamp", "hour", "day", "month", "weekend"
    )
    rejects = rows.filter(~F.col("valid_time")).select(
        "partition", "offset", "timestamp", F.lit("bad_timestamp").alias("reason")
    )
    return enriched, rejects


def event_type_counts(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event").isNotNull()).groupBy("event").agg(F.count(F.lit(1)).alias("total"))


def product_views(events: DataFrame) -> DataFrame:
    return events.filter((F.col("event") == VIEW_PRODUCT) & F.col("product").isNotNull())


def product_view_counts(events: DataFrame) -> DataFrame:
    return product_views(events).groupBy("product").agg(F.count(F.lit(1)).alias("views"))


def shopping_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each shopper: events less than ``gap_minutes`` after the one before.

    Events equal in all members are one event, sent again.  Events of one user
    within the same clock span of ``gap_minutes`` always share a visit, so they
    are summed first and only one row per user and span is put in order.
    """
    gap = gap_minutes * 60 * 1_000_000
    once = events.select(*EVENT_MEMBERS).where("user IS NOT NULL").distinct()
    micros = F.unix_micros(utc_instant(local_datetime(F.col("timestamp"))))
    timed = once.withColumn("at", micros).where("at IS NOT NULL")
    bought = F.col("event") == "PURCHASE"
    spans = timed.groupBy("user", F.floor(F.col("at") / gap).alias("span")).agg(
        F.min("at").alias("inicio"),
        F.max("at").alias("fin"),
        F.count(F.lit(1)).alias("eventos"),
        F.count_if(F.col("event") == VIEW_PRODUCT).alias("vistas"),
        F.count_if(F.col("event") == "ADD_CART").alias("carritos"),
        F.count_if(bought).alias("compras"),
        F.coalesce(F.sum(F.when(bought, F.col("price"))), F.lit(0)).alias("importe"),
    )
    by_user = Window.partitionBy("user").orderBy("span")
    starts = F.coalesce(F.col("inicio") - F.lag("fin").over(by_user) >= gap, F.lit(True))
    visits = spans.withColumn("starts", starts).withColumn("visit", F.count_if("starts").over(by_user))
    sums = ("eventos", "vistas", "carritos", "compras", "importe")
    return (
        visits.groupBy("user", "visit")
        .agg(
            F.timestamp_micros(F.min("inicio")).alias("inicio"),
            F.timestamp_micros(F.max("fin")).alias("fin"),
            *[F.sum(name).alias(name) for name in sums],
        )
        .drop("visit")
    )


def with_fault(decoded: DataFrame) -> DataFrame:
    """Add ``motivo``: why strict mode refuses a decoded record, null when it does not."""
    fault = (
        F.when(F.col("reason").isNotNull(), "decode")
        .when(F.col("event").isNull(), "event")
        .when(local_datetime(F.col("timestamp")).isNull(), "timestamp")
        .when((F.col("event") == VIEW_PRODUCT) & F.col("product").isNull(), "product")
    )
    return decoded.withColumn("motivo", fault)


def first_faults(log: DataFrame) -> DataFrame:
    """Where strict mode would stop in each partition of the shop topic:
    ``partition, bad_offset, motivo`` and ``buenos``, the records before it."""
    records = log_records(log, SHOP_TOPIC)
    faults = with_fault(decode_shop_events(records)).where("motivo IS NOT NULL")
    first = faults.groupBy("partition").agg(
        F.min("offset").alias("bad_offset"), F.min_by("motivo", "offset").alias("motivo")
    )
    before = F.col("bad_offset").isNull() | (F.col("offset") < F.col("bad_offset"))
    return (
        records.select("partition", "offset")
        .join(first, "partition", "left")
        .groupBy("partition", "bad_offset", "motivo")
        .agg(F.count_if(before).alias("buenos"))
    )


ARRIVAL_ORDER = ["arrival", "partition", "offset"]


def running_count_history(events_with_arrival: DataFrame) -> DataFrame:
    """Per event, the number of events of its type so far in arrival order
    (append time, then partition, then offset)."""
    rows = events_with_arrival.filter(F.col("event").isNotNull())
    counted = running_count(rows.select("partition", "offset", "arrival", "event"), ["event"], ARRIVAL_ORDER, "running_total")
    return counted.select("partition", "offset", "event", "running_total")


def _show(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def format_stream_lines(events_with_arrival: DataFrame) -> DataFrame:
    """The five tagged text lines of the stream job, one row per line."""
    ev = events_with_arrival
    sep = F.lit(" | ")
    recibido = ev.select(
        "partition", "offset", F.lit("RECIBIDO").alias("tag"),
        F.concat(F.lit("RECIBIDO | "), _show(F.col("event")), sep, _show(F.col("product")), sep, _show(F.col("user"))).alias("line"),
    )
    filtrado = ev.filter(F.col("event").isin(*PURCHASE_INTENT)).select(
        "partition", "offset", F.lit("FILTRADO").alias("tag"),
        F.concat(F.lit("FILTRADO | "), _show(F.col("event")), sep, _show(F.col("product")), sep, _show(F.col("user"))).alias("line"),
    )
    enriched = enrich(ev).filter("valid_time")
    transformado = enriched.select(
        "partition", "offset", F.lit("TRANSFORMADO").alias("tag"),
        F.concat(
            F.lit("TRANSFORMADO | "), _show(F.col("event")), sep,
            F.lit("hora="), _show(F.col("hour")), F.lit(" dia="), _show(F.col("day")),
            F.lit(" mes="), _show(F.col("month")), F.lit(" finDeSemana="), _show(F.col("weekend")),
        ).alias("line"),
    )
    counts = running_count_history(ev).select(
        "partition", "offset", F.lit("CONTEO_EVENTOS").alias("tag"),
        F.concat(F.lit("CONTEO_EVENTOS | "), _show(F.col("event")), F.lit(" = "), _show(F.col("running_total"))).alias("line"),
    )
    seen = product_views(ev).select("partition", "offset", "arrival", "product")
    views = running_count(seen, ["product"], ARRIVAL_ORDER, "n").select(
        "partition", "offset", F.lit("PRODUCTO_ACTIVO").alias("tag"),
        F.concat(F.lit("PRODUCTO_ACTIVO | "), _show(F.col("product")), F.lit(" = "), _show(F.col("n")), F.lit(" visualizaciones")).alias("line"),
    )
    return recibido.unionByName(filtrado).unionByName(transformado).unionByName(counts).unionByName(views)


# ---------------------------------------------------------------- keyed tally topic


def split_keyed_messages(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects) from unkeyed tally records sent as ``KEY:value`` text."""
    rows = log_records(log, TALLY_TOPIC).filter(F.col("key").isNull())
    key, value = split_first(F.col("value"), ":")
    split = rows.select("partition", "offset", key.alias("key"), value.alias("value"), F.col("value").alias("__line"))
    messages = split.filter(F.col("key").isNotNull()).select("partition", "offset", "key", "value")
    rejects = split.filter(F.col("key").isNull()).select(
        "partition", "offset", F.col("__line").alias("value"), F.lit("no_separator").alias("reason")
    )
    return messages, rejects


def tally_topic_replay(log: DataFrame) -> DataFrame:
    """Every tally record with its key; unkeyed ``KEY:value`` text is split."""
    rows = log_records(log, TALLY_TOPIC)
    key, value = split_first(F.col("value"), ":")
    unkeyed = F.col("key").isNull() & key.isNotNull()
    return rows.select(
        "partition",
        "offset",
        F.when(unkeyed, key).otherwise(F.col("key")).alias("key"),
        F.when(unkeyed, value).otherwise(F.col("value")).alias("value"),
    )


# ---------------------------------------------------------------- consumer positions


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per group, topic and partition (greatest commit time,
    ties to the greater offset)."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("current_offset")
    )


def log_ends(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset"), F.min("offset").alias("log_start_offset")
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Current offset, log-end offset and lag per group and topic partition."""
    groups = commits.select("group_id", "topic").distinct()
    ends = log_ends(log)
    current = latest_commits(commits)
    rows = groups.join(ends, "topic").join(current, ["group_id", "topic", "partition"], "left")
    return rows.select(
        "group_id",
        "topic",
        "partition",
        "current_offset",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("current_offset")).alias("lag"),
    )


def resume_positions(log: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Where ``group_id`` starts reading each partition of ``topic``: its
    latest commit, else the earliest offset."""
    ends = log_ends(log.filter(F.col("topic") == topic))
    current = latest_commits(commits.filter((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    return ends.join(current.drop("group_id"), ["topic", "partition"], "left").select(
        "partition", F.coalesce("current_offset", "log_start_offset").alias("start_offset")
    )


def resume_stream(log: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records ``group_id`` reads next: each partition from its start position."""
    starts = resume_positions(log, commits, group_id, topic)
    rows = log_records(log, topic).join(starts, "partition")
    return rows.filter(F.col("offset") >= F.col("start_offset")).select("partition", "offset", "value")


def next_commits(read: DataFrame, group_id: str, topic: str, committed_at: Column | None = None) -> DataFrame:
    """Commit rows that move ``group_id`` past the records it has read."""
    when = committed_at if committed_at is not None else F.current_timestamp()
    return read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        "committed_offset",
        when.alias("committed_at"),
    )
