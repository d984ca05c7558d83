"""Jobs over the message log (``event_log``) and consumer commits
(``consumer_commits``): the shop-event pipeline in batch and as a stream, the
keyed tally topic, and consumer positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.operators import events as ev
from escrutinio.session import work_location
from escrutinio.sinks import append_log_records, settle
from escrutinio.sources.tables import read_table, table_path
from escrutinio.streaming import shop


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.decode_events(_log(spark, folder))[0]


def decode_events(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Decoded shop events; undecodable records go to ``rejects_path`` (by default a new location in the shared folder)."""
    events, rejects = ev.split_outcomes(settle(ev.decoding_outcomes(_log(spark, folder)), "eventos"))
    rejects.write.mode("errorifexists").parquet(rejects_path or work_location(spark, "eventos_rechazados"))
    return events


def received_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.received_events(_events(spark, folder))


def purchase_intent_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.purchase_intent_events(_events(spark, folder))


def enrich_events(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Events with hour, day, month and weekend; bad timestamps go to ``rejects_path`` (by default in the shared folder)."""
    enriched, rejects = ev.enrich_events(settle(_events(spark, folder).select("partition", "offset", "event", "timestamp"), "eventos"))
    rejects.write.mode("errorifexists").parquet(rejects_path or work_location(spark, "fechas_rechazadas"))
    return enriched


def shopping_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """What each shopper viewed, put in the cart and bought per visit."""
    return ev.shopping_sessions(_events(spark, folder), gap_minutes)


def strict_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Where the stream's strict mode would stop in each partition, and why."""
    return ev.first_faults(_log(spark, folder))


def _decoded_once(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events with their append time, written once for jobs that read them in several branches."""
    return settle(ev.decoded_with_arrival(_log(spark, folder)), "eventos")


def running_count_history(spark: SparkSession, folder: str) -> DataFrame:
    return ev.running_count_history(_decoded_once(spark, folder))


def format_stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ev.format_stream_lines(_decoded_once(spark, folder))


def split_keyed_messages(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """``KEY:value`` tally lines split into key and value; lines without a
    separator go to ``rejects_path`` (by default a new location in the shared folder)."""
    messages, rejects = ev.split_keyed_messages(_log(spark, folder))
    rejects.write.mode("errorifexists").parquet(rejects_path or work_location(spark, "mensajes_rechazados"))
    return messages


def tally_topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    return ev.tally_topic_replay(_log(spark, folder))


def read_log_records(spark: SparkSession, folder: str, topic: str = ev.TALLY_TOPIC) -> DataFrame:
    return ev.read_log_records(_log(spark, folder), topic)


def preview_log(spark: SparkSession, folder: str, topic: str = ev.TALLY_TOPIC, n: int = 6) -> DataFrame:
    return ev.preview_log(_log(spark, folder), topic, n)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return ev.consumer_lag(_log(spark, folder), read_table(spark, folder, "consumer_commits"))


def resume_stream(
    spark: SparkSession,
    folder: str,
    group_id: str = "flink-tienda",
    topic: str = ev.SHOP_TOPIC,
    commits_path: str | None = None,
    deliver: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """What ``group_id`` reads next on ``topic``, from its committed position.

    The records are written to the shared folder and handed to ``deliver``; only
    then is the new position appended as commit rows at ``commits_path`` (by
    default a new location).  Where ``deliver`` fails, nothing is committed and
    the next run gives the same records again.
    """
    log = _log(spark, folder)
    commits = read_table(spark, folder, "consumer_commits")
    if commits_path:
        try:
            commits = commits.unionByName(spark.read.parquet(commits_path))
        except AnalysisException as err:  # no commits written yet
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
    rows = settle(ev.resume_stream(log, commits, group_id, topic), "registros")
    if deliver:
        deliver(rows)
    ev.next_commits(rows, group_id, topic).write.mode("append").parquet(commits_path or work_location(spark, "posiciones"))
    return rows


def publish_messages(spark: SparkSession, folder: str, topic_path: str | None = None, topic: str = "votos-mesa-divididos") -> DataFrame:
    """Send the split tally messages to a new topic (a log table at
    ``topic_path``) as key and value bytes, and read the topic back."""
    topic_path = topic_path or work_location(spark, "topico")
    messages = ev.split_keyed_messages(_log(spark, folder))[0]
    records = messages.select(
        F.lit(topic).alias("topic"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )
    append_log_records(records, topic_path)
    back = spark.read.parquet(topic_path).filter(F.col("topic") == topic)
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------- streaming


def read_event_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the shop-event topic from the earliest offset into ``output`` and
    read the result back: partition, offset and value as text."""
    output = output or work_location(spark, "flujo_eventos")
    stream = shop.shop_records(shop.log_stream(spark, table_path(folder, "event_log")))
    query = (
        stream.select("partition", "offset", "value")
        .writeStream.format("parquet")
        .option("path", f"{output}/records")
        .option("checkpointLocation", f"{output}/_checkpoints/records")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("partition int, offset bigint, value string").parquet(f"{output}/records")


def _run_stream(spark: SparkSession, folder: str, output: str | None, outputs: tuple[str, ...]) -> str:
    output = output or work_location(spark, "flujo_tienda")
    shop.run_shop_stream(spark, table_path(folder, "event_log"), output, outputs=outputs)
    return output


def shop_event_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the shop-event stream with all its outputs and return its final counts: ``counter, key, total``."""
    return shop.final_counts(spark, _run_stream(spark, folder, output, shop.OUTPUTS))


def live_event_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """After each event of the stream, the new count of its type and of the product viewed."""
    return shop.event_counts(spark, _run_stream(spark, folder, output, ("rejects", "counts")))


def event_type_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Final running count per event type from the stream."""
    counts = shop.final_counts(spark, _run_stream(spark, folder, output, ("rejects",)))
    return counts.filter(F.col("counter") == "event").select(F.col("key").alias("event"), "total")


def product_view_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Final running count of views per product from the stream."""
    counts = shop.final_counts(spark, _run_stream(spark, folder, output, ("rejects",)))
    return counts.filter(F.col("counter") == "product").select(F.col("key").alias("product"), F.col("total").alias("views"))


def event_count_updates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every count update the stream emitted, one per key and micro-batch."""
    return shop.count_updates(spark, _run_stream(spark, folder, output, ("rejects",)))


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the landed tables (registered as views under their names),
# stating what the queries above return.

CONSUMER_LAG_SQL = """
WITH commits AS (SELECT DISTINCT * FROM consumer_commits),
ranked AS (
  SELECT group_id, topic, partition, committed_offset,
         row_number() OVER (PARTITION BY group_id, topic, partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rk
  FROM commits),
latest AS (SELECT group_id, topic, partition, committed_offset AS current_offset FROM ranked WHERE rk = 1),
ends AS (SELECT topic, partition, max("offset") + 1 AS log_end_offset FROM event_log GROUP BY topic, partition),
groups AS (SELECT DISTINCT group_id, topic FROM commits)
SELECT g.group_id, g.topic, e.partition, l.current_offset, e.log_end_offset,
       e.log_end_offset - l.current_offset AS lag
FROM groups g
JOIN ends e ON e.topic = g.topic
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic AND l.partition = e.partition
"""

TALLY_TOPIC_REPLAY_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", decode(key) AS k, decode(value) AS v
           FROM event_log WHERE topic = 'votos-mesa')
SELECT partition, "offset",
       CASE WHEN k IS NULL AND strpos(v, ':') > 0 THEN substr(v, 1, strpos(v, ':') - 1) ELSE k END AS key,
       CASE WHEN k IS NULL AND strpos(v, ':') > 0 THEN substr(v, strpos(v, ':') + 1) ELSE v END AS value
FROM r
"""

SPLIT_KEYED_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", decode(value) AS v
           FROM event_log WHERE topic = 'votos-mesa' AND key IS NULL)
SELECT partition, "offset", substr(v, 1, strpos(v, ':') - 1) AS key, substr(v, strpos(v, ':') + 1) AS value
FROM r WHERE strpos(v, ':') > 0
"""

TALLY_LOG_RECORDS_SQL = """
SELECT DISTINCT partition, "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM event_log WHERE topic = 'votos-mesa'
"""

TALLY_LOG_PREVIEW_SQL = """
SELECT partition, "offset", key, value FROM (
  SELECT DISTINCT partition, "offset", decode(key) AS key, decode(value) AS value
  FROM event_log WHERE topic = 'votos-mesa')
ORDER BY "offset", partition LIMIT 6
"""
