"""The shop-event stream: decode, filter, enrich and keep running counts.

The source is the message log as a Parquet table read as a file stream (new
files of the log become new micro-batches).  One query reads and decodes each
record once and writes what a run asks for, each micro-batch under its batch id:

* ``lines``: the RECIBIDO, FILTRADO and TRANSFORMADO lines of every event;
* ``rejects``: the records that do not decode or count, with their reason;
* ``counts``: after each event, the new count of its type and of the product viewed;
* ``updates``: the new total of every event type and product in the batch.

Totals go on from those of the earlier batches.  A batch that is repeated after a
stop replaces its own output, so a restart neither loses nor repeats counts.

Counts never expire: the job has no watermark and no time window, and a late
event counts like any other.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.functions.scan import running_count
from escrutinio.operators import events as ev
from escrutinio.session import configure

LOG_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
# Log files that one micro-batch reads at most, so that a long backlog comes in parts.
FILES_PER_BATCH = 1000
TOTALS_SCHEMA = "counter string, key string, total bigint"
UPDATES_SCHEMA = f"batch_id bigint, {TOTALS_SCHEMA}"
COUNTS_SCHEMA = f"batch_id bigint, partition int, offset bigint, {TOTALS_SCHEMA}"
OUTPUTS = ("lines", "rejects", "counts")
# After so many batches all totals are written together, so that a batch reads few earlier ones.
BATCHES_PER_SNAPSHOT = 64


def log_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log table as a stream.  ``log_path`` is a folder of Parquet files or
    a single Parquet file (then its folder is watched for that file name)."""
    reader = configure(spark).readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = posixpath.basename(log_path.rstrip("/"))
    files = spark.read.parquet(log_path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(posixpath.dirname(log_path.rstrip("/")))
    return reader.parquet(log_path)


def shop_records(stream: DataFrame) -> DataFrame:
    """Shop-event records of the stream with key and value as text."""
    return stream.filter(F.col("topic") == ev.SHOP_TOPIC).select(
        "partition",
        "offset",
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def counter_rows(decoded: DataFrame) -> DataFrame:
    """One row per count an accepted event adds: its type, and the product when
    the event is a product view with a product.  Columns ``counter, key`` and the
    event's ``partition, offset, arrival``."""
    accepted = decoded.filter(F.col("reason").isNull() & F.col("event").isNotNull())
    pairs = F.array(
        F.struct(F.lit("event").alias("counter"), F.col("event").alias("key")),
        F.when(
            (F.col("event") == ev.VIEW_PRODUCT) & F.col("product").isNotNull(),
            F.struct(F.lit("product").alias("counter"), F.col("product").alias("key")),
        ),
    )
    return accepted.select("partition", "offset", "arrival", F.inline(F.filter(pairs, lambda p: p.isNotNull())))


def stream_lines(batch: DataFrame) -> DataFrame:
    """The RECIBIDO, FILTRADO and TRANSFORMADO lines of decoded records:
    ``partition, offset, tag, line``."""
    accepted = batch.filter(F.col("reason").isNull())
    enriched = ev.enrich(accepted)
    sep = F.lit(" | ")
    show = ev._show
    lines = enriched.select(
        "partition",
        "offset",
        F.array(
            F.struct(
                F.lit("RECIBIDO").alias("tag"),
                F.concat(F.lit("RECIBIDO | "), show(F.col("event")), sep, show(F.col("product")), sep, show(F.col("user"))).alias("line"),
            ),
            F.when(
                F.col("event").isin(*ev.PURCHASE_INTENT),
                F.struct(
                    F.lit("FILTRADO").alias("tag"),
                    F.concat(F.lit("FILTRADO | "), show(F.col("event")), sep, show(F.col("product")), sep, show(F.col("user"))).alias("line"),
                ),
            ),
            F.when(
                F.col("valid_time"),
                F.struct(
                    F.lit("TRANSFORMADO").alias("tag"),
                    F.concat(
                        F.lit("TRANSFORMADO | "), show(F.col("event")), sep,
                        F.lit("hora="), show(F.col("hour")), F.lit(" dia="), show(F.col("day")),
                        F.lit(" mes="), show(F.col("month")), F.lit(" finDeSemana="), show(F.col("weekend")),
                    ).alias("line"),
                ),
            ),
        ).alias("lines"),
    ).select("partition", "offset", F.explode(F.filter("lines", lambda x: x.isNotNull())).alias("l")).select(
        "partition", "offset", "l.tag", "l.line"
    )
    return lines


def stream_rejects(batch: DataFrame) -> DataFrame:
    """Records that do not decode, have no event type, or view no product."""
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("event").isNull(), F.lit("null_event"))
        .when((F.col("event") == ev.VIEW_PRODUCT) & F.col("product").isNull(), F.lit("null_product"))
    )
    return batch.select("partition", "offset", "value", reason.alias("reason")).filter("reason IS NOT NULL")


class BadRecord(ValueError):
    """A record that strict mode refuses."""


def refuse_faults(batch: DataFrame) -> None:
    """Raise ``BadRecord`` for the first bad record of decoded records, by partition and offset."""
    bad = ev.with_fault(batch).where("motivo IS NOT NULL").orderBy("partition", "offset").first()
    if bad:
        raise BadRecord(f"partition {bad['partition']}, offset {bad['offset']}: {bad['motivo']}")


def _write(rows: DataFrame, output: str, name: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")


def totals_before(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """``counter, key, total`` after the batches before ``batch_id``."""
    snapshot = batch_id // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT - 1
    places = [f"{output}/updates/batch_id={earlier}" for earlier in range(snapshot + 1, batch_id)]
    if snapshot >= 0:
        places.append(f"{output}/snapshots/batch_id={snapshot}")
    if not places:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    # A total only grows, so the largest is the latest.
    return spark.read.schema(TOTALS_SCHEMA).parquet(*places).groupBy("counter", "key").agg(F.max("total").alias("total"))


def _write_batch(output: str, outputs: tuple[str, ...], strict: bool):
    """Write one decoded micro-batch; a repeated batch replaces its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if strict:
                refuse_faults(batch)
            if "lines" in outputs:
                _write(stream_lines(batch), output, "lines", batch_id)
            if "rejects" in outputs:
                _write(stream_rejects(batch), output, "rejects", batch_id)
            rows = counter_rows(batch)
            earlier = totals_before(batch.sparkSession, output, batch_id).withColumnRenamed("total", "earlier")
            add = (F.col("total") + F.coalesce("earlier", F.lit(0))).alias("total")
            if "counts" in outputs:
                counted = running_count(rows, ["counter", "key"], ev.ARRIVAL_ORDER, "total").join(earlier, ["counter", "key"], "left")
                _write(counted.select("partition", "offset", "counter", "key", add), output, "counts", batch_id)
            new = rows.groupBy("counter", "key").agg(F.count("*").alias("total")).join(earlier, ["counter", "key"], "left")
            _write(new.select("counter", "key", add), output, "updates", batch_id)
            if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
                latest = batch.sparkSession.read.schema(TOTALS_SCHEMA).parquet(f"{output}/updates/batch_id={batch_id}")
                unchanged = earlier.withColumnRenamed("earlier", "total").join(latest, ["counter", "key"], "left_anti")
                _write(latest.unionByName(unchanged), output, "snapshots", batch_id)
        finally:
            batch.unpersist()

    return write


def run_shop_stream(
    spark: SparkSession,
    log_path: str,
    output: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    strict: bool = False,
    outputs: tuple[str, ...] = OUTPUTS,
) -> None:
    """Run the stream over everything available now and stop.

    ``output`` gets ``updates/``, the chosen ``outputs`` and the checkpoint;
    running again goes on from the checkpoint.  With ``strict`` a bad record ends
    the run with an error that names its partition, offset and fault, and nothing
    of its micro-batch is written.
    """
    records = shop_records(log_stream(spark, log_path, max_files_per_trigger))
    decoded = ev.decode_shop_events(records.withColumnRenamed("timestamp", "arrival"))
    (
        decoded.writeStream.foreachBatch(_write_batch(output, outputs, strict))
        .option("checkpointLocation", f"{output}/_checkpoints/shop")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def event_counts(spark: SparkSession, output: str) -> DataFrame:
    """The count after every event: ``partition, offset, counter, key, total``."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{output}/counts").select("partition", "offset", "counter", "key", "total")


def count_updates(spark: SparkSession, output: str) -> DataFrame:
    """Every count update the stream emitted: ``batch_id, counter, key, total``."""
    return spark.read.schema(UPDATES_SCHEMA).parquet(f"{output}/updates").select("batch_id", "counter", "key", "total")


def final_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every (counter, key): ``counter, key, total``."""
    return (
        count_updates(spark, output)
        .groupBy("counter", "key")
        .agg(F.max_by("total", "batch_id").alias("total"))
        .select("counter", "key", "total")
    )
