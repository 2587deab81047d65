"""Structured Streaming jobs over an archive whose entries land over time.

New archive entries arrive as Parquet files (rows shaped like the archive
listing) in a landing folder.  Each job reads that folder as a stream, keeps
its progress and state in a checkpoint folder, and writes to a sink that
makes a restart neither lose nor repeat rows:

* ``stream_catalog`` and ``stream_line_items`` are stateless per file and
  append to Parquet file sinks, whose commit log makes each micro-batch
  visible exactly once;
* ``stream_landings_by_day`` and ``stream_first_filing_per_period`` keep
  keyed state (no watermark, so late files still update their key) and write
  every micro-batch's updated keys to an epoch-numbered folder; a batch that
  is retried rewrites its own folder, and readers take each key's newest
  (or best) value across epochs;
* ``stream_amendments`` joins the stream with itself and appends each pair when its second
  file has landed.  Watermarks let it forget filings whose partner can't land in time any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import filing_json as J
from ..functions.values import report_date
from ..operators.identity import filer_of
from ..operators.statements import flatten_statements
from ..sources.archive import ARCHIVE_SCHEMA, filing_files
from ..sources.filings import parsed_filings, readable_filings

_DAY_MICROS = 86_400_000_000


def archive_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive entries landing in ``landing_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_files(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool):
    writer = df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_catalog(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True):
    """Catalog filing files as they land: location, ticker, period and landing time."""
    parsed = parsed_filings(archive_stream(spark, landing_dir), header_only=True)
    out = parsed.select(
        "location", J.string_field(F.col("doc"), "symbol").alias("ticker"), "year", "quarter",
        F.col("modified").alias("landed"),
    )
    query = _append_files(out, out_dir, checkpoint_dir, available_now)
    if available_now:
        _run(query)
    return query


def stream_line_items(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Flatten statements of filing files as they land, appending distinct line items."""
    items = flatten_statements(archive_stream(spark, landing_dir))
    query = _append_files(items, out_dir, checkpoint_dir, available_now)
    if available_now:
        _run(query)
    return query


def _epoch_writer(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/epoch={epoch_id}")

    return write


def _start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a query whose keyed state is split into ``state_partitions``.

    Spark fixes a stateful query's partition count when it first starts and
    keeps it in the checkpoint, so the setting only needs to hold at start.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _updates(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
             state_partitions: int | None = None):
    writer = (
        df.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_epoch_writer(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = _start_with_state_partitions(writer, df.sparkSession, state_partitions)
    if available_now:
        _run(query)
    return query


def utc_day(ts: str = "modified"):
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def stream_landings_by_day(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, state_partitions: int | None = None):
    """Running count and bytes of filing files per UTC landing day and folder period."""
    files = filing_files(archive_stream(spark, landing_dir))
    counts = files.groupBy(utc_day("modified").alias("day"), "year", "quarter").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )
    return _updates(counts, out_dir, checkpoint_dir, available_now, state_partitions)


def read_landings_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: each key's value from its newest epoch."""
    epochs = spark.read.parquet(out_dir)
    newest = epochs.groupBy("day", "year", "quarter").agg(
        F.max_by(F.struct("files", "bytes"), "epoch").alias("v")
    )
    return newest.select("day", "year", "quarter", F.col("v.files").cast("bigint").alias("files"),
                         F.col("v.bytes").cast("bigint").alias("bytes"))


def stream_first_filing_per_period(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                   available_now: bool = True, state_partitions: int | None = None):
    """Per ticker and period, the filing that landed first (ties by location)."""
    parsed = parsed_filings(archive_stream(spark, landing_dir), header_only=True)
    rows = parsed.select(
        J.string_field(F.col("doc"), "symbol").alias("ticker"), "year", "quarter", "location", "modified"
    ).where(F.col("ticker").isNotNull())
    best = rows.groupBy("ticker", "year", "quarter").agg(F.min(F.struct("modified", "location")).alias("first"))
    return _updates(best, out_dir, checkpoint_dir, available_now, state_partitions)


def read_first_filing_per_period(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first landed filing per key: the least value emitted across epochs."""
    epochs = spark.read.parquet(out_dir)
    best = epochs.groupBy("ticker", "year", "quarter").agg(F.min("first").alias("first"))
    return best.select("ticker", "year", "quarter", F.col("first.location").alias("location"),
                       F.col("first.modified").alias("landed"))


def stream_amendments(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, days: int = 400,
                      late: str = "1 day", available_now: bool = True, state_partitions: int | None = None):
    """Pair each amended filing with the original, whichever lands first.

    Both are of one filer, period end and form (an amendment's ends with ``/A``), and land at most
    ``days`` apart.  An amendment with several originals, such as copies, has a pair with each.
    Files are expected by landing time; one that comes more than ``late`` after newer ones may be missed.
    """

    def landed(name: str, amended: bool):
        # Each side reads the landing folder on its own, as a stream can't be joined with itself by column.
        docs = readable_filings(archive_stream(spark, landing_dir), header_only=True)
        filings = docs.select(
            F.col("location").alias(name), filer_of().alias(f"{name}_filer"), report_date(J.scalar_text(F.col("doc"), "endDate")).alias(f"{name}_end"),
            J.header_string("form").alias(f"{name}_form"), F.col("modified").alias(f"{name}_at"),
        ).withWatermark(f"{name}_at", late)
        return filings.where(F.col(f"{name}_form").endswith("/A") == amended)

    amendments = landed("amendment", True).withColumn("amendment_form", F.regexp_replace("amendment_form", r"/A\z", ""))
    apart = F.make_dt_interval(F.lit(days))
    same = [F.col(f"amendment_{c}") == F.col(f"original_{c}") for c in ("filer", "end", "form")]
    near = F.col("original_at").between(F.col("amendment_at") - apart, F.col("amendment_at") + apart)
    pairs = amendments.join(landed("original", False), same[0] & same[1] & same[2] & near).select(
        "amendment", "original", F.col("amendment_filer").alias("filer"), F.col("amendment_end").alias("end_date"),
        F.greatest("amendment_at", "original_at").alias("paired_at"),
    )
    writer = pairs.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = _start_with_state_partitions(writer, spark, state_partitions)
    if available_now:
        _run(query)
    return query
