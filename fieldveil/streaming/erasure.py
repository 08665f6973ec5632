"""Structured Streaming erasure jobs.

* `anonymize_event_stream`: events arriving as files are flagged against a
  static subject set (a stream-static left join, broadcast when the set is
  small) and written anonymized to a Parquet file sink.  The checkpoint and
  the sink's commit log make the output exactly-once: a stopped and restarted
  query neither loses nor repeats a row.
* `anonymize_line_stream`: landed JSON lines, parsed under the declared
  schema; well-formed rows anonymized and malformed lines quarantined, both in
  one partitioned file sink.
* `hourly_flag_counts`: running per-hour counts of all and flagged events.
  No watermark is set, so late rows always update their event hour; the state
  is one row per hour, which stays small.  Each micro-batch's updated hours
  are written idempotently under their batch id and the latest value per hour
  wins when read.
* `apply_request_stream`: erasure requests arriving as a stream; each batch
  writes the anonymized rows of its new subjects to the stored, day-partitioned
  events, and the days they lie in are replaced once, after the last batch.

Every query runs with `availableNow`, processing what has landed and stopping;
started again, it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.draws import row_key_column
from fieldveil.operators.rewrite import FLAG, anonymize_fields
from fieldveil.operators.subjects import flag_subjects, subject_ids
from fieldveil.plans.inplace import settle_changes, update_rows
from fieldveil.session import log, path_exists
from fieldveil.sources.json_lines import CORRUPT, parse_json_text
from fieldveil.sources.schemas import DECLARED_EVENT, SEVEN_FIELDS
from fieldveil.sources.sinks import STATUS, utc_hour_start


def _run(query_writer, checkpoint: str, name: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    log.info("stream %s processed up to %s", name, q.lastProgress and q.lastProgress.get("batchId"))


def anonymize_event_stream(spark: SparkSession, landing: str, schema: T.StructType, subjects: DataFrame, sink: str,
                           checkpoint: str, *, fields: Sequence[str] = SEVEN_FIELDS,
                           row_key: Sequence[str] = ("event_id",), max_files_per_trigger: int = 1) -> None:
    """Process every event file landed so far into the anonymized Parquet sink."""
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    flagged = flag_subjects(events, subjects)
    out = anonymize_fields(flagged, fields, row_key=row_key_column(row_key)).drop(FLAG)
    _run(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, "events")


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The committed content of a file sink (read through its commit log)."""
    return spark.read.parquet(sink)


LINES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                             T.StructField("line", T.StringType())])


def anonymize_line_stream(spark: SparkSession, landing: str, subjects: DataFrame, sink: str, checkpoint: str, *,
                          fields: Sequence[str] = SEVEN_FIELDS, max_files_per_trigger: int = 1) -> None:
    """Landed (source_file, line_no, line) files: parse, quarantine, anonymize, sink."""
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    parsed = parse_json_text(lines, "line", DECLARED_EVENT, keep=("source_file", "line_no"))
    flagged = flag_subjects(parsed, subjects)
    out = anonymize_fields(flagged, fields, row_key=row_key_column(("source_file", "line_no"))).drop(FLAG)
    out = out.withColumn(STATUS, F.when(F.col(CORRUPT).isNull(), "ok").otherwise("quarantine"))
    writer = out.writeStream.format("parquet").outputMode("append").partitionBy(STATUS).option("path", sink)
    _run(writer, checkpoint, "lines")


def read_line_sink(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """(anonymized rows, quarantined lines) committed to a line-stream sink."""
    df = spark.read.parquet(sink)
    ok = df.where(F.col(STATUS) == "ok").select("source_file", "line_no", *DECLARED_EVENT.names)
    bad = df.where(F.col(STATUS) == "quarantine").select("source_file", "line_no", F.col(CORRUPT).alias("line"))
    return ok, bad


def hourly_flag_counts(spark: SparkSession, landing: str, schema: T.StructType, subjects: DataFrame, sink: str,
                       checkpoint: str, *, time_col: str = "event_ts", max_files_per_trigger: int = 1) -> None:
    """Running per-hour counts (all rows, flagged rows) of the event stream."""
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
              .select("uuid", time_col))
    flagged = flag_subjects(events, subjects)
    counts = (flagged.groupBy(utc_hour_start(F.col(time_col)).alias("hour_start"))
                     .agg(F.count(F.lit(1)).alias("events"), F.count(FLAG).alias("flagged_events")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, "hourly counts")


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count per hour across the written micro-batches."""
    if not path_exists(spark, sink):
        schema = "hour_start timestamp, events bigint, flagged_events bigint"
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(sink)
    latest = Window.partitionBy("hour_start").orderBy(F.desc("batch_id"))
    return (df.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
              .select("hour_start", "events", "flagged_events"))


REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("uuid", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("channel", T.StringType()), T.StructField("status", T.StringType()),
])


def apply_request_stream(spark: SparkSession, landing: str, stored_root: str, checkpoint: str, *,
                         fields: Sequence[str] = SEVEN_FIELDS, max_files_per_trigger: int = 1) -> None:
    """Apply erasure requests as they land to the day-partitioned events at `stored_root`.

    Each micro-batch records its distinct non-null ids and writes the anonymized version of their rows (`update_rows`),
    which `read_stored` shows from then on.  When all landed requests are applied, the days that still hold the old
    rows are replaced (`settle_changes`).  A replayed batch finds its rows done, and a stop before the days are
    replaced is made good by the next run.
    """
    requests = spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        update_rows(spark, stored_root, subject_ids(batch, "uuid"), fields=fields)
        log.info("request batch %s applied", batch_id)

    _run(requests.writeStream.foreachBatch(apply), checkpoint, "requests")
    settle_changes(spark, stored_root, fields=fields)
