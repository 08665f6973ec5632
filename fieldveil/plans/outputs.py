"""Jobs that write their result: Parquet, JSON lines, time-partitioned layouts.

Each writes to a new folder under the session's shared folder and returns the
written data read back, so what a caller sees is exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldveil.plans.erasure import ANONYMIZE_EVENTS_SQL
from fieldveil.plans.job import anonymize
from fieldveil.plans.tables import EVENT_ROW_KEY, requested_subjects, user_events
from fieldveil.session import run_dir
from fieldveil.sources.schemas import SEVEN_FIELDS
from fieldveil.sources.sinks import read_dataset, read_date_range, write_dataset, write_time_partitioned


def _anonymized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return anonymize(user_events(spark, data_dir), requested_subjects(spark, data_dir), SEVEN_FIELDS,
                     row_key=EVENT_ROW_KEY)


def anonymize_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-field erasure written as Parquet to a new folder, input untouched."""
    out = run_dir(spark, "anonymize_to_parquet")
    write_dataset(_anonymized_events(spark, data_dir), out, "parquet")
    return read_dataset(spark, out, "parquet")


def anonymize_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-field erasure laid out by UTC year/month/day/hour of event time
    (a late row lands in its event hour); returned as read back, with the int
    partition columns year, month, day, hour."""
    out = run_dir(spark, "anonymize_time_partitioned")
    write_time_partitioned(_anonymized_events(spark, data_dir), out, "event_ts", "hour")
    return read_dataset(spark, out, "parquet")


def read_partition_range(spark: SparkSession, data_dir: str, start: str = "2026-02-01",
                         end: str = "2026-02-07") -> DataFrame:
    """One week of the time-partitioned anonymized events, read back through a
    filter on partition columns only, so only that week's folders are listed
    and scanned."""
    out = run_dir(spark, "read_partition_range")
    events = _anonymized_events(spark, data_dir)
    write_time_partitioned(events, out, "event_ts", "hour")
    week = read_date_range(spark, out, start, end)
    return week.select(*events.columns)


def convert_parquet_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_events written as JSON lines (explicit nulls, microsecond UTC
    timestamps) and read back with its own schema: no value is lost."""
    events = user_events(spark, data_dir)
    out = run_dir(spark, "convert_parquet_to_json_lines")
    write_dataset(events, out, "json")
    return read_dataset(spark, out, "json", events.schema)


# -- reference SQL (DuckDB, tables as views under their names) --------------------------------

ANONYMIZE_TO_PARQUET_SQL = ANONYMIZE_EVENTS_SQL

CONVERT_PARQUET_TO_JSON_LINES_SQL = "SELECT * FROM user_events"

ANONYMIZE_TIME_PARTITIONED_SQL = f"""
WITH anonymized AS ({ANONYMIZE_EVENTS_SQL})
SELECT *, year(event_ts AT TIME ZONE 'UTC')::INTEGER AS year, month(event_ts AT TIME ZONE 'UTC')::INTEGER AS month,
       day(event_ts AT TIME ZONE 'UTC')::INTEGER AS day, hour(event_ts AT TIME ZONE 'UTC')::INTEGER AS hour
FROM anonymized
"""

READ_PARTITION_RANGE_SQL = f"""
WITH anonymized AS ({ANONYMIZE_EVENTS_SQL})
SELECT * FROM anonymized
WHERE (event_ts AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-02-01' AND DATE '2026-02-07'
"""
