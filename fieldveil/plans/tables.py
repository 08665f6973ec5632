"""Loading the event tables of a data folder and the common subject sets.

Every job function in `fieldveil.plans` takes `(spark, data_dir)`, where
`data_dir` holds one Parquet dataset per table (`user_events.parquet`,
`erasure_requests.parquet`, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldveil.operators.subjects import subject_ids, union_subjects

EVENT_ROW_KEY = ("event_id",)
LINE_ROW_KEY = ("source_file", "line_no")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "user_events")


def requested_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null uuids of the erasure requests, exact text, with the flag."""
    return subject_ids(table(spark, data_dir, "erasure_requests"), "uuid")


def closed_account_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null account ids of closed accounts, keyed `account_uuid`."""
    return subject_ids(table(spark, data_dir, "account_closures"), "account_uuid")


def all_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users named by erasure requests or account closures, each once."""
    return union_subjects(requested_subjects(spark, data_dir),
                          closed_account_subjects(spark, data_dir).withColumnRenamed("account_uuid", "uuid"))
