"""Writing results: Parquet or JSON lines, time-partitioned layouts, quarantine splits.

JSON output keeps every value: null fields are written as explicit nulls and
timestamps with microseconds and their zone offset, so reading the files back
with the same schema gives the same rows.

`write_split` writes good rows and quarantined rows of one result in a single
job, as two partitions (`status=ok`, `status=quarantine`) of one dataset, so
the (possibly expensive) result is computed once and the quarantine is its own
folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.session import read_or_empty

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
JSON_READ_OPTIONS = {
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
STATUS = "status"


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", *, partition_by: Sequence[str] = (),
                  mode: str = "errorifexists", max_records_per_file: int | None = None,
                  rebalance: bool = True) -> None:
    """Write `df` to `path` (any Hadoop URI) as Parquet or JSON lines.

    A partitioned write is first rebalanced on its partition columns (the
    REBALANCE hint): one shuffle after which adaptive execution gives each
    folder its rows in a few right-sized tasks, splitting a hot folder over
    several tasks and merging small ones.  Without it every input task would
    write one small file into every folder it touches.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if fmt == "json":
        writer.options(**JSON_WRITE_OPTIONS).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported output format {fmt!r}")


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a dataset written by `write_dataset`; JSON needs the schema (no inference)."""
    if fmt == "json":
        if schema is None:
            raise ValueError("reading JSON output needs a schema")
        return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def convert(spark: SparkSession, src: str, dst: str, src_format: str, dst_format: str, schema=None) -> DataFrame:
    """Convert a dataset between JSON lines and Parquet; returns the written data read back."""
    df = read_dataset(spark, src, src_format, schema)
    write_dataset(df, dst, dst_format)
    return read_dataset(spark, dst, dst_format, df.schema)


def write_split(df: DataFrame, ok_col: str, path: str, fmt: str = "parquet",
                quarantine_cols: Sequence[str] | None = None, ok_cols: Sequence[str] | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Write rows where `ok_col` is true to `path/status=ok` and the others to
    `path/status=quarantine`, in one job; returns both read back.

    `ok_cols` / `quarantine_cols` choose the columns each side is read back with.
    """
    spark = df.sparkSession
    staged = df.withColumn(STATUS, F.when(F.coalesce(F.col(ok_col), F.lit(False)), "ok").otherwise("quarantine"))
    staged = staged.drop(ok_col)
    schema = staged.drop(STATUS).schema
    # Two status values need no shuffle: each task writes at most one file per status.
    write_dataset(staged, path, fmt, partition_by=(STATUS,), rebalance=False)
    ok = read_or_empty(spark, f"{path}/{STATUS}=ok", schema, fmt)
    bad = read_or_empty(spark, f"{path}/{STATUS}=quarantine", schema, fmt)
    if ok_cols is not None:
        ok = ok.select(*ok_cols)
    if quarantine_cols is not None:
        bad = bad.select(*quarantine_cols)
    return ok, bad


# -- event-time layouts ------------------------------------------------------------------------

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


GRANULARITY = ("year", "month", "day", "hour", "minute")


def time_partition_columns(ts: Column, granularity: str = "hour") -> dict[str, Column]:
    """int columns year, month, day[, hour[, minute]] of a timestamp, in UTC."""
    depth = GRANULARITY.index(granularity) + 1
    date = utc_date(ts)
    cols = {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": utc_hour(ts),
        "minute": F.pmod(F.floor(F.unix_micros(ts) / F.lit(60_000_000)), F.lit(60)).cast("int"),
    }
    return {k: cols[k].cast("int") for k in GRANULARITY[:depth]}


def write_time_partitioned(df: DataFrame, path: str, time_col: str, granularity: str = "hour",
                           fmt: str = "parquet", max_records_per_file: int | None = 1_000_000,
                           rebalance: bool = True) -> list[str]:
    """Write `df` laid out by UTC year/month/day[/hour[/minute]] of `time_col`.

    Rows are rebalanced on the time buckets first (see `write_dataset`): late
    rows are spread over many arrival batches, so without it each task would
    write a small file into each hour it touches.  `rebalance=False` skips the
    shuffle for input already clustered by event time.  `maxRecordsPerFile`
    bounds file size.  Returns the partition column names.
    """
    parts = time_partition_columns(F.col(time_col), granularity)
    staged = df.withColumns(parts)
    write_dataset(staged, path, fmt, partition_by=tuple(parts), max_records_per_file=max_records_per_file,
                  rebalance=rebalance)
    return list(parts)


def read_date_range(spark: SparkSession, path: str, start: str, end: str, fmt: str = "parquet",
                    schema=None) -> DataFrame:
    """Rows of a year/month/day-partitioned dataset whose UTC date lies in
    [start, end] (ISO dates, inclusive).  The filter uses only partition
    columns, so Spark lists and reads only the folders of that range."""
    df = read_dataset(spark, path, fmt, schema)
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return df.where((day >= F.lit(start).cast("date")) & (day <= F.lit(end).cast("date")))
