"""Rewriting stored, day-partitioned event data in place, safely and restartably.

A stored dataset is laid out as `<root>/event_date=YYYY-MM-DD/part-*.parquet`.
Each stored row tells in the column `_erased` whether it is anonymized already;
rows without that column are not.  So a run never hashes a value twice, whatever
was asked before and in which order, and events that arrive late for a user who
was handled earlier are anonymized by the next run.

1. Days left between their two renames by a stopped run are put in place.
2. The affected days are found by a semi join of the rows not yet anonymized
   (only the key, day and marker are read) against the size-checked subjects.
3. Those days, and only those (partition pruning), are anonymized and written
   to `<root>/_staging/<run>/`.  Folders starting with `_` are invisible to
   Spark readers.
4. Row counts per day are compared between staging and the live data; any
   difference stops the run before anything is swapped.
5. Each day is swapped by two renames: the live folder moves to
   `<root>/_replaced/<run>/`, the staged folder takes its place.  Renames are
   atomic on HDFS and local disks, not on object stores.

The folders under `_replaced` hold the old, readable data.  The operator removes
them once the result is checked; until then the erasure is not complete.  One run
at a time may work on a dataset.

Where requests come in many small batches, writing whole days for each of them
would write the dataset over and over.  `update_rows` writes only the rows that a
batch changes, to `<root>/_changes`, each with the file and row it stands for;
`read_stored` shows them in place of the old ones.  `settle_changes` then replaces
the days that hold such rows, once for all batches.  A day's new files have
new names, so changes to its old files no longer apply from that moment on.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.draws import row_key_column
from fieldveil.operators.rewrite import FLAG, anonymize_fields
from fieldveil.plans.erasure import ANONYMIZE_EVENTS_SQL
from fieldveil.operators.subjects import DEFAULT_BROADCAST_LIMIT, flag_subjects, subject_events, subject_ids
from fieldveil.session import list_dirs, log, path_exists, rename, write_marker
from fieldveil.sources.schemas import SEVEN_FIELDS
from fieldveil.sources.sinks import utc_date

DAY = "event_date"
ERASED = "_erased"
READY = "_READY"
CHANGES = "_changes"
PLACE = ("_stored_file", "_stored_row")


def _day_dir(root: str, day) -> str:
    return f"{root}/{DAY}={day}"


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """The live rows with their day and marker, which is null in files written without one."""
    schema = spark.read.parquet(root).schema
    if ERASED not in schema.names:
        schema = T.StructType(schema.fields).add(ERASED, T.BooleanType())
    return spark.read.schema(schema).parquet(root)


def finish_stopped_swaps(spark: SparkSession, root: str) -> list[str]:
    """Put staged days in place whose live folder a stopped run had moved away already.

    What else such a run staged may be out of date; it is set aside under `_abandoned`.
    """
    finished = []
    for run in list_dirs(spark, f"{root}/_staging"):
        staging = f"{root}/_staging/{run}"
        for name in list_dirs(spark, staging):
            if not path_exists(spark, f"{root}/{name}") and path_exists(spark, f"{staging}/{name}/{READY}"):
                rename(spark, f"{staging}/{name}", f"{root}/{name}")
                finished.append(name.split("=", 1)[-1])
        rename(spark, staging, f"{root}/_abandoned/{run}")
    return finished


def affected_days(stored: DataFrame, subjects: DataFrame, event_key: str = "uuid") -> list:
    """Days (partition values) that hold at least one subject's row not yet anonymized."""
    if ERASED in stored.columns:
        stored = stored.where(~F.coalesce(ERASED, F.lit(False)))
    days = subject_events(stored.select(event_key, DAY), subjects, event_key=event_key).select(DAY).distinct()
    return [r[0] for r in days.orderBy(DAY).collect()]


def replace_in_place(spark: SparkSession, root: str, subjects: DataFrame, *, fields: Sequence[str] = SEVEN_FIELDS,
                     event_key: str = "uuid", row_key: Sequence[str] = ("event_id",), seed: int = 0) -> dict:
    """Anonymize `fields` of subjects' rows in the day-partitioned dataset at `root`.

    Returns a summary: run id, days swapped now, days finished for a stopped
    run, and the folder with the replaced data.  Raises (leaving live data as it
    was) if staged counts differ.
    """
    finished = finish_stopped_swaps(spark, root)
    run = uuid.uuid4().hex[:12]
    stored = stored_rows(spark, root)
    days = affected_days(stored, subjects, event_key)
    staging, replaced = f"{root}/_staging/{run}", f"{root}/_replaced/{run}"
    if days:
        part = stored.where(F.col(DAY).isin(days))
        erased = F.coalesce(ERASED, F.lit(False))
        flagged = flag_subjects(part, subjects, event_key=event_key).withColumn(FLAG, F.when(~erased, F.col(FLAG)))
        out = anonymize_fields(flagged, fields, row_key=row_key_column(row_key), seed=seed)
        out = out.withColumn(ERASED, erased | F.col(FLAG).isNotNull()).drop(FLAG)
        # A task reads files of few days and writes them again; only a join that shuffles would scatter each day.
        if subjects.count() > DEFAULT_BROADCAST_LIMIT:
            out = out.hint("rebalance", DAY)
        out.write.partitionBy(DAY).parquet(staging)

        before = {r[0]: r[1] for r in part.groupBy(DAY).count().collect()}
        after = {r[0]: r[1] for r in spark.read.parquet(staging).groupBy(DAY).count().collect()}
        if before != after:
            raise RuntimeError(f"staged row counts differ from the live data; nothing swapped: {before} vs {after}")
        for day in days:
            write_marker(spark, f"{_day_dir(staging, day)}/{READY}", run)
        for day in days:
            rename(spark, _day_dir(root, day), _day_dir(replaced, day))
            rename(spark, _day_dir(staging, day), _day_dir(root, day))
    log.info("in-place erasure %s: %d days swapped, %d finished for a stopped run", run, len(days), len(finished))
    return {"run_id": run, "swapped": [str(d) for d in days], "finished": finished, "replaced_folder": replaced}


def _record_subjects(spark: SparkSession, root: str, subjects: DataFrame, key: str) -> None:
    """Add the subjects that are not there yet to `<root>/_erasure_ledger`."""
    ledger = f"{root}/_erasure_ledger"
    new = subjects.select(F.col(key).cast("string").alias("subject"))
    if path_exists(spark, ledger):
        new = new.join(spark.read.parquet(ledger).select("subject"), "subject", "left_anti")
    new.write.mode("append").parquet(ledger)


def _recorded_subjects(spark: SparkSession, root: str, key: str) -> DataFrame:
    return subject_ids(spark.read.parquet(f"{root}/_erasure_ledger").select(F.col("subject").alias(key)), key)


def merge_erasure(spark: SparkSession, root: str, subjects: DataFrame, *, key: str = "uuid", **kw) -> dict:
    """Record `subjects`, then anonymize all rows of every subject recorded so far.

    The ledger in `<root>/_erasure_ledger` is written first, so a run that stops
    later is made good by the next one.
    """
    _record_subjects(spark, root, subjects, key)
    return replace_in_place(spark, root, _recorded_subjects(spark, root, key), event_key=key, **kw)


def _with_place(stored: DataFrame) -> DataFrame:
    """Stored rows with the file and the row number that tell them apart, equal rows included."""
    return stored.withColumns(dict(zip(PLACE, (F.col("_metadata.file_path"), F.col("_metadata.row_index")))))


def update_rows(spark: SparkSession, root: str, subjects: DataFrame, *, fields: Sequence[str] = SEVEN_FIELDS,
                key: str = "uuid", row_key: Sequence[str] = ("event_id",), seed: int = 0) -> None:
    """Record `subjects` and write the anonymized version of their rows, and of no others.

    Rows that have one already are left alone, so a run that stopped is made good by repeating it.
    """
    _record_subjects(spark, root, subjects, key)
    stored = _with_place(stored_rows(spark, root)).where(~F.coalesce(ERASED, F.lit(False)))
    due = flag_subjects(stored, subjects, event_key=key, how="inner")
    if path_exists(spark, f"{root}/{CHANGES}"):
        due = due.join(spark.read.parquet(f"{root}/{CHANGES}").select(*PLACE), list(PLACE), "left_anti")
    changed = anonymize_fields(due, fields, row_key=row_key_column(row_key), seed=seed)
    changed.drop(FLAG, DAY, ERASED).write.mode("append").parquet(f"{root}/{CHANGES}")


def settle_changes(spark: SparkSession, root: str, *, key: str = "uuid", **kw) -> dict:
    """Replace the days that hold rows of recorded subjects in clear, as `replace_in_place` does, and set the changes aside."""
    if not path_exists(spark, f"{root}/_erasure_ledger"):
        return {}
    summary = replace_in_place(spark, root, _recorded_subjects(spark, root, key), event_key=key, **kw)
    if path_exists(spark, f"{root}/{CHANGES}"):
        rename(spark, f"{root}/{CHANGES}", f"{summary['replaced_folder']}/{CHANGES}")
    return summary


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    """The live stored dataset as changed so far, without its day partition and marker columns."""
    stored = spark.read.parquet(root)
    columns = [c for c in stored.columns if c not in (DAY, ERASED)]
    if not path_exists(spark, f"{root}/{CHANGES}"):
        return stored.select(*columns)
    changes = spark.read.parquet(f"{root}/{CHANGES}").select(*PLACE, F.struct(*columns).alias("_new"))
    new = F.col("_new")
    return _with_place(stored).join(changes, list(PLACE), "left").select(
        *[F.when(new.isNotNull(), new.getField(c)).otherwise(F.col(c)).alias(c) for c in columns])


def store_by_day(events: DataFrame, root: str, time_col: str = "event_ts") -> None:
    """Lay an event table out by UTC day of `time_col` (the layout the in-place jobs expect)."""
    staged = events.withColumn(DAY, utc_date(F.col(time_col)))
    staged.hint("rebalance", DAY).write.partitionBy(DAY).parquet(root)


def _utc_midnight(day: str, days_after: int = 0):
    """Timestamp literal of 00:00 UTC of an ISO date (plus whole days)."""
    start = datetime.date.fromisoformat(day) + datetime.timedelta(days=days_after)
    micros = int(datetime.datetime(start.year, start.month, start.day, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def anonymize_day_by_day(spark: SparkSession, events: DataFrame, subjects: DataFrame, out: str, *,
                         fields: Sequence[str] = SEVEN_FIELDS, time_col: str = "event_ts",
                         row_key: Sequence[str] = ("event_id",), days_per_job: int = 31,
                         max_days: int | None = None) -> dict:
    """Anonymize `events` into `out`, one UTC day per unit of work, resumably.

    A day is finished when its folder exists under `out`: it is written to
    `out/_staging/...` first and renamed into place, so a stopped run leaves
    only whole days behind.  A restart lists the finished days and skips them,
    so no day is written twice or missed and no value is hashed twice (the
    output is always derived from the untouched input).  Days are processed
    `days_per_job` at a time (one Spark job each, whose event-time filter is
    pushed to the scan): fewer, larger jobs read the input fewer times, smaller
    ones lose less work to a stop.  `max_days` bounds how many
    days this invocation handles, leaving the rest to the next one.
    """
    day_col = utc_date(F.col(time_col))
    all_days = [str(r[0]) for r in events.select(day_col.alias(DAY)).distinct().orderBy(DAY).collect()]
    finished = {name.split("=", 1)[1] for name in list_dirs(spark, out) if name.startswith(f"{DAY}=")}
    todo = [d for d in all_days if d not in finished]
    if max_days is not None:
        todo = todo[:max_days]
    flagged = flag_subjects(events, subjects)
    anonymized = anonymize_fields(flagged, fields, row_key=row_key_column(row_key)).drop(FLAG)
    for start in range(0, len(todo), days_per_job):
        group = todo[start:start + days_per_job]
        lo, hi = group[0], group[-1]
        staging = f"{out}/_staging/{lo}_{hi}"
        batch = anonymized.where(
            (F.col(time_col) >= _utc_midnight(lo)) & (F.col(time_col) < _utc_midnight(hi, days_after=1))
        ).withColumn(DAY, day_col.cast("string")).where(F.col(DAY).isin(group))
        batch.hint("rebalance", DAY).write.mode("overwrite").partitionBy(DAY).parquet(staging)
        for d in group:
            src = _day_dir(staging, d)
            if path_exists(spark, src):
                rename(spark, src, _day_dir(out, d))
        log.info("finished days %s..%s", lo, hi)
    remaining = len([d for d in all_days if d not in finished]) - len(todo)
    return {"days": len(all_days), "done_before": len(finished), "done_now": len(todo), "remaining": remaining}


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day erasure of user_events that is stopped halfway (the first
    invocation handles only half the days) and restarted; the result equals
    an uninterrupted run."""
    from fieldveil.plans.tables import requested_subjects, user_events
    from fieldveil.session import run_dir
    events = user_events(spark, data_dir)
    subjects = requested_subjects(spark, data_dir)
    out = run_dir(spark, "resume_after_stop")
    first = anonymize_day_by_day(spark, events, subjects, out, max_days=max(1, _count_days(events) // 2))
    second = anonymize_day_by_day(spark, events, subjects, out)
    log.info("day-by-day erasure: first run %s, restart %s", first, second)
    return read_stored(spark, out)


def _count_days(events: DataFrame, time_col: str = "event_ts") -> int:
    return events.select(utc_date(F.col(time_col))).distinct().count()


# Reference SQL (DuckDB): a stopped and resumed day-by-day run ends as one
# seven-field erasure of the whole table.
RESUME_AFTER_STOP_SQL = ANONYMIZE_EVENTS_SQL
