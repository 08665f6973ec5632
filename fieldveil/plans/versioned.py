"""A stored event table that is kept clean by runs, each of which shows all at once or not at all.

    <root>/CURRENT                         what readers see: for each day the versions that hold its rows
    <root>/versions/V/rows/event_date=D/   rows written by one run
    <root>/versions/V/users/               the days on which each of these rows' users has events
    <root>/versions/V/handled/             the users whose rows the run anonymized for the first time
    <root>/versions/V/log/                 what the run changed on each day

A run adds new rows, anonymized where their user has asked, and rewrites the days on which users who
asked since the last run have events.  These days come from the small table of users and
days, without a look at the rows.  All is written to a new version first; then `CURRENT` is replaced
by one rename, so readers see every day old or every day new.  Last, the files of
replaced days, which hold clear values, are overwritten by empty ones.

A run that stops before the rename has changed nothing and is repeated.  Whatever versions `CURRENT` does not name
are overwritten by the next run as well.  One run at a time may work on a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.functions.draws import row_key_column
from fieldveil.operators.rewrite import FLAG, anonymize_fields
from fieldveil.operators.subjects import flag_subjects, subject_ids
from fieldveil.plans.tables import table, user_events
from fieldveil.session import (copy_over, list_dirs, list_files, log, make_dirs, path_exists, rename, replace_files, run_dir,
                               write_marker)
from fieldveil.sources.schemas import SEVEN_FIELDS
from fieldveil.sources.sinks import utc_date

DAY, ADDED, ERASED = "event_date", "_added_by", "_erased_by"
LOG = "run string, event_date date, rows_added long, rows_anonymized long, rows_stored long, rows_untouched long"


def current(spark: SparkSession, root: str) -> dict:
    """What readers see: `days`, each with its versions, and all `versions` in order."""
    if not path_exists(spark, f"{root}/CURRENT"):
        return {"days": {}, "versions": []}
    return json.loads("".join(r[0] for r in spark.read.text(f"{root}/CURRENT").collect()))


def _rows(spark: SparkSession, root: str, state: dict, days: Sequence[str] | None = None) -> DataFrame | None:
    folders = [f"{root}/versions/{version}/rows/{DAY}={day}" for day in (state["days"] if days is None else days)
               for version in state["days"].get(day, ())]
    if not folders:
        return None
    # The day is a column of the files too, so folders of several versions can be read together.
    return spark.read.option("recursiveFileLookup", True).parquet(*folders)


def _notes(spark: SparkSession, root: str, state: dict, name: str, schema: str) -> DataFrame:
    folders = [f"{root}/versions/{version}/{name}" for version in state["versions"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _blank(spark: SparkSession, root: str, state: dict) -> int:
    """Overwrite the files that `state` does not name; returns their number."""
    live = {f"{version}/{day}" for day, versions in state["days"].items() for version in versions}
    gone = []
    for version in list_dirs(spark, f"{root}/versions"):
        rows = f"{root}/versions/{version}/rows"
        if path_exists(spark, f"{root}/versions/{version}/BLANK"):
            continue
        folders = list_dirs(spark, rows)
        replaced = [f for f in folders if f"{version}/{f.split('=')[-1]}" not in live]
        gone += [path for folder in replaced for path in list_files(spark, f"{rows}/{folder}", ".parquet")]
        if replaced == folders:
            write_marker(spark, f"{root}/versions/{version}/BLANK.next")
    if gone:
        nothing = run_dir(spark, "nothing")
        spark.createDataFrame([], "nothing int").coalesce(1).write.parquet(nothing)
        copy_over(spark, nothing, gone)
    for version in list_dirs(spark, f"{root}/versions"):
        # Versions without live rows need no look next time.
        if path_exists(spark, f"{root}/versions/{version}/BLANK.next"):
            replace_files(spark, {f"{root}/versions/{version}/BLANK.next": f"{root}/versions/{version}/BLANK"})
    return len(gone)


def clean_run(spark: SparkSession, root: str, run: str, added: DataFrame, subjects: DataFrame, *,
              fields: Sequence[str] = SEVEN_FIELDS, time_col: str = "event_ts", row_key: Sequence[str] = ("event_id",)) -> None:
    """Add the rows `added` to the table at `root` and anonymize all stored rows of `subjects`, the users requested so far.

    `run` names the run in the log.  A run whose name is there already is left out, so a stopped series can be repeated.
    """
    state = current(spark, root)
    _blank(spark, root, state)
    if any(version.startswith(f"{run}.") for version in state["versions"]):
        return
    version = f"{run}.{uuid.uuid4().hex[:8]}"
    new = f"{root}/versions/{version}"
    key = row_key_column(row_key)

    def clean(rows: DataFrame, users: DataFrame) -> DataFrame:
        columns = rows.columns
        flagged = flag_subjects(rows, users).withColumn(FLAG, F.when(F.col(ERASED).isNull(), F.col(FLAG)))
        erased = F.when(F.col(FLAG).isNotNull(), F.lit(run)).otherwise(F.col(ERASED))
        return anonymize_fields(flagged, fields, row_key=key).withColumn(ERASED, erased).select(*columns)

    handled = _notes(spark, root, state, "handled", "uuid string")
    subjects.select("uuid").join(handled, "uuid", "left_anti").write.parquet(f"{new}/handled")
    fresh = subject_ids(spark.read.schema("uuid string").parquet(f"{new}/handled"))
    seen = _notes(spark, root, state, "users", f"uuid string, {DAY} date")
    days = sorted(str(r[0]) for r in seen.join(fresh, "uuid", "left_semi").select(DAY).distinct().collect())

    rows = added.withColumns({DAY: utc_date(F.col(time_col)), ADDED: F.lit(run), ERASED: F.lit(None).cast("string")})
    rows = clean(rows, subjects)
    if stored := _rows(spark, root, state, days):
        rows = clean(stored, fresh).unionByName(rows)
    rows.withColumn("day", F.col(DAY)).hint("rebalance", "day").write.partitionBy("day").parquet(f"{new}/rows.part")
    _name_by_day(spark, f"{new}/rows.part", f"{new}/rows")

    written = [name.split("=")[1] for name in list_dirs(spark, f"{new}/rows")]
    live = {day: [v for v in state["days"].get(day, []) if day not in days] + [version] for day in written}
    state = {"days": state["days"] | live, "versions": [*state["versions"], version]}
    touched = _rows(spark, root, state, written)
    if touched is None:
        touched = rows.limit(0)
    ours = touched.where(F.col(ADDED) == run)
    ours.where("uuid IS NOT NULL").select("uuid", DAY).distinct().write.parquet(f"{new}/users")
    (touched.groupBy(DAY).agg(F.count_if(F.col(ADDED) == run).alias("rows_added"), F.count_if(F.col(ERASED) == run).alias("rows_anonymized"),
                              F.count("*").alias("rows_stored"), F.count_if(F.col(ERASED).isNull()).alias("rows_untouched"))
     .where("rows_added + rows_anonymized > 0").select(F.lit(run).alias("run"), "*").coalesce(1).write.parquet(f"{new}/log"))
    write_marker(spark, f"{root}/CURRENT.next", json.dumps(state))
    replace_files(spark, {f"{root}/CURRENT.next": f"{root}/CURRENT"})
    log.info("run %s: %d days written, %d of them anew, %d files overwritten", run, len(written), len(days), _blank(spark, root, state))


def _name_by_day(spark: SparkSession, source: str, target: str) -> None:
    """Move the folders `day=D` to `event_date=D`; the rows keep that column themselves."""
    make_dirs(spark, target)
    for name in list_dirs(spark, source):
        rename(spark, f"{source}/{name}", f"{target}/{DAY}={name.split('=')[1]}")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """What each run changed on each day."""
    return _notes(spark, root, current(spark, root), "log", LOG)


def stored_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the table as its runs left them."""
    return _rows(spark, root, current(spark, root)).drop(DAY, ADDED, ERASED)


def monthly_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly runs that add the events received in a month and apply all requests made by its end;
    returns what each run changed per event day."""
    root = run_dir(spark, "monthly_erasure")
    events, requests = user_events(spark, data_dir), table(spark, data_dir, "erasure_requests")

    def month(column: str) -> Column:
        return F.trunc(utc_date(F.col(column)), "month")

    months = events.select(month("received_at").alias("m")).union(requests.select(month("requested_at"))).distinct()
    for (first,) in months.orderBy("m").collect():
        asked = subject_ids(requests.where(month("requested_at") <= F.lit(first)))
        clean_run(spark, root, str(first), events.where(month("received_at") == F.lit(first)), asked)
    return run_log(spark, root).withColumn("run", F.col("run").cast("date")).withColumnRenamed("run", "run_month")


# Reference SQL (DuckDB): each row enters in the month of its receipt and is anonymized in the later of that and the month
# of its user's first request.
MONTHLY_ERASURE_SQL = """
WITH asked AS (SELECT uuid, min(date_trunc('month', requested_at AT TIME ZONE 'UTC')) AS m FROM erasure_requests
               WHERE uuid IS NOT NULL GROUP BY uuid),
events AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, date_trunc('month', received_at AT TIME ZONE 'UTC') AS added,
                  CASE WHEN a.uuid IS NOT NULL THEN greatest(a.m, date_trunc('month', received_at AT TIME ZONE 'UTC')) END AS erased
           FROM user_events e LEFT JOIN asked a ON e.uuid = a.uuid),
months AS (SELECT added AS m FROM events UNION SELECT erased FROM events WHERE erased IS NOT NULL)
SELECT CAST(m AS DATE) AS run_month, event_date, count(*) FILTER (added = m) AS rows_added, count(*) FILTER (erased = m) AS rows_anonymized,
       count(*) AS rows_stored, count(*) FILTER (erased IS NULL OR erased > m) AS rows_untouched
FROM months JOIN events ON added <= m GROUP BY ALL HAVING rows_added + rows_anonymized > 0
"""
