"""Subject-set jobs: who is to be anonymized, and which events are theirs.

Ids are compared as exact text throughout: case and surrounding spaces count,
and a null id never matches.  The event table is only ever streamed through a
join whose build side is the (small, size-checked) subject set or a
pre-aggregated per-user table, so the large side is never collected and hot
users are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.operators.rewrite import FLAG
from fieldveil.operators.subjects import flag_subjects, non_subject_events, subject_events, subject_ids
from fieldveil.plans.tables import closed_account_subjects, requested_subjects, table, user_events


def subject_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null uuid of the erasure requests once, with in_source_ids = 1."""
    return requested_subjects(spark, data_dir)


def subject_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erasure requests that name a user id, ids unchanged (blank ids kept)."""
    return table(spark, data_dir, "erasure_requests").where(F.col("uuid").isNotNull()).select("request_id", "uuid")


def subject_sample(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """The subject set built from a `fraction` sample of request rows, taken
    before nulls and repeats are dropped (a compatibility mode).

    Each row's draw is keyed by its request_id, so the same seed and input give
    the same rows however the data is partitioned.
    """
    from fieldveil.functions.draws import row_key_column
    requests = table(spark, data_dir, "erasure_requests")
    return subject_ids(requests, "uuid", sample_fraction=fraction, seed=seed,
                       row_key=row_key_column(["request_id"]))


def join_same_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with in_source_ids = 1 when its uuid is a subject, else null."""
    flagged = flag_subjects(user_events(spark, data_dir).select("event_id", "uuid"),
                            requested_subjects(spark, data_dir))
    return flagged.select("event_id", "uuid", FLAG)


def join_different_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event flagged against closed accounts, keyed `account_uuid` on that side."""
    flagged = flag_subjects(user_events(spark, data_dir).select("event_id", "uuid"),
                            closed_account_subjects(spark, data_dir), subject_key="account_uuid",
                            keep_subject_key=True)
    return flagged.select("event_id", "uuid", "account_uuid", FLAG)


def subject_events_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the events of requesting users, unchanged, repeats kept."""
    return subject_events(user_events(spark, data_dir), requested_subjects(spark, data_dir))


def non_subject_events_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other event, anonymous (null uuid) events included."""
    return non_subject_events(user_events(spark, data_dir), requested_subjects(spark, data_dir))


def subjects_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids equal to no event uuid, with their request count and first request time.

    The events are semi-joined to the (small) subject set first, so only the
    matched ids, never the event table, reach the anti join.
    """
    requests = table(spark, data_dir, "erasure_requests").where(F.col("uuid").isNotNull())
    per_subject = requests.groupBy("uuid").agg(F.count(F.lit(1)).alias("request_rows"),
                                               F.min("requested_at").alias("first_requested_at"))
    matched = subject_events(user_events(spark, data_dir).select("uuid"),
                             subject_ids(requests, "uuid")).distinct()
    return per_subject.join(matched, "uuid", "left_anti")


def subject_event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null uuid seen in events or requests, with its event and request counts.

    One shuffle: both sides are tagged and unioned, then aggregated once, with
    partial aggregation before the exchange absorbing hot users.
    """
    events = user_events(spark, data_dir).select("uuid", F.lit(1).alias("e"), F.lit(0).alias("r"))
    requests = table(spark, data_dir, "erasure_requests").select("uuid", F.lit(0).alias("e"), F.lit(1).alias("r"))
    both = events.unionByName(requests).where(F.col("uuid").isNotNull())
    return both.groupBy("uuid").agg(F.sum("e").cast("bigint").alias("events"),
                                    F.sum("r").cast("bigint").alias("request_rows"))


# -- reference SQL (DuckDB, tables as views under their names) --------------------------------

SUBJECTS_CTE = "subjects AS (SELECT DISTINCT uuid FROM erasure_requests WHERE uuid IS NOT NULL)"

SUBJECT_SET_SQL = "SELECT DISTINCT uuid, 1 AS in_source_ids FROM erasure_requests WHERE uuid IS NOT NULL"

SUBJECT_NON_NULL_SQL = "SELECT request_id, uuid FROM erasure_requests WHERE uuid IS NOT NULL"

JOIN_SAME_KEY_SQL = f"""
WITH {SUBJECTS_CTE}
SELECT e.event_id, e.uuid, CASE WHEN s.uuid IS NOT NULL THEN 1 END AS in_source_ids
FROM user_events e LEFT JOIN subjects s ON e.uuid = s.uuid
"""

JOIN_DIFFERENT_KEYS_SQL = """
WITH closed AS (SELECT DISTINCT account_uuid FROM account_closures WHERE account_uuid IS NOT NULL)
SELECT e.event_id, e.uuid, c.account_uuid, CASE WHEN c.account_uuid IS NOT NULL THEN 1 END AS in_source_ids
FROM user_events e LEFT JOIN closed c ON e.uuid = c.account_uuid
"""

SUBJECT_EVENTS_SEMI_SQL = f"""
WITH {SUBJECTS_CTE}
SELECT * FROM user_events e WHERE e.uuid IN (SELECT uuid FROM subjects)
"""

NON_SUBJECT_EVENTS_ANTI_SQL = f"""
WITH {SUBJECTS_CTE}
SELECT * FROM user_events e WHERE e.uuid IS NULL OR e.uuid NOT IN (SELECT uuid FROM subjects)
"""

SUBJECTS_WITHOUT_EVENTS_SQL = """
SELECT uuid, count(*) AS request_rows, min(requested_at) AS first_requested_at
FROM erasure_requests r
WHERE uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_events e WHERE e.uuid = r.uuid)
GROUP BY uuid
"""

SUBJECT_EVENT_COVERAGE_SQL = """
WITH ev AS (SELECT uuid, count(*) AS events FROM user_events WHERE uuid IS NOT NULL GROUP BY uuid),
     rq AS (SELECT uuid, count(*) AS request_rows FROM erasure_requests WHERE uuid IS NOT NULL GROUP BY uuid)
SELECT coalesce(ev.uuid, rq.uuid) AS uuid, coalesce(ev.events, 0) AS events,
       coalesce(rq.request_rows, 0) AS request_rows
FROM ev FULL OUTER JOIN rq ON ev.uuid = rq.uuid
"""

SUBJECT_SAMPLE_SQL = """
SELECT DISTINCT uuid, 1 AS in_source_ids FROM erasure_requests
WHERE ('0x' || substr(sha256('0|sample|' || request_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496::DOUBLE < 0.3
  AND uuid IS NOT NULL
"""
