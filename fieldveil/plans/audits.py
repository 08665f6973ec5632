"""Reports around an erasure run: counts, audit evidence, residual data, partitions, skew.

All are aggregations over the event table.  Each pushes work down before any
shuffle: events are first semi-joined to the small, size-checked subject set
(broadcast), or aggregated with map-side partial aggregation, so a hot user
becomes one partial row per task instead of one reduce task holding its rows.
Whole-table totals are scalar subqueries, never a single-partition window or a
cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.functions.draws import row_key_column
from fieldveil.operators.mentions import mentions
from fieldveil.operators.rewrite import FLAG, anonymize_fields
from fieldveil.operators.rules import strip_spaces, validate_field_rules
from fieldveil.operators.subjects import flag_subjects, subject_events, subject_ids
from fieldveil.plans.tables import EVENT_ROW_KEY, requested_subjects, table, user_events
from fieldveil.session import log, timed
from fieldveil.sources.schemas import SEVEN_FIELDS
from fieldveil.sources.sinks import utc_date

_MICROS_PER_HOUR = 3_600_000_000


def normalized(col):
    """Text without surrounding white space, lower-cased."""
    return F.lower(strip_spaces(col))


def run_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts: events read, flagged, with null uuid; request rows,
    subjects, subjects with events.  Lazy; one pass over the events."""
    events = user_events(spark, data_dir).select("uuid")
    requests = table(spark, data_dir, "erasure_requests")
    subjects = subject_ids(requests, "uuid")
    flagged = flag_subjects(events, subjects)
    per_subject = (flagged.groupBy(F.when(F.col(FLAG).isNotNull(), F.col("uuid")).alias("subject"))
                          .agg(F.count(F.lit(1)).alias("n"),
                               F.count_if(F.col("uuid").isNull()).alias("nulls")))
    zero = F.lit(0).cast("bigint")
    return per_subject.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("events_read"),
        F.coalesce(F.sum(F.when(F.col("subject").isNotNull(), F.col("n"))), zero).cast("bigint").alias("events_flagged"),
        F.coalesce(F.sum("nulls"), zero).cast("bigint").alias("null_uuid_events"),
        requests.select(F.count(F.lit(1))).scalar().cast("bigint").alias("request_rows"),
        subjects.select(F.count(F.lit(1))).scalar().cast("bigint").alias("subjects"),
        F.count("subject").cast("bigint").alias("subjects_with_events"),
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run counts, computed once and logged with the elapsed seconds."""
    frame = run_report_frame(spark, data_dir)
    with timed("run report") as clock:
        row = frame.first()
    log.info("run report: %s elapsed_seconds=%.3f", row.asDict(), clock["seconds"])
    return spark.createDataFrame([row], frame.schema)


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested user: request count and first/last request time; events
    found, and first/last event time (null when none)."""
    requests = table(spark, data_dir, "erasure_requests").where(F.col("uuid").isNotNull())
    asked = requests.groupBy("uuid").agg(F.count(F.lit(1)).alias("request_rows"),
                                         F.min("requested_at").alias("first_requested_at"),
                                         F.max("requested_at").alias("last_requested_at"))
    found = (subject_events(user_events(spark, data_dir).select("uuid", "event_ts"), subject_ids(requests, "uuid"))
             .groupBy("uuid").agg(F.count(F.lit(1)).alias("events_flagged"),
                                  F.min("event_ts").alias("first_event_ts"),
                                  F.max("event_ts").alias("last_event_ts")))
    out = asked.join(found, "uuid", "left")
    return out.select("uuid", "request_rows", "first_requested_at", "last_requested_at",
                      F.coalesce(F.col("events_flagged"), F.lit(0).cast("bigint")).alias("events_flagged"),
                      "first_event_ts", "last_event_ts")


def residual_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that still carry a subject's email in clear text after the
    seven-field erasure: in `email`, inside an `attributes` value, or inside
    `context`.  One row per (event_id, location)."""
    events = user_events(spark, data_dir)
    flagged = flag_subjects(events, requested_subjects(spark, data_dir))
    watched = (flagged.where(F.col(FLAG).isNotNull())
                      .select(F.lower(F.btrim(F.col("email"), F.lit(" \t"))).alias("watched"))
                      .where(F.col("watched").isNotNull() & (F.col("watched") != "")).distinct())
    after = anonymize_fields(flagged, SEVEN_FIELDS, row_key=row_key_column(EVENT_ROW_KEY))

    emails = after.select("event_id", F.lower(F.btrim(F.col("email"), F.lit(" \t"))).alias("watched"))
    by_email = (subject_events(emails, subject_ids(watched, "watched"), event_key="watched")
                .select("event_id", F.lit("email").alias("location")))
    values = F.array_join(F.transform(F.map_values(F.col("attributes")), lambda v: F.lower(v)), "\u0000")
    places = F.array(F.struct(F.lit("attributes").alias("location"), values.alias("text")),
                     F.struct(F.lit("context").alias("location"), F.lower(F.col("context")).alias("text")))
    texts = after.select("event_id", F.explode(places).alias("place")).select("event_id", "place.*")
    return by_email.unionByName(mentions(texts, watched).drop("mark")).distinct()


def affected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC event days holding flagged events, with all and flagged row counts."""
    flagged = flag_subjects(user_events(spark, data_dir).select("uuid", "event_ts"), requested_subjects(spark, data_dir))
    return (flagged.groupBy(utc_date(F.col("event_ts")).alias("event_date"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.count(FLAG).alias("flagged_rows"))
                   .where(F.col("flagged_rows") > 0))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: rows, rows stored over an hour late, and the largest delay in seconds."""
    events = user_events(spark, data_dir)
    delay = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return (events.groupBy(utc_date(F.col("event_ts")).alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(delay > F.lit(_MICROS_PER_HOUR)).alias("late_rows"),
                       (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_seconds")))


def hot_user_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """User ids holding at least `min_share` of all events, with their count and share."""
    events = user_events(spark, data_dir).select("uuid")
    total = events.select(F.count(F.lit(1))).scalar()
    counts = events.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(F.count(F.lit(1)).alias("events"))
    return (counts.where(F.col("events") >= F.lit(min_share) * total)
                  .select("uuid", "events", (F.col("events") / total).alias("share")))


def requests_normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose uuid matches no event as typed, but would after trimming
    and lower-casing."""
    requests = (table(spark, data_dir, "erasure_requests").where(F.col("uuid").isNotNull())
                .select("request_id", "uuid", normalized(F.col("uuid")).alias("normalized_uuid")))
    candidates = (requests.select(F.col("uuid").alias("candidate"))
                  .unionByName(requests.select(F.col("normalized_uuid").alias("candidate"))))
    seen = subject_events(user_events(spark, data_dir).select("uuid"), subject_ids(candidates, "candidate"),
                          subject_key="candidate").distinct()
    return (requests.join(seen, "uuid", "left_anti")
                    .join(seen.withColumnRenamed("uuid", "normalized_uuid"), "normalized_uuid", "left_semi")
                    .select("request_id", "uuid", "normalized_uuid"))


def match_requests_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email-only requests resolved to the user ids seen with that email
    (compared trimmed and lower-cased); null when none."""
    requests = (table(spark, data_dir, "erasure_requests")
                .where(F.col("uuid").isNull() & F.col("email").isNotNull())
                .select("request_id", "email", normalized(F.col("email")).alias("norm_email")))
    wanted = subject_ids(requests.where(F.col("norm_email") != ""), "norm_email")
    events = (user_events(spark, data_dir).where(F.col("uuid").isNotNull())
              .select(F.col("uuid").alias("matched_uuid"), normalized(F.col("email")).alias("norm_email")))
    seen = subject_events(events, wanted, event_key="norm_email").distinct()
    return (requests.join(seen, "norm_email", "left")
                    .select("request_id", "email", "matched_uuid"))


def approx_subjects_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC event day with flagged rows: an estimate (HyperLogLog++) of the
    distinct subjects seen that day."""
    flagged = subject_events(user_events(spark, data_dir).select("uuid", "event_ts"),
                             requested_subjects(spark, data_dir))
    return (flagged.groupBy(utc_date(F.col("event_ts")).alias("event_date"))
                   .agg(F.approx_count_distinct("uuid", rsd).alias("approx_subjects")))


def field_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured field rule with its trimmed path and validation status."""
    return validate_field_rules(table(spark, data_dir, "field_rules"), user_events(spark, data_dir).schema)


# -- reference SQL (DuckDB, tables as views under their names) --------------------------------

_SUBJECTS = "subjects AS (SELECT DISTINCT uuid FROM erasure_requests WHERE uuid IS NOT NULL)"
_UTC_DATE = "(({ts}) AT TIME ZONE 'UTC')::DATE"

RUN_REPORT_SQL = f"""
WITH {_SUBJECTS},
flagged AS (SELECT e.uuid, s.uuid IS NOT NULL AS f FROM user_events e LEFT JOIN subjects s ON e.uuid = s.uuid)
SELECT count(*) AS events_read, count(*) FILTER (WHERE f) AS events_flagged,
       count(*) FILTER (WHERE uuid IS NULL) AS null_uuid_events,
       (SELECT count(*) FROM erasure_requests) AS request_rows,
       (SELECT count(*) FROM subjects) AS subjects,
       count(DISTINCT uuid) FILTER (WHERE f) AS subjects_with_events
FROM flagged
"""

ERASURE_AUDIT_SQL = """
WITH asked AS (SELECT uuid, count(*) AS request_rows, min(requested_at) AS first_requested_at,
                      max(requested_at) AS last_requested_at
               FROM erasure_requests WHERE uuid IS NOT NULL GROUP BY uuid),
found AS (SELECT uuid, count(*) AS events_flagged, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
          FROM user_events WHERE uuid IN (SELECT uuid FROM asked) GROUP BY uuid)
SELECT a.uuid, a.request_rows, a.first_requested_at, a.last_requested_at,
       coalesce(f.events_flagged, 0) AS events_flagged, f.first_event_ts, f.last_event_ts
FROM asked a LEFT JOIN found f ON a.uuid = f.uuid
"""

AFFECTED_PARTITIONS_SQL = f"""
WITH {_SUBJECTS}
SELECT {_UTC_DATE.format(ts="e.event_ts")} AS event_date, count(*) AS rows,
       count(s.uuid) AS flagged_rows
FROM user_events e LEFT JOIN subjects s ON e.uuid = s.uuid
GROUP BY 1 HAVING count(s.uuid) > 0
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
SELECT {_UTC_DATE.format(ts="event_ts")} AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 3600000000) AS late_rows,
       max(epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0 AS max_delay_seconds
FROM user_events GROUP BY 1
"""

HOT_USER_REPORT_SQL = """
WITH total AS (SELECT count(*) AS n FROM user_events),
per AS (SELECT uuid, count(*) AS events FROM user_events WHERE uuid IS NOT NULL GROUP BY uuid)
SELECT uuid, events, events / (SELECT n FROM total) AS share
FROM per WHERE events >= 0.01 * (SELECT n FROM total)
"""

REQUESTS_NORMALIZATION_REPORT_SQL = """
WITH r AS (SELECT request_id, uuid, lower(regexp_replace(uuid, '^\\s+|\\s+$', '', 'g')) AS normalized_uuid
           FROM erasure_requests WHERE uuid IS NOT NULL)
SELECT request_id, uuid, normalized_uuid FROM r
WHERE NOT EXISTS (SELECT 1 FROM user_events e WHERE e.uuid = r.uuid)
  AND EXISTS (SELECT 1 FROM user_events e WHERE e.uuid = r.normalized_uuid)
"""

MATCH_REQUESTS_BY_EMAIL_SQL = """
WITH r AS (SELECT request_id, email, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS ne
           FROM erasure_requests WHERE uuid IS NULL AND email IS NOT NULL),
e AS (SELECT DISTINCT uuid, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS ne
      FROM user_events WHERE uuid IS NOT NULL AND email IS NOT NULL)
SELECT DISTINCT r.request_id, r.email, e.uuid AS matched_uuid
FROM r LEFT JOIN e ON r.ne = e.ne AND r.ne <> ''
"""

VALIDATE_FIELD_RULES_SQL = """
WITH known(path) AS (VALUES ('event_id'), ('uuid'), ('email'), ('meta'), ('meta.city'), ('meta.latitude'),
    ('meta.longitude'), ('meta.os'), ('meta.geo'), ('meta.geo.zip'), ('meta.geo.country'), ('card'),
    ('card.last4Digits'), ('card.brand'), ('card.expiry'), ('confidence_score'), ('user_initiated'),
    ('learn_languages'), ('attempts'), ('items'), ('items.sku'), ('items.name'), ('items.quantity'),
    ('items.price'), ('attributes'), ('context'), ('event_type'), ('app_version'), ('event_ts'), ('received_at')),
r AS (SELECT rule_id, regexp_replace(field_path, '^\\s+|\\s+$', '', 'g') AS path, coalesce(enabled, false) AS enabled
      FROM field_rules),
k AS (SELECT r.*, (path IN (SELECT path FROM known) OR path LIKE 'context.%'
        OR (path LIKE 'attributes.%' AND length(path) > 11 AND position('.' IN substr(path, 12)) = 0)) AS known
      FROM r),
live AS (SELECT * FROM k WHERE enabled AND known)
SELECT rule_id, path,
  CASE WHEN NOT enabled THEN 'disabled'
       WHEN NOT known THEN 'unknown'
       WHEN EXISTS (SELECT 1 FROM live l WHERE l.path = k.path AND l.rule_id < k.rule_id) THEN 'duplicate'
       WHEN EXISTS (SELECT 1 FROM live l WHERE starts_with(k.path, l.path || '.')) THEN 'absorbed'
       ELSE 'ok' END AS status
FROM k
"""

RESIDUAL_PII_SCAN_SQL = f"""
WITH {_SUBJECTS},
flagged AS (SELECT e.*, s.uuid IS NOT NULL AS f FROM user_events e LEFT JOIN subjects s ON e.uuid = s.uuid),
watched AS (SELECT DISTINCT lower(trim(email, ' \t')) AS w FROM flagged
            WHERE f AND email IS NOT NULL AND trim(email, ' \t') <> ''),
after AS (SELECT event_id, CASE WHEN f THEN sha256(email) ELSE email END AS email, attributes, context FROM flagged)
SELECT DISTINCT a.event_id, 'email' AS location FROM after a JOIN watched w ON lower(trim(a.email, ' \t')) = w.w
UNION
SELECT DISTINCT a.event_id, 'attributes' FROM after a JOIN watched w
  ON coalesce(list_bool_or(list_transform(map_values(a.attributes), lambda v: contains(lower(v), w.w))), false)
UNION
SELECT DISTINCT a.event_id, 'context' FROM after a JOIN watched w ON contains(lower(a.context), w.w)
"""
