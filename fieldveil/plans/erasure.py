"""Erasure jobs over the typed event table.

Each function takes `(spark, data_dir)` and returns a DataFrame.  Subjects are
the distinct non-null ids of a request source, matched exactly (case and
surrounding spaces count); a null event id never matches.  Draws for numbers
and booleans are keyed by `event_id`, so reruns and retried tasks produce the
same values and copies of one event are anonymized alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.functions.draws import row_key_column
from fieldveil.functions.values import RewriteContext, anonymize_value
from fieldveil.operators.preview import preview_examples, project_paths
from fieldveil.operators.rewrite import FLAG, JSON_OK
from fieldveil.operators.rules import enabled_rule_paths, strip_spaces
from fieldveil.operators.subjects import flag_subjects, subject_events, subject_ids
from fieldveil.plans.job import anonymize
from fieldveil.plans.tables import (EVENT_ROW_KEY, all_subjects, closed_account_subjects, requested_subjects, table,
                                    user_events)
from fieldveil.session import log, run_dir
from fieldveil.sources.sinks import write_split
from fieldveil.sources.schemas import SEVEN_FIELDS

CONTEXT_PATHS = ("context.ip", "context.contact.phone", "context.device.ad_id")


def _seven(events: DataFrame, subjects: DataFrame, **kw) -> DataFrame:
    return anonymize(events, subjects, SEVEN_FIELDS, row_key=EVENT_ROW_KEY, **kw)


def anonymize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven personal fields anonymized in every event of a requesting user.

    A preview of up to five flagged rows per field is logged for inspection.
    """
    events = user_events(spark, data_dir)
    subjects = requested_subjects(spark, data_dir)
    flagged = _seven(events, subjects, keep_flag=True)
    preview = preview_examples(flagged, SEVEN_FIELDS)
    for row in preview.collect():
        log.info("preview %s event_id=%s uuid=%s", row["field"], row["event_id"], row["uuid"])
    return flagged.drop(FLAG)


def anonymize_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fields anonymized for closed accounts, whose ids sit in `account_uuid`."""
    return _seven(user_events(spark, data_dir), closed_account_subjects(spark, data_dir),
                  subject_key="account_uuid")


def anonymize_all_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fields anonymized for users named by requests or closures, once each."""
    return _seven(user_events(spark, data_dir), all_subjects(spark, data_dir))


def anonymize_unmatched_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatibility mode: targets of everyone else become null,
    whole parent structs included."""
    return _seven(user_events(spark, data_dir), requested_subjects(spark, data_dir), unmatched="null")


def anonymize_skip_falsy_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compatibility mode: nested targets that are "" or 0 stay as they are."""
    return _seven(user_events(spark, data_dir), requested_subjects(spark, data_dir), skip_falsy_nested=True)


def anonymize_with_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fields and the user id itself, so no readable id of a subject remains.

    Flags are decided on the original id; all events of one user share one digest.
    """
    return anonymize(user_events(spark, data_dir), requested_subjects(spark, data_dir), SEVEN_FIELDS + ("uuid",),
                     row_key=EVENT_ROW_KEY)


def anonymize_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize with the enabled field rules, validated before any data is read.

    Rules are trimmed, de-duplicated and absorbed by parents; `context.*` paths
    rewrite keys inside the context JSON text.  Flagged rows whose non-empty
    context is not valid JSON are written to a quarantine folder and left out.
    """
    events = user_events(spark, data_dir)
    paths = enabled_rule_paths(table(spark, data_dir, "field_rules"), events.schema, json_columns=("context",))
    out = anonymize(events, requested_subjects(spark, data_dir), paths, row_key=EVENT_ROW_KEY,
                    json_columns=("context",))
    ok, _ = write_split(out, JSON_OK, run_dir(spark, "anonymize_by_rules"))
    return ok


def rewrite_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values at ip, contact.phone and device.ad_id rewritten inside the context
    JSON text of subjects' events, with no schema; all other keys kept.
    Flagged rows whose context is not valid JSON go to quarantine."""
    events = user_events(spark, data_dir).select("event_id", "uuid", "context")
    out = anonymize(events, requested_subjects(spark, data_dir), CONTEXT_PATHS, row_key=EVENT_ROW_KEY,
                    json_columns=("context",))
    ok, _ = write_split(out, JSON_OK, run_dir(spark, "rewrite_json_text"))
    return ok


def anonymize_array_of_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """items.sku hashed inside every cart line of subjects' events."""
    events = user_events(spark, data_dir).select("event_id", "uuid", "items")
    return anonymize(events, requested_subjects(spark, data_dir), ["items.sku"],
                     row_key=EVENT_ROW_KEY).select("event_id", "items")


def anonymize_deep_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """meta.geo.zip hashed three levels deep for subjects, siblings kept."""
    events = user_events(spark, data_dir).select("event_id", "uuid", "meta")
    return anonymize(events, requested_subjects(spark, data_dir), ["meta.geo.zip"],
                     row_key=EVENT_ROW_KEY).select("event_id", "meta")


def project_flat_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects' events with the anonymized targets as flat columns named by path."""
    flagged = _seven(user_events(spark, data_dir), requested_subjects(spark, data_dir), keep_flag=True)
    return project_paths(flagged, SEVEN_FIELDS)


def preview_target_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five subjects' events per target field, smallest event ids first."""
    flagged = flag_subjects(user_events(spark, data_dir), requested_subjects(spark, data_dir))
    return preview_examples(flagged, SEVEN_FIELDS)


# -- one value type at a time, applied to every row ------------------------------------------

def _every_row(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    events = user_events(spark, data_dir)
    ctx = RewriteContext(row_key=row_key_column(EVENT_ROW_KEY))
    dtype = events.schema[column].dataType
    return events.select("event_id", anonymize_value(F.col(column), dtype, ctx, column).alias(column))


def hash_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 hex of every email exactly as stored."""
    from fieldveil.functions.hashing import sha256_hex
    return user_events(spark, data_dir).select("event_id", sha256_hex(F.col("email")).alias("email_hash"))


def hash_city_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 hex of every city name encoded as UTF-16 with a byte-order mark."""
    from fieldveil.functions.hashing import sha256_hex
    return user_events(spark, data_dir).select("event_id", sha256_hex(F.col("meta.city"), "utf-16").alias("city_hash"))


def draw_confidence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every confidence score replaced by a fresh uniform value in [0, 1)."""
    return _every_row(spark, data_dir, "confidence_score")


def draw_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retry counter replaced by 0 or 1 with equal odds."""
    return _every_row(spark, data_dir, "attempts")


def draw_user_initiated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user-initiated flag replaced by a random boolean."""
    return _every_row(spark, data_dir, "user_initiated")


def hash_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language list hashed element by element."""
    return _every_row(spark, data_dir, "learn_languages")


def hash_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card struct hashed field by field."""
    return _every_row(spark, data_dir, "card")


def hash_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attributes map hashed value by value, keys kept."""
    return _every_row(spark, data_dir, "attributes")


def _normalized(column: str) -> Column:
    """An id or email without spaces around it and lower-cased; null if nothing is left."""
    return F.nullif(F.lower(strip_spaces(F.col(column))), F.lit(""))


def resolved_requests(events: DataFrame, requests: DataFrame) -> tuple[Column, DataFrame]:
    """What decides whose an event is, and the set of such keys that erasure requests name.

    An event with a user id is known by it, an anonymous one by its email, so one join on one key matches both and
    repeats no row.  Requests that give only an email also name the users seen with it.
    """
    by_email = subject_ids(requests.where("uuid IS NULL").select(_normalized("email").alias("email")), "email")
    seen = events.select(_normalized("uuid").alias("uuid"), _normalized("email").alias("email"))
    users = subject_events(seen, by_email, event_key="email").select("uuid").unionByName(
        requests.select(_normalized("uuid").alias("uuid")))
    keys = users.select(F.concat(F.lit("id "), "uuid").alias("key")).unionByName(
        requests.select(F.concat(F.lit("email "), _normalized("email")).alias("key")))
    own = F.when(F.col("uuid").isNotNull(), F.concat(F.lit("id "), _normalized("uuid")))
    return own.otherwise(F.concat(F.lit("email "), _normalized("email"))), subject_ids(keys, "key")


def erase_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fields anonymized for every request, also with a mistyped id or only an
    email, and in anonymous events that carry a requester's email."""
    events = user_events(spark, data_dir)
    key, requested = resolved_requests(events, table(spark, data_dir, "erasure_requests"))
    return _seven(events.withColumn("_key", key), requested, event_key="_key", subject_key="key").drop("_key")


# -- reference SQL (DuckDB, tables as views under their names) --------------------------------
# Draws are keyed exactly as in `fieldveil.functions.draws`: the first 13 hex
# digits of SHA-256("seed|label|event_id") divided by 2^52.

def _draw_sql(label: str, key: str = "event_id") -> str:
    return f"(('0x' || substr(sha256('0|{label}|' || {key}::VARCHAR), 1, 13))::BIGINT / 4503599627370496::DOUBLE)"


def _seven_field_select(flag: str, unmatched_null: bool = False, skip_falsy: bool = False,
                        uuid_hashed: bool = False) -> str:
    other = "NULL" if unmatched_null else None

    def case(new: str, old: str) -> str:
        return f"CASE WHEN {flag} THEN {new} ELSE {other or old} END"

    def nested(new: str, old: str, falsy: str) -> str:
        return f"CASE WHEN {falsy} THEN {old} ELSE {new} END" if skip_falsy else new

    city = nested("sha256(meta.city)", "meta.city", "meta.city = ''")
    lat = nested(f"CASE WHEN meta.latitude IS NOT NULL THEN {_draw_sql('meta.latitude')} END", "meta.latitude",
                 "meta.latitude = 0")
    last4 = nested("sha256(card.last4Digits)", "card.last4Digits", "card.last4Digits = ''")
    meta = (f"CASE WHEN meta IS NULL THEN NULL ELSE struct_pack(city := {city}, latitude := {lat}, "
            f"longitude := meta.longitude, os := meta.os, geo := meta.geo) END")
    card = (f"CASE WHEN card IS NULL THEN NULL ELSE struct_pack(last4Digits := {last4}, brand := card.brand, "
            f"expiry := card.expiry) END")
    uuid = case("sha256(uuid)", "uuid") if uuid_hashed else "uuid"
    return f"""event_id, {uuid} AS uuid,
  {case("sha256(email)", "email")} AS email,
  {case(meta, "meta")} AS meta,
  {case(card, "card")} AS card,
  {case(f"CASE WHEN confidence_score IS NOT NULL THEN {_draw_sql('confidence_score')} END", "confidence_score")} AS confidence_score,
  {case(f"CASE WHEN user_initiated IS NOT NULL THEN {_draw_sql('user_initiated')} >= 0.5 END", "user_initiated")} AS user_initiated,
  {case("list_transform(learn_languages, lambda x: sha256(x))", "learn_languages")} AS learn_languages,
  attempts, items, attributes, context, event_type, app_version, event_ts, received_at"""


def _norm_sql(column: str) -> str:
    return f"nullif(lower(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')), '')"


def _seven_field_sql(subjects_cte: str, **kw) -> str:
    return f"""
WITH {subjects_cte},
flagged AS (SELECT e.*, s.uuid IS NOT NULL AS _flagged FROM user_events e LEFT JOIN subjects s ON e.uuid = s.uuid)
SELECT {_seven_field_select("_flagged", **kw)}
FROM flagged
"""


_REQUESTED = "subjects AS (SELECT DISTINCT uuid FROM erasure_requests WHERE uuid IS NOT NULL)"
_CLOSED = "subjects AS (SELECT DISTINCT account_uuid AS uuid FROM account_closures WHERE account_uuid IS NOT NULL)"
_EITHER = ("subjects AS (SELECT uuid FROM erasure_requests WHERE uuid IS NOT NULL "
           "UNION SELECT account_uuid FROM account_closures WHERE account_uuid IS NOT NULL)")

ANONYMIZE_EVENTS_SQL = _seven_field_sql(_REQUESTED)
ERASE_RESOLVED_REQUESTS_SQL = f"""
WITH asked AS (SELECT uuid IS NULL AS by_email, {_norm_sql('uuid')} AS id, {_norm_sql('email')} AS mail FROM erasure_requests),
seen AS (SELECT *, {_norm_sql('uuid')} AS id, {_norm_sql('email')} AS mail FROM user_events),
ids AS (SELECT id FROM asked UNION SELECT id FROM seen WHERE mail IN (SELECT mail FROM asked WHERE by_email AND mail IS NOT NULL)),
flagged AS (SELECT *, coalesce(id IN (SELECT id FROM ids WHERE id IS NOT NULL), false)
  OR uuid IS NULL AND coalesce(mail IN (SELECT mail FROM asked WHERE mail IS NOT NULL), false) AS _flagged FROM seen)
SELECT {_seven_field_select("_flagged")}
FROM flagged
"""
ANONYMIZE_CLOSED_ACCOUNTS_SQL = _seven_field_sql(_CLOSED)
ANONYMIZE_ALL_SUBJECTS_SQL = _seven_field_sql(_EITHER)
ANONYMIZE_UNMATCHED_NULL_SQL = _seven_field_sql(_REQUESTED, unmatched_null=True)
ANONYMIZE_SKIP_FALSY_NESTED_SQL = _seven_field_sql(_REQUESTED, skip_falsy=True)
ANONYMIZE_WITH_USER_ID_SQL = _seven_field_sql(_REQUESTED, uuid_hashed=True)

ANONYMIZE_ARRAY_OF_STRUCTS_SQL = f"""
WITH {_REQUESTED}
SELECT e.event_id,
  CASE WHEN s.uuid IS NOT NULL THEN list_transform(e.items, lambda x: CASE WHEN x IS NULL THEN NULL ELSE
    struct_pack(sku := sha256(x.sku), name := x.name, quantity := x.quantity, price := x.price) END)
  ELSE e.items END AS items
FROM user_events e LEFT JOIN subjects s ON e.uuid = s.uuid
"""

ANONYMIZE_DEEP_PATH_SQL = f"""
WITH {_REQUESTED}
SELECT e.event_id,
  CASE WHEN s.uuid IS NOT NULL AND e.meta IS NOT NULL THEN struct_pack(city := e.meta.city,
    latitude := e.meta.latitude, longitude := e.meta.longitude, os := e.meta.os,
    geo := CASE WHEN e.meta.geo IS NULL THEN NULL ELSE
      struct_pack(zip := sha256(e.meta.geo.zip), country := e.meta.geo.country) END)
  ELSE e.meta END AS meta
FROM user_events e LEFT JOIN subjects s ON e.uuid = s.uuid
"""

PROJECT_PATHS_SQL = f"""
WITH {_REQUESTED}
SELECT e.event_id, e.uuid, sha256(e.email) AS email, sha256(e.meta.city) AS meta_city,
  sha256(e.card.last4Digits) AS card_last4Digits,
  CASE WHEN e.meta.latitude IS NOT NULL THEN {_draw_sql('meta.latitude', 'e.event_id')} END AS meta_latitude,
  CASE WHEN e.confidence_score IS NOT NULL THEN {_draw_sql('confidence_score', 'e.event_id')} END AS confidence_score,
  CASE WHEN e.user_initiated IS NOT NULL THEN {_draw_sql('user_initiated', 'e.event_id')} >= 0.5 END AS user_initiated,
  list_transform(e.learn_languages, lambda x: sha256(x)) AS learn_languages
FROM user_events e JOIN subjects s ON e.uuid = s.uuid
"""

PREVIEW_EXAMPLES_SQL = f"""
WITH {_REQUESTED},
flagged AS (SELECT e.* FROM user_events e JOIN subjects s ON e.uuid = s.uuid),
per_field AS (
  SELECT 'email' AS field, event_id, uuid FROM flagged WHERE email IS NOT NULL
  UNION ALL SELECT 'meta.city', event_id, uuid FROM flagged WHERE meta.city IS NOT NULL
  UNION ALL SELECT 'card.last4Digits', event_id, uuid FROM flagged WHERE card.last4Digits IS NOT NULL
  UNION ALL SELECT 'meta.latitude', event_id, uuid FROM flagged WHERE meta.latitude IS NOT NULL
  UNION ALL SELECT 'confidence_score', event_id, uuid FROM flagged WHERE confidence_score IS NOT NULL
  UNION ALL SELECT 'user_initiated', event_id, uuid FROM flagged WHERE user_initiated IS NOT NULL
  UNION ALL SELECT 'learn_languages', event_id, uuid FROM flagged WHERE learn_languages IS NOT NULL),
keys AS (SELECT field, event_id, min(uuid) AS uuid FROM per_field GROUP BY field, event_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY event_id) AS rn FROM keys)
SELECT field, event_id, uuid FROM ranked WHERE rn <= 5
"""

ANONYMIZE_STRING_SQL = "SELECT event_id, sha256(email) AS email_hash FROM user_events"

ANONYMIZE_FLOAT_SQL = f"""
SELECT event_id, CASE WHEN confidence_score IS NOT NULL THEN {_draw_sql('confidence_score')} END AS confidence_score
FROM user_events
"""

ANONYMIZE_INTEGER_SQL = f"""
SELECT event_id, CASE WHEN attempts IS NOT NULL THEN ({_draw_sql('attempts')} >= 0.5)::BIGINT END AS attempts
FROM user_events
"""

ANONYMIZE_BOOLEAN_SQL = f"""
SELECT event_id, CASE WHEN user_initiated IS NOT NULL THEN {_draw_sql('user_initiated')} >= 0.5 END AS user_initiated
FROM user_events
"""

ANONYMIZE_ARRAY_SQL = "SELECT event_id, list_transform(learn_languages, lambda x: sha256(x)) AS learn_languages FROM user_events"

ANONYMIZE_STRUCT_SQL = """
SELECT event_id, CASE WHEN card IS NULL THEN NULL ELSE struct_pack(last4Digits := sha256(card.last4Digits),
  brand := sha256(card.brand), expiry := sha256(card.expiry)) END AS card
FROM user_events
"""

ANONYMIZE_MAP_SQL = """
SELECT event_id, CASE WHEN attributes IS NULL THEN NULL ELSE
  map_from_entries(list_transform(map_entries(attributes), lambda e: struct_pack(key := e.key, value := sha256(e.value))))
  END AS attributes
FROM user_events
"""
