"""Jobs over raw JSON as it lands: JSON lines and multi-line export documents.

`event_lines` holds one landed line per row (file, line number, text) and
`event_documents` one whole export file per row.  Lines are read under the
declared event schema (no inference) by `from_json` on the JVM; malformed lines
and unreadable documents are quarantined with their file and position and
their raw text never reaches the anonymized output.  Each job writes its good
rows and its quarantine in one Spark job (two partitions of one dataset), so
the raw text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.draws import row_key_column
from fieldveil.functions.json_text import json_rewrite_column
from fieldveil.operators.inventory import json_inventory
from fieldveil.operators.paths import split_path
from fieldveil.operators.rewrite import FLAG, anonymize_fields
from fieldveil.operators.subjects import flag_subjects, subject_ids
from fieldveil.plans.tables import LINE_ROW_KEY, requested_subjects, table
from fieldveil.session import path_exists, run_dir
from fieldveil.sources.inference import infer_json_schema
from fieldveil.sources.json_documents import BODY, DOC_POS, parse_json_documents, read_json_documents
from fieldveil.sources.json_lines import CORRUPT, is_blank, parse_json_text, parse_whole
from fieldveil.sources.schemas import DECLARED_EVENT, DOCUMENT_KEYS, SEVEN_FIELDS, event_schema
from fieldveil.sources.sinks import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS, STATUS, write_split

SCAN_KEYS = ("event_id", "uuid", "email", "event_type", "event_ts", "meta", "confidence_score", "attempts")
POSITION = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())])


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "event_lines")


def read_lines(lines: DataFrame, schema: T.StructType = DECLARED_EVENT) -> DataFrame:
    """Typed rows of the non-blank lines: source_file, line_no, declared columns, corrupt_record."""
    return parse_json_text(lines, "line", schema, keep=("source_file", "line_no"))


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line typed under a declared schema; malformed lines keep
    null columns and their raw text in corrupt_record."""
    return read_lines(event_lines(spark, data_dir), event_schema(*SCAN_KEYS))


def scan_json_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line typed under a schema inferred from all lines."""
    lines = event_lines(spark, data_dir)
    schema = infer_json_schema(lines, "line")
    return parse_json_text(lines, "line", schema, keep=("source_file", "line_no"), strict_text=False)


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines, malformed lines, events and distinct users."""
    lines = event_lines(spark, data_dir).withColumn("blank", is_blank(F.col("line")))
    parsed = parse_json_text(lines, "line", DECLARED_EVENT, keep=("source_file", "blank"), skip_blank=False)
    good = ~F.col("blank") & F.col(CORRUPT).isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col(CORRUPT).isNotNull()).alias("malformed_lines"),
        F.count_if(good).alias("events"),
        F.count_distinct(F.when(good, F.col("uuid"))).alias("users"),
    )


def _strict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines under the full declared schema; a strict check of every declared key."""
    return read_lines(event_lines(spark, data_dir), DECLARED_EVENT)


def _split_lines(parsed: DataFrame, out: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    ok, bad = write_split(parsed.withColumn("_ok", F.col(CORRUPT).isNull()), "_ok", out, fmt)
    declared = ["source_file", "line_no"] + DECLARED_EVENT.names
    return ok.select(*declared), bad.select("source_file", "line_no", F.col(CORRUPT).alias("line"))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be read under the declared schema, with file, line
    number and text, as written to the quarantine folder."""
    _, bad = _split_lines(_strict_lines(spark, data_dir), run_dir(spark, "quarantine_malformed_lines"))
    return bad


def convert_json_lines_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines as typed Parquet (read back from the new folder);
    malformed lines quarantined beside it."""
    ok, _ = _split_lines(_strict_lines(spark, data_dir), run_dir(spark, "convert_json_lines_to_parquet"))
    return ok


def _flag_and_rewrite(parsed: DataFrame, subjects: DataFrame, fields=SEVEN_FIELDS, **kw) -> DataFrame:
    flagged = flag_subjects(parsed, subjects)
    return anonymize_fields(flagged, fields, row_key=row_key_column(LINE_ROW_KEY), **kw).drop(FLAG)


def anonymize_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-schema read of the landed lines, malformed lines quarantined
    with file and line number, subjects' seven fields anonymized, and the
    result written as JSON lines to a new folder (returned as read back)."""
    parsed = _strict_lines(spark, data_dir)
    good_schema = T.StructType(POSITION.fields + DECLARED_EVENT.fields)
    anonymized = _flag_and_rewrite(parsed, requested_subjects(spark, data_dir))
    as_json = F.when(
        F.col(CORRUPT).isNull(),
        F.to_json(F.struct(*[F.col(n) for n in good_schema.names]), JSON_WRITE_OPTIONS),
    ).otherwise(F.to_json(F.struct("source_file", "line_no", F.col(CORRUPT).alias("line")), JSON_WRITE_OPTIONS))
    staged = anonymized.select(as_json.alias("value"),
                               F.when(F.col(CORRUPT).isNull(), "ok").otherwise("quarantine").alias(STATUS))
    out = run_dir(spark, "anonymize_json_lines")
    staged.write.partitionBy(STATUS).text(out)
    return _read_json(spark, f"{out}/{STATUS}=ok", good_schema)


def _read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)


def _documents(spark: SparkSession, data_dir: str, keys) -> tuple[DataFrame, DataFrame]:
    docs = table(spark, data_dir, "event_documents")
    return parse_json_documents(docs, "body", event_schema(*keys), keep=("source_file",))


def scan_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event object of the export files; unreadable files give none."""
    events, _ = _documents(spark, data_dir, ("event_id", "uuid", "email", "event_type", "event_ts"))
    return events


def _documents_job(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Read the export files, anonymize subjects' seven fields, and write events
    and quarantined files in one pass; returns both read back."""
    docs = table(spark, data_dir, "event_documents")
    schema = event_schema(*DOCUMENT_KEYS)
    rows = read_json_documents(docs, "body", schema, keep=("source_file",))
    row_key = F.concat_ws("|", F.col("source_file"), F.col(DOC_POS).cast("string"))
    flagged = flag_subjects(rows, requested_subjects(spark, data_dir))
    anonymized = anonymize_fields(flagged, SEVEN_FIELDS, row_key=row_key).drop(FLAG)
    ok, bad = write_split(anonymized.withColumn("_ok", F.col(BODY).isNull()), "_ok", run_dir(spark, job))
    return ok.select("source_file", *schema.names), bad.select("source_file", BODY)


def quarantine_malformed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files that are not valid JSON (or not objects), as written whole
    to the quarantine folder of the document job."""
    _, bad = _documents_job(spark, data_dir, "quarantine_malformed_documents")
    return bad


def anonymize_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects' seven fields anonymized in every event of the export files;
    unreadable files quarantined whole; results written to a new folder."""
    ok, _ = _documents_job(spark, data_dir, "anonymize_json_documents")
    return ok


def anonymize_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fields rewritten inside each subject's raw JSON line, with no
    schema: every other key, unknown keys included, survives.  Unflagged lines
    keep their bytes; lines that are not JSON objects are quarantined."""
    lines = event_lines(spark, data_dir).where(~is_blank(F.col("line")))
    parsed = parse_whole(F.col("line"), T.StructType([T.StructField("uuid", T.StringType())]))
    staged = lines.select("source_file", "line_no", "line",
                          (F.col("line").rlike(r"^\s*\{") & parsed["_end"].isNotNull() & parsed["r"].isNotNull()).alias("_object"),
                          parsed["r"]["uuid"].alias("uuid"))
    flagged = flag_subjects(staged, requested_subjects(spark, data_dir))
    paths = [split_path(p) for p in SEVEN_FIELDS]
    is_flagged = F.col(FLAG).isNotNull() & F.col("_object")
    rewritten = flagged.withColumn(
        "_r", json_rewrite_column(F.when(is_flagged, F.col("line")), row_key_column(LINE_ROW_KEY), paths, "")
    )
    ok = F.col("_object") & F.coalesce(F.col("_r.ok"), F.lit(True))
    line = F.when(is_flagged & F.col("_r.changed"), F.col("_r.text")).otherwise(F.col("line"))
    result = rewritten.select("source_file", "line_no", line.alias("line"), ok.alias("_ok"))
    good, _ = write_split(result, "_ok", run_dir(spark, "anonymize_raw_lines"))
    return good


def inventory_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the landed lines with its value types and counts, to choose what to anonymize."""
    return json_inventory(event_lines(spark, data_dir), "line")


def anonymize_as_shipped(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 0) -> DataFrame:
    """The compatibility settings, on the landed lines: schema inferred
    from the lines, subject ids taken from a 30% sample (seed 0) of the same
    lines, targets of non-subjects nulled, empty or zero nested values left in
    place.  Malformed lines are kept out of the output (their raw text would
    carry personal data)."""
    lines = event_lines(spark, data_dir)
    schema = infer_json_schema(lines, "line")
    parsed = parse_json_text(lines, "line", schema, keep=("source_file", "line_no"), strict_text=False)
    events = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    row_key = row_key_column(LINE_ROW_KEY)
    subjects = subject_ids(events, "uuid", sample_fraction=fraction, seed=seed, row_key=row_key)
    fields = [f for f in SEVEN_FIELDS if _resolvable(schema, f)]
    flagged = flag_subjects(events, subjects)
    return anonymize_fields(flagged, fields, row_key=row_key, unmatched="null", skip_falsy_nested=True).drop(FLAG)


def _resolvable(schema: T.StructType, path: str) -> bool:
    from fieldveil.operators.paths import is_known_path
    return is_known_path(schema, path)


# -- reference SQL (DuckDB, tables as views under their names) --------------------------------

_DOCUMENT_KINDS = """parsed AS (
  SELECT source_file, body, CASE WHEN json_valid(body) THEN json_type(body) END AS kind
  FROM event_documents)"""

SCAN_JSON_MULTILINE_SQL = f"""
WITH {_DOCUMENT_KINDS},
docs AS (
  SELECT source_file, CASE WHEN kind = 'ARRAY' THEN body ELSE '[' || body || ']' END AS arr
  FROM parsed WHERE kind IN ('ARRAY', 'OBJECT')),
readable AS (
  SELECT source_file, arr FROM docs
  WHERE coalesce(list_bool_and(list_transform(json_type(arr, '$[*]'), lambda t: t = 'OBJECT')), true))
SELECT source_file, CAST(e ->> 'event_id' AS BIGINT) AS event_id, e ->> 'uuid' AS uuid, e ->> 'email' AS email,
       e ->> 'event_type' AS event_type, CAST(e ->> 'event_ts' AS TIMESTAMPTZ) AS event_ts
FROM readable, unnest(json_extract(arr, '$[*]')) AS t(e)
"""

QUARANTINE_MALFORMED_DOCUMENTS_SQL = f"""
WITH {_DOCUMENT_KINDS}
SELECT source_file, body FROM parsed
WHERE kind IS NULL OR kind NOT IN ('ARRAY', 'OBJECT')
   OR (kind = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform(json_type(body, '$[*]'), lambda t: t = 'OBJECT')), true))
"""


def _quoted(*names: str) -> str:
    return ", ".join(f"'{n}'" for n in names)


def _duck_type_bad(path: str, dtype: T.DataType) -> str:
    """DuckDB condition: the JSON value at `path` of `doc` breaks the declared type."""
    def any_of(p: str, *allowed: str) -> str:
        types = _quoted(*allowed, "NULL")
        if "*" in p:
            return f"coalesce(list_bool_or(list_transform(json_type(doc, '{p}'), lambda t: t NOT IN ({types}))), false)"
        return f"coalesce(json_type(doc, '{p}') NOT IN ({types}), false)"

    text = f"json_extract_string(doc, '{path}')"
    if isinstance(dtype, T.StringType):
        return any_of(path, "VARCHAR")
    if isinstance(dtype, T.TimestampType):
        return (f"({any_of(path, 'VARCHAR')} OR coalesce(json_type(doc, '{path}') = 'VARCHAR' "
                f"AND TRY_CAST({text} AS TIMESTAMPTZ) IS NULL, false))")
    if isinstance(dtype, T.LongType):
        return (f"({any_of(path, 'BIGINT', 'UBIGINT')} OR coalesce(json_type(doc, '{path}') = 'UBIGINT' "
                f"AND TRY_CAST({text} AS BIGINT) IS NULL, false))")
    if isinstance(dtype, T.IntegerType):
        return (f"({any_of(path, 'BIGINT', 'UBIGINT')} OR coalesce(list_bool_or(list_transform({text}, "
                f"lambda v: v IS NOT NULL AND TRY_CAST(v AS INTEGER) IS NULL)), false))")
    if isinstance(dtype, T.DoubleType):
        return any_of(path, "DOUBLE", "BIGINT", "UBIGINT")
    if isinstance(dtype, T.BooleanType):
        return any_of(path, "BOOLEAN")
    if isinstance(dtype, T.StructType):
        terms = [any_of(path, "OBJECT")] + [_duck_type_bad(f"{path}.{f.name}", f.dataType) for f in dtype.fields]
        return "(" + " OR ".join(terms) + ")"
    if isinstance(dtype, T.ArrayType):
        return f"({any_of(path, 'ARRAY')} OR {_duck_type_bad(path + '[*]', dtype.elementType)})"
    if isinstance(dtype, T.MapType):
        return f"({any_of(path, 'OBJECT')} OR {_duck_type_bad(path + '.*', dtype.valueType)})"
    raise TypeError(dtype.simpleString())


def _duck_malformed(schema: T.StructType) -> str:
    checks = " OR ".join(_duck_type_bad(f"$.{f.name}", f.dataType) for f in schema.fields)
    return f"(NOT json_valid(line) OR json_type(doc) <> 'OBJECT' OR {checks})"


def _duck_value(name: str, dtype: T.DataType) -> str:
    path = f"'$.{name}'"
    if isinstance(dtype, T.StringType):
        return f"json_extract_string(doc, {path})"
    if isinstance(dtype, T.TimestampType):
        return f"CAST(json_extract_string(doc, {path}) AS TIMESTAMPTZ)"
    simple = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE", T.BooleanType: "BOOLEAN"}
    for k, v in simple.items():
        if isinstance(dtype, k):
            return f"CAST(json_extract_string(doc, {path}) AS {v})"
    return f"CAST(json_extract(doc, {path}) AS {_duck_type(dtype)})"


def _duck_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "VARCHAR"
    if isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, T.IntegerType):
        return "INTEGER"
    if isinstance(dtype, T.DoubleType):
        return "DOUBLE"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, T.StructType):
        return "STRUCT(" + ", ".join(f'"{f.name}" {_duck_type(f.dataType)}' for f in dtype.fields) + ")"
    if isinstance(dtype, T.ArrayType):
        return _duck_type(dtype.elementType) + "[]"
    if isinstance(dtype, T.MapType):
        return f"MAP({_duck_type(dtype.keyType)}, {_duck_type(dtype.valueType)})"
    raise TypeError(dtype.simpleString())


# `doc` is the line when it is valid JSON and JSON null otherwise, so the JSON
# functions never see malformed text.
_DOC = "CASE WHEN json_valid(line) THEN line ELSE 'null' END AS doc"
_LINES = ("lines AS (SELECT source_file, line_no, line, " + _DOC +
          " FROM event_lines WHERE NOT regexp_full_match(line, '\\s*'))")
_SCAN_SCHEMA = event_schema(*SCAN_KEYS)

SCAN_JSON_LINES_SQL = f"""
WITH {_LINES},
checked AS (SELECT *, {_duck_malformed(_SCAN_SCHEMA)} AS bad FROM lines)
SELECT source_file, line_no,
  {", ".join(f"CASE WHEN NOT bad THEN {_duck_value(f.name, f.dataType)} END AS {f.name}" for f in _SCAN_SCHEMA.fields)},
  CASE WHEN bad THEN line END AS corrupt_record
FROM checked
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {_LINES}
SELECT source_file, line_no, line FROM lines WHERE {_duck_malformed(DECLARED_EVENT)}
"""

CONVERT_JSON_LINES_TO_PARQUET_SQL = f"""
WITH {_LINES}
SELECT source_file, line_no,
  {", ".join(f"{_duck_value(f.name, f.dataType)} AS {f.name}" for f in DECLARED_EVENT.fields)}
FROM lines WHERE NOT {_duck_malformed(DECLARED_EVENT)}
"""

SOURCE_FILE_SUMMARY_SQL = f"""
WITH classified AS (
  SELECT source_file, line, {_DOC}, regexp_full_match(line, '\\s*') AS blank FROM event_lines),
checked AS (
  SELECT source_file, blank, CASE WHEN blank THEN false ELSE {_duck_malformed(DECLARED_EVENT)} END AS bad,
         CASE WHEN blank THEN NULL ELSE json_extract_string(doc, '$.uuid') END AS uuid
  FROM classified)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE bad) AS malformed_lines, count(*) FILTER (WHERE NOT blank AND NOT bad) AS events,
       count(DISTINCT uuid) FILTER (WHERE NOT blank AND NOT bad) AS users
FROM checked GROUP BY source_file
"""


def _line_draw(label: str) -> str:
    key = "source_file || '|' || line_no::VARCHAR"
    return f"(('0x' || substr(sha256('0|{label}|' || {key}), 1, 13))::BIGINT / 4503599627370496::DOUBLE)"


ANONYMIZE_JSON_LINES_SQL = f"""
WITH typed AS ({CONVERT_JSON_LINES_TO_PARQUET_SQL}),
subjects AS (SELECT DISTINCT uuid FROM erasure_requests WHERE uuid IS NOT NULL),
flagged AS (SELECT t.*, s.uuid IS NOT NULL AS f FROM typed t LEFT JOIN subjects s ON t.uuid = s.uuid)
SELECT source_file, line_no, event_id, uuid,
  CASE WHEN f THEN sha256(email) ELSE email END AS email,
  event_type, event_ts,
  CASE WHEN f AND meta IS NOT NULL THEN struct_pack(city := sha256(meta.city),
    latitude := CASE WHEN meta.latitude IS NOT NULL THEN {_line_draw('meta.latitude')} END,
    longitude := meta.longitude, os := meta.os, geo := meta.geo) ELSE meta END AS meta,
  CASE WHEN f AND card IS NOT NULL THEN struct_pack(last4Digits := sha256(card.last4Digits), brand := card.brand,
    expiry := card.expiry) ELSE card END AS card,
  CASE WHEN f AND confidence_score IS NOT NULL THEN {_line_draw('confidence_score')} ELSE confidence_score END
    AS confidence_score,
  CASE WHEN f AND user_initiated IS NOT NULL THEN {_line_draw('user_initiated')} >= 0.5 ELSE user_initiated END
    AS user_initiated,
  CASE WHEN f THEN list_transform(learn_languages, lambda x: sha256(x)) ELSE learn_languages END AS learn_languages,
  attempts, items, attributes
FROM flagged
"""


def _document_draw(label: str) -> str:
    key = "source_file || '|' || pos::VARCHAR"
    return f"(('0x' || substr(sha256('0|{label}|' || {key}), 1, 13))::BIGINT / 4503599627370496::DOUBLE)"


_META = event_schema("meta")["meta"].dataType
_CARD = event_schema("card")["card"].dataType

ANONYMIZE_JSON_DOCUMENTS_SQL = f"""
WITH {_DOCUMENT_KINDS},
docs AS (
  SELECT source_file, CASE WHEN kind = 'ARRAY' THEN body ELSE '[' || body || ']' END AS arr
  FROM parsed WHERE kind IN ('ARRAY', 'OBJECT')),
readable AS (
  SELECT source_file, json_extract(arr, '$[*]') AS objs FROM docs
  WHERE coalesce(list_bool_and(list_transform(json_type(arr, '$[*]'), lambda t: t = 'OBJECT')), true)),
events AS (SELECT source_file, unnest(objs) AS e, unnest(range(len(objs))) AS pos FROM readable),
typed AS (
  SELECT source_file, pos, CAST(e ->> 'event_id' AS BIGINT) AS event_id, e ->> 'uuid' AS uuid,
         e ->> 'email' AS email, e ->> 'event_type' AS event_type, CAST(e ->> 'event_ts' AS TIMESTAMPTZ) AS event_ts,
         CAST(e -> 'meta' AS {_duck_type(_META)}) AS meta, CAST(e -> 'card' AS {_duck_type(_CARD)}) AS card,
         CAST(e ->> 'confidence_score' AS DOUBLE) AS confidence_score,
         CAST(e ->> 'user_initiated' AS BOOLEAN) AS user_initiated,
         CAST(e -> 'learn_languages' AS VARCHAR[]) AS learn_languages, CAST(e ->> 'attempts' AS BIGINT) AS attempts
  FROM events),
subjects AS (SELECT DISTINCT uuid FROM erasure_requests WHERE uuid IS NOT NULL),
flagged AS (SELECT t.*, s.uuid IS NOT NULL AS f FROM typed t LEFT JOIN subjects s ON t.uuid = s.uuid)
SELECT source_file, event_id, uuid,
  CASE WHEN f THEN sha256(email) ELSE email END AS email,
  event_type, event_ts,
  CASE WHEN f AND meta IS NOT NULL THEN struct_pack(city := sha256(meta.city),
    latitude := CASE WHEN meta.latitude IS NOT NULL THEN {_document_draw('meta.latitude')} END,
    longitude := meta.longitude, os := meta.os, geo := meta.geo) ELSE meta END AS meta,
  CASE WHEN f AND card IS NOT NULL THEN struct_pack(last4Digits := sha256(card.last4Digits), brand := card.brand,
    expiry := card.expiry) ELSE card END AS card,
  CASE WHEN f AND confidence_score IS NOT NULL THEN {_document_draw('confidence_score')} ELSE confidence_score END
    AS confidence_score,
  CASE WHEN f AND user_initiated IS NOT NULL THEN {_document_draw('user_initiated')} >= 0.5 ELSE user_initiated END
    AS user_initiated,
  CASE WHEN f THEN list_transform(learn_languages, lambda x: sha256(x)) ELSE learn_languages END AS learn_languages,
  attempts
FROM flagged
"""
