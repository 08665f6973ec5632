"""The erasure job: flag the subjects' events and rewrite the listed fields.

`anonymize` is the DataFrame-to-DataFrame core; `run_job` is the whole job
driven by a `JobSpec`: read the events and the id source (JSON lines, JSON
documents or Parquet), build the subject set, flag, rewrite, write the result,
preview a few rewritten values per field and report counts and elapsed time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.draws import row_key_column
from fieldveil.operators.preview import preview_examples
from fieldveil.operators.rewrite import FLAG, JSON_OK, anonymize_fields
from fieldveil.operators.subjects import DEFAULT_BROADCAST_LIMIT, flag_subjects, subject_ids
from fieldveil.session import log, timed
from fieldveil.sources.files import drop_malformed, read_json_files
from fieldveil.sources.json_lines import CORRUPT
from fieldveil.sources.schemas import SEVEN_FIELDS


def anonymize(events: DataFrame, subjects: DataFrame, fields: Sequence[str] = SEVEN_FIELDS, *,
              event_key: str = "uuid", subject_key: str | None = None, encoding: str = "utf-8", seed: int = 0,
              row_key: Sequence[str] | None = None, unmatched: str = "keep", skip_falsy_nested: bool = False,
              json_columns: Sequence[str] = (), keep_flag: bool = False,
              broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Anonymize `fields` in every event of a subject; everything else unchanged.

    `subjects` has one row per distinct id with the flag (see `subject_ids`).
    Output: one row per event, the event columns in their order and types
    (plus the flag when `keep_flag`, and `_json_ok` when JSON paths are used).
    """
    flagged = flag_subjects(events, subjects, event_key=event_key, subject_key=subject_key,
                            broadcast_limit=broadcast_limit)
    out = anonymize_fields(flagged, fields, encoding=encoding, seed=seed, row_key=row_key_column(row_key),
                           unmatched=unmatched, skip_falsy_nested=skip_falsy_nested, json_columns=json_columns)
    if keep_flag:
        return out
    return out.drop(FLAG)


@dataclass(frozen=True)
class JobSpec:
    """Everything one erasure run needs.

    events_path / subjects_path: inputs (any Hadoop URI or glob).
    input_format: "json" (lines, or documents with multiline), or "parquet".
    event_key / subject_key: the id column in each input.
    fields: paths to anonymize.  output_path: where the result is written.
    sample_fraction: keep each id-source row with this probability first
    (0.3 in compatibility runs); None keeps every subject.
    unmatched / skip_falsy_nested: literal-compatibility switches.
    provenance_col: column receiving each event's source file (None: none).
    events_schema: declared schema for the events (None: inferred from JSON).
    quarantine_path: where malformed records go, never to the output (None:
    beside the output, with `_quarantine` added to its name).  Subjects' rows
    whose JSON text cannot be rewritten go to that name with `_json_text` added.
    """

    events_path: str
    subjects_path: str
    output_path: str
    fields: tuple[str, ...] = SEVEN_FIELDS
    input_format: str = "json"
    output_format: str = "parquet"
    multiline: bool = False
    event_key: str = "uuid"
    subject_key: str = "uuid"
    encoding: str = "utf-8"
    seed: int = 0
    row_key: tuple[str, ...] | None = None
    sample_fraction: float | None = None
    unmatched: str = "keep"
    skip_falsy_nested: bool = False
    json_columns: tuple[str, ...] = ()
    preview_rows: int = 5
    provenance_col: str | None = "filename"
    events_schema: T.StructType | None = None
    quarantine_path: str | None = None


def _read(spark: SparkSession, path: str, fmt: str, multiline: bool, schema=None,
          provenance: str | None = None) -> DataFrame:
    if fmt == "parquet":
        df = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
        return df.withColumn(provenance, F.col("_metadata.file_path")) if provenance else df
    if fmt == "json":
        return read_json_files(spark, path, schema, multiline=multiline, provenance=provenance)
    raise ValueError(f"unsupported input format {fmt!r}")


def run_job(spark: SparkSession, spec: JobSpec) -> dict:
    """Run the erasure job end to end; returns the report (counts, seconds) and a preview of rewritten values by field,
    each with the file it came from."""
    with timed("erasure job") as clock:
        events = _read(spark, spec.events_path, spec.input_format, spec.multiline, spec.events_schema,
                       spec.provenance_col)
        if spec.input_format == "json":
            # Parsing costs more than all else; the quarantine, the result and the preview share it.
            events = events.persist(StorageLevel.DISK_ONLY)
        try:
            obs, preview = _write_job(spark, spec, events)
        finally:
            events.unpersist()
    report = dict(obs.get) if obs is not None else {}
    report["seconds"] = clock["seconds"]
    log.info("erasure report: %s", report)
    return {"report": report, "preview": preview}


def _write_job(spark: SparkSession, spec: JobSpec, events: DataFrame) -> tuple[Observation, DataFrame]:
    """Write the quarantine and the result; returns the counts of the result and its preview."""
    quarantine = spec.quarantine_path or f"{spec.output_path.rstrip('/')}_quarantine"
    if spec.input_format == "json" and (CORRUPT in events.columns or spec.events_schema is not None):
        events.where(~_well_formed(events)).write.mode("errorifexists").parquet(quarantine)
        events = drop_malformed(events)
    ids = _read(spark, spec.subjects_path, spec.input_format, spec.multiline)
    subjects = subject_ids(ids, spec.subject_key, sample_fraction=spec.sample_fraction, seed=spec.seed)
    flagged = flag_subjects(events, subjects, event_key=spec.event_key, subject_key=spec.subject_key)
    out = anonymize_fields(flagged, spec.fields, encoding=spec.encoding, seed=spec.seed,
                           row_key=row_key_column(spec.row_key), unmatched=spec.unmatched,
                           skip_falsy_nested=spec.skip_falsy_nested, json_columns=spec.json_columns)
    counts = (F.count(F.lit(1)).alias("events_read"), F.count(FLAG).alias("events_flagged"))
    observed, obs = _observe(out, counts)
    result = observed.drop(FLAG)
    if JSON_OK in result.columns:
        out.where(~F.col(JSON_OK)).drop(FLAG, JSON_OK).write.mode("errorifexists").parquet(f"{quarantine}_json_text")
        result = result.where(F.col(JSON_OK)).drop(JSON_OK)
    result.write.mode("errorifexists").format(spec.output_format).save(spec.output_path)
    typed = [f for f in spec.fields if f.split(".")[0].strip() not in spec.json_columns]
    preview = preview_examples(out, typed, key_col=spec.row_key[0] if spec.row_key else spec.event_key,
                               id_col=spec.event_key, n=spec.preview_rows, values=True,
                               also=(spec.provenance_col,) if spec.provenance_col else ())
    return obs, preview


def _well_formed(df: DataFrame):
    if CORRUPT in df.columns:
        return F.col(CORRUPT).isNull()
    return F.col("body").isNull()


def _observe(df: DataFrame, exprs):
    obs = Observation("erasure_counts")
    return df.observe(obs, *exprs), obs
