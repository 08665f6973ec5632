"""One event store from typed events, landed JSON lines and export documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.functions.draws import row_key_column
from fieldveil.operators.rewrite import FLAG, anonymize_fields
from fieldveil.operators.subjects import flag_subjects
from fieldveil.plans.raw import event_lines, read_lines
from fieldveil.plans.tables import EVENT_ROW_KEY, requested_subjects, table, user_events
from fieldveil.session import run_dir
from fieldveil.sources.json_documents import DOC_POS, read_document_events
from fieldveil.sources.json_lines import CORRUPT
from fieldveil.sources.schemas import DECLARED_EVENT, SEVEN_FIELDS
from fieldveil.sources.sinks import write_split


def unified_events(typed: DataFrame, lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Every distinct event of the three sources once, with the number of its `copies`.

    Events are equal if all declared fields are; the order of map entries does not count.  Each entry that could not be read
    comes as a row of its own, with its file, place and text in `unreadable`, which is null for events.  All is read
    and shuffled once.
    """
    fields = DECLARED_EVENT.names
    parsed = (read_lines(lines).withColumnRenamed("line_no", "position")
              .unionByName(read_document_events(documents, "body", DECLARED_EVENT, keep=("source_file",))
                           .withColumnRenamed(DOC_POS, "position")))
    unreadable = F.when(F.col(CORRUPT).isNotNull(), F.struct("source_file", "position", F.col(CORRUPT).alias("text")))
    parsed = parsed.select(*fields, unreadable.alias("unreadable"))
    every = typed.select(*fields).unionByName(parsed, allowMissingColumns=True)
    return every.groupBy(*fields, "unreadable").agg(F.count("*").alias("copies"))


def unify_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed events, landed lines and export documents as one table, repeated and
    redelivered events once, requested users anonymized; unreadable entries are quarantined beside it."""
    events = unified_events(user_events(spark, data_dir), event_lines(spark, data_dir), table(spark, data_dir, "event_documents"))
    flagged = flag_subjects(events, requested_subjects(spark, data_dir))
    clean = anonymize_fields(flagged, SEVEN_FIELDS, row_key=row_key_column(EVENT_ROW_KEY)).drop(FLAG)
    stored, _ = write_split(clean.withColumn("_ok", F.col("unreadable").isNull()), "_ok", run_dir(spark, "unify_event_sources"))
    return stored.select(*DECLARED_EVENT.names, "copies")
