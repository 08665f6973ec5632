"""Multi-line JSON export files: one whole document per file.

A document is one event object or an array of event objects.  Each file's text
is parsed in one `from_json` call with an array-of-events schema (a single
object is read as a one-element array) and exploded to one row per event,
numbered by its position in the file.  A file that is not valid JSON, or is
neither an object nor an array of objects, is malformed as a whole: it yields
one row carrying its raw text in `body` (and null event columns), so a single
pass gives both the events and the quarantine.  An empty array is valid and
gives no rows.  A file is one record, so it is parsed by one task; files are
never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.sources.json_lines import CORRUPT, _retype, _text_schema, parse_json_text, parse_whole

DOC_POS = "doc_pos"
BODY = "body"


def _document_ok(parsed: Column) -> Column:
    return F.coalesce(parsed.isNotNull() & F.forall(parsed, lambda e: e.isNotNull()), F.lit(False))


def read_json_documents(df: DataFrame, body_col: str, schema: T.StructType, *, keep: Sequence[str] = ()) -> DataFrame:
    """One row per event of each readable document, one row per unreadable document.

    Columns: `keep`, doc_pos (0-based position of the event in its file, null
    for an unreadable file), the declared columns, and body (null for events,
    the raw text of an unreadable file).
    """
    body = F.col(body_col)
    single = body.rlike(r"^\s*\{")
    listed = F.when(single, F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    whole = parse_whole(listed, T.ArrayType(_text_schema(schema), True))
    parsed = F.when(whole["_end"].isNotNull() & (~single | (F.size(whole["r"]) == 1)), whole["r"])
    staged = df.select(*[F.col(c) for c in keep], F.col(body_col).alias("_body"), parsed.alias("_events"))
    entries = F.when(
        _document_ok(F.col("_events")),
        F.transform("_events", lambda e, i: F.struct(i.alias("pos"), e.alias("ev"), F.lit(None).cast("string").alias("raw"))),
    ).otherwise(F.array(F.struct(F.lit(None).cast("int").alias("pos"),
                                 F.lit(None).cast(_text_schema(schema)).alias("ev"),
                                 F.col("_body").alias("raw"))))
    rows = staged.select(*[F.col(c) for c in keep], F.explode(entries).alias("_x"))
    ev = F.col("_x.ev")
    cols = [F.col(c) for c in keep] + [F.col("_x.pos").cast("bigint").alias(DOC_POS)]
    for f in schema.fields:
        typed, _ = _retype(ev.getField(f.name), f.dataType)
        cols.append(typed.cast(f.dataType).alias(f.name))
    cols.append(F.col("_x.raw").alias(BODY))
    return rows.select(*cols)


def parse_json_documents(df: DataFrame, body_col: str, schema: T.StructType, *,
                         keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(events, malformed files): events have `keep` + declared columns;
    malformed files keep `keep` and body."""
    rows = read_json_documents(df, body_col, schema, keep=keep)
    events = rows.where(F.col(BODY).isNull()).select(*keep, *schema.names)
    bad = rows.where(F.col(BODY).isNotNull()).select(*keep, BODY)
    return events, bad


def read_document_events(df: DataFrame, body_col: str, schema: T.StructType, *, keep: Sequence[str] = (),
                         corrupt_col: str = CORRUPT) -> DataFrame:
    """One row per event of each document, each checked on its own as strictly as a JSON line.

    Columns: `keep`, doc_pos (the event's place in its document, null for an unreadable one), the declared columns,
    and `corrupt_col`: the JSON text of an event that breaks its declared types, or a whole unreadable document.
    """
    body = F.col(body_col)
    single = F.coalesce(body.rlike(r"^\s*\{"), F.lit(False))
    listed = F.when(single, F.concat(F.lit("["), body, F.lit("]"))).otherwise(body)
    entries = parse_whole(listed, T.ArrayType(T.VariantType(), True))["r"]
    staged = df.select(*keep, body.alias("_body"), F.when(~single | (F.size(entries) == 1), entries).alias("_entries"))
    readable = F.col("_entries").isNotNull()
    rows = (staged.where(readable).select(*keep, F.posexplode("_entries").alias(DOC_POS, "_entry"))
            .select(*keep, F.col(DOC_POS).cast("long"), F.coalesce(F.to_json("_entry"), F.lit("null")).alias("_text"))
            .unionByName(staged.where(~readable).select(*keep, F.lit(None).cast("long").alias(DOC_POS),
                                                        F.coalesce("_body", F.lit("")).alias("_text"))))
    return parse_json_text(rows, "_text", schema, keep=(*keep, DOC_POS), corrupt_col=corrupt_col, skip_blank=False)
