"""The unified event store against events read one by one, and the field inventory of odd lines."""

from __future__ import annotations

import datetime
import hashlib
import json
from collections import Counter

import pytest
from pyspark.sql import types as T

from compare import _norm, duck_rows
from fieldveil.operators.inventory import json_inventory
from fieldveil.plans.raw import inventory_json_fields
from fieldveil.plans.unify import unified_events, unify_event_sources
from fieldveil.sources.json_documents import read_document_events
from fieldveil.sources.schemas import DECLARED_EVENT, event_schema

DRAWN = ("latitude", "confidence_score", "user_initiated")


class Unreadable(ValueError):
    pass


def typed(value, dtype):
    """A JSON value as its declared type, checked by hand."""
    if value is None:
        return None
    kinds = {T.StringType: str, T.TimestampType: str, T.BooleanType: bool, T.StructType: dict, T.MapType: dict, T.ArrayType: list,
             T.LongType: int, T.IntegerType: int, T.DoubleType: (int, float)}
    if not isinstance(value, kinds[type(dtype)]) or isinstance(value, bool) != isinstance(dtype, T.BooleanType):
        raise Unreadable
    if isinstance(value, int) and not -2 ** 63 <= value < 2 ** 63:
        raise Unreadable
    if isinstance(dtype, T.StructType):
        return {f.name: typed(value.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.MapType):
        return {k: typed(v, dtype.valueType) for k, v in value.items()}
    if isinstance(dtype, T.ArrayType):
        return [typed(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.TimestampType):
        return datetime.datetime.fromisoformat(value)
    return float(value) if isinstance(dtype, T.DoubleType) else value


def events_by_hand(folder):
    entries = [json_or_none(r["line"]) for r in duck_rows(folder, "SELECT line FROM event_lines") if r["line"].strip()]
    for r in duck_rows(folder, "SELECT body FROM event_documents"):
        body = json_or_none(r["body"])
        entries += body if isinstance(body, list) else [body]
    found = duck_rows(folder, f"SELECT {', '.join(DECLARED_EVENT.names)} FROM user_events")
    unreadable = 0
    for entry in entries:
        try:
            found.append(typed({} if entry is None else entry, DECLARED_EVENT) if entry else typed("", DECLARED_EVENT))
        except Unreadable:
            unreadable += 1
    return found, unreadable


def json_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def erased(event, users):
    """The event with its texts hashed and its drawn values blanked out, so that copies still compare."""
    event = json.loads(json.dumps(event, default=str)) if event["uuid"] in users else event
    if event["uuid"] in users:
        digest = lambda text: None if text is None else hashlib.sha256(text.encode()).hexdigest()
        event["email"] = digest(event["email"])
        for parent, field in (("meta", "city"), ("card", "last4Digits")):
            if event[parent]:
                event[parent][field] = digest(event[parent][field])
        event["learn_languages"] = event["learn_languages"] and [digest(x) for x in event["learn_languages"]]
    return blank(event, users)


def blank(event, users):
    """A comparable form; drawn values of requested users tell only whether they are there."""
    event = dict(event)
    event["event_ts"] = None if event["event_ts"] is None else str(event["event_ts"])[:10]
    if event["uuid"] in users:
        event["meta"] = event["meta"] and {**event["meta"], "latitude": event["meta"]["latitude"] is not None}
        event |= {k: event[k] is not None for k in DRAWN[1:]}
    return repr(_norm(event))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_events_are_stored_once(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    users = {r["uuid"] for r in duck_rows(folder, "SELECT uuid FROM erasure_requests WHERE uuid IS NOT NULL")}
    events, unreadable = events_by_hand(folder)
    copies = Counter(repr(_norm(e)) for e in events)
    distinct = {repr(_norm(e)): e for e in events}
    expected = Counter((erased(e, users), copies[k]) for k, e in distinct.items())
    rows = [r.asDict(recursive=True) for r in unify_event_sources(spark, folder).collect()]
    assert len(rows) == len(distinct) < len(events) and unreadable > 0
    assert Counter((blank({k: v for k, v in r.items() if k != "copies"}, users), r["copies"]) for r in rows) == expected


def test_single_events_of_a_document_are_set_aside(spark):
    schema = event_schema("event_id", "uuid", "attributes")
    # Made-up documents.
    bodies = {"a": '[{"event_id": 1}, {"event_id": "2"}, 7, null, "{}", {"event_id": 3, "uuid": "x"}]', "b": '{"event_id": 4}', "c": "[]",
              "d": '[{"event_id": 5}, {"ev', "e": "", "f": '{"event_id": 6},"r":[]', "g": '{"event_id": 8}, {"event_id": 9}'}
    documents = spark.createDataFrame(list(bodies.items()), "source_file string, body string")
    rows = read_document_events(documents, "body", schema, keep=("source_file",)).collect()
    assert sorted((r.source_file, r.doc_pos, r.event_id) for r in rows if r.corrupt_record is None) == [
        ("a", 0, 1), ("a", 5, 3), ("b", 0, 4)]
    assert sorted(((r.source_file, r.doc_pos or 0) for r in rows if r.corrupt_record is not None)) == [
        ("a", 1), ("a", 2), ("a", 3), ("a", 4), ("d", 0), ("e", 0), ("f", 0), ("g", 0)]


def test_map_order_does_not_matter(spark):
    lines = spark.createDataFrame([("f", 1, '{"event_id": 1, "attributes": {"a": "1", "b": null}}'),
                                   ("f", 2, '{"attributes": {"b": null, "a": "1"}, "event_id": 1, "other": 2}'),
                                   ("f", 3, '{"event_id": 1, "attributes": {"a": "1"}}')], "source_file string, line_no long, line string")
    nothing = spark.createDataFrame([], DECLARED_EVENT)
    rows = unified_events(nothing, lines, spark.createDataFrame([], "source_file string, body string")).collect()
    assert sorted(r.copies for r in rows) == [1, 2]


def test_inventory_of_odd_lines(spark):
    lines = ['{"a": 1, "b": {"c": [1.0, 1e2, -0, [true], {"d": "x"}], "C": null}}', '{"a": "x", "a": "y", "b.c": "z"}', '{"a": ["x", "x"]}',
             "[1]", '{"a": NaN}', "", '{"a": "' + "l" * 99 + '"}', '{"a": "' + "l" * 98 + 'm"}', None, '{}', '{"\\ud83d": "\\ud83d"}']
    found = json_inventory(spark.createDataFrame([(t,) for t in lines], "t string").repartition(3), "t").collect()
    assert sorted(tuple(r) for r in found if r.path.isascii() and not r.path.startswith("\\")) == sorted([
        ("a", "array", 1, 1, None), ("a", "integer", 1, 1, None), ("a", "string", 6, 4, 4), ("b", "object", 1, 1, None),
        ("b.C", "null", 1, 1, None), ("b.c", "array", 2, 1, None), ("b.c", "boolean", 1, 1, None), ("b.c", "fraction", 2, 1, None),
        ("b.c", "integer", 1, 1, None), ("b.c", "object", 1, 1, None), ("b.c", "string", 1, 1, 1), ("b.c.d", "string", 1, 1, 1)])


def test_inventory_of_landed_lines(spark, data_root):
    folder = f"{data_root}/odd"
    texts = [json_or_none(r["line"]) for r in duck_rows(folder, "SELECT line FROM event_lines")]
    emails = [t["email"] for t in texts if isinstance(t, dict) and isinstance(t.get("email"), str)]
    found = {(r.path, r.json_type): r for r in inventory_json_fields(spark, folder).collect()}
    row = found["email", "string"]
    assert (row.occurrences, row.lines, row.distinct_texts) == (len(emails), len(emails), len(set(emails)))
    assert found["learn_languages", "string"].occurrences > found["learn_languages", "string"].lines
