"""Reading raw JSON: strict declared-schema lines, documents, inference, and writers."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

import pytest
from pyspark.sql import types as T

from compare import normalized
from fieldveil.sources.inference import infer_json_schema
from fieldveil.sources.json_documents import parse_json_documents, read_json_documents
from fieldveil.sources.json_lines import CORRUPT, parse_json_text
from fieldveil.sources.schemas import DECLARED_EVENT, USER_EVENTS, event_schema
from fieldveil.sources.sinks import read_dataset, read_date_range, write_dataset, write_split, write_time_partitioned

SCHEMA = event_schema("event_id", "uuid", "event_ts", "meta", "attempts", "learn_languages", "attributes")

# Made-up raw lines for the tests, one per malformed case plus good ones.
LINES = [
    (1, '{"event_id": 1, "uuid": "a", "event_ts": "2026-01-01T02:45:44.853708Z", "meta": {"latitude": 1.5}}'),
    (2, '{"event_id": 2, "uuid": "\\u00e9", "extra": {"x": 1}}'),
    (3, '{"event_id": 3, "meta": {"latitude": "46.2"}}'),
    (4, '{"event_id": 4, "attempts": "7"}'),
    (5, '{"event_id": 5, "attempts": 123456789012345678901234}'),
    (6, '{"event_id": 6, "uuid": "b"'),
    (7, '[{"event_id": 7}]'),
    (8, '   '),
    (9, '{"event_id": 9, "uuid": 12}'),
    (10, '{"event_id": 10, "event_ts": 1767225600}'),
    (11, '{"event_id": 11, "learn_languages": ["en", 5]}'),
    (12, '{"event_id": 12, "attributes": {"k": true}}'),
    (13, '{"event_id": 13, "uuid": "12", "learn_languages": ["5", null], "attributes": {"k": "true"}}'),
    (14, '{"event_id": 14, "event_ts": "not a time"}'),
    (15, 'null'),
    (16, '{"event_id": 16, "meta": {"latitude": 99999999999999999999}}'),
    (17, '{"event_id": 17, "event_ts": "12:30"}'),
    (18, '{"event_id": 18, "uuid": "99999999999999999999", "meta": {"latitude": 1.99999999999999999999}}'),
    (19, '{"event_id": 19},"r":{"uuid":"other"}'),
    (20, '{"event_id": 20},"x":1'),
]


def test_strict_lines(spark):
    df = spark.createDataFrame(LINES, "line_no bigint, line string")
    rows = {r["line_no"]: r for r in parse_json_text(df, "line", SCHEMA, keep=("line_no",)).collect()}
    assert 8 not in rows
    good = {k for k, r in rows.items() if r[CORRUPT] is None}
    assert good == {1, 2, 13, 18}
    assert rows[1]["event_ts"] == datetime.datetime(2026, 1, 1, 2, 45, 44, 853708)
    assert rows[2]["uuid"] == "é"
    assert rows[13]["uuid"] == "12" and rows[13]["learn_languages"] == ["5", None]
    for k in set(rows) - good:
        r = rows[k]
        assert r[CORRUPT] == dict(LINES)[k]
        assert all(r[c] is None for c in SCHEMA.names), k


def test_documents(spark):
    docs = spark.createDataFrame([
        ("one", '{"event_id": 1, "uuid": "a", "event_ts": "2026-01-31T15:36:21.341252Z"}'),
        ("many", '[{"event_id": 2}, {"event_id": 3, "other": [1]}]'),
        ("empty", "[]"),
        ("cut", '[{"event_id": 4}, {"ev'),
        ("scalar", "5"),
        ("mixed", '[{"event_id": 6}, 7]'),
    ], "source_file string, body string")
    events, bad = parse_json_documents(docs, "body", event_schema("event_id", "uuid", "event_ts"), keep=("source_file",))
    assert sorted((r["source_file"], r["event_id"]) for r in events.collect()) == [("many", 2), ("many", 3), ("one", 1)]
    assert sorted(r["source_file"] for r in bad.collect()) == ["cut", "mixed", "scalar"]
    one = events.where("source_file = 'one'").first()
    assert one["event_ts"] == datetime.datetime(2026, 1, 31, 15, 36, 21, 341252)


def test_inference_widens_like_the_json_reader(spark):
    df = spark.createDataFrame([('{"a": 1, "b": 1.5, "c": "x"}',), ('{"a": 2, "b": 2, "c": 3}',),
                                ('{"d": null}',), ("[1]",), ('{"a":',)], "line string")
    schema = infer_json_schema(df, "line")
    assert schema == T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()),
                                   T.StructField("c", T.StringType()), T.StructField("d", T.StringType())])


def test_json_round_trip_keeps_every_value(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/user_events.parquet")
    out = tempfile.mkdtemp(prefix="json-rt-") + "/out"
    write_dataset(events, out, "json")
    back = read_dataset(spark, out, "json", events.schema)
    assert [f.dataType for f in back.schema] == [f.dataType for f in events.schema]
    assert normalized(back.collect()) == normalized(events.collect())
    first = open(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".json"))).readline()
    assert ":null" in first.replace(" ", "")
    assert json.loads(first)["event_ts"].endswith("Z")


def test_split_writes_one_pass_and_two_folders(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True)], "id int, ok boolean")
    path = tempfile.mkdtemp(prefix="split-") + "/out"
    ok, bad = write_split(df, "ok", path)
    assert sorted(r.id for r in ok.collect()) == [1, 3] and [r.id for r in bad.collect()] == [2]
    assert os.path.isdir(f"{path}/status=ok") and os.path.isdir(f"{path}/status=quarantine")


def test_time_partitions_and_pruned_range_read(spark, capsys):
    df = spark.createDataFrame([(1, datetime.datetime(2026, 1, 31, 23, 59)), (2, datetime.datetime(2026, 2, 1, 0, 1)),
                                (3, datetime.datetime(2026, 2, 7, 12, 0)), (4, datetime.datetime(2026, 2, 8, 0, 0))],
                               "id int, ts timestamp")
    path = tempfile.mkdtemp(prefix="tp-") + "/out"
    assert write_time_partitioned(df, path, "ts", "hour") == ["year", "month", "day", "hour"]
    assert os.path.isdir(f"{path}/year=2026/month=2/day=1/hour=0")
    week = read_date_range(spark, path, "2026-02-01", "2026-02-07")
    assert sorted(r.id for r in week.collect()) == [2, 3]
    week.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [" in plan and "make_date" in plan


def test_declared_schema_matches_the_typed_table():
    for f in DECLARED_EVENT.fields:
        assert USER_EVENTS[f.name].dataType == f.dataType


# Lines that a lenient reader takes for one JSON object; made up for the test.
@pytest.mark.parametrize("line, good", [
    ('{"a": 1.5}', True), (' {"a": 1.5, "a": 2}\t', True), ('{"a": 1} {"a": 2}', False), ('{"a": 1} x', False), ('{"a": 1}}', False),
    ("{'a': 1}", False), ('{"a": NaN}', False), ('{"a": "NaN"}', False), ('{"a": 1', False), ("[1]", False), ("5", False),
    ('{"a": 1},{"a": 2}', False), ('{"a": 1},"r":{"a": 2}', False), ('{"a": 1},"x":1', False)])
def test_only_one_whole_object_is_well_formed(spark, line, good):
    schema = T.StructType([T.StructField("a", T.DoubleType())])
    row = parse_json_text(spark.createDataFrame([(line,)], "line string"), "line", schema).first()
    assert (row[CORRUPT] is None) == good and row[CORRUPT] in (None, line)
    documents = read_json_documents(spark.createDataFrame([(line,)], "body string"), "body", schema).collect()
    assert (documents[0]["body"] is None) == good or line == '{"a": "NaN"}'
