"""Whole jobs checked against brute-force versions, round trips and restart scenarios."""

from __future__ import annotations

import datetime
import json
import os
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalized
from fieldveil.functions.hashing import sha256_hex_py as H
from fieldveil.operators.subjects import subject_ids
from fieldveil.plans import audits, erasure, inplace, outputs, raw
from fieldveil.plans.tables import requested_subjects, user_events
from fieldveil.sources.schemas import SEVEN_FIELDS
from fieldveil.streaming import erasure as streams


def _subjects_set(spark, d):
    return {r.uuid for r in requested_subjects(spark, d).collect()}


def test_preview_matches_brute_force(spark, sf001):
    got = sorted((r.field, r.event_id, r.uuid) for r in erasure.preview_target_examples(spark, sf001).collect())
    rows = user_events(spark, sf001).collect()
    subjects = _subjects_set(spark, sf001)
    want = []
    for field in SEVEN_FIELDS:
        head, *rest = field.split(".")
        keys = {}
        for r in rows:
            if r.uuid not in subjects:
                continue
            v = r[head]
            for seg in rest:
                v = None if v is None else v[seg]
            if v is not None:
                keys[r.event_id] = min(keys.get(r.event_id, r.uuid), r.uuid)
        want += [(field, k, keys[k]) for k in sorted(keys)[:5]]
    assert got == sorted(want)


def test_residual_scan_matches_brute_force(spark, sf001):
    got = {(r.event_id, r.location) for r in audits.residual_pii_scan(spark, sf001).collect()}
    rows = user_events(spark, sf001).collect()
    subjects = _subjects_set(spark, sf001)
    watched = {r.email.strip(" \t").lower() for r in rows
               if r.uuid in subjects and r.email is not None and r.email.strip(" \t") != ""}
    want = set()
    for r in rows:
        email = H(r.email) if (r.uuid in subjects and r.email is not None) else r.email
        if email is not None and email.strip(" \t").lower() in watched:
            want.add((r.event_id, "email"))
        if r.attributes and any(v is not None and any(w in v.lower() for w in watched) for v in r.attributes.values()):
            want.add((r.event_id, "attributes"))
        if r.context and any(w in r.context.lower() for w in watched):
            want.add((r.event_id, "context"))
    assert got == want
    assert got, "the test data carries emails inside referrer values"


def test_raw_lines_keep_unflagged_bytes_and_rewrite_flagged(spark, sf001):
    out = {(r.source_file, r.line_no): r.line for r in raw.anonymize_raw_lines(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet").collect()
    subjects = _subjects_set(spark, sf001)
    seen_flagged = 0
    for r in lines:
        key = (r.source_file, r.line_no)
        if not r.line.strip():
            assert key not in out
            continue
        try:
            obj = json.loads(r.line)
        except ValueError:
            assert key not in out
            continue
        if obj.get("uuid") not in subjects:
            assert out[key] == r.line
            continue
        seen_flagged += 1
        new = json.loads(out[key])
        assert set(new) == set(obj)
        for k in set(obj) - {"email", "confidence_score", "user_initiated", "learn_languages", "meta", "card"}:
            assert new[k] == obj[k]
        if obj.get("email") is not None:
            assert new["email"] == H(obj["email"])
        if isinstance(obj.get("meta"), dict) and obj["meta"].get("city") is not None:
            assert new["meta"]["city"] == H(obj["meta"]["city"])
            assert new["meta"].get("os") == obj["meta"].get("os")
    assert seen_flagged > 0


def test_json_lines_job_round_trips_through_its_output(spark, sf001):
    out = raw.anonymize_json_lines(spark, sf001)
    parsed = raw.convert_json_lines_to_parquet(spark, sf001)
    assert out.count() == parsed.count()
    subjects = _subjects_set(spark, sf001)
    src = {(r.source_file, r.line_no): r for r in parsed.collect()}
    for r in out.collect():
        s = src[(r.source_file, r.line_no)]
        if s.uuid in subjects:
            assert r.email == (None if s.email is None else H(s.email))
        else:
            assert r.asDict(recursive=True) == s.asDict(recursive=True)


def test_quarantine_counts_add_up(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    blank = lines.where(F.col("line").rlike(r"^\s*$")).count()
    bad = raw.quarantine_malformed_lines(spark, sf001).count()
    good = raw.convert_json_lines_to_parquet(spark, sf001).count()
    assert blank + bad + good == lines.count()
    summary = raw.source_file_summary(spark, sf001).agg(F.sum("lines"), F.sum("blank_lines"), F.sum("malformed_lines"),
                                                         F.sum("events")).first()
    assert tuple(summary) == (lines.count(), blank, bad, good)


def test_replace_in_place_is_idempotent_and_touches_only_affected_days(spark, sf001):
    root = tempfile.mkdtemp(prefix="inplace-") + "/events"
    events = user_events(spark, sf001)
    inplace.store_by_day(events, root)
    subjects = requested_subjects(spark, sf001)
    affected = set(str(d) for d in inplace.affected_days(spark.read.parquet(root), subjects))
    days = sorted(os.listdir(root))
    before = {d: sorted(os.listdir(f"{root}/{d}")) for d in days if d.startswith("event_date=")}
    first = inplace.replace_in_place(spark, root, subjects)
    again = inplace.replace_in_place(spark, root, subjects)
    assert set(first["swapped"]) == affected and again["swapped"] == [] and again["finished"] == []
    for d, files in before.items():
        if d.split("=", 1)[1] not in affected:
            assert sorted(os.listdir(f"{root}/{d}")) == files
    stored = inplace.read_stored(spark, root)
    expected = erasure.anonymize_events(spark, sf001)
    assert normalized(stored.collect()) == normalized(expected.collect())
    assert os.path.isdir(f"{root}/_replaced/{first['run_id']}")


def _small_store(spark, users="ABC", days=2):
    """A stored table with one event a day for each user, made up for the test."""
    root = tempfile.mkdtemp(prefix="inplace-small-") + "/events"
    rows = [(n, u, f"{u}{n}@example.com", datetime.datetime(2026, 1, 1 + day, 12))
            for n, (day, u) in enumerate((d, u) for d in range(days) for u in users)]
    events = spark.createDataFrame(rows, "event_id long, uuid string, email string, event_ts timestamp")
    inplace.store_by_day(events, root)
    return root, events


def _subjects(spark, *ids):
    return subject_ids(spark.createDataFrame([(i,) for i in ids], "uuid string"), "uuid")


def _hashed_once(spark, root, events, users):
    expected = {r.event_id: H(r.email) if r.uuid in users else r.email for r in events.collect()}
    found = inplace.read_stored(spark, root).collect()
    assert len(found) == len(expected) and {r.event_id: r.email for r in found} == expected


def test_in_place_run_stopped_at_any_rename_is_made_good(spark, monkeypatch):
    rename = inplace.rename
    for stop_at in range(1, 5):
        root, events = _small_store(spark)
        calls = []

        def stopping(spark_, src, dst):
            calls.append(src)
            if len(calls) == stop_at:
                raise OSError("stopped")
            rename(spark_, src, dst)

        monkeypatch.setattr(inplace, "rename", stopping)
        with pytest.raises(OSError):
            inplace.merge_erasure(spark, root, _subjects(spark, "A"), fields=["email"])
        monkeypatch.setattr(inplace, "rename", rename)
        inplace.merge_erasure(spark, root, _subjects(spark, "A", "B"), fields=["email"])
        _hashed_once(spark, root, events, "AB")


def test_repeated_growing_and_late_requests_hash_once(spark):
    root, events = _small_store(spark)
    for ids in (["A"], ["B"], ["A"], ["A", "B"]):
        inplace.replace_in_place(spark, root, _subjects(spark, *ids), fields=["email"])
    _hashed_once(spark, root, events, "AB")
    late = spark.createDataFrame([(99, "A", "late@example.com", datetime.datetime(2026, 1, 1, 13))], events.schema)
    late.write.mode("append").parquet(f"{root}/event_date=2026-01-01")
    inplace.replace_in_place(spark, root, _subjects(spark, "A"), fields=["email"])
    _hashed_once(spark, root, events.union(late), "AB")


def test_updates_write_only_changed_rows_until_they_are_settled(spark):
    root, events = _small_store(spark)
    again = events.where("uuid = 'A'").withColumn("event_date", F.to_date("event_ts"))
    again.write.mode("append").partitionBy("event_date").parquet(root)  # rows that come twice
    events = events.union(again.drop("event_date"))
    files = {path: path.read_bytes() for path in pathlib.Path(root).glob("event_date=*/*")}

    def check(rows, users):
        expected = sorted((r.event_id, H(r.email) if r.uuid in users else r.email) for r in rows.collect())
        assert sorted((r.event_id, r.email) for r in inplace.read_stored(spark, root).collect()) == expected

    for ids, users, written in ((["A"], "A", 4), (["A"], "A", 4), (["B", "A"], "AB", 6)):
        inplace.update_rows(spark, root, _subjects(spark, *ids), fields=["email"])
        check(events, users)
        assert spark.read.parquet(f"{root}/_changes").count() == written
    assert files == {path: path.read_bytes() for path in pathlib.Path(root).glob("event_date=*/*")}
    late = spark.createDataFrame([(99, "A", "late@example.com", datetime.datetime(2026, 1, 1, 13))], events.schema)
    late.write.mode("append").parquet(f"{root}/event_date=2026-01-01")
    for swapped in (2, 0):
        assert len(inplace.settle_changes(spark, root, fields=["email"])["swapped"]) == swapped
        check(events.union(late), "AB")
    assert not os.path.exists(f"{root}/_changes")
    live = spark.read.parquet(root).where("uuid IN ('A', 'B')")
    assert live.where("email LIKE '%@%'").isEmpty() and live.count() == 7


@pytest.mark.parametrize("name", ["update_rows", "settle_changes"])
def test_request_stream_stopped_in_a_batch_or_before_settling_goes_on(spark, monkeypatch, name):
    root, events = _small_store(spark)
    landing = f"{root}_landing"
    for ids in ("A", "B"):  # requests made up for the test, a file for each batch
        row = [(1, ids, None, datetime.datetime(2026, 1, 3), "web", "new")]
        spark.createDataFrame(row, streams.REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    monkeypatch.setattr(streams, name, None)
    with pytest.raises(Exception, match="NoneType"):
        streams.apply_request_stream(spark, landing, root, f"{root}_checkpoint", fields=["email"])
    monkeypatch.undo()
    _hashed_once(spark, root, events, "" if name == "update_rows" else "AB")
    streams.apply_request_stream(spark, landing, root, f"{root}_checkpoint", fields=["email"])
    _hashed_once(spark, root, events, "AB")
    assert spark.read.parquet(root).where("uuid < 'C' AND email LIKE '%@%'").isEmpty()


def test_merge_twice_changes_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="merge-") + "/events"
    inplace.store_by_day(user_events(spark, sf001), root)
    subjects = requested_subjects(spark, sf001)
    inplace.merge_erasure(spark, root, subjects)
    once = normalized(inplace.read_stored(spark, root).collect())
    second = inplace.merge_erasure(spark, root, subjects)
    assert second["swapped"] == []
    assert normalized(inplace.read_stored(spark, root).collect()) == once


def test_day_by_day_resumes_without_repeats(spark, sf001):
    out = tempfile.mkdtemp(prefix="days-") + "/out"
    events, subjects = user_events(spark, sf001), requested_subjects(spark, sf001)
    first = inplace.anonymize_day_by_day(spark, events, subjects, out, max_days=10, days_per_job=4)
    assert first["done_now"] == 10
    second = inplace.anonymize_day_by_day(spark, events, subjects, out, days_per_job=32)
    assert second["done_before"] == 10 and second["remaining"] == 0
    result = inplace.read_stored(spark, out)
    assert normalized(result.collect()) == normalized(erasure.anonymize_events(spark, sf001).collect())


def test_parquet_output_equals_returned_rows(spark, sf001):
    out = outputs.anonymize_to_parquet(spark, sf001)
    assert normalized(out.collect()) == normalized(erasure.anonymize_events(spark, sf001).collect())


def test_time_partitioned_columns_follow_event_time(spark, sf0001):
    df = outputs.anonymize_time_partitioned(spark, sf0001)
    assert df.columns[-4:] == ["year", "month", "day", "hour"]
    wrong = df.where((F.col("year") != F.year("event_ts")) | (F.col("month") != F.month("event_ts"))
                     | (F.col("day") != F.dayofmonth("event_ts")) | (F.col("hour") != F.hour("event_ts")))
    assert wrong.count() == 0
