"""File sources with provenance, the whole job from files, and the streaming jobs."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F

from compare import normalized
from fieldveil import JobSpec, run_job, subject_ids
from fieldveil.functions.hashing import sha256_hex_py as H
from fieldveil.operators.preview import preview_examples
from fieldveil.plans import erasure, job
from fieldveil.plans.inplace import read_stored, store_by_day
from fieldveil.plans.tables import requested_subjects, user_events
from fieldveil.sources.files import read_json_files
from fieldveil.sources.json_lines import CORRUPT
from fieldveil.sources.schemas import USER_EVENTS, event_schema
from fieldveil.streaming.erasure import (REQUESTS_SCHEMA, anonymize_event_stream, anonymize_line_stream,
                                         apply_request_stream, hourly_flag_counts, read_hourly_counts,
                                         read_line_sink, read_sink)


def _write_lines(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _events_folder() -> str:
    # Made-up events for the tests, in two folders, one line cut short.
    root = tempfile.mkdtemp(prefix="json-files-")
    _write_lines(f"{root}/click", "part-0.jsonl", [
        json.dumps({"event_id": 1, "uuid": "s", "email": "a@x.test", "meta": {"city": "Lyon", "latitude": 1.5},
                    "user_initiated": True, "learn_languages": ["en", None]}),
        json.dumps({"event_id": 2, "uuid": "o", "email": "b@x.test"}),
        '{"event_id": 3, "uuid": "s", "email": "c@x',
    ])
    _write_lines(f"{root}/login", "part-0.jsonl", [
        json.dumps({"event_id": 4, "uuid": None, "email": "d@x.test", "card": {"last4Digits": "0042"}}),
        json.dumps({"event_id": 5, "uuid": "s", "email": "", "card": {"last4Digits": "7"}}),
    ])
    _write_lines(f"{root}/../requests-{os.path.basename(root)}", "ids.jsonl",
                 [json.dumps({"uuid": "s"}), json.dumps({"uuid": "s"}), json.dumps({"uuid": None})])
    return root


def test_lines_with_provenance_and_strict_parsing(spark):
    root = _events_folder()
    df = read_json_files(spark, f"{root}/*", event_schema("event_id", "uuid", "email"))
    rows = {r.event_id: r for r in df.where(F.col(CORRUPT).isNull()).collect()}
    assert set(rows) == {1, 2, 4, 5}
    assert rows[1].filename.rstrip("/").split("/")[-2] == "click"
    assert rows[4].filename.rstrip("/").split("/")[-2] == "login"
    bad = df.where(F.col(CORRUPT).isNotNull()).collect()
    assert len(bad) == 1 and bad[0][CORRUPT].startswith('{"event_id": 3')


def test_documents_from_files(spark):
    root = tempfile.mkdtemp(prefix="json-docs-")
    _write_lines(root, "one.json", [json.dumps({"event_id": 1}, indent=2)])
    _write_lines(root, "many.json", [json.dumps([{"event_id": 2}, {"event_id": 3}], indent=4)])
    _write_lines(root, "cut.json", ['[{"event_id": 4},'])
    df = read_json_files(spark, root, event_schema("event_id"), multiline=True)
    events = sorted(r.event_id for r in df.where(F.col("body").isNull()).collect())
    assert events == [1, 2, 3]
    assert [r.filename.split("/")[-1] for r in df.where(F.col("body").isNotNull()).collect()] == ["cut.json"]


def test_whole_job_from_json_files(spark):
    root = _events_folder()
    out = tempfile.mkdtemp(prefix="job-out-") + "/anonymized"
    quarantine = out + "_quarantine"
    spec = JobSpec(events_path=f"{root}/*", subjects_path=f"{root}/../requests-{os.path.basename(root)}",
                   output_path=out, row_key=("event_id",), quarantine_path=quarantine,
                   fields=("email", "meta.city", "card.last4Digits", "meta.latitude", "user_initiated",
                           "learn_languages"),
                   events_schema=event_schema("event_id", "uuid", "email", "meta", "card", "user_initiated",
                                              "learn_languages"))
    result = run_job(spark, spec)
    assert result["report"]["events_read"] == 4 and result["report"]["events_flagged"] == 2
    assert result["report"]["seconds"] > 0
    written = {r.event_id: r for r in spark.read.parquet(out).collect()}
    assert written[1].email == H("a@x.test") and written[1].meta.city == H("Lyon")
    assert written[1].learn_languages == [H("en"), None]
    assert written[5].email == H("") and written[5].card.last4Digits == H("7")
    assert written[2].email == "b@x.test" and written[4].card.last4Digits == "0042"
    assert "filename" in spark.read.parquet(out).columns
    assert spark.read.parquet(quarantine).count() == 1
    fields = {r.field for r in result["preview"].collect()}
    assert {"email", "card.last4Digits", "meta.city"} <= fields
    assert {r.value for r in result["preview"].where("field = 'email'").collect()} == {H("a@x.test"), H("")}
    assert "filename" in result["preview"].columns


def test_job_parses_its_events_once_and_keeps_nothing(spark, monkeypatch, tmp_path):
    root, plans = _events_folder(), []

    def planned(out, *args, **kw):
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return preview_examples(out, *args, **kw)

    monkeypatch.setattr(job, "preview_examples", planned)
    kept = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    run_job(spark, JobSpec(f"{root}/*", f"{root}/../requests-{os.path.basename(root)}", f"{tmp_path}/out", fields=("email",),
                           events_schema=event_schema("event_id", "uuid", "email")))
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) <= kept


def _land(spark, df, folder: str, name: str) -> None:
    tmp = tempfile.mkdtemp(prefix="landing-tmp-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp + "/x")
    part = next(f for f in os.listdir(tmp + "/x") if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, "x", part), os.path.join(folder, name))


def test_event_stream_restart_neither_loses_nor_repeats(spark, sf0001):
    events = user_events(spark, sf0001)
    subjects = requested_subjects(spark, sf0001)
    root = tempfile.mkdtemp(prefix="stream-")
    early = events.where(F.col("received_at") < F.lit(datetime.datetime(2026, 2, 1)))
    late = events.where(F.col("received_at") >= F.lit(datetime.datetime(2026, 2, 1)))
    _land(spark, early, f"{root}/landing", "a.parquet")
    anonymize_event_stream(spark, f"{root}/landing", USER_EVENTS, subjects, f"{root}/sink", f"{root}/ckpt")
    after_first = read_sink(spark, f"{root}/sink").count()
    anonymize_event_stream(spark, f"{root}/landing", USER_EVENTS, subjects, f"{root}/sink", f"{root}/ckpt")
    assert read_sink(spark, f"{root}/sink").count() == after_first
    _land(spark, late, f"{root}/landing", "b.parquet")
    anonymize_event_stream(spark, f"{root}/landing", USER_EVENTS, subjects, f"{root}/sink", f"{root}/ckpt")
    got = read_sink(spark, f"{root}/sink")
    assert normalized(got.collect()) == normalized(erasure.anonymize_events(spark, sf0001).collect())


def test_hourly_counts_survive_restart_and_late_rows(spark, sf0001):
    events = user_events(spark, sf0001)
    subjects = requested_subjects(spark, sf0001)
    root = tempfile.mkdtemp(prefix="hourly-")
    halves = events.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(halves):
        _land(spark, part, f"{root}/landing", f"p{i}.parquet")
        hourly_flag_counts(spark, f"{root}/landing", USER_EVENTS, subjects, f"{root}/sink", f"{root}/ckpt")
    got = {r.hour_start: (r.events, r.flagged_events) for r in read_hourly_counts(spark, f"{root}/sink").collect()}
    flagged = subject_ids(spark.read.parquet(f"{sf0001}/erasure_requests.parquet"), "uuid")
    want_df = (events.join(flagged, "uuid", "left")
               .groupBy(F.date_trunc("hour", "event_ts").alias("h"))
               .agg(F.count(F.lit(1)).alias("n"), F.count("in_source_ids").alias("f")))
    want = {r.h: (r.n, r.f) for r in want_df.collect()}
    assert got == want


def test_line_stream_quarantines_and_anonymizes(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/event_lines.parquet")
    subjects = requested_subjects(spark, sf0001)
    root = tempfile.mkdtemp(prefix="lines-")
    _land(spark, lines, f"{root}/landing", "a.parquet")
    anonymize_line_stream(spark, f"{root}/landing", subjects, f"{root}/sink", f"{root}/ckpt")
    anonymize_line_stream(spark, f"{root}/landing", subjects, f"{root}/sink", f"{root}/ckpt")
    ok, bad = read_line_sink(spark, f"{root}/sink")
    blank = lines.where(F.col("line").rlike(r"^\s*$")).count()
    assert ok.count() + bad.count() + blank == lines.count()
    ids = {r.uuid for r in subjects.collect()}
    for r in ok.where(F.col("uuid").isin(list(ids))).collect():
        assert r.email is None or len(r.email) == 64


def test_request_stream_applies_each_subject_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="requests-")
    stored = f"{root}/events"
    store_by_day(user_events(spark, sf0001), stored)
    requests = spark.read.parquet(f"{sf0001}/erasure_requests.parquet").select(*REQUESTS_SCHEMA.names)
    first, second = requests.randomSplit([0.5, 0.5], seed=1)
    _land(spark, first, f"{root}/landing", "a.parquet")
    apply_request_stream(spark, f"{root}/landing", stored, f"{root}/ckpt")
    _land(spark, second.unionByName(first.limit(2)), f"{root}/landing", "b.parquet")
    apply_request_stream(spark, f"{root}/landing", stored, f"{root}/ckpt")
    got = read_stored(spark, stored)
    assert normalized(got.collect()) == normalized(erasure.anonymize_events(spark, sf0001).collect())


def test_job_without_schema_neither_loses_nor_leaks_records(spark, tmp_path):
    # Records made up for the test; one line is cut short and one JSON text is invalid.
    lines = ['{"uuid": "a", "email": "a@example.com", "note": "{\\"tel\\": \\"12\\"}"}', '{"uuid": "a", "email": "cut@exam',
             '{"uuid": "a", "email": "b@example.com", "note": "{broken"}', '{"uuid": "c", "email": "c@example.com", "note": null}']
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "part.jsonl").write_text("\n".join(lines))
    (tmp_path / "ids.jsonl").write_text('{"uuid": "a"}')
    out = f"{tmp_path}/out"
    result = run_job(spark, JobSpec(f"{tmp_path}/events", f"{tmp_path}/ids.jsonl", out, fields=("email", "note.tel"),
                                    json_columns=("note",)))
    kept, cut, broken = (spark.read.parquet(out + end).collect() for end in ("", "_quarantine", "_quarantine_json_text"))
    assert (len(kept), len(cut), len(broken)) == (2, 1, 1)
    assert result["preview"].count() == 1  # without a row key, one for each user and field
    assert "cut@exam" not in str(kept) and "a@example.com" not in str(kept) and "c@example.com" in str(kept)
