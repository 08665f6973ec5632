"""Runs over a stored table that show all at once, stopped at every step."""

from __future__ import annotations

import datetime
import hashlib

import pytest

from fieldveil.operators.subjects import subject_ids
from fieldveil.plans import versioned
from fieldveil.plans.versioned import clean_run, run_log, stored_table

# Made-up events (id, user, email, day) and users requested so far, for three runs.
RUNS = [("1", [(1, "a", "a@x", 1), (2, "b", "b@x", 1), (3, "b", "b@x", 2), (3, "b", "b@x", 2), (4, None, "n@x", 3)], []),
        ("2", [(5, "a", "late@x", 1), (6, "c", "c@x", 4)], ["b", None]),
        ("3", [(7, "b", "again@x", 2)], ["b", "a"])]


def run(spark, root, name, events, asked):
    rows = [(i, u, e, datetime.datetime(2026, 1, d)) for i, u, e, d in events]
    added = spark.createDataFrame(rows, "event_id long, uuid string, email string, event_ts timestamp")
    users = subject_ids(spark.createDataFrame([(u,) for u in asked], "uuid string"))
    clean_run(spark, root, name, added, users, fields=["email"])


def expected(runs):
    asked = set(runs[-1][2]) - {None} if runs else set()
    return sorted((i, hashlib.sha256(e.encode()).hexdigest() if u in asked else e) for _, events, _ in runs for i, u, e, _ in events)


def stored(spark, root):
    return sorted((r.event_id, r.email) for r in stored_table(spark, root).collect())


def test_runs_rewrite_only_days_with_something_to_do(spark, tmp_path):
    root = str(tmp_path)
    for n, one in enumerate(RUNS, 1):
        run(spark, root, *one)
        assert stored(spark, root) == expected(RUNS[:n])
    run(spark, root, *RUNS[2])
    assert stored(spark, root) == expected(RUNS)
    log = {(r.run, r.event_date.day): (r.rows_added, r.rows_anonymized, r.rows_stored, r.rows_untouched) for r in run_log(spark, root).collect()}
    assert log == {("1", 1): (2, 0, 2, 2), ("1", 2): (2, 0, 2, 2), ("1", 3): (1, 0, 1, 1), ("2", 1): (1, 1, 3, 2), ("2", 2): (0, 2, 2, 0),
                   ("2", 4): (1, 0, 1, 1), ("3", 1): (0, 2, 3, 0), ("3", 2): (1, 1, 3, 0)}
    days = versioned.current(spark, root)["days"]
    assert days["2026-01-03"][0].startswith("1.") and days["2026-01-04"][0].startswith("2.")
    clear = [p for p in tmp_path.rglob("*.parquet") if any(e in p.read_bytes() for e in (b"a@x", b"b@x", b"late@x"))]
    assert not clear


@pytest.mark.parametrize("step", ["anonymize_fields", "_name_by_day", "write_marker", "replace_files", "copy_over", "log"])
def test_a_stopped_run_shows_nothing_or_all(spark, tmp_path, monkeypatch, step):
    root = str(tmp_path)
    run(spark, root, *RUNS[0])
    monkeypatch.setattr(versioned, step, None)
    with pytest.raises((TypeError, AttributeError)):
        run(spark, root, *RUNS[1])
    monkeypatch.undo()
    assert stored(spark, root) in (expected(RUNS[:1]), expected(RUNS[:2]))
    run(spark, root, *RUNS[1])
    run(spark, root, *RUNS[2])
    assert stored(spark, root) == expected(RUNS)
    assert not [p for p in tmp_path.rglob("*.parquet") if b"b@x" in p.read_bytes()]
