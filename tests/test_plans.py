"""Physical plans: pruning, pushdown, broadcast joins, partial aggregation, no row-at-a-time Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from fieldveil.operators.preview import first_examples, preview_examples
from fieldveil.operators.rewrite import FLAG
from fieldveil.plans import audits, erasure, subjects


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_flag_join_reads_two_columns_and_broadcasts(spark, sf001, capsys):
    plan = _plan(subjects.join_same_key(spark, sf001), capsys)
    assert "struct<event_id:bigint,uuid:string>" in _read_schemas(plan)
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "SortMergeJoin" not in plan


def test_erasure_is_native(spark, sf001, capsys):
    plan = _plan(erasure.anonymize_events(spark, sf001), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_json_text_goes_through_arrow_only(spark, sf001, capsys):
    from fieldveil.plans.job import anonymize
    from fieldveil.plans.tables import requested_subjects, user_events
    out = anonymize(user_events(spark, sf001).select("event_id", "uuid", "context"), requested_subjects(spark, sf001),
                    ["context.ip"], row_key=["event_id"], json_columns=["context"])
    plan = _plan(out, capsys)
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_aggregations_combine_before_the_exchange(spark, sf001, capsys):
    for df in (audits.hot_user_report(spark, sf001), audits.late_arrivals_by_day(spark, sf001),
               subjects.subject_event_coverage(spark, sf001), audits.erasure_audit(spark, sf001)):
        plan = _plan(df, capsys)
        assert "partial_" in plan, plan


def test_day_reports_read_only_time_columns(spark, sf001, capsys):
    plan = _plan(audits.late_arrivals_by_day(spark, sf001), capsys)
    assert _read_schemas(plan) == ["struct<event_ts:timestamp,received_at:timestamp>"]


def test_whole_table_totals_are_scalar_subqueries_not_cross_joins(spark, sf001, capsys):
    plan = _plan(audits.hot_user_report(spark, sf001), capsys)
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_preview_reads_once_and_ignores_repeated_keys(spark, tmp_path):
    """Made-up events: one user repeats a key 5,000 times, another has the same keys once."""
    rows = [(1, "busy", "a@x", ["de"], "f")] * 5000 + [(n, "busy", "b@x", None, "f") for n in range(2, 9)] + [
        (1, "also", "c@x", None, "g"), (0, "other", "d@x", None, "g")]
    events = spark.createDataFrame(rows, "event_id long, uuid string, email string, langs array<string>, filename string")
    events.write.parquet(str(tmp_path / "events"))
    flagged = spark.read.parquet(str(tmp_path / "events")).withColumn(FLAG, F.when(F.col("uuid") != "other", 1))
    found = preview_examples(flagged, ["email", "langs", "email"], n=3, values=True, also=["filename"])
    assert [tuple(r) for r in found.collect()] == [
        ("email", 1, "also", "c@x", "g"), ("email", 2, "busy", "b@x", "f"), ("email", 3, "busy", "b@x", "f"),
        ("langs", 1, "busy", "[de]", "f")]
    assert found.columns == ["field", "event_id", "uuid", "value", "filename"]
    assert preview_examples(flagged, []).count() == 0
    plan = first_examples(flagged, ["email", "langs"], "event_id", "uuid", 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "WindowGroupLimit" in plan
