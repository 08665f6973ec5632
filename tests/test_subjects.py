"""Subject sets and flagging joins: broadcast and salted shuffle paths agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldveil.operators.rewrite import FLAG
from fieldveil.operators.subjects import flag_subjects, non_subject_events, subject_events, subject_ids
from fieldveil.plans import audits, subjects as subject_jobs


@pytest.fixture(scope="module")
def skewed(spark):
    # One hot user owning a third of the rows, plus null keys and repeats.
    hot = spark.range(3000).select(F.col("id").alias("event_id"), F.lit("hot").alias("uuid"))
    cold = spark.range(3000, 9000).select(F.col("id").alias("event_id"),
                                          F.when(F.col("id") % 50 == 0, F.lit(None))
                                           .otherwise(F.concat(F.lit("u"), (F.col("id") % 400).cast("string")))
                                           .alias("uuid"))
    return hot.unionByName(cold)


@pytest.fixture(scope="module")
def requested(spark):
    ids = spark.createDataFrame([("hot",), ("u1",), ("u1",), ("u7",), (None,), ("U7",), ("ghost",)], "uuid string")
    return subject_ids(ids, "uuid")


def _flags(df):
    return sorted((r["event_id"], r[FLAG]) for r in df.collect())


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti", "inner"])
def test_salted_shuffle_join_equals_broadcast_join(skewed, requested, how):
    broadcast = flag_subjects(skewed, requested, how=how)
    salted = flag_subjects(skewed, requested, how=how, broadcast_limit=0, hot_sample_fraction=0.5,
                           hot_min_share=0.05, salt_buckets=8)
    if how in ("left_semi", "left_anti"):
        assert sorted(r.event_id for r in broadcast.collect()) == sorted(r.event_id for r in salted.collect())
    else:
        assert _flags(broadcast) == _flags(salted)


def test_left_join_keeps_every_row_and_flags_exact_matches(skewed, requested):
    out = flag_subjects(skewed, requested)
    assert out.count() == skewed.count()
    flagged = out.where(F.col(FLAG).isNotNull())
    assert {r.uuid for r in flagged.select("uuid").distinct().collect()} == {"hot", "u1", "u7"}
    assert out.where(F.col("uuid").isNull() & F.col(FLAG).isNotNull()).count() == 0


def test_semi_and_anti_partition_the_table(skewed, requested):
    semi, anti = subject_events(skewed, requested), non_subject_events(skewed, requested)
    assert semi.count() + anti.count() == skewed.count()
    assert anti.where(F.col("uuid").isNull()).count() == skewed.where(F.col("uuid").isNull()).count()


def test_salted_plan_spreads_the_hot_key(skewed, requested, capsys):
    salted = flag_subjects(skewed, requested, broadcast_limit=0, hot_sample_fraction=0.5, hot_min_share=0.05,
                           salt_buckets=8)
    salted.explain("formatted")
    plan = capsys.readouterr().out
    assert "_subject_salt" in plan and "BroadcastHashJoin" not in plan


def test_sample_is_reproducible_and_plausible(spark, sf001):
    a = {r.uuid for r in subject_jobs.subject_sample(spark, sf001).collect()}
    b = {r.uuid for r in subject_jobs.subject_sample(spark, sf001).collect()}
    assert a == b
    requests = spark.read.parquet(f"{sf001}/erasure_requests.parquet").where("uuid is not null")
    counts = [r["count"] for r in requests.groupBy("uuid").count().collect()]
    mean = sum(1 - 0.7 ** k for k in counts)
    var = sum((1 - 0.7 ** k) * 0.7 ** k for k in counts)
    assert abs(len(a) - mean) <= 4 * var ** 0.5
    assert a <= {r.uuid for r in requests.select("uuid").collect()}


def test_approximate_daily_subjects_within_five_percent(spark, sf001):
    approx = {r.event_date: r.approx_subjects for r in audits.approx_subjects_daily(spark, sf001).collect()}
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    subjects = subject_ids(spark.read.parquet(f"{sf001}/erasure_requests.parquet"), "uuid")
    exact = {r.d: r.n for r in subject_events(events, subjects)
             .groupBy(F.to_date(F.col("event_ts")).alias("d")).agg(F.count_distinct("uuid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(1, 0.05 * n)


def test_salted_path_on_nested_events_with_maps(spark, sf001):
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    subjects = subject_ids(spark.read.parquet(f"{sf001}/erasure_requests.parquet"), "uuid")
    salted = flag_subjects(events, subjects, broadcast_limit=0, hot_sample_fraction=0.5, hot_min_share=0.01)
    plain = flag_subjects(events, subjects)
    key = ["event_id", "received_at", FLAG]
    assert sorted(salted.select(*key).collect()) == sorted(plain.select(*key).collect())


def test_keys_of_different_types_compare_as_text(spark):
    events = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "event_id bigint, uid bigint")
    ids = subject_ids(spark.createDataFrame([("7",), ("08",)], "uid string"), "uid")
    out = {r.event_id: r[FLAG] for r in flag_subjects(events, ids, event_key="uid").collect()}
    assert out == {1: 1, 2: None, 3: None}


def test_helper_column_clash_is_refused(spark):
    events = spark.createDataFrame([(1, "a", 5)], "event_id bigint, uuid string, in_source_ids int")
    ids = subject_ids(spark.createDataFrame([("a",)], "uuid string"), "uuid")
    with pytest.raises(ValueError, match="clash"):
        flag_subjects(events, ids)


def test_event_key_keeps_its_type(spark):
    events = spark.createDataFrame([(1, 7)], "event_id bigint, uid bigint")
    ids = subject_ids(spark.createDataFrame([("7",)], "uid string"), "uid")
    out = flag_subjects(events, ids, event_key="uid")
    assert dict(out.dtypes)["uid"] == "bigint"
