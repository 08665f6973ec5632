"""Events and requests that keep arriving: nothing clear stays, nothing is lost or done twice."""

from __future__ import annotations

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from fieldveil.sources import stored_files

DAY = datetime.datetime(2026, 1, 1)
# Made-up events (id, user, email, day of receipt) and requests (user, day), in three deliveries.
DELIVERIES = [
    ([(1, "a", "a@x", 1), (2, "b", "b@x", 2), (2, "b", "b@x", 2), (3, None, "n@x", 2), (4, "A", "A@x", 3)], [("a", 2)]),
    ([(5, "a", "a@x", 4), (6, "c", None, 5)], [("b", 6), ("b", 5), (None, 5), ("nobody", 5)]),
    ([(7, "b", "late@x", 9), (8, "d", "", 9), (1, "a", "a@x", 9)], [("a", 9), ("d", 1)]),
]
SINCE = {"a": 2, "b": 5, "d": 1}


def deliver(spark, folder, events, requests):
    rows = [(i, u, e, DAY + datetime.timedelta(days=d)) for i, u, e, d in events]
    spark.createDataFrame(rows, "event_id long, uuid string, email string, received_at timestamp").coalesce(1).write.mode(
        "append").parquet(f"{folder}/events")
    rows = [(u, DAY + datetime.timedelta(days=d)) for u, d in requests]
    spark.createDataFrame(rows, "uuid string, requested_at timestamp").coalesce(1).write.mode("append").parquet(f"{folder}/requests")


def expected(deliveries):
    asked = {}
    for _, requests in deliveries:
        for user, day in requests:
            asked[user] = min(day, asked.get(user, day))
    rows = []
    for events, _ in deliveries:
        for i, user, email, day in events:
            since = max(day, asked[user]) if user is not None and user in asked else None
            if since is not None and email is not None:
                email = hashlib.sha256(email.encode()).hexdigest()
            rows.append((i, user, email, DAY + datetime.timedelta(days=day), since and DAY + datetime.timedelta(days=since)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scattered", [False, True])
def test_each_stored_file_gets_one_new_version(spark, tmp_path, monkeypatch, scattered):
    """Files of several row groups, which Spark would split, and changes that deal a file's rows to several tasks."""
    root, size = f"{tmp_path}/store", "spark.sql.files.maxPartitionBytes"
    rows = spark.range(0, 60_000, 1, 3).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.write.option("parquet.block.size", 200_000).option("parquet.page.size.row.check.min", 10).parquet(root)
    files = sorted(path.name for path in (tmp_path / "store").glob("part-*"))
    shuffles, repartition = [], type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda *args: shuffles.append(args) or repartition(*args))
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        changed = stored_files.rewrite_files(
            spark, root, lambda stored: stored.where("id % 5 = 0"),
            lambda stored: (stored.repartition(4, "id") if scattered else stored).withColumn("text", F.lit("gone")))
        assert spark.conf.get(size) == "100k"
    finally:
        spark.conf.set(size, before)
    assert len(shuffles) == (2 if scattered else 0)
    assert changed == 3 and sorted(path.name for path in (tmp_path / "store").glob("part-*")) == files
    stored = spark.read.parquet(root)
    assert stored.where("text = 'gone'").distinct().count() == stored.count() == 60_000
