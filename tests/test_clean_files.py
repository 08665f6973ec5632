"""Cleaning landed JSON-lines files in place, stopped at every step."""

from __future__ import annotations

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from fieldveil.operators.subjects import subject_ids
from fieldveil.sources import line_files
from fieldveil.sources.line_files import numbered_lines

# Made-up events and damaged lines.
FILES = {
    "day=1/a b.jsonl": ['{"uuid": "u1", "email": "one@x.org", "n": 1.50, "meta": {"city": "", "other": 1}}', "", "  \t",
                        '{"uuid":"u2","email":"two@x.org"}\r', '{"uuid": "u1", "email": "cut@x.org"',
                        '{"uuid": "u1"},"r":{"uuid": "zz"}'],
    "day=1/b.jsonl": ['{"uuid": "u3", "email": "three@x.org"}', ""],
    "day=2/c.jsonl": ['{"uuid": "u2", "learn_languages": ["de", null], "confidence_score": 1}', "[1]", '{"uuid": 5}'],
    "d%20.jsonl": ['{"uuid": "U1", "email": "other@x.org"}'],
}


def landed(folder):
    for name, lines in FILES.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("".join(f"{line}\n" for line in lines))
    return str(folder)


def lines_of(root):
    found = {}
    for name in FILES:
        with open(f"{root}/{name}", newline="") as file:
            found[name] = file.read().split("\n")[:-1]
    return found


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def users(spark, *names):
    return subject_ids(spark.createDataFrame([(n,) for n in names], "uuid string"), "uuid")


def test_line_numbers_hold_across_blocks(spark, tmp_path):
    text = [str(n) * (n % 50) for n in range(5000)]
    (tmp_path / "long.txt").write_text("".join(f"{line}\n" for line in text))
    (tmp_path / "other.txt").write_text("x\n\ny")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    rows = numbered_lines(spark, str(tmp_path)).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {name: [r.line for r in sorted((r for r in rows if r.path.endswith(name)), key=lambda r: r.line_no)]
             for name in ("long.txt", "other.txt")}
    assert found == {"long.txt": text, "other.txt": ["x", "", "y"]}
    assert sorted(r.line_no for r in rows if r.path.endswith("long.txt")) == list(range(1, 5001))


def test_small_files_are_written_by_several_tasks_and_replaced_with_their_checksums(spark, tmp_path):
    lines = spark.range(400).selectExpr("id % 200 AS file", "id div 200 AS line_no", "cast(id AS string) AS line")
    for version in ("old", "new"):
        folder = f"{tmp_path}/{version}"
        line_files.write_line_files(lines.withColumn("line", F.concat("line", F.lit(version))), folder, 200)
        written = line_files.written_files(spark, folder)
        assert len(written) == 200
        assert len({path.rsplit("/", 1)[1].split("-")[1] for path in written.values()}) == 4
        assert line_files.put_in_place(spark, folder, {n: f"{tmp_path}/files/{n}.txt" for n in range(200)}) == 200
        assert not line_files.written_files(spark, folder)
    found = line_files.numbered_lines(spark, f"{tmp_path}/files").collect()
    assert sorted(r.line for r in found) == sorted(f"{i}new" for i in range(400))
