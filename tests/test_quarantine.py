"""Finding marks in texts, and purging a quarantine by them."""

from __future__ import annotations

import json
import random

from compare import duck_rows
from fieldveil.operators.mentions import mentions
from fieldveil.plans.quarantine import decoded, purge, purge_quarantine


def test_mentions_equal_a_search_for_every_mark(spark):
    pick = random.Random(4)
    # Made-up marks: short ones, ones with common starts, ones of several bytes a letter.
    marks = ["a", "xy", "üb", "user-001@x.org", "user-002@x.org", "user-0021@x.org", "日本語テキスト", "common-prefix-1", "common-prefix-2",
             "no such text anywhere", "12345678"]
    words = [*marks[1:], "common-prefix-", "user-00", "@x.org", "ü", "b", " ", "x", "1234567", "日本"]
    texts = [(n, "".join(pick.choices(words, k=pick.randrange(6)))) for n in range(600)] + [(-1, None), (-2, ""), (5, "xy"), (5, "xy")]
    found = mentions(spark.createDataFrame(texts, "n int, text string").repartition(3),
                     spark.createDataFrame([(m,) for m in [*marks, None, "", "xy"]], "m string"))
    assert sorted(map(tuple, found.collect())) == sorted({(n, m) for n, text in texts for m in marks if text and m in text})
    assert mentions(spark.createDataFrame(texts, "n int, text string"), spark.createDataFrame([], "m string")).count() == 0


def test_escapes_are_decoded():
    assert decoded(r"é😀 \\u0041 \u00 \n") == "é😀 \\\\u0041 \\u00 \\n"
    assert decoded("\\ud83d!") == "�!"


def test_purge_leaves_only_lines_without_marks(spark, tmp_path):
    lines = [("f", 1, "Cut Off: ANNA@x.org"), ("f", 2, json.dumps("jörg@x.org")), ("g", 1, "nobody"), ("g", 2, "anna@x.or")]
    for n in range(2):
        spark.createDataFrame(lines[2 * n:2 * n + 2], "source_file string, line_no long, line string").coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "bad"))
    marks = spark.createDataFrame([("anna@x.org",), ("jörg@x.org",)], "mark string")
    assert purge(spark, str(tmp_path / "bad"), marks) == 1
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "bad")).collect())) == lines[2:]
    assert not [path for path in (tmp_path / "bad").rglob("*") if path.is_file() and b"ANNA" in path.read_bytes()]
    assert purge(spark, str(tmp_path / "bad"), marks) == 0


def test_requested_users_leave_the_quarantine(spark, data_root):
    from fieldveil.plans.raw import QUARANTINE_MALFORMED_LINES_SQL
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        marks = {m.strip().lower() for r in duck_rows(folder, "SELECT uuid, email FROM erasure_requests") for m in r.values() if m} - {""}
        bad = duck_rows(folder, QUARANTINE_MALFORMED_LINES_SQL)
        left = [tuple(r.values()) for r in bad if not any(m in decoded(r["line"]).lower() for m in marks)]
        assert 0 < len(left) < len(bad)
        assert sorted(map(tuple, purge_quarantine(spark, folder).collect())) == sorted(left)
