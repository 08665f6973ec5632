"""Formatted conversations give back every turn, and their mask covers the assistant's texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fieldveil.llm import chat_format
from fieldveil.llm.chat_format import conversation_digests, format_conversations, turns_of, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, part string, whole int"
ORDER = (lambda v: (v is not None, v))


def made_up_turns(seed=3):
    """Invented turns, control strings among them."""
    pick = random.Random(seed)
    pieces = ["<turn user>\n", "</turn>\n", "<\\turn", "<\\\\/turn>", "\\", "%3C", "\x00", "ä", "日本", "𝄞", "\n", "<", "turn", "ok "]
    roles = ["user", "assistant", "system", "a>\nb", "<turn %25", "", None]
    return [(conv, turn, pick.choice(roles), "".join(pick.choices(pieces, k=pick.randrange(9))) if pick.random() < .9 else None,
             "clash", 1) for conv in [None, -7, *range(40)] for turn in [None, *range(pick.randrange(1, 9)), 2]]


def expected(turns):
    found = {}
    for conv, turn, role, text, *_ in sorted(turns, key=lambda t: (ORDER(t[0]), ORDER(t[1]), t[2] or "", (t[3] or "").encode())):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def check(parts, turns):
    found, learned = {}, {}
    for row in parts.orderBy("conv_id", "part").collect():
        found.setdefault(row.conv_id, []).extend(turns_of(row.text))
        learned.setdefault(row.conv_id, []).extend(unescaped(row.text[s.start:s.end]) for s in row.learned)
    want = expected(turns)
    assert found == want
    assert learned == {conv: [text for role, text in rows if role == "assistant"] for conv, rows in want.items()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_every_turn_comes_back(spark, partitions):
    turns = made_up_turns()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    parts = format_conversations(spark.createDataFrame(turns, SCHEMA).repartition(3))
    check(parts, turns)
    spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_a_long_conversation_has_several_parts(spark):
    turns = [(1, n, "assistant" if n % 2 else "user", f"{n} " * 200_000, "", 0) for n in range(60)] + made_up_turns(4)
    parts = format_conversations(spark.createDataFrame(turns, SCHEMA)).persist()
    assert parts.where("conv_id = 1").count() > 2 and not parts.where("conv_id = 1 AND whole").count()
    check(parts, turns)
    digests = {r.conv_id: r for r in conversation_digests(parts).collect()}
    want = expected(turns)
    assert digests.keys() == want.keys()
    for conv, rows in want.items():
        learned = "".join(text for role, text in rows if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in rows).encode()).hexdigest()
        assert (digests[conv].n_turns, digests[conv].turns_sha256) == (len(rows), digest)
        assert (digests[conv].loss_chars, digests[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    parts.unpersist()


def test_only_control_strings_change(spark):
    text = "if a < b: return '\\n'  # <b>turn</b> ### Assistant: <turning>"
    row = format_conversations(spark.createDataFrame([(1, 0, "user", text, "", 0)], SCHEMA)).first()
    assert row.text == "<turn user>\n" + text.replace("<turning>", "<\\turning>") + "</turn>\n"
    assert row.text.count("<turn") == row.text.count("</turn") == 1


def test_whole_marks_only_undivided_conversations(spark):
    turns = made_up_turns()
    parts = format_conversations(spark.createDataFrame(turns, SCHEMA)).groupBy("conv_id").agg(
        F.count("*").alias("parts"), F.max("whole").alias("whole")).collect()
    assert all(r.parts == 1 for r in parts if r.whole) and sum(r.whole for r in parts) > 20


def test_no_turns(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
    assert chat_format.turns_of("") == []
