"""Field paths, rewrites on flagged rows, literal modes, and field rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil import anonymize, subject_ids
from fieldveil.functions.hashing import sha256_hex_py as H
from fieldveil.operators.paths import normalize_paths, resolve_paths
from fieldveil.operators.rewrite import FLAG, JSON_OK
from fieldveil.operators.rules import validate_field_rules
from fieldveil.sources.schemas import USER_EVENTS

EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("meta", T.StructType([
        T.StructField("city", T.StringType()), T.StructField("zip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("geo", T.StructType([T.StructField("zip", T.StringType()), T.StructField("country", T.StringType())])),
    ])),
    T.StructField("card", T.StructType([T.StructField("last4Digits", T.StringType()), T.StructField("brand", T.StringType())])),
    T.StructField("user_initiated", T.BooleanType()),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("sku", T.StringType()), T.StructField("qty", T.IntegerType())]))),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("context", T.StringType()),
])
# Made-up events for the tests: subject "s", other user "o", anonymous rows.
ROWS = [
    (1, "s", "a@x.test", ("Lyon", "a", 0.0, ("b", "FR")), ("0042", "acme"), True,
     [("k1", 1), None, (None, 2)], {"referrer": "r?e=a@x.test", "utm": "u"}, '{"ip": "1.2.3.4", "keep": 1}'),
    (2, "s", "", ("", None, 45.5, None), None, None, None, None, '{"ip": '),
    (3, "o", "b@x.test", ("Zürich", "c", 1.0, ("d", "CH")), ("1111", "z"), False, [("k2", 1)], {}, None),
    (4, None, "c@x.test", None, None, True, [], None, ""),
    (5, "s", None, None, None, False, [], {"utm": None}, "[1]"),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, EVENT)


@pytest.fixture(scope="module")
def subjects(spark):
    # repeated, null and unknown ids; " s " differs from "s"
    ids = spark.createDataFrame([("s",), ("s",), (None,), (" s ",), ("nobody",)], "uuid string")
    return subject_ids(ids, "uuid")


def by_id(df):
    return {r["event_id"]: r for r in df.collect()}


def test_paths_are_trimmed_deduplicated_and_absorbed():
    assert normalize_paths([" email ", "email", "card.last4Digits", "card", "meta.city"]) == ["email", "card", "meta.city"]


def test_unknown_paths_fail_before_reading(events):
    with pytest.raises(KeyError):
        resolve_paths(events.schema, ["meta.ctiy"])
    with pytest.raises(KeyError):
        resolve_paths(events.schema, ["Meta.City"])


def test_non_subjects_are_unchanged_and_subjects_rewritten(events, subjects):
    out = by_id(anonymize(events, subjects, ["email", "meta.city", "card.last4Digits", "user_initiated"],
                          row_key=["event_id"]))
    src = by_id(events)
    for k in (3, 4):
        assert out[k] == src[k]
    assert out[1]["email"] == H("a@x.test")
    assert out[2]["email"] == H("")
    assert out[5]["email"] is None
    assert out[1]["meta"]["city"] == H("Lyon") and out[1]["meta"]["zip"] == "a"
    assert out[2]["meta"]["city"] == H("")
    assert out[1]["card"].asDict() == {"last4Digits": H("0042"), "brand": "acme"}
    assert out[2]["card"] is None and out[5]["meta"] is None
    assert isinstance(out[1]["user_initiated"], bool) and out[2]["user_initiated"] is None
    assert list(out.values())[0].__fields__ == list(events.columns)


def test_deep_path_follows_the_whole_path(events, subjects):
    out = by_id(anonymize(events, subjects, ["meta.geo.zip"], row_key=["event_id"]))
    assert out[1]["meta"]["geo"]["zip"] == H("b") and out[1]["meta"]["zip"] == "a"
    assert out[1]["meta"]["geo"]["country"] == "FR"
    assert out[2]["meta"]["geo"] is None
    assert out[3]["meta"]["geo"]["zip"] == "d"


def test_array_of_structs_and_map_values(events, subjects):
    out = by_id(anonymize(events, subjects, ["items.sku", "attributes"], row_key=["event_id"]))
    assert out[1]["items"][0].asDict() == {"sku": H("k1"), "qty": 1}
    assert out[1]["items"][1] is None and out[1]["items"][2]["sku"] is None
    assert out[1]["attributes"] == {"referrer": H("r?e=a@x.test"), "utm": H("u")}
    assert out[5]["attributes"] == {"utm": None}
    assert out[3]["items"][0]["sku"] == "k2"


def test_map_key_path_rewrites_only_that_key(events, subjects):
    out = by_id(anonymize(events, subjects, ["attributes.referrer"], row_key=["event_id"]))
    assert out[1]["attributes"] == {"referrer": H("r?e=a@x.test"), "utm": "u"}


def test_unmatched_null_mode(events, subjects):
    out = by_id(anonymize(events, subjects, ["email", "meta.city"], row_key=["event_id"], unmatched="null"))
    assert out[3]["email"] is None and out[3]["meta"] is None
    assert out[4]["email"] is None
    assert out[1]["meta"]["zip"] == "a"


def test_skip_falsy_nested_mode(events, subjects):
    out = by_id(anonymize(events, subjects, ["email", "meta.city", "meta.latitude"], row_key=["event_id"],
                          skip_falsy_nested=True))
    assert out[2]["meta"]["city"] == "" and out[2]["email"] == H("")
    assert out[1]["meta"]["latitude"] == 0.0
    assert 0 <= out[2]["meta"]["latitude"] < 1 and out[2]["meta"]["latitude"] != 45.5


def test_json_text_paths_and_quarantine_flag(events, subjects):
    out = by_id(anonymize(events, subjects, ["context.ip", "email"], row_key=["event_id"], json_columns=["context"]))
    import json
    assert json.loads(out[1]["context"]) == {"ip": H("1.2.3.4"), "keep": 1}
    assert out[1][JSON_OK] is True
    assert out[2][JSON_OK] is False and out[2]["context"] == '{"ip": '
    assert out[4]["context"] == "" and out[4][JSON_OK] is True
    assert out[5]["context"] == "[1]" and out[5][JSON_OK] is True


def test_rewrite_is_one_projection_without_python(events, subjects, capsys):
    out = anonymize(events, subjects, ["email", "meta.city", "items.sku", "attributes"], row_key=["event_id"])
    out.explain("formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_field_rules_statuses(spark):
    rules = spark.createDataFrame([
        (10, "email", True), (20, " email ", True), (30, "card.last4Digits", True), (40, "card", True),
        (50, "meta.ctiy", False), (60, "meta.ctiy", True), (70, "context.device.ad_id", True),
        (80, "items.sku", True), (90, "attributes.referrer", True), (100, "learn_languages.x", True),
    ], "rule_id int, field_path string, enabled boolean")
    got = {r["rule_id"]: (r["path"], r["status"]) for r in validate_field_rules(rules, USER_EVENTS).collect()}
    assert got == {
        10: ("email", "ok"), 20: ("email", "duplicate"), 30: ("card.last4Digits", "absorbed"), 40: ("card", "ok"),
        50: ("meta.ctiy", "disabled"), 60: ("meta.ctiy", "unknown"), 70: ("context.device.ad_id", "ok"),
        80: ("items.sku", "ok"), 90: ("attributes.referrer", "ok"), 100: ("learn_languages.x", "unknown"),
    }


def test_flag_column_is_kept_for_previews(events, subjects):
    out = anonymize(events, subjects, ["email"], row_key=["event_id"], keep_flag=True)
    assert FLAG in out.columns
    assert out.where(F.col(FLAG).isNotNull()).count() == 3


def test_repeated_path_is_rewritten_once(events, subjects):
    twice = by_id(anonymize(events, subjects, ["email", " email", "email"], row_key=["event_id"]))
    assert twice[1]["email"] == H("a@x.test")


def test_two_actions_give_equal_values(events, subjects):
    out = anonymize(events, subjects, ["meta.latitude", "user_initiated", "email"], row_key=["event_id"])
    first = sorted(map(str, out.collect()))
    second = sorted(map(str, out.repartition(3).collect()))
    assert first == second


def test_seed_changes_draws_but_not_digests(events, subjects):
    a = by_id(anonymize(events, subjects, ["meta.latitude", "email"], row_key=["event_id"], seed=0))
    b = by_id(anonymize(events, subjects, ["meta.latitude", "email"], row_key=["event_id"], seed=1))
    assert a[2]["meta"]["latitude"] != b[2]["meta"]["latitude"]
    assert a[1]["email"] == b[1]["email"]
