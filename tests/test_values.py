"""Value rewrites: digests, keyed draws and the type-directed rewrite."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.draws import keyed_uniform, keyed_uniform_py
from fieldveil.functions.hashing import normalize_encoding, sha256_hex, sha256_hex_py
from fieldveil.functions.json_text import json_rewrite_column, rewrite_document
from fieldveil.functions.values import RewriteContext, anonymize_value, check_rewritable

KNOWN = {
    "abc": "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
    "": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
    "Zürich": "4251685e06cab635578c72b1f5f221e9840a05ac4d8f2404be4177aa87f9907d",
}


def test_known_digests(spark):
    df = spark.createDataFrame([(k,) for k in KNOWN] + [(None,)], "s string")
    got = {r["s"]: r["h"] for r in df.select("s", sha256_hex(F.col("s")).alias("h")).collect()}
    assert got.pop(None) is None
    assert got == KNOWN


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1", "ascii", "utf-16", "utf-16-le", "utf-16-be"])
def test_encodings_match_python(spark, encoding):
    texts = ["a", "Zurich", ""] + (["Zürich", "😀x"] if encoding.startswith("utf") else [])
    if encoding == "latin-1":
        texts.append("Zürich")
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", sha256_hex(F.col("s"), encoding).alias("h")).collect()
    for r in rows:
        assert r["h"] == hashlib.sha256(r["s"].encode(encoding)).hexdigest(), (encoding, r["s"])


def test_utf16_with_bom_of_a():
    assert sha256_hex_py("a", "utf-16") == hashlib.sha256(b"\xff\xfea\x00").hexdigest()


def test_unsupported_encoding_is_refused():
    with pytest.raises(ValueError):
        normalize_encoding("cp1252")


def test_keyed_draw_known_value(spark):
    # seed 0, label "value", row key 7 hashes the text "0|value|7"
    u = spark.range(1).select(keyed_uniform(0, "value", F.lit(7)).alias("u")).first()["u"]
    assert u == 1221018332183517 / 2 ** 52 == pytest.approx(0.2711205331759097)
    assert keyed_uniform_py(0, "value", "7") == u


def test_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a = {r["id"]: r["u"] for r in df.repartition(7).select("id", keyed_uniform(3, "x", F.col("k")).alias("u")).collect()}
    b = {r["id"]: r["u"] for r in df.repartition(2).select("id", keyed_uniform(3, "x", F.col("k")).alias("u")).collect()}
    assert a == b
    values = list(a.values())
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 1.5 / len(values) ** 0.5 * 3


SCHEMA = T.StructType([
    T.StructField("k", T.LongType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("f", T.FloatType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("b", T.BooleanType()),
    T.StructField("a", T.ArrayType(T.StringType())),
    T.StructField("m", T.MapType(T.StringType(), T.StringType())),
    T.StructField("s", T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.DoubleType())])),
])
ROWS = [
    (1, 0.25, 0.5, 7, True, ["en", None], {"a": "v", "b": None}, ("x", 2.0)),
    (2, None, None, None, None, None, None, None),
    (3, 1.0, 0.0, 0, False, [], {}, (None, None)),
]


def _rewrite(spark, column):
    df = spark.createDataFrame(ROWS, SCHEMA)
    ctx = RewriteContext(row_key=F.col("k").cast("string"))
    dtype = df.schema[column].dataType
    return {r["k"]: r["v"] for r in df.select("k", anonymize_value(F.col(column), dtype, ctx, column).alias("v")).collect()}


def test_doubles_floats_ints_booleans(spark):
    d, f, i, b = (_rewrite(spark, c) for c in ("d", "f", "i", "b"))
    assert d[2] is None and f[2] is None and i[2] is None and b[2] is None
    assert all(0.0 <= d[k] < 1.0 and 0.0 <= f[k] < 1.0 for k in (1, 3))
    assert {i[1], i[3]} <= {0, 1}
    assert all(isinstance(b[k], bool) for k in (1, 3))


def test_arrays_maps_structs_keep_shape(spark):
    a, m, s = (_rewrite(spark, c) for c in ("a", "m", "s"))
    assert a[1] == [sha256_hex_py("en"), None] and a[2] is None and a[3] == []
    assert m[1] == {"a": sha256_hex_py("v"), "b": None} and m[2] is None and m[3] == {}
    assert s[1]["x"] == sha256_hex_py("x") and 0 <= s[1]["y"] < 1
    assert s[2] is None
    assert s[3]["x"] is None and s[3]["y"] is None


def test_unsupported_types_are_refused_on_the_driver():
    with pytest.raises(TypeError, match="amount"):
        check_rewritable(T.DecimalType(10, 2), "amount")
    with pytest.raises(TypeError, match="when"):
        check_rewritable(T.StructType([T.StructField("when", T.TimestampType())]), "x")


def test_json_document_rewrite_keeps_other_keys():
    # made-up record for the test
    text = '{"ip": "10.0.0.1", "device": {"model": "M1", "ad_id": "z"}, "n": 5, "f": true, "nul": null, "l": ["a", 2]}'
    ok, changed, out = rewrite_document(text, [("ip",), ("device", "ad_id"), ("n",), ("f",), ("nul",), ("l",),
                                               ("absent",)], "context", "9", "utf-8", 0)
    import json
    got = json.loads(out)
    assert ok and changed
    assert got["ip"] == sha256_hex_py("10.0.0.1")
    assert got["device"] == {"model": "M1", "ad_id": sha256_hex_py("z")}
    assert 0 <= got["n"] < 1 and isinstance(got["f"], bool) and got["nul"] is None
    assert got["l"][0] == sha256_hex_py("a") and 0 <= got["l"][1] < 1
    assert "absent" not in got


@pytest.mark.parametrize("text,expected", [
    (None, (True, False, None)),
    ("", (True, False, None)),
    ('{"ip": ', (False, False, None)),
    ("[1, 2]", (True, False, None)),
    ('{"other": 1}', (True, False, None)),
    ('{"ip": NaN}', (False, False, None)),
])
def test_json_document_edge_cases(text, expected):
    assert rewrite_document(text, [("ip",)], "", "1", "utf-8", 0) == expected


def test_odd_json_texts_are_rewritten_and_keep_their_other_keys(spark):
    # Half a surrogate pair, and numbers that Python cannot hold; made up for the test.
    long = "9" * 5000
    texts = ['{"email": "\\ud83d", "x": "\\udc00 é"}', '{"email": "a", "x": 1e999}', f'{{"email": {long}, "x": {long}}}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = [r.r for r in df.select(json_rewrite_column(F.col("t"), F.lit("k"), [("email",)], "").alias("r")).collect()]
    assert all(r.ok and r.changed for r in rows)
    assert rows[0].text.endswith('"x":"\\udc00 é"}') and rows[1].text.endswith('"x":1e999}')
    assert rows[2].text.endswith(f'"x":{long}}}') and rows[2].text.startswith('{"email":0.')
