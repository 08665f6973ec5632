"""Property tests: whatever the rows, the rewrite keeps shape and touches only subjects' targets."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from fieldveil import anonymize, subject_ids

SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("meta", T.StructType([T.StructField("city", T.StringType()), T.StructField("lat", T.DoubleType())])),
    T.StructField("flag", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("n", T.LongType()),
])
FIELDS = ["email", "meta.city", "meta.lat", "flag", "tags", "attrs", "n"]

text = st.one_of(st.none(), st.text(max_size=8))
rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "A", " a", None]),
        text,
        st.one_of(st.none(), st.tuples(text, st.one_of(st.none(), st.floats(allow_nan=False, width=64)))),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.lists(text, max_size=3)),
        st.one_of(st.none(), st.dictionaries(st.sampled_from(["k", "l", "m"]), text, max_size=3)),
        st.one_of(st.none(), st.integers(-2 ** 63, 2 ** 63 - 1)),
    ),
    max_size=12,
)


def H(s):
    return None if s is None else hashlib.sha256(s.encode("utf-8")).hexdigest()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, requested=st.lists(st.sampled_from(["a", "b", "zz", None]), max_size=4))
def test_rewrite_invariants(spark, data, requested):
    events = spark.createDataFrame([(i,) + r for i, r in enumerate(data)], SCHEMA)
    ids = spark.createDataFrame([(r,) for r in requested], "uuid string")
    out = anonymize(events, subject_ids(ids, "uuid"), FIELDS, row_key=["event_id"])
    assert out.schema == events.schema
    got = {r.event_id: r for r in out.collect()}
    assert len(got) == len(data)
    subjects = {r for r in requested if r is not None}
    for i, (uuid, email, meta, flag, tags, attrs, n) in enumerate(data):
        r = got[i]
        assert r.uuid == uuid
        if uuid not in subjects:
            assert (r.email, r.flag, r.tags, r.n) == (email, flag, tags, n)
            assert (None if r.meta is None else tuple(r.meta)) == meta
            assert r.attrs == attrs
            continue
        assert r.email == H(email)
        assert (r.meta is None) == (meta is None)
        if meta is not None:
            assert r.meta.city == H(meta[0])
            assert (r.meta.lat is None) == (meta[1] is None) and (r.meta.lat is None or 0 <= r.meta.lat < 1)
        assert (r.flag is None) == (flag is None)
        assert r.tags == (None if tags is None else [H(t) for t in tags])
        assert r.attrs == (None if attrs is None else {k: H(v) for k, v in attrs.items()})
        assert (r.n is None) == (n is None) and r.n in (None, 0, 1)
