"""Schemas of the app-event data model.

`USER_EVENTS` is the typed event table.  `DECLARED_EVENT` is the schema raw
JSON events are read with (no inference): the typed keys of an event object,
with event_ts given as ISO-8601 text.
"""

from __future__ import annotations

from pyspark.sql import types as T

META = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("os", T.StringType()),
    T.StructField("geo", T.StructType([T.StructField("zip", T.StringType()), T.StructField("country", T.StringType())])),
])
CARD = T.StructType([
    T.StructField("last4Digits", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("expiry", T.StringType()),
])
ITEM = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

_FIELDS = {
    "event_id": T.LongType(),
    "uuid": T.StringType(),
    "email": T.StringType(),
    "meta": META,
    "card": CARD,
    "confidence_score": T.DoubleType(),
    "user_initiated": T.BooleanType(),
    "learn_languages": T.ArrayType(T.StringType()),
    "attempts": T.LongType(),
    "items": T.ArrayType(ITEM),
    "attributes": T.MapType(T.StringType(), T.StringType()),
    "context": T.StringType(),
    "event_type": T.StringType(),
    "app_version": T.StringType(),
    "event_ts": T.TimestampType(),
    "received_at": T.TimestampType(),
}

USER_EVENTS = T.StructType([T.StructField(n, t) for n, t in _FIELDS.items()])


def event_schema(*names: str) -> T.StructType:
    """The typed event fields `names`, in the given order."""
    return T.StructType([T.StructField(n, _FIELDS[n]) for n in names])


# Keys of a raw JSON event object that are read with a declared type.
LINE_KEYS = ("event_id", "uuid", "email", "event_type", "event_ts", "meta", "card", "confidence_score",
             "user_initiated", "learn_languages", "attempts", "items", "attributes")
DOCUMENT_KEYS = ("event_id", "uuid", "email", "event_type", "event_ts", "meta", "card", "confidence_score",
                 "user_initiated", "learn_languages", "attempts")

DECLARED_EVENT = event_schema(*LINE_KEYS)

# The seven fields the erasure job anonymizes by default.
SEVEN_FIELDS = ("email", "meta.city", "card.last4Digits", "meta.latitude", "confidence_score", "user_initiated",
                "learn_languages")
