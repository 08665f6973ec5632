"""Which fields a collection of JSON texts holds, found without a schema."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldveil.functions.json_text import ship_by_value

#: Longer texts are told apart by their SHA-256.
LONGEST = 64


class _Object(list):
    """The (key, value) pairs of a JSON object, repeated keys included."""


class _Number(str):
    """What a number was written as: an integer or a fraction."""


def _refuse(constant: str) -> None:
    raise ValueError(f"not valid JSON: {constant}")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(object_pairs_hook=_Object, parse_int=lambda digits: _Number("integer"),
                            parse_float=lambda digits: _Number("fraction"), parse_constant=_refuse)


def json_type(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    kinds = {_Object: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return kinds[type(value)]


def fields_of(text: str, decoder: json.JSONDecoder) -> Iterator[tuple[str, str, str | None]]:
    """(path, JSON type, text of a string) of every value inside a JSON object; nothing for other texts."""
    try:
        top = decoder.decode(text)
    except (ValueError, RecursionError):
        return
    open_values = list(top) if isinstance(top, _Object) else []
    while open_values:
        path, value = open_values.pop()
        yield path, json_type(value), value if type(value) is str else None
        if isinstance(value, _Object):
            open_values.extend((f"{path}.{key}", inner) for key, inner in value)
        elif isinstance(value, list):
            open_values.extend((path, inner) for inner in value)


def _stored(text: str) -> str:
    """Text as Spark can hold it; half of a surrogate pair is kept apart from all others."""
    return text.encode("utf-8", "backslashreplace").decode()


def json_inventory(texts: DataFrame, text: str) -> DataFrame:
    """(path, json_type, occurrences, lines, distinct_texts) of all values inside the JSON objects of a column.

    Keys are joined by dots; elements count at the path of their array.  Texts that are not one JSON object, or nested
    thousands of levels deep, are skipped.  Equal texts are merged in each task first and counted by Spark, so no path has to fit one task.
    """
    ship_by_value()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder()
        for batch in batches:
            occurrences, lines, strings = Counter(), Counter(), set()
            for line in batch.column(0).to_pylist():
                met = Counter()
                for path, kind, value in fields_of(line, decoder):
                    met[path, kind] += 1
                    if value is not None:
                        value = _stored(value)
                        strings.add((path, value if len(value) <= LONGEST else hashlib.sha256(value.encode()).hexdigest() + "+"))
                occurrences.update(met)
                lines.update(met.keys())
            rows = [(path, kind, None, n, lines[path, kind]) for (path, kind), n in occurrences.items()]
            rows += [(path, "string", value, 0, 0) for path, value in strings]
            path, kind, value, n, in_lines = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(map(_stored, path), pa.string()), pa.array(kind, pa.string()), pa.array(value, pa.string()),
                                   pa.array(n, pa.int64()), pa.array(in_lines, pa.int64())],
                                  ["path", "json_type", "value", "occurrences", "lines"])

    found = texts.select(text).where(F.col(text).isNotNull()).mapInArrow(
        counted, "path string, json_type string, value string, occurrences long, lines long")
    sums = [F.sum(c).alias(c) for c in ("occurrences", "lines")]
    return (found.groupBy("path", "json_type", "value").agg(*sums).groupBy("path", "json_type")
            .agg(*sums, F.when(F.col("json_type") == "string", F.count("value")).alias("distinct_texts")))
