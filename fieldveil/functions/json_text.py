"""Rewriting values inside JSON text without a schema.

Some columns hold JSON as text (a `context` blob, or a whole raw event line)
whose keys vary from row to row.  Parsing them with `from_json` would need a
schema and would silently drop every key it does not name, so the rewrite runs
as an Arrow-batched pandas UDF using the standard `json` module.  Callers pass
the text only for rows that must change (null for the rest), so unflagged rows
cost nothing and keep their bytes exactly.

Half of a surrogate pair counts as U+FFFD where a text is hashed.

For each path the present value is rewritten by its JSON type: text to its
SHA-256 hex, a number to a keyed draw in [0, 1), a boolean to a keyed random
boolean, arrays element by element, objects value by value, null kept.  Absent
keys stay absent; a path crossing an array applies to every element.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.draws import keyed_uniform_py
from fieldveil.functions.hashing import normalize_encoding, sha256_hex_py


def ship_by_value() -> None:
    """Let Python workers run this package's UDFs without it being installed there.

    The UDF closures are serialized with the package's functions inlined
    (cloudpickle's pickle-by-value), instead of as references to a module the
    executors would have to import.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["fieldveil"])


RESULT_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("changed", T.BooleanType()),
    T.StructField("text", T.StringType()),
])


_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str) -> float:
    raise ValueError(f"not valid JSON: {name}")


#: Starts the text that stands for a number which Python cannot hold, such as 1e999, until it is written again.
NUMBER_TEXT = "\ue000number:"


def _number(kind: type) -> Callable[[str], object]:
    def parsed(digits: str) -> object:
        if len(digits) > 4000 or kind is float and math.isinf(float(digits)):
            return NUMBER_TEXT + digits
        return kind(digits)

    return parsed


def parse_strict(text: str) -> object:
    """json.loads that refuses NaN and Infinity, which JSON does not allow, and keeps numbers of any size."""
    return json.loads(text, parse_constant=_reject_constant, parse_int=_number(int), parse_float=_number(float))


def dump_compact(obj: object) -> str:
    text = json.dumps(obj, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
    if NUMBER_TEXT in text:
        text = re.sub(f'"{NUMBER_TEXT}([-+.0-9eE]+)"', r"\1", text)
    # Half of a surrogate pair cannot be stored as text; as an escape it stays what it was.
    return "".join(f"\\u{ord(c):04x}" if 0xD800 <= ord(c) < 0xE000 else c for c in text) if _HALF_PAIR.search(text) else text


def rewrite_json_value(value: object, label: str, key: str | None, extra: tuple, encoding: str, seed: int) -> object:
    """Replace one parsed JSON value by an unusable value of the same JSON type."""
    if value is None:
        return None
    if isinstance(value, bool):
        return keyed_uniform_py(seed, label, key, extra) >= 0.5
    if isinstance(value, (int, float)) or isinstance(value, str) and value.startswith(NUMBER_TEXT):
        return keyed_uniform_py(seed, label, key, extra)
    if isinstance(value, str):
        return sha256_hex_py(_HALF_PAIR.sub("\ufffd", value), encoding)
    if isinstance(value, list):
        return [rewrite_json_value(v, label, key, extra + (i,), encoding, seed) for i, v in enumerate(value)]
    if isinstance(value, dict):
        return {k: rewrite_json_value(v, f"{label}.{k}", key, extra, encoding, seed) for k, v in value.items()}
    raise TypeError(f"unexpected JSON value of type {type(value).__name__}")


def apply_path(node: object, segments: Sequence[str], label: str, key: str | None, extra: tuple,
               encoding: str, seed: int) -> bool:
    """Rewrite the value at `segments` under `node` in place; True if anything changed."""
    if isinstance(node, list):
        changed = False
        for i, element in enumerate(node):
            changed |= apply_path(element, segments, label, key, extra + (i,), encoding, seed)
        return changed
    if not isinstance(node, dict) or segments[0] not in node:
        return False
    head = segments[0]
    if len(segments) == 1:
        if node[head] is None:
            return False
        node[head] = rewrite_json_value(node[head], label, key, extra, encoding, seed)
        return True
    return apply_path(node[head], segments[1:], label, key, extra, encoding, seed)


def rewrite_document(text: str | None, paths: Sequence[tuple[str, ...]], label_prefix: str, key: str | None,
                     encoding: str, seed: int) -> tuple[bool, bool, str | None]:
    """(ok, changed, new text) for one JSON text.

    ok is False when non-empty text is not valid JSON.  Null or empty text,
    valid JSON that is not an object, and objects holding none of the paths
    come back unchanged (changed False, text None).
    """
    if text is None or text == "":
        return True, False, None
    try:
        obj = parse_strict(text)
    except (ValueError, RecursionError):
        return False, False, None
    if not isinstance(obj, dict):
        return True, False, None
    changed = False
    for segments in paths:
        label = ".".join(((label_prefix,) if label_prefix else ()) + tuple(segments))
        changed |= apply_path(obj, segments, label, key, (), encoding, seed)
    if not changed:
        return True, False, None
    return True, True, dump_compact(obj)


def json_rewrite_column(text: Column, row_key: Column | None, paths: Sequence[Sequence[str]], label_prefix: str,
                        encoding: str = "utf-8", seed: int = 0) -> Column:
    """struct<ok, changed, text> from rewriting `paths` inside the JSON `text` column.

    Pass null text for rows that must stay as they are.
    """
    path_list = [tuple(p) for p in paths]
    codec = normalize_encoding(encoding)
    ship_by_value()

    @F.pandas_udf(RESULT_TYPE)
    def rewrite(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [
            rewrite_document(t, path_list, label_prefix, k, codec, seed)
            for t, k in zip(texts.where(texts.notna(), None), keys.where(keys.notna(), None))
        ]
        return pd.DataFrame(rows, columns=["ok", "changed", "text"])

    key = row_key if row_key is not None else F.lit(None).cast("string")
    return rewrite(text, key)
