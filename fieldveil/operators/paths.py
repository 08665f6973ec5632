"""Field paths: dot-separated names pointing into a nested event schema.

A path names a top-level column (`email`), a struct field at any depth
(`meta.geo.zip`), a field of every element of an array of structs
(`items.sku`), a key of a map (`attributes.referrer`), or a key inside a
column that holds JSON text (`context.device.ad_id`).  Names are matched
exactly: case counts, nothing is guessed.

Before any data is touched the list is normalized (surrounding spaces removed,
repeats dropped, children dropped when a parent is listed) and every path is
resolved against the schema, so a misspelled path fails on the driver instead
of silently leaving a field in clear text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ResolvedPath:
    """A path checked against a schema.

    kind is "typed" for paths inside Spark types, "json" for paths below a
    JSON text column (root holds the column, inner the key path in the text).
    """

    text: str
    segments: tuple[str, ...]
    kind: str
    dtype: T.DataType | None

    @property
    def root(self) -> str:
        return self.segments[0]

    @property
    def inner(self) -> tuple[str, ...]:
        return self.segments[1:]


def split_path(path: str) -> tuple[str, ...]:
    text = path.strip()
    if not text:
        raise ValueError("empty field path")
    segments = tuple(text.split("."))
    if any(s == "" for s in segments):
        raise ValueError(f"malformed field path {path!r}")
    return segments


def normalize_paths(paths: Iterable[str]) -> list[str]:
    """Trim, drop repeats (first kept) and drop paths whose parent is listed."""
    seen: list[tuple[str, ...]] = []
    for p in paths:
        segs = split_path(p)
        if segs not in seen:
            seen.append(segs)
    kept = [
        s for s in seen
        if not any(len(o) < len(s) and s[: len(o)] == o for o in seen)
    ]
    return [".".join(s) for s in kept]


def _field(struct: T.StructType, name: str) -> T.StructField | None:
    for f in struct.fields:
        if f.name == name:
            return f
    return None


def resolve_path(schema: T.StructType, path: str, json_columns: Sequence[str] = ()) -> ResolvedPath:
    """Resolve `path` against `schema`, raising KeyError when it names nothing."""
    segments = split_path(path)
    top = _field(schema, segments[0])
    if top is None:
        raise KeyError(f"unknown field path {path!r}: no column {segments[0]!r}")
    if len(segments) > 1 and segments[0] in json_columns:
        if not isinstance(top.dataType, T.StringType):
            raise TypeError(f"JSON column {segments[0]!r} must be text, not {top.dataType.simpleString()}")
        return ResolvedPath(".".join(segments), segments, "json", None)
    dtype: T.DataType = top.dataType
    for seg in segments[1:]:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            f = _field(dtype, seg)
            if f is None:
                raise KeyError(f"unknown field path {path!r}: no field {seg!r}")
            dtype = f.dataType
        elif isinstance(dtype, T.MapType):
            dtype = dtype.valueType
        else:
            raise KeyError(f"unknown field path {path!r}: {seg!r} is below a {dtype.simpleString()}")
    return ResolvedPath(".".join(segments), segments, "typed", dtype)


def resolve_paths(schema: T.StructType, paths: Iterable[str], json_columns: Sequence[str] = ()) -> list[ResolvedPath]:
    """Normalize then resolve a path list; raises before any data is read."""
    return [resolve_path(schema, p, json_columns) for p in normalize_paths(paths)]


def known_paths(schema: T.StructType) -> list[str]:
    """Every path naming a column, or a struct field at any depth, including
    fields of array elements.  Map keys and JSON keys are open-ended and are
    not listed; see `is_known_path`."""
    out: list[str] = []

    def walk(dtype: T.DataType, prefix: str) -> None:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                p = f"{prefix}.{f.name}" if prefix else f.name
                out.append(p)
                walk(f.dataType, p)

    walk(schema, "")
    return out


def is_known_path(schema: T.StructType, path: str, json_columns: Sequence[str] = ()) -> bool:
    try:
        resolve_path(schema, path, json_columns)
        return True
    except (KeyError, ValueError, TypeError):
        return False
