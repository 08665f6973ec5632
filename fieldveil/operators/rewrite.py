"""Rewrite listed fields on flagged rows, as one projection.

Paths are grouped by their top-level column and each column gets a single
expression: `withField` for struct children (a null struct stays null and no
field is ever created), `transform` where a path crosses an array and
`transform_values` where it enters a map.  The rewrite is wrapped in
`CASE WHEN <flagged>`, so only flagged rows pay for hashing; unflagged rows
keep their values (or, in the literal "null" mode, lose the whole column).

Paths below a JSON text column go through one pandas UDF call per column
(`fieldveil.functions.json_text`); its result also says whether the text was
valid JSON, so callers can quarantine rows whose text could not be rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.json_text import json_rewrite_column
from fieldveil.functions.values import RewriteContext, anonymize_value, check_rewritable, is_falsy
from fieldveil.operators.paths import ResolvedPath, resolve_paths

FLAG = "in_source_ids"
JSON_OK = "_json_ok"


@dataclass
class _Node:
    whole: bool = False
    children: dict[str, "_Node"] = field(default_factory=dict)


def _tree(paths: Iterable[ResolvedPath]) -> dict[str, _Node]:
    roots: dict[str, _Node] = {}
    for p in paths:
        node = roots.setdefault(p.root, _Node())
        for seg in p.inner:
            node = node.children.setdefault(seg, _Node())
        node.whole = True
    return roots


def _rewrite(col: Column, dtype: T.DataType, node: _Node, label: str, extra: tuple[Column, ...],
             ctx: RewriteContext, depth: int, skip_falsy_nested: bool) -> Column:
    if node.whole:
        new = anonymize_value(col, dtype, ctx, label, extra)
        if skip_falsy_nested and depth > 0:
            new = F.when(is_falsy(col, dtype), col).otherwise(new)
        return new
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        return F.transform(col, lambda x, i: _rewrite(x, elem, node, label, extra + (i,), ctx, depth, skip_falsy_nested))
    if isinstance(dtype, T.MapType):
        val = dtype.valueType

        def per_value(k: Column, v: Column) -> Column:
            out = v
            for key, child in node.children.items():
                out = F.when(k == F.lit(key), _rewrite(v, val, child, f"{label}.{key}", extra, ctx, depth + 1,
                                                        skip_falsy_nested)).otherwise(out)
            return out

        return F.transform_values(col, per_value)
    if isinstance(dtype, T.StructType):
        out = col
        for name, child in node.children.items():
            fdt = next(f.dataType for f in dtype.fields if f.name == name)
            out = out.withField(name, _rewrite(col.getField(name), fdt, child, f"{label}.{name}", extra, ctx,
                                               depth + 1, skip_falsy_nested))
        return out
    raise TypeError(f"cannot descend into {label!r} of type {dtype.simpleString()}")


def field_expressions(schema: T.StructType, paths: Sequence[ResolvedPath], flagged: Column, ctx: RewriteContext,
                      unmatched: str = "keep", skip_falsy_nested: bool = False) -> dict[str, Column]:
    """One replacement expression per top-level column touched by a typed path."""
    if unmatched not in ("keep", "null"):
        raise ValueError("unmatched must be 'keep' or 'null'")
    typed = [p for p in paths if p.kind == "typed"]
    for p in typed:
        check_rewritable(p.dtype, p.text)
    exprs: dict[str, Column] = {}
    for root, node in _tree(typed).items():
        dtype = schema[root].dataType
        new = _rewrite(F.col(root), dtype, node, root, (), ctx, 0, skip_falsy_nested)
        exprs[root] = F.when(flagged, new).otherwise(F.col(root)) if unmatched == "keep" else F.when(flagged, new)
    return exprs


def anonymize_fields(df: DataFrame, fields: Iterable[str], *, flag_col: str = FLAG, encoding: str = "utf-8",
                     seed: int = 0, row_key: Column | None = None, unmatched: str = "keep",
                     skip_falsy_nested: bool = False, json_columns: Sequence[str] = ()) -> DataFrame:
    """Anonymize `fields` on rows whose `flag_col` is not null.

    Columns keep their order and types.  Paths below a column named in
    `json_columns` are rewritten inside its JSON text; the result then has an
    extra boolean column `_json_ok`, false on flagged rows whose non-empty text
    is not valid JSON (those rows keep their text and should be quarantined).
    """
    paths = resolve_paths(df.schema, fields, json_columns)
    ctx = RewriteContext(encoding=encoding, seed=seed, row_key=row_key)
    flagged = F.col(flag_col).isNotNull()
    exprs = field_expressions(df.schema, paths, flagged, ctx, unmatched, skip_falsy_nested)

    json_paths: dict[str, list[tuple[str, ...]]] = {}
    for p in paths:
        if p.kind == "json":
            json_paths.setdefault(p.root, []).append(p.inner)
    ok_terms: list[Column] = []
    staged = df
    for root, inner in json_paths.items():
        if root in exprs:
            raise ValueError(f"column {root!r} is listed both whole and by JSON key")
        tmp = f"_json_{root}"
        staged = staged.withColumn(
            tmp, json_rewrite_column(F.when(flagged, F.col(root)),
                                     None if row_key is None else F.when(flagged, row_key), inner, root, encoding, seed)
        )
        ok_terms.append(F.coalesce(F.col(f"{tmp}.ok"), F.lit(True)))
        changed = F.col(f"{tmp}.changed")
        new = F.when(flagged & changed, F.col(f"{tmp}.text")).otherwise(F.col(root))
        exprs[root] = new if unmatched == "keep" else F.when(flagged, new)

    out_cols = [exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns]
    if json_paths:
        ok = ok_terms[0]
        for t in ok_terms[1:]:
            ok = ok & t
        out_cols.append(ok.alias(JSON_OK))
    return staged.select(*out_cols)
