"""Field rules: a table of configured paths, validated against the event schema.

Each rule gets one status, the first that applies:

* disabled  - the rule is switched off;
* unknown   - the trimmed path names no column, struct field, array-element
              field or map key of the schema (any key below a JSON text
              column counts as known, since its keys vary by row);
* duplicate - an enabled known rule with a smaller rule_id has the same path;
* absorbed  - another enabled known rule names a parent of it (`card` covers
              `card.last4Digits`);
* ok        - the rule is applied.

Validation is a Spark job over the rules table; the schema contributes a small
list of known paths, built on the driver from metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.operators.paths import known_paths



def strip_spaces(col: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _map_prefixes(schema: T.StructType) -> list[str]:
    """Paths of maps whose values are not structs: one key segment may follow."""
    out: list[str] = []

    def walk(dtype: T.DataType, prefix: str) -> None:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                p = f"{prefix}.{f.name}" if prefix else f.name
                walk(f.dataType, p)
        elif isinstance(dtype, T.MapType) and prefix:
            out.append(prefix + ".")

    walk(schema, "")
    return out


def _is_known(path: Column, schema: T.StructType, json_columns: Sequence[str]) -> Column:
    known = F.coalesce(path.isin(known_paths(schema)), F.lit(False))
    for prefix in _map_prefixes(schema):
        rest = F.substring(path, len(prefix) + 1, 1 << 20)
        known = known | (path.startswith(prefix) & (F.length(rest) > 0) & ~rest.contains("."))
    for col in json_columns:
        known = known | path.startswith(col + ".")
    return known


def validate_field_rules(rules: DataFrame, schema: T.StructType, *, json_columns: Sequence[str] = ("context",)) -> DataFrame:
    """One row per rule: rule_id, path (trimmed) and status."""
    base = rules.select("rule_id", strip_spaces(F.col("field_path")).alias("path"),
                        F.coalesce(F.col("enabled"), F.lit(False)).alias("enabled"))
    base = base.withColumn("known", _is_known(F.col("path"), schema, json_columns))
    live = F.col("enabled") & F.col("known")
    base = base.withColumn(
        "first_live_id", F.min(F.when(live, F.col("rule_id"))).over(Window.partitionBy("path"))
    )
    segments = F.split(F.col("path"), r"\.")
    prefixes = F.when(
        F.size(segments) > 1,
        F.transform(F.sequence(F.lit(1), F.size(segments) - 1), lambda i: F.array_join(F.slice(segments, 1, i), ".")),
    ).otherwise(F.array().cast("array<string>"))
    live_paths = base.where(live).select(F.col("path").alias("parent")).distinct()
    absorbed = (base.select("rule_id", F.explode(prefixes).alias("parent"))
                    .join(live_paths, "parent", "left_semi")
                    .select("rule_id").distinct().withColumn("absorbed", F.lit(True)))
    status = (F.when(~F.col("enabled"), "disabled")
               .when(~F.col("known"), "unknown")
               .when(F.col("first_live_id") < F.col("rule_id"), "duplicate")
               .when(F.col("absorbed"), "absorbed")
               .otherwise("ok"))
    return (base.join(absorbed, "rule_id", "left")
                .select("rule_id", "path", status.alias("status")))


def enabled_rule_paths(rules: DataFrame, schema: T.StructType, *, json_columns: Sequence[str] = ("context",)) -> list[str]:
    """The paths to apply, in rule order; raises if an enabled rule is unknown."""
    checked = validate_field_rules(rules, schema, json_columns=json_columns)
    rows = checked.where(F.col("status").isin("ok", "unknown")).orderBy("rule_id").collect()
    unknown = [r["path"] for r in rows if r["status"] == "unknown"]
    if unknown:
        raise KeyError(f"enabled field rules name unknown paths: {unknown}")
    return [r["path"] for r in rows]
