"""Previews of rewritten data for a person to inspect, and flat projections.

`preview_examples` picks, per target field, the rows of subjects with the
smallest distinct keys where that field is not null.  All fields share one scan:
rows are reduced to one for each field and key before they are ranked, and each
task keeps its first n of a field only, so neither repeated keys nor a user with
very many rows can fill the preview or reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.operators.rewrite import FLAG


def first_examples(flagged: DataFrame, fields: Sequence[str], key_col: str, id_col: str, n: int,
                   flag_col: str = FLAG, also: Sequence[str] = ()) -> DataFrame:
    """(field, key, row, rank): for each place in `fields` the n smallest keys, `row` holding the id, the value and `also`."""
    present = F.array_compact(F.array(*[
        F.when(F.col(f).isNotNull(), F.struct(F.lit(i).alias("field"), F.col(f).cast("string").alias("value")))
        for i, f in enumerate(fields)]))
    more = {f"also_{i}": F.col(c) for i, c in enumerate(also)}
    examples = (flagged.where(F.col(flag_col).isNotNull())
                .select(F.col(key_col).alias("key"), F.col(id_col).alias("id"), *[c.alias(name) for name, c in more.items()],
                        F.explode(present).alias("example"))
                .groupBy(F.col("example.field").alias("field"), "key")
                .agg(F.min(F.struct("id", "example.value", *more)).alias("row")))
    by_key = Window.partitionBy("field").orderBy("key")
    return examples.withColumn("rank", F.row_number().over(by_key)).where(F.col("rank") <= n)


def preview_examples(flagged: DataFrame, fields: Sequence[str], *, key_col: str = "event_id", id_col: str = "uuid",
                     n: int = 5, flag_col: str = FLAG, also: Sequence[str] = (), values: bool = False) -> DataFrame:
    """One row per (field, key) for the n smallest distinct keys of flagged rows
    whose field is not null (a null parent counts as null): field, key, id.

    With `values` the field's value follows as text, then the columns `also`.  Where rows
    repeat a key, the one with the smallest id is shown.
    """
    fields = list(dict.fromkeys(fields))
    schema = T.StructType([T.StructField("field", T.StringType(), False),
                           T.StructField("key", flagged.schema[key_col].dataType),
                           T.StructField("id", flagged.schema[id_col].dataType), T.StructField("value", T.StringType()),
                           *[T.StructField(c, flagged.schema[c].dataType) for c in also]])
    found = first_examples(flagged, fields, key_col, id_col, n, flag_col, also).collect() if fields else []
    rows = [(fields[r["field"]], r["key"], *r["row"]) for r in sorted(found, key=lambda r: (r["field"], r["rank"]))]
    # Renamed by place, as key and id may be the same column.
    shown = flagged.sparkSession.createDataFrame(rows, schema).toDF("field", key_col, id_col, "value", *also)
    return shown if values else shown.drop("value")


def project_paths(df: DataFrame, fields: Sequence[str], *, keep: Sequence[str] = ("event_id", "uuid"),
                  flag_col: str | None = FLAG) -> DataFrame:
    """Flat columns for nested paths (dots become underscores), on flagged rows."""
    src = df.where(F.col(flag_col).isNotNull()) if flag_col else df
    cols = [F.col(c) for c in keep] + [F.col(p).alias(p.replace(".", "_")) for p in fields]
    return src.select(*cols)
