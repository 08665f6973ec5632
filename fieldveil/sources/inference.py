"""Schema inference for JSON text held in a column, as one distributed aggregate.

Each object is parsed to a VARIANT and `schema_of_variant_agg` merges the
per-row schemas with map-side partial aggregation, so inference is a single
pass whose shuffle carries one small schema per task.  The merged schema is
then mapped to the types Spark's own JSON reader would pick: fractional
numbers become double, keys holding conflicting types become string, and keys
that were only ever null become string.  Fields are sorted by name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spark_json_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _spark_json_type(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_spark_json_type(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(T.StringType(), _spark_json_type(dtype.valueType), True)
    if isinstance(dtype, T.DecimalType):
        if dtype.scale == 0:
            return T.LongType() if dtype.precision <= 18 else T.DecimalType(dtype.precision, 0)
        return T.DoubleType()
    if isinstance(dtype, (T.VariantType, T.NullType)):
        return T.StringType()
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return T.LongType()
    if isinstance(dtype, T.FloatType):
        return T.DoubleType()
    return dtype


def _to_ddl(variant_schema: str) -> str:
    text = re.sub(r"\bOBJECT<", "STRUCT<", variant_schema)
    return re.sub(r"\bVOID\b", "VARIANT", text)


def infer_json_schema(df: DataFrame, text_col: str) -> T.StructType:
    """The merged schema of the JSON objects in `df[text_col]` (non-objects ignored)."""
    text = F.col(text_col)
    objects = (df.where(text.rlike(r"^\s*\{"))
                 .select(F.try_parse_json(text).alias("v"))
                 .where(F.col("v").isNotNull()))
    merged = objects.select(F.expr("schema_of_variant_agg(v)").alias("s")).first()
    if merged is None or merged["s"] is None or not merged["s"].startswith("OBJECT"):
        return T.StructType([])
    parsed = T.DataType.fromDDL(_to_ddl(merged["s"]))
    if not isinstance(parsed, T.StructType):
        return T.StructType([])
    return _spark_json_type(parsed)
