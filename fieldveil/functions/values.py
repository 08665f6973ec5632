"""Type-directed replacement of a column's values by unusable values of the same type.

The rewrite is decided once, on the driver, from the column's Spark type, and
produces a single native expression, so it stays inside whole-stage code
generation and never leaves the JVM:

* text          -> lowercase hex SHA-256 of its bytes in the configured encoding
* float/double  -> a uniform draw in [0, 1)
* integer types -> 0 or 1 with equal odds
* boolean       -> true or false with equal odds
* array         -> every element rewritten, length, order and null elements kept
* struct        -> every field rewritten, names and null fields kept
* map           -> every value rewritten, keys kept
* null          -> null, at any depth

Any other type (decimal, date, timestamp, binary, ...) is refused with a
TypeError naming the path, before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.draws import keyed_uniform
from fieldveil.functions.hashing import normalize_encoding, sha256_hex

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class RewriteContext:
    """Settings shared by every value rewrite of one job.

    row_key: non-null text column identifying the record; keys the draws.
    seed:    mixed into every draw, so two jobs can produce independent values.
    """

    encoding: str = "utf-8"
    seed: int = 0
    row_key: Column | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "encoding", normalize_encoding(self.encoding))


def check_rewritable(dtype: T.DataType, path: str) -> None:
    """Raise TypeError when some value under `dtype` has no rewrite rule."""
    if isinstance(dtype, (T.StringType, T.FloatType, T.DoubleType, T.BooleanType, T.NullType) + _INTEGRAL):
        return
    if isinstance(dtype, T.ArrayType):
        check_rewritable(dtype.elementType, path + "[]")
        return
    if isinstance(dtype, T.MapType):
        check_rewritable(dtype.valueType, path + "{}")
        return
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            check_rewritable(f.dataType, f"{path}.{f.name}")
        return
    raise TypeError(f"cannot anonymize {path!r}: unsupported type {dtype.simpleString()}")


def anonymize_value(column: Column, dtype: T.DataType, ctx: RewriteContext, label: str,
                    extra: tuple[Column, ...] = ()) -> Column:
    """Expression replacing every non-null value of `column` (of type `dtype`).

    `label` is the field path, used to key draws; `extra` holds the array
    indexes and map keys that lead from the row to this value.
    """
    if isinstance(dtype, T.StringType):
        return sha256_hex(column, ctx.encoding)
    if isinstance(dtype, T.NullType):
        return column
    if isinstance(dtype, (T.DoubleType, T.FloatType)) or isinstance(dtype, _INTEGRAL) or isinstance(dtype, T.BooleanType):
        u = keyed_uniform(ctx.seed, label, ctx.row_key, extra)
        if isinstance(dtype, T.DoubleType):
            drawn = u
        elif isinstance(dtype, T.FloatType):
            # 24 bits, so that rounding to float can never reach 1.0
            drawn = (F.floor(u * 16777216.0) / 16777216.0).cast("float")
        elif isinstance(dtype, T.BooleanType):
            drawn = u >= 0.5
        else:
            drawn = (u >= 0.5).cast(dtype)
        return F.when(column.isNotNull(), drawn)
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        return F.transform(
            column, lambda x, i: anonymize_value(x, elem, ctx, label, extra + (i,))
        )
    if isinstance(dtype, T.MapType):
        val = dtype.valueType
        return F.transform_values(
            column, lambda k, v: anonymize_value(v, val, ctx, label, extra + (k,))
        )
    if isinstance(dtype, T.StructType):
        fields = [
            anonymize_value(column.getField(f.name), f.dataType, ctx, f"{label}.{f.name}", extra).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(column.isNotNull(), F.struct(*fields))
    raise TypeError(f"cannot anonymize {label!r}: unsupported type {dtype.simpleString()}")


def is_falsy(column: Column, dtype: T.DataType) -> Column:
    """True where a value is empty or zero: "", 0, 0.0, false, [] or an empty map."""
    if isinstance(dtype, T.StringType):
        return column == F.lit("")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType) + _INTEGRAL):
        return column == F.lit(0)
    if isinstance(dtype, T.BooleanType):
        return ~column
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return F.size(column) == F.lit(0)
    return F.lit(False)
