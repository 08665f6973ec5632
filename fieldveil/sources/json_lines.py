"""Reading raw JSON event text under a declared schema, with strict typing.

Raw events arrive as JSON lines.  They are parsed with `from_json` (JVM-side,
one pass, no inference) in PERMISSIVE mode, and a line is *malformed* when

* it is not one JSON object (cut short, an array, a bare value), or
* a declared key holds another JSON type: text where a number or boolean is
  declared, a number, boolean, object or array where text is declared, or an
  integer beyond 64 bits.

Spark's parser already rejects the first group and text-for-number.  It
silently turns a number into text for a string field, so text-declared keys
are read as VARIANT leaves in the same single `from_json` pass: the variant
keeps the JSON type the key really held, which is checked, and the text is
then taken out of it.  Timestamps are declared as text and cast afterwards,
so a number, an unparsable date or a time without a date is also caught.  An
integer beyond 64 bits would pass as a fraction; lines with that many digits in a
row are therefore read once more, with fractions as text.

Malformed rows keep every declared column null and carry their raw text in the
corrupt-record column, so they can be quarantined and never leak into output.
Blank lines (only white space) are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "corrupt_record"
DATE_FIRST = r"^\d{4}-\d{2}-\d{2}"
_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)
_FRACTION = (T.DoubleType, T.FloatType, T.DecimalType)


def _text_schema(dtype: T.DataType) -> T.DataType:
    """The lenient parse-time schema: timestamps and dates read as text."""
    if isinstance(dtype, _TEMPORAL):
        return T.StringType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _text_schema(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_text_schema(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, _text_schema(dtype.valueType), True)
    return dtype


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType,) + _TEMPORAL)


def _has_text(dtype: T.DataType) -> bool:
    if _is_text(dtype):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_text(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_text(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_text(dtype.valueType)
    return False


def _variant_schema(dtype: T.DataType) -> T.DataType:
    """The strict parse-time schema: every text leaf read as a VARIANT, which
    records the JSON type the key really held."""
    if _is_text(dtype):
        return T.VariantType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _variant_schema(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_variant_schema(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, _variant_schema(dtype.valueType), True)
    return dtype


def _any(terms: Sequence[Column]) -> Column:
    if not terms:
        return F.lit(False)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def _typed(col: Column, dtype: T.DataType, variant_leaves: bool) -> tuple[Column, Column]:
    """(value of the declared type, bad) for a parsed value.

    With variant leaves, a text leaf is good when the key held JSON text or
    null; its text is then cast to the declared type (timestamps must parse).
    Without them, text leaves are already text and only timestamps are cast.
    """
    if _is_text(dtype):
        if variant_leaves:
            # Only the check looks at the JSON type; the text is taken out
            # unconditionally, since a row with a wrong type is nulled whole.
            text = F.variant_get(col, "$", "string")
            bad = col.isNotNull() & ~F.schema_of_variant(col).isin("STRING", "VOID")
        else:
            text, bad = col, F.lit(False)
        if isinstance(dtype, _TEMPORAL):
            # A time alone would be taken for one of today.
            value = F.when(text.rlike(DATE_FIRST), text.try_cast(dtype))
            return value, bad | (text.isNotNull() & value.isNull())
        return text, bad
    if not (_has_text(dtype) if variant_leaves else _needs_retype(dtype)):
        return col, F.lit(False)
    if isinstance(dtype, T.StructType):
        parts = [_typed(col.getField(f.name), f.dataType, variant_leaves) for f in dtype.fields]
        value = F.when(col.isNotNull(), F.struct(*[v.alias(f.name) for (v, _), f in zip(parts, dtype.fields)]))
        return value, _any([b for _, b in parts])
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        value = F.transform(col, lambda x: _typed(x, elem, variant_leaves)[0])
        bad = F.coalesce(F.exists(col, lambda x: _typed(x, elem, variant_leaves)[1]), F.lit(False))
        return value, bad
    if isinstance(dtype, T.MapType):
        val = dtype.valueType
        value = F.transform_values(col, lambda k, v: _typed(v, val, variant_leaves)[0])
        bad = F.coalesce(F.exists(F.map_values(col), lambda x: _typed(x, val, variant_leaves)[1]), F.lit(False))
        return value, bad
    return col, F.lit(False)


def _retype(col: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, bad) for a value parsed with the lenient text schema."""
    return _typed(col, dtype, variant_leaves=False)


def _needs_retype(dtype: T.DataType) -> bool:
    if isinstance(dtype, _TEMPORAL):
        return True
    if isinstance(dtype, T.StructType):
        return any(_needs_retype(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _needs_retype(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _needs_retype(dtype.valueType)
    return False


def is_blank(text: Column) -> Column:
    """True for null text or text of only white space."""
    return text.isNull() | text.rlike(r"^\s*$")


def parse_whole(text: Column, schema: T.DataType, *more: T.StructField, **options: str) -> Column:
    """Parse `text` as one JSON value of type `schema`; struct of `r`, the value, and `_end`, null unless all was valid.

    Spark's reader stops after the first value and takes single quotes and NaN.
    The text is therefore read as the value of a key that another key follows.
    Text that closes this wrapper itself, and goes on, gives more keys than two.
    """
    wrapped = F.concat(F.lit('{"r":'), text, F.lit(',"_end":1}'))
    fields = [T.StructField("r", schema), T.StructField("_end", T.IntegerType()), *more]
    parsed = F.from_json(wrapped, T.StructType(fields), {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", **options})
    return F.when(F.size(F.json_object_keys(wrapped)) == 2, parsed)


def _fractions_as_text(dtype: T.DataType) -> T.DataType | None:
    """The part of a type that holds fractions, these read as text; None without any."""
    if isinstance(dtype, _FRACTION):
        return T.StringType()
    if isinstance(dtype, T.StructType):
        fields = [T.StructField(f.name, t) for f in dtype.fields if (t := _fractions_as_text(f.dataType))]
        return T.StructType(fields) if fields else None
    if isinstance(dtype, T.ArrayType):
        inner = _fractions_as_text(dtype.elementType)
        return inner and T.ArrayType(inner)
    if isinstance(dtype, T.MapType):
        inner = _fractions_as_text(dtype.valueType)
        return inner and T.MapType(dtype.keyType, inner)
    return None


def _any_too_long(col: Column, dtype: T.DataType) -> Column:
    """True where some number, given as text, is an integer beyond 64 bits."""
    if isinstance(dtype, T.StructType):
        return _any([F.coalesce(_any_too_long(col.getField(f.name), f.dataType), F.lit(False)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.exists(col, lambda x: F.coalesce(_any_too_long(x, dtype.elementType), F.lit(False)))
    if isinstance(dtype, T.MapType):
        return F.exists(F.map_values(col), lambda x: F.coalesce(_any_too_long(x, dtype.valueType), F.lit(False)))
    return col.rlike(r"^-?\d+$") & col.try_cast("bigint").isNull()


def holds_long_integer(text: Column, schema: T.StructType) -> Column:
    """True where JSON text holds an integer beyond 64 bits at a key declared as a fraction."""
    fractions = _fractions_as_text(schema)
    if fractions is None:
        return F.lit(False)
    found = _any_too_long(F.from_json(text, fractions), fractions)
    return F.when(text.rlike(r"\d{19}"), F.coalesce(found, F.lit(False))).otherwise(False)


def parse_json_text(df: DataFrame, text_col: str, schema: T.StructType, *, keep: Sequence[str] = (),
                    corrupt_col: str = CORRUPT, skip_blank: bool = True, strict_text: bool = True) -> DataFrame:
    """Parse `df[text_col]` (one JSON object per row) into the columns of `schema`.

    Output: `keep` columns, the declared columns, then `corrupt_col`, which is
    null on well-formed rows and holds the raw text on malformed ones (whose
    declared columns are all null).  Blank rows are dropped when `skip_blank`.
    With `strict_text` False, text columns accept any JSON value as its text
    (as for inferred schemas, where a key holding several types is text).
    """
    text = F.col(text_col)
    src = df.where(~is_blank(text)) if skip_blank else df
    strict = strict_text and _has_text(schema)
    leaves = _variant_schema(schema) if strict else _text_schema(schema)
    parsed = parse_whole(text, T.StructType(leaves.fields), T.StructField(corrupt_col, T.StringType()),
                         columnNameOfCorruptRecord=corrupt_col)
    staged = src.select(*[F.col(c) for c in keep], text.alias("_text"), parsed.alias("_p"))

    p = F.col("_p.r")
    typed = [_typed(p.getField(f.name), f.dataType, strict) for f in schema.fields]
    whole = F.col("_p._end").isNotNull() & F.col("_p").getField(corrupt_col).isNull()
    malformed = p.isNull() | ~F.coalesce(whole, F.lit(False)) | _any([b for _, b in typed])
    malformed = malformed | holds_long_integer(F.col("_text"), schema)
    staged = staged.withColumn("_bad", malformed)

    out = [F.col(c) for c in keep]
    for f, (value, _) in zip(schema.fields, typed):
        out.append(F.when(~F.col("_bad"), value).cast(f.dataType).alias(f.name))
    out.append(F.when(F.col("_bad"), F.col("_text")).alias(corrupt_col))
    return staged.select(*out)


def split_malformed(parsed: DataFrame, corrupt_col: str = CORRUPT) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows without the corrupt column, malformed rows)."""
    good = parsed.where(F.col(corrupt_col).isNull()).drop(corrupt_col)
    bad = parsed.where(F.col(corrupt_col).isNotNull())
    return good, bad
