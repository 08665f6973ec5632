"""Finding which texts mention which of many marks (emails, user ids), anywhere in them.

Marks are never collected.  Each is known by one piece of eight bytes, the one that the fewest
marks share (a shorter mark by all its bytes).  A bitmap of fixed size tells the tasks
that read the texts which pieces exist; only texts in which some piece passes it, with
these pieces, go into the join that finds their marks, and what the join finds is
verified.  Wrong passes of the bitmap cost rows in the join, never a mention.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.functions.arrow_text import text_bytes
from fieldveil.functions.json_text import ship_by_value

PIECE = 8
#: Bits of the bitmap, as a power of two.
BITMAP_POWER = 27
#: Bytes of text that are searched at once.
AT_ONCE = 4_000_000


def _bits(codes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITMAP_POWER)


def _pieces(marks: DataFrame) -> DataFrame:
    """(mark, size, code): the piece of each mark that the fewest marks hold, as a number."""
    raw = F.col("mark").cast("binary")
    each = marks.select("mark", F.least(F.octet_length("mark"), F.lit(PIECE)).alias("size"), raw.alias("raw"),
                        F.explode(F.sequence(F.lit(1), F.greatest(F.octet_length("mark") - PIECE + 1, F.lit(1)))).alias("at"))
    each = each.select("mark", "size", F.conv(F.hex(F.substring("raw", F.col("at"), F.lit(PIECE))), 16, -10).cast("long").alias("code"))
    shared = each.groupBy("size", "code").agg(F.count("*").alias("marks"))
    rarest = F.min_by("code", F.struct("marks", "code")).alias("code")
    return each.join(shared, ["size", "code"]).groupBy("mark", "size").agg(rarest)


def _bitmap(pieces: DataFrame) -> np.ndarray:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([_bits(batch.column(0).to_numpy()).view(np.int64)], ["bit"])

    marks = (pieces.select("code").mapInArrow(hashed, "bit long").groupBy(F.shiftright("bit", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), np.uint64)
    bitmap[marks["at"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    return bitmap


def _found(texts: pa.Array, sizes: list[int], bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, size, code) of every piece of the texts that passes the bitmap."""
    data, offsets = text_bytes(texts)
    padded = np.concatenate([data, np.zeros(PIECE, np.uint8)])
    eight = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    rows, lengths, codes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in sizes:
        code = eight >> np.uint64(8 * (PIECE - size))
        bits = _bits(code)
        at = np.flatnonzero(bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1))
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + size <= offsets[row + 1]
        rows.append(row[inside])
        codes.append(code[at[inside]].view(np.int64))
        lengths.append(np.full(len(rows[-1]), size))
    return tuple(map(np.concatenate, (rows, lengths, codes)))


def mentions(texts: DataFrame, marks: DataFrame, text: str = "text") -> DataFrame:
    """Each row of `texts` with each of the marks that its column `text` contains, as `mark`, once for equal rows.

    `marks` has one text column; null and empty ones are left out.  Letters are compared as they are.  The text itself
    is not returned.
    """
    ship_by_value()
    marks = marks.select(F.col(marks.columns[0]).alias("mark")).where("mark != ''").distinct()
    pieces = _pieces(marks)
    sizes = [r[0] for r in pieces.select("size").distinct().orderBy("size").collect()]
    sent = texts.sparkSession.sparkContext.broadcast(_bitmap(pieces))
    keys = [c for c in texts.columns if c != text]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pa.compute.binary_length(batch.column(text)).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // AT_ONCE, prepend=0))
            for start, end in zip([0, *cuts + 1], [*cuts + 1, len(batch)]):
                part = batch.slice(start, end - start)
                row, size, code = _found(part.column(text), sizes, sent.value)
                first = np.unique(np.column_stack([row, size, code]), axis=0)
                taken = part.take(pa.array(first[:, 0]))
                yield pa.record_batch([*taken.columns, pa.array(first[:, 1].astype(np.int32)), pa.array(first[:, 2])],
                                      [*part.schema.names, "_size", "_code"])

    schema = T.StructType([*texts.schema.fields, T.StructField("_size", T.IntegerType()), T.StructField("_code", T.LongType())])
    found = texts.where(F.col(text).isNotNull()).mapInArrow(searched, schema)
    same = (found["_size"] == pieces["size"]) & (found["_code"] == pieces["code"])
    return found.join(pieces, same).where(F.contains(F.col(text), F.col("mark"))).select(*keys, "mark").distinct()
