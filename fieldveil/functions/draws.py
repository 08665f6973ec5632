"""Reproducible uniform draws that never look at the value they replace.

A replacement number or boolean must be unrelated to the original.  Drawing it
from `rand()` would make the output change every time a task is retried or a
stage is recomputed after an executor loss, so instead each draw is keyed:

    u = first 13 hex digits of SHA-256("seed|label|row key|index...") / 2**52

`label` is the field path, the row key identifies the record (for example
`event_id`), and array positions or map keys are appended for elements.  The
result is uniform on [0, 1), identical across retries, partitionings and
engines (the same text hashed by any SHA-256 gives the same draw), and needs no
state.  Without a row key, a per-path seeded `rand()` is used instead.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def draw_key(seed: int, label: str, row_key: Column | None, extra: Sequence[Column] = ()) -> Column:
    """The text whose digest gives a draw: seed|label|row key|extra..."""
    parts = [F.lit(str(seed)), F.lit(label)]
    if row_key is not None:
        parts.append(row_key.cast("string"))
    parts.extend(e.cast("string") for e in extra)
    return F.concat_ws("|", *parts)


def keyed_uniform(seed: int, label: str, row_key: Column | None, extra: Sequence[Column] = ()) -> Column:
    """A uniform double in [0, 1) determined by seed, label, row key and extra."""
    if row_key is None:
        # Not reproducible across retries; only for callers without a row key.
        salt = int(hashlib.sha256(f"{seed}|{label}".encode()).hexdigest()[:8], 16)
        return F.rand(salt)
    digest = F.sha2(draw_key(seed, label, row_key, extra), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def keyed_uniform_py(seed: int, label: str, row_key: str | None, extra: Sequence[object] = ()) -> float:
    """The same draw computed in Python (JSON-text rewrites run in pandas UDFs)."""
    if row_key is None:
        return random.random()
    parts = [str(seed), label, str(row_key)]
    parts.extend(str(e) for e in extra)
    digest = hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()
    return int(digest[:13], 16) / TWO_POW_52


def row_key_column(columns: Sequence[str] | None) -> Column | None:
    """One text column identifying a row, built from the given key columns."""
    if not columns:
        return None
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])
