"""Text digests: the unsalted SHA-256 hex of a string's bytes in a chosen encoding.

Equal texts give equal digests, so joins on anonymized ids still line up. The
digest is pseudonymization, not irreversible anonymization: short or guessable
values (four card digits, known emails) can be recovered by trying candidates.
"""

from __future__ import annotations

import codecs
import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python codec name -> how Spark produces the same bytes.  Spark's `encode`
# knows only a few charsets under its own names, and its "UTF-16" writes a
# big-endian byte-order mark while Python's writes the platform (little-endian)
# one, so the plain UTF-16 case is built as BOM FF FE + UTF-16LE code units.
_SPARK_CHARSETS = {
    "utf-8": ("UTF-8", None),
    "ascii": ("US-ASCII", None),
    "latin-1": ("ISO-8859-1", None),
    "iso8859-1": ("ISO-8859-1", None),
    "utf-16-le": ("UTF-16LE", None),
    "utf-16-be": ("UTF-16BE", None),
    "utf-16": ("UTF-16LE", b"\xff\xfe"),
}


def normalize_encoding(encoding: str) -> str:
    """Canonical Python codec name, refusing encodings Spark cannot reproduce."""
    name = codecs.lookup(encoding).name
    if name not in _SPARK_CHARSETS:
        raise ValueError(
            f"encoding {encoding!r} is not supported for hashing; "
            f"use one of {sorted(_SPARK_CHARSETS)}"
        )
    return name


def text_bytes(column: Column, encoding: str = "utf-8") -> Column:
    """The bytes of a string column in `encoding` (a Python codec name)."""
    charset, bom = _SPARK_CHARSETS[normalize_encoding(encoding)]
    if charset == "UTF-8":
        return column
    encoded = F.encode(column, charset)
    if bom is not None:
        encoded = F.concat(F.lit(bytearray(bom)), encoded)
    return encoded


def sha256_hex(column: Column, encoding: str = "utf-8") -> Column:
    """Lowercase hex SHA-256 of the text in `encoding`; null stays null."""
    return F.sha2(text_bytes(column, encoding), 256)


def sha256_hex_py(text: str, encoding: str = "utf-8") -> str:
    """The same digest computed in Python, used inside JSON-text rewrites."""
    return hashlib.sha256(text.encode(normalize_encoding(encoding))).hexdigest()
