"""Reading JSON event files from any Hadoop path or glob, with provenance.

* JSON lines: every line of every file under the path is one record.
* Multi-line JSON: every file is one document (an object or an array of
  objects); files are never split.

Each record carries the path of its file (`_metadata.file_path`, attached at
the scan, so it survives joins and is exact even after shuffles).  With a
declared schema the text is parsed by the strict readers of
`fieldveil.sources.json_lines` / `json_documents`, so malformed records come
back with their raw text in `corrupt_record` (or as whole documents) instead
of silently turning into nulls.  Without a schema, Spark's JSON reader infers
one from all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldveil.sources.json_documents import read_json_documents
from fieldveil.sources.json_lines import CORRUPT, parse_json_text


def read_json_files(spark: SparkSession, path: str, schema: T.StructType | None = None, *, multiline: bool = False,
                    provenance: str | None = "filename") -> DataFrame:
    """Records of the JSON files under `path`, plus their file path in `provenance`.

    With a schema: lines give the declared columns and `corrupt_record`;
    documents give the declared columns and `body` (the raw text of a file
    that could not be read, one row for it).  Without one the schema is
    inferred, and `corrupt_record` is there if some record could not be read.
    """
    if schema is None:
        df = spark.read.options(multiLine=multiline, columnNameOfCorruptRecord=CORRUPT, allowSingleQuotes=False,
                                allowNonNumericNumbers=False).json(path)
        if provenance:
            df = df.withColumn(provenance, F.col("_metadata.file_path"))
        return df
    text = spark.read.text(path, wholetext=multiline)
    keep = ()
    if provenance:
        text = text.withColumn(provenance, F.col("_metadata.file_path"))
        keep = (provenance,)
    if multiline:
        return read_json_documents(text, "value", schema, keep=keep)
    return parse_json_text(text, "value", schema, keep=keep)


def drop_malformed(df: DataFrame) -> DataFrame:
    """Only the well-formed records of a strict read (no corrupt-record column)."""
    if CORRUPT in df.columns:
        return df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    if "body" in df.columns and "doc_pos" in df.columns:
        return df.where(F.col("body").isNull()).drop("body", "doc_pos")
    return df
