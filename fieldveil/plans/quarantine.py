"""Keeping the quarantine of unreadable lines free of requested users."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.functions.json_text import ship_by_value
from fieldveil.operators.mentions import mentions
from fieldveil.operators.rules import strip_spaces
from fieldveil.plans.raw import event_lines, read_lines
from fieldveil.plans.tables import table
from fieldveil.session import run_dir
from fieldveil.sources.json_lines import CORRUPT
from fieldveil.sources.stored_files import rewrite_files

POSITION = ("source_file", "line_no")
_ESCAPE = re.compile(r"\\\\|(?:\\u[0-9a-fA-F]{4})+")


def decoded(text: str) -> str:
    """JSON text with its \\uXXXX escapes replaced by their characters."""
    def characters(match: re.Match) -> str:
        if match[0] == "\\\\":
            return match[0]
        return bytes.fromhex(match[0].replace("\\u", "")).decode("utf-16-be", "replace")

    return _ESCAPE.sub(characters, text)


def searchable(text: Column) -> Column:
    """Raw JSON text as it is searched: escapes decoded, then lower-cased."""
    ship_by_value()

    @F.pandas_udf("string")
    def decode(texts: pd.Series) -> pd.Series:
        return texts.map(decoded, na_action="ignore")

    escaped = text.contains("\\u")
    return F.lower(F.when(escaped, decode(F.when(escaped, text))).otherwise(text))


def request_marks(requests: DataFrame) -> DataFrame:
    """The user ids and emails of all requests, without spaces around them and lower-cased."""
    return requests.select(F.explode(F.array("uuid", "email")).alias("mark")).select(
        F.lower(strip_spaces(F.col("mark"))).alias("mark")).where("mark != ''").distinct()


def purge(spark: SparkSession, quarantine: str, marks: DataFrame) -> int:
    """Remove from the stored `quarantine` (source_file, line_no, line) each line that contains one of `marks`.

    Only the files that hold such lines are rewritten, each replaced in one step; no copy of the removed lines is kept.
    A purge that stopped is made good by the next.  Returns the number of files rewritten.
    """
    lines = spark.read.parquet(quarantine).select(*POSITION, searchable(F.col("line")).alias("text"))
    named_at = run_dir(spark, "purge")
    mentions(lines, marks).select(*POSITION).distinct().write.parquet(named_at)
    named = spark.read.parquet(named_at)
    return rewrite_files(spark, quarantine, lambda rows: rows.join(named, list(POSITION), "left_semi"),
                         lambda rows: rows.join(named, list(POSITION), "left_anti"), fewer=True)


def purge_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the unreadable landed lines, purge it of those that name a requested user,
    by id or email, and return what is left."""
    quarantine = run_dir(spark, "purge_quarantine")
    bad = read_lines(event_lines(spark, data_dir)).where(F.col(CORRUPT).isNotNull())
    bad.select(*POSITION, F.col(CORRUPT).alias("line")).write.parquet(quarantine)
    purge(spark, quarantine, request_marks(table(spark, data_dir, "erasure_requests")))
    return spark.read.parquet(quarantine)
