"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.session import remove_dir, run_dir


#: Rows that Python workers get at once; 64 MB of long texts would otherwise be held several times over.
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whether a query's shuffle files go as soon as it ends; nobody reads them once the result is stored.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The new folder that `stored` made for each frame it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never makes them repeat what came before.
    """
    path = run_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in (ROWS_AT_ONCE, FREE_SHUFFLES)}
    conf.set(ROWS_AT_ONCE, str(rows_at_once or before[ROWS_AT_ONCE]))
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[result] = path
    return result


def free(*frames: DataFrame) -> None:
    """Remove the files of frames that `stored` returned, once no later step reads them."""
    for frame in frames:
        remove_dir(frame.sparkSession, _folders.pop(frame))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """All columns of `docs` as the one struct `row`, so that helper columns cannot clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]).alias("row"))


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a row's id and text: equal for repeated rows, defined for a null id."""
    return F.xxhash64(doc_id, text)


def unpacked(df: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of `docs` again, those named in `changed` replaced."""
    return df.select(*[changed.get(c, F.col("row").getField(c)).cast(docs.schema[c].dataType).alias(c)
                       for c in docs.columns])
