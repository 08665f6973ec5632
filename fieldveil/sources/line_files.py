"""Text files whose lines keep their place: reading lines with their numbers, and writing files line by line.

A file is read in blocks by several tasks.  The number of a line is its place in its
block plus the lines of the blocks before, which are counted first (without
reading text into rows), so no file has to pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldveil.session import path_exists, replace_files

PATH, LINE_NO, LINE, FILE = "path", "line_no", "line", "file"
#: Files that one task writes, on average.
FILES_A_TASK = 50
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def plain_path(path: Column) -> Column:
    """A file's path as its owner writes it; Spark gives it with some characters escaped, as in URLs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def text_lines(spark: SparkSession, folder: str, *, recursive: bool = True) -> DataFrame:
    """The lines (value) of all text files under `folder`, each ending with a line feed.

    Listing takes a task for each folder unless told otherwise, which takes longer than reading where each holds a few lines.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.text(folder, lineSep="\n", recursiveFileLookup=recursive)
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def numbered_lines(spark: SparkSession, root: str, only: Sequence[str] | None = None) -> DataFrame:
    """(path, line_no, line) of every line of the files under `root`, or of those in `only`.

    Lines end with a line feed; a carriage return before it belongs to the line.  Folders that start with `_` are left out.
    """
    lines = text_lines(spark, root).select(
        F.col("_metadata.file_path").alias(PATH), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias(LINE))
    if only is not None:
        lines = lines.where(F.col(PATH).isin(list(only)))
    blocks = lines.groupBy(PATH, "block").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy(PATH).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(PATH, "block", "first", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return lines.join(blocks, [PATH, "block"]).select(
        PATH, (F.col("at") - F.col("first") + F.col("before") + 1).alias(LINE_NO), LINE)


def write_line_files(lines: DataFrame, folder: str, files: int, *more: str) -> None:
    """Write `lines` (file, line_no, line) to one text file per number `file`, in order of `line_no`.

    The file lies in the folder `file=N`, below one folder for each column in `more`.  A file is written by one task, in
    a stream; its lines are sorted on disk where memory is short.  `files` is their number, which sets that of the tasks:
    opening a small file takes longer than filling it, and tasks sized by their bytes would open thousands each.
    """
    order = [*more, FILE, LINE_NO]
    (lines.repartition(-(-files // FILES_A_TASK), FILE).sortWithinPartitions(*order).select(*more, FILE, LINE)
     .write.partitionBy(*more, FILE).option("lineSep", "\n").text(folder))


def written_parts(spark: SparkSession, folder: str) -> list[str]:
    """The files in the folders `file=N` of `folder`."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{FILE}=*/part-*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().toString() for status in found or []]


def written_files(spark: SparkSession, folder: str) -> dict[int, str]:
    """The file that `write_line_files` wrote for each number, as far as it is still there."""
    paths = written_parts(spark, folder)
    return {int(path.rsplit("/", 2)[1].split("=")[1]): path for path in paths}


def put_in_place(spark: SparkSession, folder: str, targets: dict[int, str]) -> int:
    """Move every file still in `folder` over its target; repeated after a stop, it does what was left."""
    waiting = written_files(spark, folder)
    replace_files(spark, {path: targets[number] for number, path in waiting.items()})
    return len(waiting)
