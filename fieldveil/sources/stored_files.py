"""Rewriting single files of a stored Parquet dataset, each replaced in one step.

`rewrite_files` finds the files that hold rows to change, writes a new version of each
aside, and moves it over the old one, so no copy of the old rows is left.  Each
file is either old or new at any time.  What is to be done must show in the rows
themselves (they are no longer found once changed); then a run that stopped is made good by
repeating it.  New versions are written to `<root>/_new`, which readers skip and the next
run, or the end of this one, overwrites.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.session import copy_over, replace_files
from fieldveil.sources.line_files import plain_path, written_files, written_parts

STORED_FILE, NUMBER = "_stored_file", "file"
_SIZE = "_stored_size"
_SPLIT_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")


@contextmanager
def unsplit_files(spark: SparkSession, largest: int) -> Iterator[None]:
    """Within this, one task reads the whole of any file of up to `largest` bytes."""
    before = {name: spark.conf.get(name) for name in _SPLIT_SIZES}
    try:
        as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        for name, size in before.items():
            if as_bytes(size) < largest:
                spark.conf.set(name, str(largest))
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


def rewrite_files(spark: SparkSession, root: str, due: Callable[[DataFrame], DataFrame],
                  change: Callable[[DataFrame], DataFrame], *, partitions: tuple[str, ...] = (), fewer: bool = False) -> int:
    """Apply `change` to every stored file in which `due` finds a row; returns the number of files.

    Both get the stored rows and keep their columns.  `partitions` are the columns that folder names give.  Unless
    `fewer` rows are expected, a file whose number of rows would change stops the run before anything is replaced.
    """
    stored = spark.read.parquet(root).withColumn(STORED_FILE, F.col("_metadata.file_path"))
    found = due(stored.withColumn(_SIZE, F.col("_metadata.file_size"))).select(STORED_FILE, _SIZE).distinct()
    sizes = dict(found.orderBy(STORED_FILE).collect())
    if not sizes:
        return 0
    paths = list(sizes)
    numbers = spark.createDataFrame(list(enumerate(paths)), f"{NUMBER} long, {STORED_FILE} string")
    rows = stored.where(F.col(STORED_FILE).isin(paths))
    new = f"{root}/_new"
    changed = change(rows).join(F.broadcast(numbers), STORED_FILE).drop(STORED_FILE, *partitions)
    with unsplit_files(spark, max(sizes.values())):
        changed.write.mode("overwrite").partitionBy(NUMBER).parquet(new)
    if len(written_parts(spark, new)) > len(written_files(spark, new)):
        # `change` has dealt the rows of a file to several tasks.
        changed.repartition(NUMBER).write.mode("overwrite").partitionBy(NUMBER).parquet(new)
    if not fewer:
        before = rows.groupBy(STORED_FILE).count().join(numbers, STORED_FILE)
        after = spark.read.parquet(new).groupBy(NUMBER).agg(F.count("*").alias("new"))
        if differing := before.join(after, NUMBER, "left").where("NOT count <=> new").limit(5).collect():
            raise RuntimeError(f"new versions have other numbers of rows, nothing was replaced: {differing}")
    targets = dict(numbers.select(NUMBER, plain_path(F.col(STORED_FILE))).collect())
    written = written_files(spark, new)
    replace_files(spark, {path: targets[number] for number, path in written.items()})
    # A file without rows left becomes one with columns only; writing it also empties the folder of new versions.
    nothing = rows.drop(STORED_FILE, *partitions).limit(0).coalesce(1).withColumn(NUMBER, F.lit(0))
    nothing.drop(NUMBER).write.mode("overwrite").parquet(new)
    copy_over(spark, new, [targets[number] for number in targets if number not in written])
    return len(paths)
