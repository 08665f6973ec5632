"""Session-level helpers: where jobs write, and file-system operations on any Hadoop URI.

Jobs that write (outputs, quarantines, staging folders, progress markers) put
them under the shared folder the cluster names in `spark.checkpoint.dir`.  The
setting is read from the session; only a local-mode session without one gets
a fresh temporary folder, so tests and laptops work while a cluster job never
writes to a machine-local path.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("fieldveil")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs")
    folder = tempfile.mkdtemp(prefix="fieldveil-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/fieldveil-runs/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder (atomic on HDFS and local disks, not on object stores)."""
    fs, s, jvm = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def replace_files(spark: SparkSession, moves: Mapping[str, str], at_once: int = 16) -> None:
    """Rename each file to its target, over the file that is there (one step on HDFS, not on object stores)."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    if not moves:
        return
    fs, _, _ = _fs(spark, next(iter(moves)))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    # Each part of a Java name takes a call to find, so the class is looked up once for all files.
    path_of = jvm.org.apache.hadoop.fs.Path
    # A file context starts some 16 shell commands to replace one file on a local disk; its raw file system starts none.
    local = is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem")
    raw = fs.getRawFileSystem() if local else None

    def replaced_locally(source, target) -> bool:
        """Checksums go first: if a run stops between the two, the next one still finds the file to move."""
        sums = fs.getChecksumFile(source)
        return raw.exists(sums) and raw.rename(sums, fs.getChecksumFile(target)) and raw.rename(source, target)

    def move(pair: tuple[str, str]) -> None:
        source, target = map(path_of, pair)
        if not fs.exists(target) and fs.rename(source, target):
            return
        if not (local and replaced_locally(source, target)):
            context.rename(source, target, overwrite)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda folder: fs.mkdirs(path_of(folder)), {target.rsplit("/", 1)[0] for target in moves.values()}))
        list(pool.map(move, moves.items()))


def copy_over(spark: SparkSession, folder: str, targets: Sequence[str]) -> None:
    """Put the content of the one data file in `folder` into each of `targets`."""
    if not targets:
        return
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source = next(path for path in list_files(spark, folder) if path.rsplit("/", 1)[1].startswith("part-"))
    fs, path, _ = _fs(spark, source)
    for target in targets:
        jvm.org.apache.hadoop.fs.FileUtil.copy(fs, path, fs, jvm.org.apache.hadoop.fs.Path(target), False, True, conf)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; only for folders from `run_dir` that the same run has filled."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file durably (overwriting), used as a progress marker."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty if it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly under `path` ending with `suffix`."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p)
                  if st.isFile() and st.getPath().getName().endswith(suffix))


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a dataset, or an empty frame with `schema` when nothing was written."""
    if path_exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)


@contextmanager
def timed(step: str) -> Iterator[dict]:
    """Log the elapsed seconds of a step; the dict receives 'seconds'."""
    box: dict = {}
    start = time.perf_counter()
    try:
        yield box
    finally:
        box["seconds"] = time.perf_counter() - start
        log.info("%s took %.3f s", step, box["seconds"])
