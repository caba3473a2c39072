"""Where results are stored, and how partitions are written and found.

Results live under a shared folder that every executor can reach: the
session setting ``spark.duesledger.output.dir``, else the cluster's
``spark.checkpoint.dir``. Only a local session without either gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_SETTING = "spark.duesledger.output.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for results and checkpoints of this session."""
    for key in (OUTPUT_SETTING, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {OUTPUT_SETTING} or spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="duesledger-")
    spark.conf.set(OUTPUT_SETTING, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets one under the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or os.path.join(shared_folder(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def store_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    For a result that several later steps read: it is computed once, its
    lineage is cut, every executor can read it, and Spark knows its size when
    it plans a join. Each call writes a folder of its own.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def result_folder(spark: SparkSession, src: str, name: str) -> str:
    """Folder of one stored result, kept apart per input export.

    The export is named by its folder name and a digest of its full path, so
    two exports in folders of the same name never share results.
    """
    path = os.path.normpath(src)
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    tag = f"{os.path.basename(path) or 'input'}-{digest}"
    return os.path.join(shared_folder(spark), "duesledger", tag, name)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path, hadoop_path.getFileSystem(conf)


def files_under(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of every file under ``path``, by its path."""
    root, fs = _hadoop_path(spark, path)
    found, pending = {}, [root]
    while pending:
        for status in fs.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                found[status.getPath().toString()] = f"{status.getLen()}-{status.getModificationTime()}"
    return found


def export_state(spark: SparkSession, src: str) -> str:
    """A digest of the names, sizes and times of the files in ``src``: another one after a new export."""
    return hashlib.sha1(repr(sorted(files_under(spark, src).items())).encode("utf-8")).hexdigest()[:10]


def stream_folder(spark: SparkSession, folder: str, files: dict[str, str]) -> str:
    """Where a stream over ``files`` (see :func:`files_under`) keeps its state, under ``folder``.

    A stream reads each path once. So its state goes on while files are only added,
    and a new state is begun when one that it has read was replaced or removed.
    """
    recorded = latest_version(spark, f"{folder}/inputs")
    known = spark.read.schema("state string, file string, stamp string").json(recorded).collect() if recorded else []
    goes_on = known and all(files.get(row["file"]) == row["stamp"] for row in known)
    state = known[0]["state"] if goes_on else f"state-{uuid.uuid4().hex[:8]}"
    if len(known) != len(files) or not goes_on:
        rows = [(state, file, stamp) for file, stamp in files.items()]
        spark.createDataFrame(rows, "state string, file string, stamp string").coalesce(1).write.json(new_version(f"{folder}/inputs"))
    return f"{folder}/{state}"


def new_version(path: str) -> str:
    """A fresh folder under ``path`` for one complete result. Earlier results stay readable while it is written."""
    return os.path.join(path, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest folder under ``path`` (:func:`new_version`) whose writing was finished, if there is one."""
    hadoop_path, fs = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hadoop_path)), reverse=True)
    complete = (n for n in names if n.startswith("version-") and path_exists(spark, os.path.join(path, n, "_SUCCESS")))
    return next((os.path.join(path, n) for n in complete), None)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def partition_values(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values of partition column ``key`` present directly under ``root`` (a directory listing)."""
    hadoop_path, fs = _hadoop_path(spark, root)
    if not fs.exists(hadoop_path):
        return []
    prefix = f"{key}="
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def partition_path(root: str, **values: object) -> str:
    return os.path.join(root, *[f"{k}={v}" for k, v in values.items()])


def write_partitions(df: DataFrame, path: str, by: tuple[str, ...] = ("year", "period"), fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    Partitions are committed when the job commits, so a stopped job leaves
    earlier partitions untouched and none half-written.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.partitionBy(*by).format(fmt).save(path)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    # Partition columns come last in a partitioned read; restore the declared order.
    return reader.load(path).select(*schema.fieldNames())
