"""Path and folder utilities for the cluster's shared file system."""

import tempfile
import threading
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a local folder or file system URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    Clusters must configure it in ``spark.checkpoint.dir``. Only local sessions fall back to
    a temporary folder, because data on an executor's local disk is lost with the executor.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="riskloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return join_path(ensure_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if the folder does not exist."""
    file_system, parent = resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(parent) if file_system.exists(parent) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def read_small_text(spark: SparkSession, folder: str) -> str:
    """Read and concatenate a folder's part files on the driver, avoiding the overhead of a Spark job."""
    file_system, parent = resolve_hadoop_path(spark, folder)
    contents = []
    for path in (entry.getPath() for entry in file_system.listStatus(parent)):
        if path.getName().startswith("part-"):
            with closing(file_system.open(path)) as stream:
                contents.append(stream.readAllBytes().decode())
    return "".join(contents)


def list_data_files(spark: SparkSession, table_path: str) -> DataFrame:
    """List the ``path``, ``uri``, ``size`` and ``modified`` time of a table's files without opening them.

    ``uri`` matches ``_metadata.file_path`` in a scan of the table.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    metadata_exprs = ["length AS size", "unix_millis(modificationTime) AS modified"]
    return files_df.selectExpr("path", "_metadata.file_path AS uri", *metadata_exprs)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, join_path(folder, "_SUCCESS"))
