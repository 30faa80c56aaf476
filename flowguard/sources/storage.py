"""Files and tables on the cluster's shared storage.

Nothing here overwrites data. Folders are committed with a single rename, so the file system
must support atomic renames, which Spark's own streaming checkpoints also require.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder shared by all executors and deleted on application exit."""
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/flowguard-{purpose}-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet for reuse. Unlike a cache, it survives executor loss."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame of parameters, such as model weights, from one list per column."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_small_table(spark: SparkSession, path: str, **columns: Sequence) -> None:
    create_small_table(spark, **columns).coalesce(1).write.parquet(path)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate in the JVM: one Py4J call per entry would take longer than the listing itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values from subfolders named `column=value`."""
    split_names = (child.partition("=") for child in list_names(spark, folder))
    return [value for key, _, value in split_names if key == column]


def commit_folder(
    spark: SparkSession, folder: str, write_fn: Callable[[str], bool]
) -> bool:
    """Run `write_fn` on a hidden staging path and, if it returns true, rename that to `folder`."""
    staging_dir = _staging_path(folder)
    try:
        should_commit = write_fn(f"{staging_dir}/draft")
        if should_commit:
            _rename(spark, f"{staging_dir}/draft", folder)
        return should_commit
    finally:
        fs, staging_path = _resolve_hadoop_path(spark, staging_dir)
        fs.delete(staging_path, True)


def write_json(spark: SparkSession, location: str, document: dict) -> None:
    """Atomically write a small JSON document to a new file."""
    staging_file = _staging_path(location)
    fs, staging_path = _resolve_hadoop_path(spark, staging_file)
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    _rename(spark, staging_file, location)


def read_json(spark: SparkSession, location: str) -> dict:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowguard-"))
    return sc.getCheckpointDir()


def _staging_path(location: str) -> str:
    """Return a unique sibling path for staging. Spark's readers skip names that begin with '_'."""
    parent, separator, _ = location.rstrip("/").rpartition("/")
    return f"{parent}{separator}_draft-{uuid.uuid4().hex}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
