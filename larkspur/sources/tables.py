"""Named Parquet tables below a folder: ``{folder}/{name}.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of a table; later selects and filters are pruned and pushed into it."""
    return spark.read.parquet(table_path(folder, name))


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Total size of a table's files."""
    hpath, fs = _file_system(spark, table_path(folder, name))
    return int(fs.getContentSummary(hpath).getLength())


def path_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of the data files directly inside a folder."""
    hpath, fs = _file_system(spark, path)
    sizes = [int(status.getLen()) for status in fs.listStatus(hpath)
             if not status.getPath().getName().startswith(("_", "."))]
    return sum(sizes), len(sizes)


def table_files(spark: SparkSession, folder: str, name: str) -> list[tuple[str, int, int]]:
    """Path, modification time and size of each data file of a table."""
    hpath, fs = _file_system(spark, table_path(folder, name))
    listed, files = fs.listFiles(hpath, True), []
    while listed.hasNext():
        status = listed.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files.append((status.getPath().toString(), int(status.getModificationTime()),
                          int(status.getLen())))
    return files


def _is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: new Parquet files become new micro-batches.

    A table stored as a directory is watched as it is; a table stored as a single file is
    watched through its parent folder with a file-name filter.  At most one of the limits
    may be given; a micro-batch then takes files up to that count or size (at least one
    file), so a large backlog is worked off in several bounded batches.  Files count as new
    however old their modification time is: by default Spark would ignore those more than a week
    older than the newest one it has seen.
    """
    if max_files_per_trigger and max_bytes_per_trigger:
        raise ValueError("give max_files_per_trigger or max_bytes_per_trigger, not both")
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
