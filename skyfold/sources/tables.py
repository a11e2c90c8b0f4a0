"""Reading the project's tables, as batch DataFrames or as streams."""

from __future__ import annotations

import glob

from pyspark.sql import DataFrame, SparkSession

from skyfold import schemas
from skyfold.session import run_dir


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (a ``.parquet`` file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _stream_glob(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a glob; a single file becomes a one-file glob."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(target) and fs.getFileStatus(target).isFile():
        head, tail = path.rsplit("/", 1)
        return f"{head}/{glob.escape(tail[:-1])}[{tail[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored at ``path`` (file, folder or glob) as a stream of its files.

    Each new file is one unit of arrival; ``max_files_per_trigger`` bounds how much a
    micro-batch takes, which bounds the size of each state-function call.
    """
    reader = spark.readStream.format(fmt).schema(schemas.BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_stream_glob(spark, path))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back, so that it is computed once."""
    path = f"{run_dir(df.sparkSession, name).rstrip('/')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
