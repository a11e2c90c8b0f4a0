"""Tables of very many small folders, one for each value of an integer key.

On a mounted file system Hadoop starts a process for every file that it creates, to set its
permissions, and Spark moves finished folders one after the other.  There, Spark's tasks write and
read the files with Arrow; folders in other stores are left to Spark's own writer and reader.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.sources.sinks import read_written, replace_partitions

BATCH_ROWS = 10_000  # rows of small files that are handed to Spark together


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as a path of the operating system; None in stores that are not mounted."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def replace_folders(rows: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` to a folder ``key=value`` for each value, in place of what such a folder held.

    A folder holds one file, which appears when it is complete.  Other folders stay.
    """
    root = mounted_path(rows.sparkSession, path)
    if root is None:
        replace_partitions(rows.repartition(key), key, path)
        return

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished, value, writer = f"_{uuid.uuid4().hex}", None, None  # readers skip names with '_'

        def finish() -> None:
            writer.close()
            os.replace(f"{root}/{key}={value}/{unfinished}", f"{root}/{key}={value}/rows.parquet")

        for batch in batches:
            keys, rest = batch[key].to_numpy(), batch.drop_columns([key])
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if writer is None or keys[start] != value:
                    if writer is not None:
                        finish()
                    value = keys[start]
                    os.makedirs(f"{root}/{key}={value}", exist_ok=True)
                    writer = pq.ParquetWriter(f"{root}/{key}={value}/{unfinished}", rest.schema)
                writer.write_batch(rest.slice(start, end - start))
        if writer is not None:
            finish()
        yield from ()

    ordered = rows.where(F.col(key).isNotNull()).repartition(key).sortWithinPartitions(key)
    ordered.mapInArrow(write, f"{key} bigint").write.format("noop").mode("overwrite").save()


def read_folders(spark: SparkSession, key: str, path: str, schema: str) -> DataFrame:
    """``key`` and the columns of ``schema`` from all folders; names that start with ``_`` or ``.`` are skipped."""
    root, whole = mounted_path(spark, path), f"{key} bigint, {schema}"
    if root is None:
        return read_written(spark, path, whole)
    columns = spark.createDataFrame([], schema).columns

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for value in batch[key].to_pylist():
                folder = f"{root}/{key}={value}"
                for name in os.listdir(folder):
                    if name[0] not in "_.":
                        with pq.ParquetFile(f"{folder}/{name}") as file:
                            for part in file.iter_batches(BATCH_ROWS, columns=columns, use_threads=False):
                                keys = pa.array(np.full(len(part), value, np.int64))
                                yield pa.Table.from_arrays([keys, *(part[c] for c in columns)], [key, *columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in tables(batches):
            held.append(table)
            size += len(table)
            if size >= BATCH_ROWS:
                yield from pa.concat_tables(held).combine_chunks().to_batches()
                held, size = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches()

    names = os.listdir(root) if os.path.isdir(root) else []
    values = [(int(name.removeprefix(f"{key}=")),) for name in names if name.startswith(f"{key}=")]
    return spark.createDataFrame(values, f"{key} bigint").mapInArrow(read, whole)
