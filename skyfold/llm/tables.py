"""Reading tables and writing intermediate results to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.session import run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The copy cuts the lineage: later steps, and tasks repeated after an executor is lost,
    read the files instead of computing the rows again.
    """
    spark = df.sparkSession
    path = run_dir(spark, name).rstrip("/") + "/rows"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the ``used`` ones under numbered names, and a selection that undoes it.

    Operators that return all columns of their input can then add their own without a clash.
    """
    names = [c if c in used else f"_own{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]
