"""Parquet tables in partitions that are rewritten one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import exists


def stored_buckets(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if exists(spark, path):
        # An explicit schema also reads a folder that holds no data files yet.
        key = ddl.split(" ", 1)[0]
        return spark.read.schema(ddl + ", bucket int").parquet(path).filter(F.col(key).isNotNull())
    return spark.createDataFrame([], ddl + ", bucket int")
