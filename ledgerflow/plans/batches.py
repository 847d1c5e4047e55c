"""Stored tables that grow by batches, with one commit for all tables of a batch.

A store is a folder with a folder of Parquet files for each table.  A batch
writes its rows under a name of its own, ``<table>/batch=<name>``, and nothing
that is already there is changed, so what a batch writes is in proportion to
the batch.  Last of all, the batch's name goes into the table ``_commits``, as
one file.  Readers see the rows of committed batches only: a batch that stops
before its commit leaves no trace in any table, and can be run again.

Names of batches sort in the order of their commits, so a table of changes can
be read as the latest row of each key, or as a sum of rows added and removed.
One job at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import exists, remove_folder

COMMITS = "_commits"


class Batch:
    """The tables written by one batch, not visible to readers until it is committed."""

    def __init__(self, store: BatchStore, name: str):
        self.store, self.name, self.folders = store, name, []

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as this batch's part of ``table`` and return them as stored."""
        folder = f"{self.store.root}/{table}/batch={self.name}"
        self.folders.append(folder)
        rows.write.parquet(folder)
        return self.store.spark.read.schema(rows.schema).parquet(folder)


class BatchStore:
    """Tables under ``root``, which may be a new folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        #: Names of the committed batches in order; there is one short row for each.
        self.committed: list[str] = []
        commits = f"{self.root}/{COMMITS}"
        if exists(spark, commits):
            self.committed = sorted(r["batch"] for r in spark.read.schema("batch string").parquet(commits).collect())

    def read(self, table: str, columns: str) -> DataFrame:
        """Committed rows of ``table`` with the name of their ``batch``; ``columns`` gives names and types."""
        schema, path = f"{columns}, batch string", f"{self.root}/{table}"
        if not self.committed or not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).filter(F.col("batch").isin(self.committed))

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """A new batch, committed at the end of the block; after an error its files are removed instead."""
        batch = Batch(self, f"{len(self.committed):08d}-{uuid.uuid4().hex}")
        try:
            yield batch
            self.spark.range(1).select(F.lit(batch.name).alias("batch")).coalesce(1).write.mode("append").parquet(
                f"{self.root}/{COMMITS}")
            self.committed.append(batch.name)
        except BaseException:
            for folder in batch.folders:
                remove_folder(self.spark, folder)
            raise
