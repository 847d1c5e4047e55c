"""Batch jobs that store and maintain ledger tables over a folder of tables.

Each function takes ``(spark, tables_dir)`` and writes under a fresh folder of
the session's shared work folder.  The incremental ones replay the stored
tables as the batches they would arrive in (files by modification time, rows
by UTC day) through the library's incremental operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import utc_day
from ledgerflow.operators import ledger as L
from ledgerflow.plans import incremental as I
from ledgerflow.plans import staged as S
from ledgerflow.session import new_folder, table
from ledgerflow.sinks.writers import write_parquet


def _files(spark, tables_dir):
    return table(spark, tables_dir, "blk_files")


def decode_block_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step one: decode all block files once, write the three tables (never overwriting)."""
    out = new_folder(spark, "ledger")
    S.run_decode(spark, _files(spark, tables_dir).select("path", "content"), out)
    return S.step_table(spark, out, "decode", "transactions")


def staged_ledger_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_folder(spark, "ledger")
    return S.run_staged(spark, _files(spark, tables_dir).select("path", "content"), out)


def fused_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.fused_ledger(spark, _files(spark, tables_dir).select("path", "content"))["addrs"]


def _in_order_of_arrival(files: DataFrame, parts: int) -> list[DataFrame]:
    """Files in ``parts`` batches by modification time."""
    cuts = [k / parts for k in range(1, parts)]
    at = F.unix_micros("modification_time")
    bounds = [None, *(files.select(F.percentile_approx(at, cuts)).first()[0] or []), None]
    return [files.filter((F.lit(True) if low is None else at > low) & (F.lit(True) if high is None else at <= high))
            for low, high in zip(bounds, bounds[1:])]


def append_block_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files arrive in two batches; the second is delivered twice."""
    early, late = _in_order_of_arrival(_files(spark, tables_dir), 2)
    store = new_folder(spark, "ledger-store")
    for batch in (early, late, late):
        I.append_block_files(spark, batch, store)
    return I.ledger_table(spark, store, "transactions")


def extend_ledger_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five ledger tables follow block files that arrive in three batches; returns the flows."""
    store = new_folder(spark, "ledger-store")
    for batch in _in_order_of_arrival(_files(spark, tables_dir), 3):
        I.extend_ledger(spark, batch, store)
    return I.ledger_table(spark, store, "addrs")


def merge_ledger_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows arrive day by day and are merged into a keyed table; the first day comes twice."""
    rows = table(spark, tables_dir, "ledger_transactions")
    store = new_folder(spark, "keyed-transactions")
    days = I.days_of(rows)
    for day in days + days[:1]:
        I.merge_transactions(spark, rows.filter(utc_day(F.col("timestamp")) == F.lit(day)), store)
    return I.keyed_transactions(spark, store)


def _replay(spark, tables_dir):
    return I.replay_daily(spark, table(spark, tables_dir, "ledger_outputs"),
                          table(spark, tables_dir, "input_refs"),
                          table(spark, tables_dir, "ledger_transactions"))


def utxo_incremental_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir).unspent()


def balances_incremental_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir).balances()


def partition_ledger_by_day(transactions: DataFrame, outputs: DataFrame, refs: DataFrame,
                            root: str) -> None:
    """Store the three tables partitioned by UTC date (dynamic overwrite per date).

    Outputs take the earliest date of their transaction's rows (NULL when it
    has none), found by a join on the transaction hash before the write.
    """
    spark = transactions.sparkSession
    first = transactions.groupBy("tx_hash").agg(F.min("timestamp").alias("_t"))
    o = outputs.join(first, "tx_hash", "left").withColumn("day", utc_day(F.col("_t"))).drop("_t")
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for name, df in (("transactions", transactions.withColumn("day", utc_day(F.col("timestamp")))),
                         ("outputs", o),
                         ("inputs_mapping", refs.withColumn("day", utc_day(F.col("timestamp"))))):
            df.write.mode("overwrite").partitionBy("day").parquet(f"{root}/{name}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def partition_ledger_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_folder(spark, "ledger-by-day")
    partition_ledger_by_day(table(spark, tables_dir, "ledger_transactions"),
                            table(spark, tables_dir, "ledger_outputs"),
                            table(spark, tables_dir, "input_refs"), root)
    out = None
    for name in ("transactions", "outputs", "inputs_mapping"):
        x = spark.read.parquet(f"{root}/{name}").groupBy("day").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "day", "rows")
        out = x if out is None else out.unionByName(x)
    return out


def dedupe_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean copies of the three tables with exact repeated rows collapsed."""
    root = new_folder(spark, "ledger-clean")
    for src, name in (("ledger_transactions", "transactions"), ("ledger_outputs", "outputs"),
                      ("input_refs", "inputs_mapping")):
        write_parquet(table(spark, tables_dir, src).distinct(), f"{root}/{name}")
    return spark.read.parquet(f"{root}/outputs")
