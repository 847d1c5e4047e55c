"""Structured Streaming versions of the ledger jobs.

Every query keeps a checkpoint folder, so a stopped query restarts where it
left off.  Sinks are exactly-once: the file sink's commit log, or
``foreachBatch`` writers whose effect is idempotent per micro-batch (output is
keyed by the batch id, or merged so that replaying a batch changes nothing).
``trigger(availableNow=True)`` drains what has arrived and stops; the same
queries run continuously with a processing-time trigger.

State sizes: the resolve join holds all rows of both sides with no time limit,
as the definition requires; use the RocksDB state store provider for it on a
cluster.  The balances keep their state in Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import ZERO_HASH
from ledgerflow.functions.timeutil import utc_day
from ledgerflow.operators import ledger as L
from ledgerflow.session import exists, new_folder
from ledgerflow.sinks.buckets import stored_buckets
from ledgerflow.sources import blocks as B

BINARY_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
TRANSACTIONS_DDL = "tx_hash string, tx_value bigint, timestamp timestamp, num_inputs bigint, num_outputs bigint"
OUTPUTS_DDL = "tx_hash string, output_index bigint, output_value bigint, output_address string"
INPUT_REFS_DDL = ("tx_hash string, input_index bigint, prev_tx_hash string, output_index bigint, "
                  "timestamp timestamp")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Decoding block files as they land
# ---------------------------------------------------------------------------


# The file source leaves out files much older than the newest one; no block file is too old.
ANY_AGE = "36500d"


def stream_decode_blocks(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                         glob: str = "blk*.dat", available_now: bool = True):
    """Decode finished block files as they land in ``landing``.

    Only names matching ``glob`` are read, so writers land a file under a
    temporary name and rename it when complete; bytes appended to a file
    already seen are never read.  Each micro-batch decodes its files once and
    writes the three tables under ``batch_id=<n>`` with overwrite, so a replayed
    batch replaces its own output instead of duplicating it.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_DDL)
             .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", 64).option("maxFileAge", ANY_AGE).load(landing))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = B.decode_files(batch.select("path", "content")).persist()
        try:
            for name, df in (("transactions", L.transaction_summary(decoded)),
                             ("outputs", L.tx_outputs(decoded)),
                             ("inputs_mapping", L.input_refs(decoded))):
                df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def decoded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table written by ``stream_decode_blocks`` (all committed batches)."""
    return spark.read.parquet(f"{out_dir}/{name}").drop("batch_id")


# ---------------------------------------------------------------------------
# Resolving inputs against outputs, both streaming
# ---------------------------------------------------------------------------


def stream_resolve_inputs(refs: DataFrame, outputs: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Stream-stream inner join of input references to the outputs they spend.

    Without a watermark the join keeps unmatched rows of both sides as state
    for ever, so an input that arrives long before its output still matches,
    and every pair is emitted exactly once (repeats multiply as in the batch
    join).  The file sink commits each batch atomically.
    """
    r = refs.filter(F.col("prev_tx_hash") != F.lit(ZERO_HASH)).select(
        "tx_hash", "input_index", "prev_tx_hash", F.col("output_index").alias("r_index"))
    o = outputs.select(F.col("tx_hash").alias("o_hash"), F.col("output_index").alias("o_index"),
                       "output_value", "output_address")
    j = r.join(o, (r["prev_tx_hash"] == o["o_hash"]) & (r["r_index"] == o["o_index"]), "inner").select(
        "tx_hash", "input_index", F.col("output_value").alias("input_value"),
        F.col("output_address").alias("input_address"))
    writer = (j.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# Daily volume over the transaction stream
# ---------------------------------------------------------------------------


def stream_daily_volume(transactions: DataFrame, store: str, checkpoint: str,
                        lateness: str = "2 hours", available_now: bool = True):
    """Running count of distinct transactions and value of distinct rows per UTC day.

    The stream is watermarked ``lateness`` behind the latest block time, which
    is how far block times may run backwards.  Each micro-batch merges its
    distinct rows into a day-partitioned row store (only the touched days are
    rewritten) and recomputes those days' totals; merging distinct rows is
    idempotent, so a replayed batch changes nothing and repeated rows arriving
    later are absorbed.
    """
    rows = transactions.withWatermark("timestamp", lateness).select(*L.TRANSACTION_COLS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        b = batch.distinct().withColumn("day", utc_day(F.col("timestamp")))
        days = b.select("day").distinct()
        stored = stored_buckets(spark, f"{store}/rows", TRANSACTIONS_DDL + ", day date").drop("bucket")
        touched = stored.join(days, "day", "left_semi").unionByName(b).distinct()
        staging = new_folder(spark, "daily-rows")
        touched.write.partitionBy("day").parquet(staging)
        prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            staged = spark.read.parquet(staging)
            staged.write.mode("overwrite").partitionBy("day").parquet(f"{store}/rows")
            totals = staged.groupBy("day").agg(
                F.countDistinct("tx_hash").alias("transactions"),
                F.sum("tx_value").cast("long").alias("total_value"))
            totals.write.mode("overwrite").partitionBy("day").parquet(f"{store}/daily")
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_volume_table(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/daily").select("day", "transactions", "total_value")


# ---------------------------------------------------------------------------
# Unspent balance per address over outputs and spends, both streaming
# ---------------------------------------------------------------------------

_OUTPOINT = ["o_hash", "o_index"]
_EVENT_DDL = "o_hash string, o_index bigint, value bigint, address string, batch_id bigint, kind string"
_BAL_DDL = "address string, balance bigint, outputs bigint, batch_id bigint"


def stream_address_balances(outputs: DataFrame, refs: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True):
    """Unspent balance per address over streaming outputs and spends.

    Outputs and spends are merged into one event stream, and both stay in the
    store, so a spend takes back its output whichever of them comes first.
    Repeated outputs may differ in value or address: each counts for its own
    address until the first spend.  A micro-batch looks up the earlier events of
    its own outpoints only, and writes the new balances of the addresses that
    these move.  Its rows lie under ``batch_id=<n>`` and derive from earlier
    batches only, so a replayed batch replaces its own rows.
    """
    out_ev = outputs.select(F.col("tx_hash").alias("o_hash"), F.col("output_index").alias("o_index"),
                            F.lit("out").alias("kind"), F.col("output_value").alias("value"),
                            F.col("output_address").alias("address"))
    spend_ev = refs.filter(F.col("prev_tx_hash") != F.lit(ZERO_HASH)).select(
        F.col("prev_tx_hash").alias("o_hash"), F.col("output_index").alias("o_index"),
        F.lit("spend").alias("kind"), F.lit(None).cast("long").alias("value"),
        F.lit(None).cast("string").alias("address"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind").parquet(
            f"{store}/events/batch_id={batch_id}")
        events = spark.read.schema(_EVENT_DDL).parquet(f"{store}/events")
        new = events.filter(F.col("batch_id") == batch_id)
        known = events.filter(F.col("batch_id") < batch_id).join(new.select(*_OUTPOINT), _OUTPOINT, "left_semi").unionByName(new)
        spent = known.filter("kind = 'spend'").groupBy(*_OUTPOINT).agg(F.min("batch_id").alias("spent_in"))
        added = (F.col("batch_id") == batch_id) & F.col("spent_in").isNull()
        taken = (F.col("batch_id") < batch_id) & (F.col("spent_in") == batch_id)
        sign = F.when(added, 1).when(taken, -1)
        moved = known.filter("kind = 'out' AND address IS NOT NULL").join(spent, _OUTPOINT, "left").filter(
            added | taken).groupBy("address").agg(F.sum(sign * F.col("value")).alias("d_balance"), F.sum(sign).alias("d_outputs"))
        held = _latest_balances(spark, store, batch_id)
        moved.join(held, "address", "left").select(
            "address", (F.coalesce("balance", F.lit(0)) + F.col("d_balance")).alias("balance"),
            (F.coalesce("outputs", F.lit(0)) + F.col("d_outputs")).alias("outputs")).write.mode("overwrite").parquet(
            f"{store}/balances/batch_id={batch_id}")

    writer = out_ev.unionByName(spend_ev).writeStream.outputMode("append").foreachBatch(fold).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _latest_balances(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """``address, balance, outputs`` as of the last batch, or the last one ``before`` a batch."""
    if not exists(spark, f"{store}/balances"):
        return spark.createDataFrame([], _BAL_DDL).drop("batch_id")
    rows = spark.read.schema(_BAL_DDL).parquet(f"{store}/balances")
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    return rows.groupBy("address").agg(F.max_by(F.struct("balance", "outputs"), "batch_id").alias("latest")).select(
        "address", "latest.balance", "latest.outputs")


def balances_table(spark: SparkSession, store: str) -> DataFrame:
    return _latest_balances(spark, store).filter(F.col("outputs") > 0).select("address", "balance")


def await_query(query) -> None:
    """Wait for an ``availableNow`` query to drain and surface its failure."""
    _run(query)
