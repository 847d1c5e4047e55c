"""Stored ledger tables kept current as new data arrives.

All jobs here add to a ``BatchStore``: what a batch writes is in proportion to
the batch, all tables change together with its commit, and a batch that stopped
anywhere can be run again.

* ``append_block_files`` and ``extend_ledger`` take block files.  The first keeps
  the three decoded tables, the second also the resolved inputs and the flows.
* ``merge_transactions`` keeps one row for each transaction hash.
* ``UnspentStore`` keeps the unspent outputs and the balances of addresses.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import utc_day
from ledgerflow.operators import ledger as L
from ledgerflow.plans.batches import Batch, BatchStore
from ledgerflow.session import new_folder
from ledgerflow.sources import blocks as B

COLUMNS = {
    "files": "path string",
    "transactions": "tx_hash string, tx_value bigint, timestamp timestamp, num_inputs bigint, num_outputs bigint",
    "outputs": "tx_hash string, output_index bigint, output_value bigint, output_address string",
    "inputs_mapping": "tx_hash string, input_index bigint, prev_tx_hash string, output_index bigint, timestamp timestamp",
    "inputs": "tx_hash string, input_index bigint, input_value bigint, input_address string",
    "addrs": "payer_address string, payee_address string, value double, tx_hash string",
    "unspent": "tx_hash string, output_index bigint, output_value bigint, output_address string, change int",
    "spends": "tx_hash string, output_index bigint",
    "balances": "address string, balance bigint, outputs bigint",
}


def _stored(store: BatchStore, table: str) -> DataFrame:
    return store.read(table, COLUMNS[table])


# ---------------------------------------------------------------------------
# Newly arrived block files
# ---------------------------------------------------------------------------


def ledger_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables that ``append_block_files`` or ``extend_ledger`` keep under ``root``."""
    rows = _stored(BatchStore(spark, root), name)
    if name == "addrs":
        # A transaction's flows are written anew whenever they change: the latest batch has them all.
        latest = rows.groupBy("tx_hash").agg(F.max("batch").alias("batch"))
        rows = rows.join(latest, ["tx_hash", "batch"], "left_semi")
    return rows.select(*[column.split(" ")[0] for column in COLUMNS[name].split(", ")])


def _add_new_files(store: BatchStore, batch: Batch, files: DataFrame) -> dict[str, DataFrame] | None:
    """Decode the files not yet in the store; None if there are none."""
    # Only paths are compared; the list of new ones then goes to the files' contents.
    known = _stored(store, "files").select("path")
    new = batch.write("files", files.select("path").distinct().join(known, "path", "left_anti"))
    if new.isEmpty():
        return None
    decoded = B.decode_files(files.select("path", "content").join(new, "path", "left_semi")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return {"transactions": batch.write("transactions", L.transaction_summary(decoded)),
                "outputs": batch.write("outputs", L.tx_outputs(decoded)),
                "inputs_mapping": batch.write("inputs_mapping", L.input_refs(decoded))}
    finally:
        decoded.unpersist()


def append_block_files(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Add block files to the stored ``transactions``, ``outputs`` and ``inputs_mapping``.

    A path that is already in the store is skipped, so running a batch again adds nothing.
    """
    store = BatchStore(spark, root)
    with store.batch() as batch:
        _add_new_files(store, batch, files)


def extend_ledger(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Add block files to all five stored ledger tables, as if all files so far had been decoded together.

    New input references meet all stored outputs, and new outputs the earlier
    references that waited for them.  Either changes the total that a
    transaction's flows are shared out by, so all flows of that transaction are
    written anew and take the place of its earlier ones.
    """
    store = BatchStore(spark, root)
    with store.batch() as batch:
        new = _add_new_files(store, batch, files)
        if new is None:
            return
        outputs = _stored(store, "outputs").drop("batch").unionByName(new["outputs"])
        waiting = _stored(store, "inputs_mapping").drop("batch")
        resolved = batch.write("inputs", L.resolve_inputs(new["inputs_mapping"], outputs).unionByName(
            L.resolve_inputs(waiting, new["outputs"])))
        changed = resolved.select("tx_hash").unionByName(new["outputs"].select("tx_hash")).distinct()
        inputs = _stored(store, "inputs").drop("batch").unionByName(resolved)
        batch.write("addrs", L.address_flows(inputs.join(changed, "tx_hash", "left_semi"),
                                             outputs.join(changed, "tx_hash", "left_semi")))


# ---------------------------------------------------------------------------
# One row for each transaction
# ---------------------------------------------------------------------------


def best_rows(rows: DataFrame) -> DataFrame:
    """Per transaction hash the row with the earliest time, then the largest value, inputs and outputs."""
    order = F.struct("timestamp", (-F.col("tx_value")).alias("v"), (-F.col("num_inputs")).alias("i"),
                     (-F.col("num_outputs")).alias("o"))
    return rows.groupBy("tx_hash").agg(F.min(order).alias("k")).select(
        "tx_hash", (-F.col("k.v")).alias("tx_value"), F.col("k.timestamp").alias("timestamp"),
        (-F.col("k.i")).alias("num_inputs"), (-F.col("k.o")).alias("num_outputs"))


def keyed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The table kept by ``merge_transactions``."""
    return best_rows(_stored(BatchStore(spark, root), "transactions"))


def merge_transactions(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Merge transaction rows into the table at ``root``, which has one row for each hash.

    Only rows that are new or replace a stored one are written; a batch that
    comes again changes nothing.
    """
    store = BatchStore(spark, root)
    new = best_rows(rows)
    old = best_rows(_stored(store, "transactions").join(new.select("tx_hash"), "tx_hash", "left_semi"))
    with store.batch() as batch:
        batch.write("transactions", best_rows(old.unionByName(new)).exceptAll(old))


# ---------------------------------------------------------------------------
# Unspent outputs and balances
# ---------------------------------------------------------------------------


class UnspentStore:
    """Unspent outputs and address balances under ``root``.

    A batch brings outputs and input references.  Its outputs join the unspent
    ones, and every output that it or an earlier batch refers to leaves them:
    a spend seen before its output is remembered.  Unspent outputs are stored
    as rows added and removed, balances as the latest row for each address.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def apply(self, outputs: DataFrame, refs: DataFrame) -> None:
        with self.store.batch() as batch:
            spends = batch.write("spends", L.not_coinbase(refs).select(
                F.col("prev_tx_hash").alias("tx_hash"), "output_index").distinct())
            new = outputs.select(*L.OUTPUT_COLS).distinct()
            reached = spends.select("tx_hash").unionByName(new.select("tx_hash")).distinct()
            before = _unspent(_stored(self.store, "unspent").join(reached, "tx_hash", "left_semi"))
            all_spends = _stored(self.store, "spends").drop("batch").unionByName(spends)
            after = before.unionByName(new).distinct().join(all_spends, ["tx_hash", "output_index"], "left_anti").select(
                *L.OUTPUT_COLS)
            # Both are sets, so an output that stays in it adds up to nothing.
            changes = batch.write("unspent", after.withColumn("change", F.lit(1)).unionByName(
                before.withColumn("change", F.lit(-1))).groupBy(*L.OUTPUT_COLS).agg(
                F.sum("change").cast("int").alias("change")).filter("change != 0"))
            moved = changes.filter(F.col("output_address").isNotNull()).groupBy(F.col("output_address").alias("address")).agg(
                F.sum(F.col("change") * F.col("output_value")).alias("balance"), F.sum("change").alias("outputs"))
            held = _latest_balances(_stored(self.store, "balances").join(moved.select("address"), "address", "left_semi"))
            batch.write("balances", held.unionByName(moved).groupBy("address").agg(
                F.sum("balance").alias("balance"), F.sum("outputs").alias("outputs")))

    def unspent(self) -> DataFrame:
        return _unspent(_stored(self.store, "unspent"))

    def balances(self) -> DataFrame:
        """``address, balance`` of the addresses with unspent outputs."""
        return _latest_balances(_stored(self.store, "balances")).filter("outputs > 0").select("address", "balance")


def _unspent(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*L.OUTPUT_COLS).agg(F.sum("change").alias("held")).filter("held > 0").select(*L.OUTPUT_COLS)


def _latest_balances(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("balance", "outputs"), "batch").alias("latest")
    return rows.groupBy("address").agg(latest).select("address", "latest.balance", "latest.outputs")


# ---------------------------------------------------------------------------
# Replays of a stored ledger, one UTC day at a time
# ---------------------------------------------------------------------------


def days_of(rows: DataFrame) -> list:
    """The UTC days in ``rows``, in order."""
    return [r["day"] for r in rows.select(utc_day(F.col("timestamp")).alias("day")).distinct().orderBy("day").collect()]


def replay_daily(spark: SparkSession, outputs: DataFrame, refs: DataFrame, transactions: DataFrame) -> UnspentStore:
    """Feed a ledger to a new ``UnspentStore``.

    A day brings the outputs of the transactions with a row of that day, and its input references.
    """
    store = UnspentStore(spark, new_folder(spark, "unspent"))
    days = transactions.select("tx_hash", utc_day(F.col("timestamp")).alias("day")).distinct()
    outputs = outputs.join(days, "tx_hash").persist(StorageLevel.MEMORY_AND_DISK)
    refs = refs.withColumn("day", utc_day(F.col("timestamp"))).persist(StorageLevel.MEMORY_AND_DISK)
    for day in sorted({*days_of(transactions), *days_of(refs)}):
        store.apply(outputs.filter(F.col("day") == F.lit(day)), refs.filter(F.col("day") == F.lit(day)))
    outputs.unpersist()
    refs.unpersist()
    return store
