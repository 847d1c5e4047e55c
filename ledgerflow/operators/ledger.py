"""Core ledger operators: flatten, resolve inputs, split flows, unspent set.

All tables are bags: nothing here removes duplicates unless its name says so.
Join keys are typed columns (hash text plus long index), never positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import compat_address_col
from ledgerflow.functions.hashing import COINBASE_INDEX, ZERO_HASH, is_coinbase_ref

TRANSACTION_COLS = ["tx_hash", "tx_value", "timestamp", "num_inputs", "num_outputs"]
OUTPUT_COLS = ["tx_hash", "output_index", "output_value", "output_address"]
INPUT_REF_COLS = ["tx_hash", "input_index", "prev_tx_hash", "output_index", "timestamp"]
RESOLVED_COLS = ["tx_hash", "input_index", "input_value", "input_address"]
FLOW_COLS = ["payer_address", "payee_address", "value", "tx_hash"]
EDGE_COLS = ["prev_tx_hash", "value", "tx_hash", "timestamp"]


# ---------------------------------------------------------------------------
# Flattening decoded transactions (no shuffle: array work within a row)
# ---------------------------------------------------------------------------


def input_refs(decoded: DataFrame) -> DataFrame:
    """One row per input (coinbase kept): position, spent output, block time."""
    return decoded.select(
        "tx_hash", F.timestamp_seconds("time").alias("timestamp"),
        F.posexplode("inputs").alias("input_index", "i"),
    ).select(
        "tx_hash", F.col("input_index").cast("long").alias("input_index"),
        F.col("i.prev_tx_hash").alias("prev_tx_hash"),
        F.col("i.output_index").alias("output_index"), "timestamp",
    )


def output_scripts(decoded: DataFrame) -> DataFrame:
    """One row per output with its raw script: ``tx_hash, output_index, value, script``."""
    return decoded.select("tx_hash", F.posexplode("outputs").alias("output_index", "o")).select(
        "tx_hash", F.col("output_index").cast("long").alias("output_index"),
        F.col("o.value").alias("output_value"), F.col("o.script").alias("script"),
    )


def tx_outputs(decoded: DataFrame) -> DataFrame:
    """One row per output; zero values kept; address by the script-type-blind rule."""
    return output_scripts(decoded).select(
        "tx_hash", "output_index", "output_value",
        compat_address_col(F.col("script")).alias("output_address"),
    )


def transaction_summary(decoded: DataFrame) -> DataFrame:
    """Sum of output values (0 if none), input and output counts; no shuffle."""
    return decoded.select(
        "tx_hash",
        F.aggregate("outputs", F.lit(0).cast("long"), lambda acc, o: acc + o["value"]).alias("tx_value"),
        F.timestamp_seconds("time").alias("timestamp"),
        F.size("inputs").cast("long").alias("num_inputs"),
        F.size("outputs").cast("long").alias("num_outputs"),
    )


# ---------------------------------------------------------------------------
# Filters
# ---------------------------------------------------------------------------


def paying_outputs(outputs: DataFrame) -> DataFrame:
    """Outputs that carry value (the flow split ignores zero outputs)."""
    return outputs.filter(F.col("output_value") != 0)


def in_period(df: DataFrame, start: Column, end: Column, ts: str = "timestamp") -> DataFrame:
    """Rows with ``start <= ts < end`` (half-open; pushes down to Parquet)."""
    return df.filter((F.col(ts) >= start) & (F.col(ts) < end))


def not_coinbase(refs: DataFrame) -> DataFrame:
    return refs.filter(~is_coinbase_ref(F.col("prev_tx_hash"), F.col("output_index")))


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def _spend_join(refs: DataFrame, outputs: DataFrame, how: str) -> DataFrame:
    """Join input references to the outputs they spend on (hash, index).

    Coinbase references can never match a stored output, and they would all
    share one key, so they are removed before the shuffle.
    """
    refs = not_coinbase(refs)
    outs = outputs.withColumnRenamed("tx_hash", "funding_tx").withColumnRenamed(
        "output_index", "funding_index")
    cond = (refs["prev_tx_hash"] == outs["funding_tx"]) & (
        refs["output_index"] == outs["funding_index"])
    return refs.join(outs, cond, how)


def resolve_inputs(refs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each input with the value and address of the output it spends (inner join).

    Coinbase inputs and inputs whose output is not loaded give no row; repeated
    rows on either side multiply.
    """
    j = _spend_join(refs.select("tx_hash", "input_index", "prev_tx_hash", "output_index"),
                    outputs.select("tx_hash", "output_index", "output_value", "output_address"),
                    "inner")
    return j.select(
        "tx_hash", "input_index",
        F.col("output_value").alias("input_value"),
        F.col("output_address").alias("input_address"),
    )


def transaction_edges(refs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Funding -> spending edge per resolved input, with value and spender time."""
    j = _spend_join(refs.select("tx_hash", "prev_tx_hash", "output_index", "timestamp"),
                    outputs.select("tx_hash", "output_index", "output_value"), "inner")
    return j.select("prev_tx_hash", F.col("output_value").alias("value"), "tx_hash", "timestamp")


def unspent_outputs(outputs: DataFrame, refs: DataFrame) -> DataFrame:
    """Outputs that no loaded input references (relative to the loaded data)."""
    spent = not_coinbase(refs).select(
        F.col("prev_tx_hash").alias("s_hash"), F.col("output_index").alias("s_index"))
    cond = (outputs["tx_hash"] == spent["s_hash"]) & (outputs["output_index"] == spent["s_index"])
    return outputs.join(spent, cond, "left_anti").select(*OUTPUT_COLS)


def dangling_inputs(refs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Distinct non-coinbase input references whose output is not loaded."""
    outs = outputs.select(F.col("tx_hash").alias("o_hash"), F.col("output_index").alias("o_index"))
    r = refs.filter(F.col("prev_tx_hash") != F.lit(ZERO_HASH))
    cond = (r["prev_tx_hash"] == outs["o_hash"]) & (r["output_index"] == outs["o_index"])
    return r.join(outs, cond, "left_anti").select(*INPUT_REF_COLS).distinct()


# ---------------------------------------------------------------------------
# Aggregations and the flow split
# ---------------------------------------------------------------------------


def input_totals(resolved: DataFrame) -> DataFrame:
    """Per spending transaction: sum of resolved input values and their number."""
    return resolved.groupBy("tx_hash").agg(
        F.sum("input_value").cast("long").alias("sum_in"),
        F.count(F.lit(1)).alias("resolved_inputs"),
    )


def with_input_total(resolved: DataFrame) -> DataFrame:
    """Resolved inputs plus ``sum_in`` of their transaction (window on tx_hash).

    The window partitions by ``tx_hash``, the key the flow join needs next, so
    the two share one exchange.
    """
    return resolved.withColumn("sum_in", F.sum("input_value").over(Window.partitionBy("tx_hash")))


def pro_rata(input_value: Column, output_value: Column, total: Column) -> Column:
    """``input_value * output_value / total``: the product exactly, then a double.

    The product of two amounts can exceed a long, so it is taken as a decimal,
    rounded once to the nearest double and divided; a zero total gives NULL.
    """
    product = input_value.cast("decimal(20,0)") * output_value.cast("decimal(20,0)")
    return F.try_divide(product.cast("double"), total.cast("double"))


# Largest number of inputs (and of outputs) of one transaction that meet in
# one task of the flow split; bigger transactions are cut into a grid of cells.
PAIR_CHUNK = 2048


def flow_cells(resolved: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per transaction with resolved inputs and paying outputs: ``sum_in`` and
    the grid size of its flow split, ``in_cells`` x ``out_cells``.

    Both sides are counted with partial aggregation first, so a transaction
    holding a large share of all rows costs one row per map task here.
    """
    ins = resolved.groupBy("tx_hash").agg(
        F.sum("input_value").alias("sum_in"), F.count(F.lit(1)).alias("n_in"))
    outs = paying_outputs(outputs).groupBy("tx_hash").agg(F.count(F.lit(1)).alias("n_out"))
    return ins.join(outs, "tx_hash").select(
        "tx_hash", "sum_in",
        F.ceil(F.col("n_in") / F.lit(PAIR_CHUNK)).cast("int").alias("in_cells"),
        F.ceil(F.col("n_out") / F.lit(PAIR_CHUNK)).cast("int").alias("out_cells"))


def address_flows(resolved: DataFrame, outputs: DataFrame) -> DataFrame:
    """Payer-to-payee flows: each resolved input x each non-zero output of a tx.

    ``value = input_value * output_value / sum_in`` where ``sum_in`` covers the
    resolved inputs only, so on partial history the known payers are credited
    with whole outputs; NULL when ``sum_in`` is 0.  A transaction missing
    either side gives nothing.  Self-payments and repeated pairs stay.

    The pairs of one transaction are its inputs times its outputs, so one
    transaction with many of both would otherwise build all its pairs in a
    single task.  Each transaction is cut into a grid: input ``i`` falls in row
    ``i mod in_cells``, output ``j`` in column ``j mod out_cells``; an input is
    copied to every column and an output to every row, and the join on
    ``(tx_hash, row, column)`` meets every input and output exactly once in
    a cell of at most ``PAIR_CHUNK`` x ``PAIR_CHUNK`` pairs.  Ordinary
    transactions have a 1 x 1 grid and are not copied.  Cells derive from row
    content only, so a retried task rebuilds the same cells.

    Only the grids of larger transactions are looked up, and each of them takes
    more than ``PAIR_CHUNK`` rows, so they are few enough to broadcast.  Inputs
    and outputs then move once, to their cell, where the total of an ordinary
    transaction is at hand.
    """
    r = resolved.select("tx_hash", "input_index", "input_value", "input_address")
    o = paying_outputs(outputs.select("tx_hash", "output_index", "output_value", "output_address"))
    large = F.broadcast(flow_cells(r, o).filter("in_cells > 1 OR out_cells > 1"))
    in_cells, out_cells = F.coalesce("in_cells", F.lit(1)), F.coalesce("out_cells", F.lit(1))
    r = r.join(large, "tx_hash", "left").select(
        "tx_hash", "input_value", "input_address", F.col("sum_in").alias("large_sum"),
        F.pmod(F.coalesce("input_index", F.lit(0)), in_cells).cast("int").alias("cell_in"),
        F.explode(F.sequence(F.lit(0), out_cells - 1)).alias("cell_out"))
    r = r.withColumn("sum_in", F.coalesce("large_sum", F.sum("input_value").over(
        Window.partitionBy("tx_hash", "cell_in", "cell_out"))))
    o = o.join(large, "tx_hash", "left").select(
        "tx_hash", "output_value", "output_address",
        F.explode(F.sequence(F.lit(0), in_cells - 1)).alias("cell_in"),
        F.pmod(F.coalesce("output_index", F.lit(0)), out_cells).cast("int").alias("cell_out"))
    return r.join(o, ["tx_hash", "cell_in", "cell_out"], "inner").select(
        F.col("input_address").alias("payer_address"),
        F.col("output_address").alias("payee_address"),
        pro_rata(F.col("input_value"), F.col("output_value"), F.col("sum_in")).alias("value"),
        "tx_hash",
    )


def address_balances(unspent: DataFrame) -> DataFrame:
    """Total unspent value per non-NULL address (partial aggregation absorbs hot keys)."""
    return (
        unspent.filter(F.col("output_address").isNotNull())
        .groupBy(F.col("output_address").alias("address"))
        .agg(F.sum("output_value").cast("long").alias("balance"))
    )


def coinbase_refs(refs: DataFrame) -> DataFrame:
    return refs.filter(is_coinbase_ref(F.col("prev_tx_hash"), F.col("output_index")))


__all__ = [
    "COINBASE_INDEX", "ZERO_HASH", "input_refs", "output_scripts", "tx_outputs",
    "transaction_summary", "paying_outputs", "in_period", "resolve_inputs",
    "transaction_edges", "unspent_outputs", "dangling_inputs", "input_totals",
    "with_input_total", "flow_cells", "address_flows", "address_balances", "pro_rata",
]
