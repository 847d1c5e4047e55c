"""Ledger analytics: fees, volume, activity, balances over time, rankings.

Each function takes the stored ledger tables (transactions, outputs, input
references) as DataFrames.  Functions that the definitions ask to run over
distinct rows say so and call ``distinct`` once, near the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import ZERO_HASH, is_coinbase_ref
from ledgerflow.functions.timeutil import utc_day
from ledgerflow.operators.ledger import FLOW_COLS, OUTPUT_COLS, not_coinbase
from ledgerflow.session import cut_lineage

SATOSHI_PER_COIN = 100_000_000
SECONDS_PER_DAY = 86400
# Dust limit of the period, in satoshi.
DUST_LIMIT = 5460


def _first_seen(transactions: DataFrame) -> DataFrame:
    """Earliest and latest block time per transaction hash."""
    return transactions.groupBy("tx_hash").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def _spend_keys(refs: DataFrame, with_time: bool = False) -> DataFrame:
    cols = [F.col("prev_tx_hash").alias("s_hash"), F.col("output_index").alias("s_index")]
    if with_time:
        cols.append(F.col("timestamp").alias("s_ts"))
    return not_coinbase(refs).select(*cols)


def _match(outputs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    cond = (outputs["tx_hash"] == keys["s_hash"]) & (outputs["output_index"] == keys["s_index"])
    return outputs.join(keys, cond, how)


# ---------------------------------------------------------------------------
# Fees and rewards
# ---------------------------------------------------------------------------


def fee_rows(transactions: DataFrame, outputs: DataFrame, refs: DataFrame) -> DataFrame:
    """Fee of every fully resolvable transaction, with its timestamp.

    Over distinct rows: the transaction has exactly one row, no coinbase input,
    at least one input, no repeated input index, and every input matches exactly
    one distinct output.  Coinbase references skip the join (they only
    disqualify), so their shared hash never becomes a hot shuffle key.
    """
    t1 = (
        transactions.distinct().groupBy("tx_hash")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.first("tx_value").alias("out_value"),
             F.first("timestamp").alias("timestamp"))
        .filter(F.col("n_rows") == 1).drop("n_rows")
    )
    out_keys = outputs.distinct().groupBy(
        F.col("tx_hash").alias("s_hash"), F.col("output_index").alias("s_index")
    ).agg(F.count(F.lit(1)).alias("m"), F.max("output_value").alias("v"))
    r = refs.select("tx_hash", "input_index", "prev_tx_hash", "output_index").distinct()
    is_cb = F.col("prev_tx_hash") == F.lit(ZERO_HASH)
    plain = r.filter(~is_cb)
    matched = plain.join(
        out_keys,
        (plain["prev_tx_hash"] == out_keys["s_hash"]) & (plain["output_index"] == out_keys["s_index"]),
        "left",
    ).select("tx_hash", "input_index", F.lit(False).alias("cb"),
             F.coalesce("m", F.lit(0)).alias("m"), "v")
    cbs = r.filter(is_cb).select("tx_hash", "input_index", F.lit(True).alias("cb"),
                                 F.lit(0).cast("long").alias("m"), F.lit(None).cast("long").alias("v"))
    per_tx = matched.unionByName(cbs).groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("input_index").alias("ni"),
        F.max(F.col("cb").cast("int")).alias("cb"),
        F.min((F.col("m") == 1).cast("int")).alias("ok"),
        F.sum("v").cast("long").alias("in_value"),
    ).filter((F.col("n") == F.col("ni")) & (F.col("cb") == 0) & (F.col("ok") == 1))
    return per_tx.join(t1, "tx_hash").select(
        "tx_hash", "in_value", "out_value",
        (F.col("in_value") - F.col("out_value")).alias("fee"), "timestamp")


def transaction_fees(transactions, outputs, refs) -> DataFrame:
    return fee_rows(transactions, outputs, refs).drop("timestamp")


def daily_fees(transactions, outputs, refs) -> DataFrame:
    return fee_rows(transactions, outputs, refs).groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("fee").cast("long").alias("total_fee"),
        F.max("fee").alias("max_fee"),
    )


def coinbase_rewards(transactions: DataFrame, refs: DataFrame) -> DataFrame:
    """Distinct transaction rows of coinbase transactions; reward is the tx value."""
    cb = refs.filter(is_coinbase_ref(F.col("prev_tx_hash"), F.col("output_index"))).select(
        "tx_hash").distinct()
    return transactions.distinct().join(cb, "tx_hash", "left_semi").select(
        "tx_hash", "timestamp", F.col("tx_value").alias("reward"))


# ---------------------------------------------------------------------------
# Volume and shape
# ---------------------------------------------------------------------------


def daily_volume(transactions: DataFrame) -> DataFrame:
    return transactions.distinct().groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.countDistinct("tx_hash").alias("transactions"),
        F.sum("tx_value").cast("long").alias("total_value"),
    )


def tx_shape_histogram(transactions: DataFrame) -> DataFrame:
    return transactions.distinct().groupBy("num_inputs", "num_outputs").agg(
        F.count(F.lit(1)).alias("transactions"))


def largest_transactions(transactions: DataFrame, k: int = 100) -> DataFrame:
    """Top-k transaction hashes by their largest tx_value (ties by hash)."""
    per_tx = transactions.groupBy("tx_hash").agg(F.max("tx_value").alias("tx_value"))
    top = per_tx.orderBy(F.desc("tx_value"), F.asc("tx_hash")).limit(k)
    w = Window.orderBy(F.desc("tx_value"), F.asc("tx_hash"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "tx_hash", "tx_value")


def top_balances(balances: DataFrame, k: int = 100) -> DataFrame:
    """Top-k addresses by balance (ties by address); the limit runs before numbering."""
    top = balances.orderBy(F.desc("balance"), F.asc("address")).limit(k)
    w = Window.orderBy(F.desc("balance"), F.asc("address"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "address", "balance")


def dust_outputs(outputs: DataFrame, limit: int = DUST_LIMIT) -> DataFrame:
    return outputs.filter((F.col("output_value") > 0) & (F.col("output_value") < F.lit(limit)))


# ---------------------------------------------------------------------------
# Address views
# ---------------------------------------------------------------------------


def address_activity(outputs: DataFrame, refs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per address: received, spent, first and last seen (over distinct outputs)."""
    o = outputs.distinct().filter(F.col("output_address").isNotNull())
    spent = _spend_keys(refs).distinct()
    o = _match(o, spent, "left").withColumn("is_spent", F.col("s_hash").isNotNull())
    o = o.join(_first_seen(transactions), "tx_hash", "left")
    return o.groupBy(F.col("output_address").alias("address")).agg(
        F.count(F.lit(1)).alias("outputs_received"),
        F.sum("output_value").cast("long").alias("value_received"),
        F.sum(F.col("is_spent").cast("long")).alias("outputs_spent"),
        F.sum(F.when(F.col("is_spent"), F.col("output_value")).otherwise(F.lit(0))).cast("long")
        .alias("value_spent"),
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
    )


def pair_flow_totals(flows: DataFrame) -> DataFrame:
    return flows.groupBy("payer_address", "payee_address").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("value").alias("total_value"))


def address_degrees(flows: DataFrame) -> DataFrame:
    """Distinct counterparties paid (out) and paid by (in) per address."""
    pairs = flows.filter(F.col("payer_address").isNotNull() & F.col("payee_address").isNotNull()
                         ).select("payer_address", "payee_address").distinct()
    out_d = pairs.groupBy(F.col("payer_address").alias("address")).agg(
        F.count(F.lit(1)).alias("out_degree"))
    in_d = pairs.groupBy(F.col("payee_address").alias("address")).agg(
        F.count(F.lit(1)).alias("in_degree"))
    return out_d.join(in_d, "address", "full").select(
        "address", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"))


def self_payments(flows: DataFrame) -> DataFrame:
    return flows.filter(F.col("payer_address").isNotNull()
                        & (F.col("payer_address") == F.col("payee_address"))).select(*FLOW_COLS)


# ---------------------------------------------------------------------------
# Point-in-time and daily histories
# ---------------------------------------------------------------------------


def utxo_as_of(outputs: DataFrame, refs: DataFrame, transactions: DataFrame, at: Column) -> DataFrame:
    """Distinct outputs created at or before ``at`` and not spent by then."""
    born = _first_seen(transactions).filter(F.col("first_ts") <= at).select("tx_hash")
    o = outputs.distinct().join(born, "tx_hash", "left_semi")
    spent = _spend_keys(refs.filter(F.col("timestamp") <= at))
    return _match(o, spent, "left_anti").select(*OUTPUT_COLS)


def balance_history(outputs: DataFrame, refs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per address and day: received, spent and running balance.

    Events are aggregated to (address, day) before the running-sum window, so
    even the busiest address contributes one row per active day to it.
    """
    o = outputs.distinct().filter(F.col("output_address").isNotNull())
    o = o.join(_first_seen(transactions).select("tx_hash", "first_ts"), "tx_hash")
    spends = _spend_keys(refs.distinct(), with_time=True).groupBy("s_hash", "s_index").agg(
        F.min("s_ts").alias("spent_ts"))
    o = _match(o, spends, "left")
    received = o.select(F.col("output_address").alias("address"),
                        utc_day(F.col("first_ts")).alias("day"),
                        F.col("output_value").alias("received"), F.lit(0).cast("long").alias("spent"))
    spent = o.filter(F.col("spent_ts").isNotNull()).select(
        F.col("output_address").alias("address"), utc_day(F.col("spent_ts")).alias("day"),
        F.lit(0).cast("long").alias("received"), F.col("output_value").alias("spent"))
    daily = received.unionByName(spent).groupBy("address", "day").agg(
        F.sum("received").cast("long").alias("received"), F.sum("spent").cast("long").alias("spent"))
    w = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum(F.col("received") - F.col("spent")).over(w).cast("long"))


def wealth_inequality(history: DataFrame) -> DataFrame:
    """Per day of ``balance_history``: holders, their total, Gini coefficient and the share of the richest percent.

    A balance lasts until the address's next active day.  Equal balances are
    counted together before days are filled in.  A day's ranks are worked out
    in narrow bands of balances, on top of the counts of all lower bands, so
    that no task has to sort every holder of a day.
    """
    history = cut_lineage(history.select("address", "day", "balance"))
    # One row per calendar day, hence the plain windows.
    days = history.select("day").distinct().withColumn("n", F.row_number().over(Window.orderBy("day")))
    days = days.withColumn("days", F.max("n").over(Window.partitionBy()))
    until = F.lead("n").over(Window.partitionBy("address").orderBy("n"))
    held = history.join(days, "day").select("balance", "n", F.coalesce(until - 1, "days").alias("last"))
    spans = held.filter("balance > 0").groupBy("balance", "n", "last").agg(F.count("*").alias("alike"))
    alike = spans.select("balance", "alike", F.explode(F.sequence("n", "last")).alias("n")).groupBy("n", "balance").agg(
        F.sum("alike").alias("alike")).withColumn("band", F.floor(F.log2("balance") * 64))
    day, lower = Window.partitionBy("n"), (Window.unboundedPreceding, -1)
    bands = alike.groupBy("n", "band").agg(F.sum("alike").alias("in_band")).select(
        "n", "band", F.sum("in_band").over(day).alias("holders"),
        F.coalesce(F.sum("in_band").over(day.orderBy("band").rowsBetween(*lower)), F.lit(0)).alias("in_lower"))
    within = Window.partitionBy("n", "band").orderBy("balance").rowsBetween(*lower)
    ranked = alike.join(bands, ["n", "band"]).withColumn(
        "poorer", F.col("in_lower") + F.coalesce(F.sum("alike").over(within), F.lit(0)))
    c, holders, poorer = F.col("alike"), F.col("holders"), F.col("poorer")
    ranks = c * poorer + F.shiftright(c * (c + 1), 1)
    richest = F.greatest(F.lit(0), F.least(c, F.ceil(holders / 100) - (holders - poorer - c)))
    of_day = ranked.groupBy("n", "holders").agg(
        F.sum(c * F.col("balance")).alias("total"), F.sum(richest * F.col("balance")).alias("top"),
        F.sum(ranks.cast("decimal(19,0)") * F.col("balance").cast("decimal(19,0)")).cast("double").alias("weighted"))
    n, total = holders.cast("double"), F.col("total").cast("double")
    return days.join(of_day, "n", "left").select(
        "day", F.coalesce("holders", F.lit(0)).cast("long").alias("holders"), F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        (2 * F.col("weighted") / (n * total) - (n + 1) / n).alias("gini"), (F.col("top") / total).alias("top_share"))


def coin_days_destroyed(outputs: DataFrame, refs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per UTC day of spending: sum of value (coins) x days rested, and matched inputs."""
    o = outputs.distinct().join(_first_seen(transactions).select("tx_hash", "first_ts"), "tx_hash")
    spends = _spend_keys(refs.distinct(), with_time=True)
    m = _match(o, spends, "inner")
    age = F.greatest(
        (F.unix_seconds("s_ts") - F.unix_seconds("first_ts")).cast("double") / F.lit(SECONDS_PER_DAY),
        F.lit(0.0))
    contrib = F.col("output_value").cast("double") / F.lit(SATOSHI_PER_COIN) * age
    return m.groupBy(utc_day(F.col("s_ts")).alias("day")).agg(
        F.sum(contrib).alias("coin_days"), F.count(F.lit(1)).alias("inputs"))


# ---------------------------------------------------------------------------
# Approximate statistics (bounded memory, one pass)
# ---------------------------------------------------------------------------


def approx_daily_active_addresses(outputs: DataFrame, refs: DataFrame, transactions: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of receiving or spending addresses per UTC day."""
    tx_days = transactions.select("tx_hash", utc_day(F.col("timestamp")).alias("day")).distinct()
    recv = outputs.filter(F.col("output_address").isNotNull()).select(
        "tx_hash", F.col("output_address").alias("address")).join(tx_days, "tx_hash").select("day", "address")
    outs = outputs.filter(F.col("output_address").isNotNull()).select(
        F.col("tx_hash").alias("o_hash"), F.col("output_index").alias("o_index"),
        F.col("output_address").alias("address"))
    r = not_coinbase(refs).select("prev_tx_hash", "output_index", "timestamp")
    spend = r.join(outs, (r["prev_tx_hash"] == outs["o_hash"]) & (r["output_index"] == outs["o_index"])
                   ).select(utc_day(F.col("timestamp")).alias("day"), "address")
    return recv.unionByName(spend).groupBy("day").agg(
        F.approx_count_distinct("address", rsd).alias("active_addresses"))


def approx_value_quantiles(outputs: DataFrame, transactions: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Per UTC day (of the tx's earliest time): approximate p50, p90, p99 of output values."""
    first = _first_seen(transactions).select("tx_hash", utc_day(F.col("first_ts")).alias("day"))
    o = outputs.distinct().join(first, "tx_hash")
    q = F.percentile_approx("output_value", [0.5, 0.9, 0.99], accuracy)
    return o.groupBy("day").agg(q.alias("q")).select(
        "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def daily_new_addresses(outputs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Addresses first paid on each UTC day: the growth of the address base.

    An address is first paid on the UTC day of the earliest block time among
    the transactions that pay it (outputs without a transaction row, or with a
    NULL address, do not count).  Both steps are groupings with partial
    aggregation, so an address paid by a large share of all outputs costs one
    row per map task.
    """
    first = outputs.filter(F.col("output_address").isNotNull()).select("tx_hash", "output_address").join(
        _first_seen(transactions).select("tx_hash", "first_ts"), "tx_hash").groupBy("output_address").agg(
        F.min("first_ts").alias("first_ts"))
    return first.groupBy(utc_day(F.col("first_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_addresses"))


def utxo_age_profile(outputs: DataFrame, refs: DataFrame, transactions: DataFrame, at: Column) -> DataFrame:
    """Unspent value by how long it has rested at ``at``, in whole days.

    The unspent set is the distinct outputs of transactions with a row that no
    loaded input references; an output's age runs from the earliest block
    time of its transaction.  One row per whole-day age with the number of
    outputs and their total value.
    """
    born = _first_seen(transactions).select("tx_hash", "first_ts")
    unspent = _match(outputs.distinct().join(born, "tx_hash"), _spend_keys(refs), "left_anti")
    age = F.floor((F.unix_micros(at) - F.unix_micros(F.col("first_ts"))) / F.lit(86_400_000_000)).cast("long")
    return unspent.groupBy(age.alias("age_days")).agg(
        F.count(F.lit(1)).alias("outputs"), F.sum("output_value").cast("long").alias("value"))


def change_outputs(outputs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Outputs paid back to one of their own transaction's input addresses.

    Such an output is most likely change returned to the payer rather than a
    payment.  A semi-join on ``(tx_hash, address)``: distinct output rows whose
    address is among the resolved input addresses of the same transaction.
    """
    payers = resolved.filter(F.col("input_address").isNotNull()).select(
        "tx_hash", F.col("input_address").alias("output_address")).distinct()
    return outputs.filter(F.col("output_address").isNotNull()).distinct().join(
        payers, ["tx_hash", "output_address"], "left_semi").select(*OUTPUT_COLS)


def fee_rates(decoded: DataFrame) -> DataFrame:
    """Fee per stored byte of each transaction whose inputs all spend decoded outputs.

    Copies of a transaction count once, at their smallest size.  Only values and
    references are kept of the decoded rows; a transaction with an input that no
    decoded output funds, such as newly minted coins, has no known fee.
    """
    once = cut_lineage(decoded.select(
        "tx_hash", "size", F.transform("inputs", lambda i: F.struct(i["prev_tx_hash"], i["output_index"])).alias("spends"),
        F.col("outputs.value").alias("values")).groupBy("tx_hash").agg(
        F.min("size").alias("size"), F.any_value("spends").alias("spends"), F.any_value("values").alias("values")))
    funds = once.select(F.col("tx_hash").alias("prev_tx_hash"), F.posexplode("values").alias("output_index", "value"))
    minted = F.exists("spends", lambda s: s["prev_tx_hash"] == F.lit(ZERO_HASH))
    paid = F.aggregate("values", F.lit(0).cast("long"), lambda total, v: total + v)
    spends = once.filter(~minted).select("tx_hash", "size", F.size("spends").alias("inputs"), paid.alias("paid"), F.inline("spends"))
    return spends.join(funds, ["prev_tx_hash", "output_index"]).groupBy("tx_hash", "size", "inputs", "paid").agg(
        F.sum("value").alias("funded"), F.count(F.lit(1)).alias("found")).filter("found = inputs").select(
        "tx_hash", "size", (F.col("funded") - F.col("paid")).alias("fee"), ((F.col("funded") - F.col("paid")) / F.col("size")).alias("fee_rate"))
