"""Jobs over the stored ledger tables of one folder.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from ``tables_dir`` (``ledger_transactions``, ``ledger_outputs``,
``input_refs``, ``watch_addresses``, ``pubkeys``) and returns the job's result
as a lazy DataFrame.  Jobs that must store tables write them under a fresh
folder of the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import (
    address_hash_col, key_address_col, key_hash160_col)
from ledgerflow.functions.hashing import int_id
from ledgerflow.functions.timeutil import ts_lit
from ledgerflow.operators import analytics as A
from ledgerflow.operators import graph as G
from ledgerflow.operators import ledger as L
from ledgerflow.operators.groups import behaviour_groups
from ledgerflow.operators.payees import shared_payees
from ledgerflow.session import cut_lineage, new_folder, stored, table

# The one-day period of the period jobs, UTC, half-open.
PERIOD_START = "2013-10-25T00:00:00"
PERIOD_END = "2013-10-26T00:00:00"
# Moment of the point-in-time unspent set.
AS_OF = "2013-10-27T00:00:00"
# Heavy payee threshold as a share of all outputs.
HEAVY_SHARE = 0.01
# Sample: transactions whose int id is SAMPLE_REMAINDER modulo SAMPLE_MODULUS.
SAMPLE_MODULUS = 100
SAMPLE_REMAINDER = 7


def _tx(spark, d):
    return table(spark, d, "ledger_transactions")


def _outs(spark, d):
    return table(spark, d, "ledger_outputs")


def _refs(spark, d):
    return table(spark, d, "input_refs")


def _resolved(spark, d):
    return L.resolve_inputs(_refs(spark, d), _outs(spark, d))


def _flows(spark, d):
    return L.address_flows(_resolved(spark, d), _outs(spark, d))


# --- the three reference steps over stored tables --------------------------


def resolve_inputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve inputs and store them, replacing an earlier resolved-inputs table."""
    path = new_folder(spark, "inputs")
    _resolved(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def address_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split outputs pro rata over resolved inputs and store the flows table."""
    path = new_folder(spark, "addrs")
    _flows(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- filters and joins -------------------------------------------------------


def paying_outputs_job(spark, tables_dir):
    return L.paying_outputs(_outs(spark, tables_dir))


def transactions_in_period_job(spark, tables_dir):
    return L.in_period(_tx(spark, tables_dir), ts_lit(PERIOD_START), ts_lit(PERIOD_END))


def input_totals_job(spark, tables_dir):
    return L.input_totals(_resolved(spark, tables_dir))


def unspent_outputs_job(spark, tables_dir):
    return L.unspent_outputs(_outs(spark, tables_dir), _refs(spark, tables_dir))


def transaction_edges_job(spark, tables_dir):
    return L.transaction_edges(_refs(spark, tables_dir), _outs(spark, tables_dir))


def address_balances_job(spark, tables_dir):
    return L.address_balances(unspent_outputs_job(spark, tables_dir))


def top_balances_job(spark, tables_dir):
    return A.top_balances(address_balances_job(spark, tables_dir))


def self_payments_job(spark, tables_dir):
    return A.self_payments(_flows(spark, tables_dir))


def change_outputs_job(spark, tables_dir):
    return A.change_outputs(_outs(spark, tables_dir), _resolved(spark, tables_dir))


def largest_transactions_job(spark, tables_dir):
    return A.largest_transactions(_tx(spark, tables_dir))


def dust_outputs_job(spark, tables_dir):
    return A.dust_outputs(_outs(spark, tables_dir))


def flows_in_period_job(spark, tables_dir):
    """Flows of transactions with an input in the day.

    Flows never cross transactions, so only the day's transactions are resolved
    (against all outputs) and split.
    """
    refs, outs = _refs(spark, tables_dir), _outs(spark, tables_dir)
    day = L.in_period(refs, ts_lit(PERIOD_START), ts_lit(PERIOD_END)).select("tx_hash").distinct()
    resolved = L.resolve_inputs(refs.join(day, "tx_hash", "left_semi"), outs)
    return L.address_flows(resolved, outs.join(day, "tx_hash", "left_semi")).select(*L.FLOW_COLS)


def double_spends_job(spark, tables_dir):
    r = L.not_coinbase(_refs(spark, tables_dir))
    return r.groupBy("prev_tx_hash", "output_index").agg(
        F.countDistinct("tx_hash").alias("spenders")).filter(F.col("spenders") >= 2)


def dangling_inputs_job(spark, tables_dir):
    return L.dangling_inputs(_refs(spark, tables_dir), _outs(spark, tables_dir))


def duplicate_transactions_job(spark, tables_dir):
    t = _tx(spark, tables_dir)
    return t.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("tx_value", "timestamp", "num_inputs", "num_outputs").alias("variants"),
    ).filter(F.col("copies") > 1)


def tx_value_check_job(spark, tables_dir):
    t = _tx(spark, tables_dir).distinct()
    o = _outs(spark, tables_dir).distinct().groupBy("tx_hash").agg(
        F.sum("output_value").cast("long").alias("output_sum"),
        F.count(F.lit(1)).alias("output_count"))
    j = t.join(o, "tx_hash", "left").select(
        "tx_hash", "tx_value", "num_outputs",
        F.coalesce("output_sum", F.lit(0).cast("long")).alias("output_sum"),
        F.coalesce("output_count", F.lit(0).cast("long")).alias("output_count"))
    return j.filter((F.col("tx_value") != F.col("output_sum")) | (F.col("num_outputs") != F.col("output_count")))


def tx_int_ids_job(spark, tables_dir):
    return _tx(spark, tables_dir).select("tx_hash", int_id(F.col("tx_hash")).alias("int_id"))


def bucket_sample_job(spark, tables_dir):
    """A consistent 1% sample by transaction-hash bucket; stores outputs and input refs."""
    in_sample = F.pmod(int_id(F.col("tx_hash")), F.lit(SAMPLE_MODULUS)) == SAMPLE_REMAINDER
    root = new_folder(spark, "sample")
    _outs(spark, tables_dir).filter(in_sample).write.parquet(f"{root}/outputs")
    _refs(spark, tables_dir).filter(in_sample).write.parquet(f"{root}/inputs_mapping")
    return spark.read.parquet(f"{root}/outputs")


# --- analytics ---------------------------------------------------------------


def transaction_fees_job(spark, tables_dir):
    return A.transaction_fees(_tx(spark, tables_dir), _outs(spark, tables_dir), _refs(spark, tables_dir))


def daily_fees_job(spark, tables_dir):
    return A.daily_fees(_tx(spark, tables_dir), _outs(spark, tables_dir), _refs(spark, tables_dir))


def coinbase_rewards_job(spark, tables_dir):
    return A.coinbase_rewards(_tx(spark, tables_dir), _refs(spark, tables_dir))


def daily_volume_job(spark, tables_dir):
    return A.daily_volume(_tx(spark, tables_dir))


def tx_shape_histogram_job(spark, tables_dir):
    return A.tx_shape_histogram(_tx(spark, tables_dir))


def daily_new_addresses_job(spark, tables_dir):
    return A.daily_new_addresses(_outs(spark, tables_dir), _tx(spark, tables_dir))


def address_activity_job(spark, tables_dir):
    return A.address_activity(_outs(spark, tables_dir), _refs(spark, tables_dir), _tx(spark, tables_dir))


def pair_flow_totals_job(spark, tables_dir):
    return A.pair_flow_totals(_flows(spark, tables_dir))


def address_degrees_job(spark, tables_dir):
    return A.address_degrees(_flows(spark, tables_dir))


def utxo_as_of_job(spark, tables_dir):
    return A.utxo_as_of(_outs(spark, tables_dir), _refs(spark, tables_dir), _tx(spark, tables_dir),
                        ts_lit(AS_OF))


def utxo_age_profile_job(spark, tables_dir):
    """Unspent value by age in whole days at the latest block time of the
    loaded transactions (one scalar read first, then one grouped job)."""
    tx = _tx(spark, tables_dir)
    latest = tx.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    return A.utxo_age_profile(_outs(spark, tables_dir), _refs(spark, tables_dir), tx,
                              F.timestamp_micros(F.lit(latest)))


def balance_history_job(spark, tables_dir):
    return A.balance_history(_outs(spark, tables_dir), _refs(spark, tables_dir), _tx(spark, tables_dir))


def wealth_inequality_job(spark, tables_dir):
    return A.wealth_inequality(balance_history_job(spark, tables_dir))


def peel_chains_job(spark, tables_dir):
    return G.peel_chains(_outs(spark, tables_dir), _refs(spark, tables_dir))


def coin_days_destroyed_job(spark, tables_dir):
    return A.coin_days_destroyed(_outs(spark, tables_dir), _refs(spark, tables_dir), _tx(spark, tables_dir))


def approx_daily_active_addresses_job(spark, tables_dir):
    return A.approx_daily_active_addresses(
        _outs(spark, tables_dir), _refs(spark, tables_dir), _tx(spark, tables_dir))


def approx_value_quantiles_job(spark, tables_dir):
    return A.approx_value_quantiles(_outs(spark, tables_dir), _tx(spark, tables_dir))


def approx_heavy_payees_job(spark, tables_dir):
    """Addresses paid by at least ``HEAVY_SHARE`` of all outputs, from one frequent-items sketch.

    The sketch's error is far below the 5 % by which the cut lies under the share,
    so no such address is missed and none below 90 % of the share is reported.
    """
    top = _outs(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"), F.expr(
        f"approx_top_k(output_address, {int(2 / HEAVY_SHARE)}, 16384) FILTER (WHERE output_address IS NOT NULL)").alias("top"))
    return top.select("n", F.inline("top")).filter(F.col("count") >= F.col("n") * (0.95 * HEAVY_SHARE)).select(
        F.col("item").alias("address"), F.col("count").alias("outputs"))


# --- address lists -----------------------------------------------------------


def key_addresses_job(spark, tables_dir):
    k = table(spark, tables_dir, "pubkeys")
    return k.select("key_id", key_hash160_col(F.col("public_key")).alias("hash160"),
                    key_address_col(F.col("public_key")).alias("address"))


def pubkey_reuse_job(spark, tables_dir):
    k = table(spark, tables_dir, "pubkeys").filter(
        F.col("public_key").isNotNull() & (F.length("public_key") > 0))
    return k.groupBy("public_key").agg(
        F.countDistinct("key_id").alias("ids"), F.min("key_id").alias("first_key_id"),
    ).filter(F.col("ids") >= 2).select(
        F.lower(F.hex("public_key")).alias("public_key_hex"), "ids", "first_key_id")


def watched_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``watched, h``: the ledger's address texts with the hash of a valid watch entry, any version, and that hash.

    Each distinct text of the ledger is decoded once.  The result is stored, so
    that the planner knows how large it is before it is joined to the ledger.
    """
    hashes = table(spark, tables_dir, "watch_addresses").select(address_hash_col(F.col("address")).alias("h")).distinct()
    texts = _outs(spark, tables_dir).select(F.col("output_address").alias("watched")).distinct()
    found = texts.select("watched", address_hash_col(F.col("watched")).alias("h")).join(hashes, "h", "left_semi")
    return stored(found.select("watched", "h"), new_folder(spark, "watched-addresses"))


def watched_outputs_job(spark, tables_dir):
    watched = watched_addresses(spark, tables_dir)
    return _outs(spark, tables_dir).join(watched, F.col("output_address") == F.col("watched"), "left_semi").select(
        *L.OUTPUT_COLS)


def watched_flows_job(spark, tables_dir):
    watched = watched_addresses(spark, tables_dir)
    payers, payees = (watched.select(F.col("watched").alias(name)) for name in ("w_payer", "w_payee"))
    j = _flows(spark, tables_dir).join(payers, F.col("payer_address") == F.col("w_payer"), "left").join(
        payees, F.col("payee_address") == F.col("w_payee"), "left")
    return j.filter(F.col("w_payer").isNotNull() | F.col("w_payee").isNotNull()).select(*L.FLOW_COLS)


# --- graphs ------------------------------------------------------------------


def address_clusters_job(spark, tables_dir):
    return G.address_clusters(_resolved(spark, tables_dir))


def cluster_flows_job(spark, tables_dir):
    """Flows between common-owner clusters: who pays whom when addresses spent
    together count as one owner."""
    clusters = G.address_clusters(_resolved(spark, tables_dir))
    return G.cluster_flows(_flows(spark, tables_dir), clusters)


def shared_payees_job(spark, tables_dir):
    """Addresses that pay nearly the same parties without ever being spent together."""
    clusters = G.address_clusters(_resolved(spark, tables_dir))
    return shared_payees(_flows(spark, tables_dir), clusters)


def taint_reachability_job(spark, tables_dir):
    seeds = watched_outputs_job(spark, tables_dir).select(F.col("tx_hash").alias("node")).distinct()
    edges = transaction_edges_job(spark, tables_dir).select(
        F.col("prev_tx_hash").alias("src"), F.col("tx_hash").alias("dst"))
    return G.reachable(seeds, edges).select(F.col("node").alias("tx_hash"), "hops")


def tx_ancestry_depth_job(spark, tables_dir):
    nodes = _tx(spark, tables_dir).select(F.col("tx_hash").alias("node")).distinct()
    edges = transaction_edges_job(spark, tables_dir).select(
        F.col("prev_tx_hash").alias("src"), F.col("tx_hash").alias("dst"))
    depth = G.longest_path_depth(nodes, edges)
    return depth.join(nodes, "node", "left_semi").select(F.col("node").alias("tx_hash"), "depth")


def tainted_balances_job(spark, tables_dir):
    """How much of each address's unspent value stems from coins once paid to watched addresses.

    A watched output is tainted whole, any other by the share of the value that
    its transaction spent, however many payments ago the coins were watched.
    """
    watched = watched_addresses(spark, tables_dir).select("watched")
    outputs = _outs(spark, tables_dir).distinct()
    outputs = outputs.join(watched, F.col("output_address") == F.col("watched"), "left").select(
        *L.OUTPUT_COLS, F.col("watched").isNotNull().alias("watched"))
    spent = L.not_coinbase(_refs(spark, tables_dir).distinct()).select(
        F.col("tx_hash").alias("dst"), F.col("prev_tx_hash").alias("tx_hash"), "output_index")
    value, own = F.col("output_value"), F.col("watched")
    paid = cut_lineage(spent.join(outputs, ["tx_hash", "output_index"]).groupBy("dst", F.col("tx_hash").alias("src")).agg(
        F.sum(value).alias("value"), F.sum(F.when(own, value).otherwise(0)).alias("watched")))
    totals = paid.groupBy("dst").agg(F.sum("value").alias("total"), F.sum("watched").alias("all_watched")).filter("total > 0")
    given = totals.select(F.col("dst").alias("node"), (F.col("all_watched") / F.col("total")).alias("share"))
    edges = paid.filter("value > watched").join(totals, "dst").select(
        "src", "dst", ((F.col("value") - F.col("watched")) / F.col("total")).alias("weight"))
    shares = G.carried_shares(given, edges).withColumnRenamed("node", "tx_hash")
    unspent = outputs.filter(F.col("output_address").isNotNull()).join(spent, ["tx_hash", "output_index"], "left_anti")
    share = F.when(own, 1.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0)))
    return unspent.join(shares, "tx_hash", "left").groupBy(F.col("output_address").alias("address")).agg(
        F.sum(value).alias("balance"), F.sum(value * share).alias("tainted_balance"))


def watched_owners_job(spark, tables_dir):
    """The owners behind watched addresses: how many addresses each has, under which labels, and what they hold.

    Owners are the common-owner clusters; an address outside them stands for itself.
    """
    clusters = cut_lineage(G.address_clusters(_resolved(spark, tables_dir)).select("address", "cluster_id"))
    everyone = _outs(spark, tables_dir).select(F.col("output_address").alias("address")).filter("address is not null").distinct()
    everyone = cut_lineage(everyone.join(clusters, "address", "left").select(
        "address", F.coalesce("cluster_id", "address").alias("owner_id")))
    watch = table(spark, tables_dir, "watch_addresses").select(address_hash_col(F.col("address")).alias("h"), "label").filter(
        "h is not null").groupBy("h").agg(F.collect_set("label").alias("labels"))
    watch = watched_addresses(spark, tables_dir).withColumnRenamed("watched", "address").join(watch, "h")
    watched = everyone.join(watch, "address").select("owner_id", "address", "labels")
    owners = watched.groupBy("owner_id").agg(F.count_distinct("address").alias("watched"), F.sort_array(F.array_distinct(
        F.flatten(F.collect_list("labels")))).alias("labels"))
    held = everyone.join(owners.select("owner_id"), "owner_id", "left_semi").join(
        address_balances_job(spark, tables_dir), "address", "left").groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("addresses"), F.coalesce(F.sum("balance"), F.lit(0)).alias("balance"))
    return owners.join(held, "owner_id").select("owner_id", "addresses", "watched", "labels", "balance")


def address_behaviour_groups_job(spark, tables_dir):
    """Addresses in groups of like behaviour, by what they received, spent and with how many others they dealt."""
    outputs, refs = _outs(spark, tables_dir), _refs(spark, tables_dir)
    activity = A.address_activity(outputs, refs, refs).drop("first_seen", "last_seen")
    counts = activity.join(A.address_degrees(_flows(spark, tables_dir)), "address", "left")
    return behaviour_groups(counts, ["outputs_received", "value_received", "outputs_spent", "value_spent", "in_degree", "out_degree"])


def address_pagerank_job(spark, tables_dir):
    f = _flows(spark, tables_dir).filter(
        F.col("payer_address").isNotNull() & F.col("payee_address").isNotNull()
        & (F.col("payer_address") != F.col("payee_address")))
    edges = f.select(F.col("payer_address").alias("src"), F.col("payee_address").alias("dst"))
    return G.pagerank(edges).select(F.col("node").alias("address"), "score")
