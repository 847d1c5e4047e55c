"""Jobs over raw block files.

The block files come as a table of ``path, content`` rows: a ``binaryFile``
scan of a folder of ``blk*.dat`` files (``sources.blocks.read_block_files``) or
the same listing stored as Parquet (``<tables_dir>/blk_files.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import compat_address_col, standard_address_col
from ledgerflow.functions.scripts import script_type
from ledgerflow.functions.timeutil import utc_day
from ledgerflow.operators import analytics as A
from ledgerflow.operators import chain as C
from ledgerflow.operators import ledger as L
from ledgerflow.plans.chain_files import write_chain
from ledgerflow.session import new_folder, table
from ledgerflow.sources import blocks as B


def block_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "blk_files").select("path", "content")


def _decoded(spark, tables_dir):
    return B.decode_files(block_files(spark, tables_dir))


def scan_block_frames_job(spark, tables_dir):
    return B.scan_block_frames(block_files(spark, tables_dir))


def block_headers_job(spark, tables_dir):
    return B.block_headers(scan_block_frames_job(spark, tables_dir))


def decode_transactions_job(spark, tables_dir):
    return B.transactions_nested(_decoded(spark, tables_dir))


def input_refs_from_blocks_job(spark, tables_dir):
    return L.input_refs(_decoded(spark, tables_dir))


def outputs_from_blocks_job(spark, tables_dir):
    return L.tx_outputs(_decoded(spark, tables_dir))


def output_addresses_compat_job(spark, tables_dir):
    return L.output_scripts(_decoded(spark, tables_dir)).select(
        "tx_hash", "output_index", compat_address_col(F.col("script")).alias("address"))


def output_addresses_standard_job(spark, tables_dir):
    return L.output_scripts(_decoded(spark, tables_dir)).select(
        "tx_hash", "output_index", standard_address_col(F.col("script")).alias("address"))


def script_type_census_job(spark, tables_dir):
    o = L.output_scripts(_decoded(spark, tables_dir))
    return o.groupBy(script_type(F.col("script")).alias("script_type")).agg(
        F.count(F.lit(1)).alias("outputs"), F.sum("output_value").cast("long").alias("total_value"))


def witness_share_job(spark, tables_dir):
    d = _decoded(spark, tables_dir)
    return d.groupBy(utc_day(F.timestamp_seconds("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("witness").cast("long")).alias("witness_transactions"))


def merkle_root_check_job(spark, tables_dir):
    return B.merkle_checks(block_files(spark, tables_dir)).select("block_hash", "tx_count", "merkle_ok")


def block_file_check_job(spark, tables_dir):
    return B.block_file_checks(table(spark, tables_dir, "blk_files").select("path", "content"))


def fee_rates_job(spark, tables_dir):
    return A.fee_rates(_decoded(spark, tables_dir))


def linearize_block_files_job(spark, tables_dir):
    """The main chain in new block files, and where each block stands in them."""
    return write_chain(block_files(spark, tables_dir), new_folder(spark, "chain-files"))


def _blocks(spark, tables_dir):
    return C.distinct_blocks(block_headers_job(spark, tables_dir))


def block_heights_job(spark, tables_dir):
    return C.block_heights(_blocks(spark, tables_dir))


def chain_tips_job(spark, tables_dir):
    return C.chain_tips(_blocks(spark, tables_dir))


def block_intervals_job(spark, tables_dir):
    return C.block_intervals(_blocks(spark, tables_dir))


def _main_chain(spark, tables_dir):
    """Hashes of the main-chain blocks, all distinct blocks, and the transactions of the former, each block once."""
    frames = scan_block_frames_job(spark, tables_dir).withColumn(
        "block_hash", B.frame_block_hash(F.col("payload")))
    blocks = C.distinct_blocks(B.block_headers(frames))
    main = C.main_chain(blocks)
    # One stored copy per block: the frame with the smallest (path, offset).
    first = frames.groupBy("block_hash").agg(F.min(F.struct("path", "offset")).alias("f")).select(
        "block_hash", F.col("f.path").alias("path"), F.col("f.offset").alias("offset"))
    keep = first.join(main, "block_hash", "left_semi").select("path", "offset")
    return main, blocks, B.decode_frames(frames.join(keep, ["path", "offset"], "left_semi"))


def main_chain_transactions_job(spark, tables_dir):
    """Transactions of main-chain blocks, each block once even if stored twice."""
    return L.transaction_summary(_main_chain(spark, tables_dir)[2])


def unspent_set_by_height_job(spark, tables_dir):
    """Size and value of the unspent output set after every main-chain block."""
    main, blocks, decoded = _main_chain(spark, tables_dir)
    return C.unspent_set_by_height(decoded, C.block_heights(blocks).join(main, "block_hash", "left_semi"))
