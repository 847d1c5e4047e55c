"""The main chain written out as clean block files.

Block files of a running node hold blocks in order of arrival, with stale
branches, repeats, padding and cut-off ends.  ``write_chain`` puts each block of
the main chain, lowest first, into new files ``blkNNNNN.dat`` and nothing else.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import chain as C
from ledgerflow.session import cut_lineage
from ledgerflow.sources import blocks as B

#: A new file begins with the first block at or after each multiple of this many bytes.
FILE_BYTES = 128 * 1024 * 1024
#: Blocks whose sizes are added up by one task.
SPAN = 10_000

WRITTEN = "height long, block_hash string, position long, block_size long"


def chain_blocks(frames: DataFrame) -> DataFrame:
    """``path, offset`` of each main-chain block's first copy, with ``height, block_hash, block_size, position``.

    ``position`` is the byte at which the block starts in the joined output.  It
    is a running sum over spans of blocks plus the spans before, so no task
    orders the whole chain.
    """
    headers = cut_lineage(B.block_headers(frames.select("path", "offset", "magic", "block_size", F.substring(
        "payload", 1, B.HEADER_BYTES + 9).alias("payload")), "path", "offset"))
    first = headers.groupBy("block_hash").agg(F.min_by(F.struct("path", "offset", "block_size"), F.struct("path", "offset")).alias("at"))
    blocks = C.distinct_blocks(headers)
    chosen = cut_lineage(C.block_heights(blocks).join(C.main_chain(blocks), "block_hash", "left_semi").join(
        first, "block_hash").select("height", "block_hash", "at.*", F.floor(F.col("height") / SPAN).alias("span")))
    size = F.sum(F.col("block_size") + 8)
    spans = chosen.groupBy("span").agg(size.alias("size"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("span", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    lower = Window.partitionBy("span").orderBy("height").rowsBetween(Window.unboundedPreceding, -1)
    return chosen.join(spans, "span").select(
        "path", "offset", "height", "block_hash", "block_size",
        (F.col("start") + F.coalesce(size.over(lower), F.lit(0))).alias("position"))


def write_chain(files: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the main chain of ``files`` to the new ``folder``; one row per block written.

    Every output file is written by one task, block after block, under another
    name until it is whole, so a repeated task leaves nothing behind that counts.
    """
    frames = B.scan_block_frames(files)
    chosen = chain_blocks(frames).withColumn("file", F.floor(F.col("position") / file_bytes))
    blocks = frames.join(chosen.drop("block_size"), ["path", "offset"]).select(
        "file", "position", "height", "block_hash", "block_size", "magic", "payload")
    write = _writer(folder)
    return cut_lineage(blocks.repartition("file").sortWithinPartitions("file", "position").mapInArrow(write, WRITTEN))


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{os.path.abspath(folder)}")
        store.create_dir(root)
        number, out, partial = None, None, None

        def finish():
            if out:
                out.close()
                store.move(partial, f"{root}/blk{number:05d}.dat")

        for batch in batches:
            for row in batch.select(["file", "magic", "block_size", "payload"]).to_pylist():
                if row["file"] != number:
                    finish()
                    number, partial = row["file"], f"{root}/_partial-{uuid.uuid4().hex}"
                    out = store.open_output_stream(partial)
                out.write(row["magic"].to_bytes(4, "little") + row["block_size"].to_bytes(4, "little") + row["payload"])
            yield batch.select(["height", "block_hash", "position", "block_size"])
        finish()

    return write
