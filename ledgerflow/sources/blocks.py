"""Raw block files (``blk*.dat``) to frames, headers and decoded transactions.

A block file is a run of frames: magic (4 bytes), declared size s (4), then s
bytes holding an 80-byte header, a varint transaction count and the
transactions; integers are unsigned little-endian.  Walking a file is
inherently sequential, so framing and transaction parsing run in Python over
Arrow batches (``mapInArrow``), one file or frame at a time, yielding bounded
batches.  Everything after the parse -- header fields, flattening, sums,
joins -- is native Spark.

Framing rule: reading a file stops at fewer than 8 remaining bytes, at a zero
magic, or when s exceeds what remains (that last block is dropped silently);
the next frame starts 8 + s bytes on.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import double_sha256_hex, reverse_hex_bytes

HEADER_BYTES = 80
# Transactions gathered before a decoded Arrow batch is handed back to Spark.
TX_BATCH_ROWS = 4096

FRAME_DDL = "path string, offset bigint, magic bigint, block_size bigint, payload binary"

INPUT_DDL = "struct<prev_tx_hash:string,output_index:bigint,script_sig:binary,sequence:bigint>"
OUTPUT_DDL = "struct<value:bigint,script:binary>"

# Per-transaction rows with the frame they came from (path, offset, position).
DECODED_DDL = (
    "path string, offset bigint, tx_pos bigint, block_hash string, time bigint, "
    "tx_hash string, version bigint, lock_time bigint, witness boolean, size bigint, "
    f"inputs array<{INPUT_DDL}>, outputs array<{OUTPUT_DDL}>"
)

FILE_CHECK_DDL = "path string, frames bigint, tail_bytes bigint, tail_kind string"
MERKLE_DDL = "path string, offset bigint, block_hash string, tx_count bigint, merkle_ok boolean"

_U32 = struct.Struct("<I")
_U64 = struct.Struct("<Q")


class MalformedBlock(ValueError):
    """A complete frame whose contents do not parse."""


def _dsha(b: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


# ---------------------------------------------------------------------------
# Python per-file / per-frame helpers
# ---------------------------------------------------------------------------


def iter_frames(content: bytes) -> Iterator[tuple[int, int, int]]:
    """Yield ``(offset, magic, size)`` of every complete frame of one file."""
    pos, n = 0, len(content)
    while n - pos >= 8:
        magic = _U32.unpack_from(content, pos)[0]
        if magic == 0:
            return
        size = _U32.unpack_from(content, pos + 4)[0]
        if size > n - pos - 8:
            return
        yield pos, magic, size
        pos += 8 + size


def file_tail(content: bytes) -> tuple[int, int, str]:
    """``(frames, tail_bytes, tail_kind)`` for one file."""
    frames, end = 0, 0
    for off, _magic, size in iter_frames(content):
        frames += 1
        end = off + 8 + size
    tail = content[end:]
    if not tail:
        kind = "none"
    elif tail.count(0) == len(tail):
        kind = "zero_padding"
    elif (
        len(tail) >= 8
        and _U32.unpack_from(tail, 0)[0] != 0
        and _U32.unpack_from(tail, 4)[0] > len(tail) - 8
    ):
        kind = "cut_block"
    else:
        kind = "stray_bytes"
    return frames, len(tail), kind


def _varint(b, pos: int) -> tuple[int, int]:
    v = b[pos]
    if v < 0xFD:
        return v, pos + 1
    if v == 0xFD:
        return b[pos + 1] | (b[pos + 2] << 8), pos + 3
    if v == 0xFE:
        return _U32.unpack_from(b, pos + 1)[0], pos + 5
    return _U64.unpack_from(b, pos + 1)[0], pos + 9


class _Columns:
    """Columnar accumulator for decoded transactions (nested lists as offsets)."""

    def __init__(self) -> None:
        self.cols: dict[str, list] = {k: [] for k in (
            "path", "offset", "tx_pos", "block_hash", "time", "tx_hash", "version",
            "lock_time", "witness", "size")}
        self.in_off = [0]
        self.in_prev: list = []
        self.in_idx: list = []
        self.in_script: list = []
        self.in_seq: list = []
        self.out_off = [0]
        self.out_value: list = []
        self.out_script: list = []

    def __len__(self) -> int:
        return len(self.cols["tx_hash"])

    def batch(self) -> pa.RecordBatch:
        c = self.cols
        inputs = pa.ListArray.from_arrays(
            pa.array(self.in_off, pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(self.in_prev, pa.string()), pa.array(self.in_idx, pa.int64()),
                 pa.array(self.in_script, pa.binary()), pa.array(self.in_seq, pa.int64())],
                ["prev_tx_hash", "output_index", "script_sig", "sequence"]),
        )
        outputs = pa.ListArray.from_arrays(
            pa.array(self.out_off, pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(self.out_value, pa.int64()), pa.array(self.out_script, pa.binary())],
                ["value", "script"]),
        )
        return pa.RecordBatch.from_arrays(
            [pa.array(c["path"], pa.string()), pa.array(c["offset"], pa.int64()),
             pa.array(c["tx_pos"], pa.int64()), pa.array(c["block_hash"], pa.string()),
             pa.array(c["time"], pa.int64()), pa.array(c["tx_hash"], pa.string()),
             pa.array(c["version"], pa.int64()), pa.array(c["lock_time"], pa.int64()),
             pa.array(c["witness"], pa.bool_()),
             pa.array(c["size"], pa.int64()), inputs, outputs],
            ["path", "offset", "tx_pos", "block_hash", "time", "tx_hash", "version",
             "lock_time", "witness", "size", "inputs", "outputs"],
        )


def parse_block(payload: bytes, path: str, offset: int, sink: _Columns | None = None):
    """Parse one frame payload; append its transactions to ``sink``.

    Returns ``(block_hash_hex, tx_count, internal_tx_hashes)``.  Witness data
    are skipped and left out of the transaction hash (BIP 141/144).
    """
    mv = memoryview(payload)
    try:
        if len(payload) < HEADER_BYTES:
            raise IndexError
        header = payload[:HEADER_BYTES]
        block_hash = _dsha(header)[::-1].hex()
        time = _U32.unpack_from(header, 68)[0]
        count, pos = _varint(payload, HEADER_BYTES)
        hashes = []
        for tx_pos in range(count):
            start = pos
            version = _U32.unpack_from(payload, pos)[0]
            pos += 4
            witness = payload[pos] == 0 and payload[pos + 1] == 1
            if witness:
                pos += 2
            body_start = pos
            n_in, pos = _varint(payload, pos)
            ins = []
            for _ in range(n_in):
                prev = payload[pos : pos + 32]
                idx = _U32.unpack_from(payload, pos + 32)[0]
                slen, pos = _varint(payload, pos + 36)
                script = payload[pos : pos + slen]
                pos += slen
                seq = _U32.unpack_from(payload, pos)[0]
                pos += 4
                if len(prev) != 32 or len(script) != slen:
                    raise IndexError
                ins.append((prev[::-1].hex(), idx, script, seq))
            n_out, pos = _varint(payload, pos)
            outs = []
            for _ in range(n_out):
                value = _U64.unpack_from(payload, pos)[0]
                slen, pos = _varint(payload, pos + 8)
                script = payload[pos : pos + slen]
                if len(script) != slen:
                    raise IndexError
                pos += slen
                outs.append((value, script))
            body_end = pos
            if witness:
                for _ in range(n_in):
                    items, pos = _varint(payload, pos)
                    for _ in range(items):
                        ilen, pos = _varint(payload, pos)
                        pos += ilen
            lock_time = _U32.unpack_from(payload, pos)[0]
            pos += 4
            if pos > len(payload):
                raise IndexError
            raw = bytes(mv[start : start + 4]) + bytes(mv[body_start:body_end]) + bytes(
                mv[pos - 4 : pos])
            txid = _dsha(raw)
            hashes.append(txid)
            if sink is not None:
                c = sink.cols
                c["path"].append(path)
                c["offset"].append(offset)
                c["tx_pos"].append(tx_pos)
                c["block_hash"].append(block_hash)
                c["time"].append(time)
                c["tx_hash"].append(txid[::-1].hex())
                c["version"].append(version)
                c["lock_time"].append(lock_time)
                c["witness"].append(witness)
                c["size"].append(pos - start)
                for p, i, s, q in ins:
                    sink.in_prev.append(p)
                    sink.in_idx.append(i)
                    sink.in_script.append(s)
                    sink.in_seq.append(q)
                sink.in_off.append(len(sink.in_prev))
                for v, s in outs:
                    sink.out_value.append(v)
                    sink.out_script.append(s)
                sink.out_off.append(len(sink.out_value))
    except (IndexError, struct.error) as exc:
        raise MalformedBlock(f"malformed block in {path} at offset {offset}") from exc
    return block_hash, count, hashes


def merkle_root(hashes: list[bytes]) -> bytes | None:
    """Merkle root over internal-order transaction hashes (odd levels repeat the last)."""
    if not hashes:
        return None
    level = list(hashes)
    while len(level) > 1:
        if len(level) % 2:
            level.append(level[-1])
        level = [_dsha(level[i] + level[i + 1]) for i in range(0, len(level), 2)]
    return level[0]


# ---------------------------------------------------------------------------
# mapInArrow bodies
# ---------------------------------------------------------------------------


def _frames_from_files(batches):
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            if not content:
                continue
            rows = {"path": [], "offset": [], "magic": [], "block_size": [], "payload": []}
            for off, magic, size in iter_frames(content):
                rows["path"].append(path)
                rows["offset"].append(off)
                rows["magic"].append(magic)
                rows["block_size"].append(size)
                rows["payload"].append(content[off + 8 : off + 8 + size])
            if rows["path"]:
                yield pa.RecordBatch.from_pydict(rows, schema=_FRAME_SCHEMA)


_FRAME_SCHEMA = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("magic", pa.int64()),
    ("block_size", pa.int64()), ("payload", pa.binary()),
])


def _decoded_from_files(batches):
    sink = _Columns()
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            if not content:
                continue
            for off, _magic, size in iter_frames(content):
                parse_block(content[off + 8 : off + 8 + size], path, off, sink)
                if len(sink) >= TX_BATCH_ROWS:
                    yield sink.batch()
                    sink = _Columns()
    if len(sink):
        yield sink.batch()


def _decoded_from_frames(batches):
    sink = _Columns()
    for rb in batches:
        paths = rb.column("path").to_pylist()
        offsets = rb.column("offset").to_pylist()
        payloads = rb.column("payload")
        for i, path in enumerate(paths):
            parse_block(payloads[i].as_py(), path, offsets[i], sink)
            if len(sink) >= TX_BATCH_ROWS:
                yield sink.batch()
                sink = _Columns()
    if len(sink):
        yield sink.batch()


def _merkle_from_files(batches):
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content")
        out = {"path": [], "offset": [], "block_hash": [], "tx_count": [], "merkle_ok": []}
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            if not content:
                continue
            for off, _magic, size in iter_frames(content):
                payload = content[off + 8 : off + 8 + size]
                block_hash, count, hashes = parse_block(payload, path, off)
                root = merkle_root(hashes)
                out["path"].append(path)
                out["offset"].append(off)
                out["block_hash"].append(block_hash)
                out["tx_count"].append(count)
                out["merkle_ok"].append(root is not None and root == payload[36:68])
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out)


def _file_checks(batches):
    for rb in batches:
        paths = rb.column("path").to_pylist()
        contents = rb.column("content")
        out = {"path": [], "frames": [], "tail_bytes": [], "tail_kind": []}
        for i, path in enumerate(paths):
            frames, tail, kind = file_tail(contents[i].as_py() or b"")
            out["path"].append(path)
            out["frames"].append(frames)
            out["tail_bytes"].append(tail)
            out["tail_kind"].append(kind)
        if out["path"]:
            yield pa.RecordBatch.from_pydict(out)


# ---------------------------------------------------------------------------
# DataFrame API
# ---------------------------------------------------------------------------


def read_block_files(spark: SparkSession, folder: str, glob: str = "blk*.dat") -> DataFrame:
    """List raw block files as ``path, modification_time, length, content`` rows.

    ``binaryFile`` packs whole files into scan partitions by size and never
    splits one, which is what sequential framing needs.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def _spread(files: DataFrame) -> DataFrame:
    """Give few large file rows enough tasks: repartition by path if the scan
    produced fewer partitions than the cluster has cores.  On a large file set
    the scan already has many partitions and no shuffle is added."""
    files = files.select("path", "content")
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        files = files.repartition(cores, "path")
    return files


def scan_block_frames(files: DataFrame) -> DataFrame:
    """One row per complete frame: ``path, offset, magic, block_size, payload``."""
    return _spread(files).mapInArrow(_frames_from_files, FRAME_DDL)


def decode_files(files: DataFrame) -> DataFrame:
    """Frame and decode block files in one Python pass (files cross once).

    Rows carry ``path, offset, tx_pos`` so a block stored in two files gives its
    transactions once per file, ``time`` as epoch seconds, and ``size``, the bytes a
    transaction takes in its block, witness data included.
    """
    return _spread(files).mapInArrow(_decoded_from_files, DECODED_DDL)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode stored frames (``path, offset, payload``) into transaction rows."""
    return frames.select("path", "offset", "payload").mapInArrow(
        _decoded_from_frames, DECODED_DDL)


def transactions_nested(decoded: DataFrame) -> DataFrame:
    """The public nested transaction table: ordered inputs and outputs."""
    return decoded.select(
        "block_hash",
        F.timestamp_seconds("time").alias("timestamp"),
        "tx_hash", "version", "lock_time", "inputs", "outputs",
    )


def _le_uint(payload, start: int, length: int):
    """Unsigned little-endian integer from ``length`` bytes at 1-based ``start``."""
    return F.conv(reverse_hex_bytes(F.lower(F.hex(F.substring(payload, start, length)))), 16, 10
                  ).cast("long")


def frame_block_hash(payload):
    """Display hash of a frame's block: reversed double SHA-256 of its header."""
    return reverse_hex_bytes(double_sha256_hex(F.substring(payload, 1, HEADER_BYTES)))


def block_headers(frames: DataFrame, *more: str) -> DataFrame:
    """Header fields, size and transaction count of every frame (native expressions), and the columns named in ``more``."""
    p = F.col("payload")
    header = F.substring(p, 1, HEADER_BYTES)
    lead = F.conv(F.hex(F.substring(p, 81, 1)), 16, 10).cast("int")
    tx_count = (
        F.when(lead < 0xFD, lead.cast("long"))
        .when(lead == 0xFD, _le_uint(p, 82, 2))
        .when(lead == 0xFE, _le_uint(p, 82, 4))
        .otherwise(_le_uint(p, 82, 8))
    )
    return frames.select(
        reverse_hex_bytes(double_sha256_hex(header)).alias("block_hash"),
        _le_uint(p, 1, 4).alias("version"),
        reverse_hex_bytes(F.lower(F.hex(F.substring(p, 5, 32)))).alias("prev_block_hash"),
        reverse_hex_bytes(F.lower(F.hex(F.substring(p, 37, 32)))).alias("merkle_root"),
        F.timestamp_seconds(_le_uint(p, 69, 4)).alias("timestamp"),
        _le_uint(p, 73, 4).alias("bits"),
        _le_uint(p, 77, 4).alias("nonce"),
        "magic",
        "block_size",
        tx_count.alias("tx_count"),
        *more,
    )


def merkle_checks(files: DataFrame) -> DataFrame:
    """Per frame: whether the header's Merkle root matches the block's transactions."""
    return _spread(files).mapInArrow(_merkle_from_files, MERKLE_DDL)


def block_file_checks(files: DataFrame) -> DataFrame:
    """Per file: complete frames, bytes after the last one and what they are."""
    return _spread(files).mapInArrow(_file_checks, FILE_CHECK_DDL)
