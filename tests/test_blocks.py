"""Block-file decoding against blocks built byte by byte in the test.

The genesis block is the public first block; every other block here is made
up for the test by a small encoder, including damaged files.
"""

from __future__ import annotations

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as L
from ledgerflow.sources import blocks as B

GENESIS = bytes.fromhex(
    "f9beb4d91d0100000100000000000000000000000000000000000000000000000000000000000000000000003ba3edfd"
    "7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a29ab5f49ffff001d1dac2b7c0101000000010000"
    "000000000000000000000000000000000000000000000000000000000000ffffffff4d04ffff001d0104455468652054"
    "696d65732030332f4a616e2f32303039204368616e63656c6c6f72206f6e206272696e6b206f66207365636f6e642062"
    "61696c6f757420666f722062616e6b73ffffffff0100f2052a01000000434104678afdb0fe5548271967f1a67130b710"
    "5cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5f"
    "ac00000000"
)
MAGIC = 0xD9B4BEF9


def dsha(b):
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


def varint(n, force_ff=False):
    if force_ff:
        return b"\xff" + struct.pack("<Q", n)
    if n < 0xFD:
        return bytes([n])
    if n <= 0xFFFF:
        return b"\xfd" + struct.pack("<H", n)
    if n <= 0xFFFFFFFF:
        return b"\xfe" + struct.pack("<I", n)
    return b"\xff" + struct.pack("<Q", n)


def tx_bytes(inputs, outputs, witness=None, force_ff=False):
    """(serialized, txid-hex) of a transaction; ``witness`` is a list of stacks."""
    body = varint(len(inputs))
    for prev, idx, script in inputs:
        body += prev + struct.pack("<I", idx) + varint(len(script), force_ff) + script + b"\xff\xff\xff\xff"
    body += varint(len(outputs))
    for value, script in outputs:
        body += struct.pack("<Q", value) + varint(len(script), force_ff) + script
    version, lock = struct.pack("<I", 1), struct.pack("<I", 0)
    plain = version + body + lock
    txid = dsha(plain)[::-1].hex()
    if witness is None:
        return plain, txid
    wit = b"".join(varint(len(st)) + b"".join(varint(len(i)) + i for i in st) for st in witness)
    return version + b"\x00\x01" + body + wit + lock, txid


def merkle(hashes):
    level = list(hashes)
    while len(level) > 1:
        if len(level) % 2:
            level.append(level[-1])
        level = [dsha(level[i] + level[i + 1]) for i in range(0, len(level), 2)]
    return level[0]


def block(txs, time=1382659200, prev=b"\x00" * 32, good_root=True):
    ids = [bytes.fromhex(h)[::-1] for _, h in txs]
    root = merkle(ids) if good_root else b"\x11" * 32
    header = struct.pack("<I", 2) + prev + root + struct.pack("<III", time, 0x1903A30C, 7)
    payload = header + varint(len(txs)) + b"".join(raw for raw, _ in txs)
    return struct.pack("<II", MAGIC, len(payload)) + payload, dsha(header)[::-1].hex()


KEY_HASH = bytes.fromhex("76a9145cc87f4a3fdfe3a2346b6953267ca867282630d388ac")


def files_df(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")


def test_genesis(spark):
    frames = B.scan_block_frames(files_df(spark, [("g.dat", GENESIS)]))
    h = B.block_headers(frames).first()
    assert h["block_hash"] == "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
    assert h["merkle_root"] == "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"
    assert (h["magic"], h["block_size"], h["version"], h["tx_count"]) == (3652501241, 285, 1, 1)
    assert (h["bits"], h["nonce"]) == (486604799, 2083236893)
    d = B.decode_files(files_df(spark, [("g.dat", GENESIS)]))
    refs = L.input_refs(d).first()
    assert refs["prev_tx_hash"] == "0" * 64 and refs["output_index"] == 4294967295
    out = L.tx_outputs(d).first()
    assert out["output_value"] == 5000000000
    assert out["output_address"] == "16vnCVoNE3iPshKedcAE51jjP4USoo5twU"
    t = L.transaction_summary(d).first()
    assert t["tx_hash"] == "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"
    assert t["timestamp"].timestamp() == 1231006505


def _sample_blocks():
    cb = tx_bytes([(b"\x00" * 32, 0xFFFFFFFF, b"\x03abc")], [(5000000000, KEY_HASH)])
    spend = tx_bytes([(bytes.fromhex(cb[1])[::-1], 0, b"\x01\x02")],
                     [(3000000000, KEY_HASH), (0, b"\x6a\x02\xab\xcd")])
    wit = tx_bytes([(bytes.fromhex(spend[1])[::-1], 0, b"")], [(2999990000, b"\x00\x14" + b"\x22" * 20)],
                   witness=[[b"\x30" * 71, b"\x02" * 33]])
    empty_out = tx_bytes([(b"\x44" * 32, 3, b"")], [])
    big = tx_bytes([(b"\x55" * 32, 1, b"\x01" * 252), (b"\x55" * 32, 2, b"\x02" * 253)],
                   [(1, b"\x03" * 65536)])
    forced = tx_bytes([(b"\x66" * 32, 0, b"\x04" * 5)], [(2, KEY_HASH)], force_ff=True)
    b1, h1 = block([cb, spend])
    b2, h2 = block([wit, empty_out, big], prev=bytes.fromhex(h1)[::-1], time=1382659800)
    b3, h3 = block([forced], prev=bytes.fromhex(h2)[::-1], time=1382659000, good_root=False)
    return (b1, b2, b3), (cb, spend, wit, empty_out, big, forced)


def test_decode_variants_and_damage(spark):
    (b1, b2, b3), (cb, spend, wit, empty_out, big, forced) = _sample_blocks()
    files = [
        ("f1", b1 + b2),
        ("f2", b3 + b"\x01\x02\x03"),              # stray bytes
        ("f3", b2 + b"\x00" * 4096),               # zero padding; block stored twice
        ("f4", b""),                               # empty file
        ("f5", b1 + b3[:50]),                      # cut-off last block
        ("f6", b1 + b"\x00" * 89),
    ]
    df = files_df(spark, files)
    tx = L.transaction_summary(B.decode_files(df)).collect()
    hashes = [r["tx_hash"] for r in tx]
    # f1: 5, f2: 1, f3: 3, f5: 2, f6: 2
    assert len(tx) == 13
    assert hashes.count(wit[1]) == 2            # witness tx hashed without witness data
    assert hashes.count(cb[1]) == 3
    by_hash = {r["tx_hash"]: r for r in tx}
    assert by_hash[empty_out[1]]["tx_value"] == 0 and by_hash[empty_out[1]]["num_outputs"] == 0
    assert by_hash[big[1]]["num_inputs"] == 2
    assert by_hash[forced[1]]["tx_value"] == 2
    nested = {r["tx_hash"]: r for r in B.transactions_nested(B.decode_files(df)).collect()}
    assert len(nested[big[1]]["inputs"][0]["script_sig"]) == 252
    assert len(nested[big[1]]["inputs"][1]["script_sig"]) == 253
    assert len(nested[big[1]]["outputs"][0]["script"]) == 65536
    checks = {r["path"]: (r["frames"], r["tail_bytes"], r["tail_kind"]) for r in B.block_file_checks(df).collect()}
    assert checks["f1"] == (2, 0, "none")
    assert checks["f2"] == (1, 3, "stray_bytes")
    assert checks["f3"] == (1, 4096, "zero_padding")
    assert checks["f4"] == (0, 0, "none")
    assert checks["f5"][2] == "cut_block"
    assert checks["f6"] == (1, 89, "zero_padding")
    merkle = B.merkle_checks(df).groupBy("merkle_ok").count().collect()
    # six frames in all; only the block with the damaged root fails
    assert {r["merkle_ok"]: r["count"] for r in merkle} == {True: 5, False: 1}


def test_brute_force_sums(spark):
    (b1, b2, b3), txs = _sample_blocks()
    df = files_df(spark, [("f1", b1 + b2 + b3)])
    d = B.decode_files(df)
    outs = L.tx_outputs(d)
    per_tx = {r["tx_hash"]: r["s"] for r in outs.groupBy("tx_hash").agg(F.sum("output_value").alias("s")).collect()}
    for r in L.transaction_summary(d).collect():
        assert r["tx_value"] == per_tx.get(r["tx_hash"], 0)
    assert outs.count() == sum(len(x) for x in [[1], [1, 2], [1], [], [1], [1]])


def test_malformed_block_names_path_and_offset(spark):
    payload = b"\x00" * 80 + b"\x05"  # five transactions announced, none present
    frame = struct.pack("<II", MAGIC, len(payload)) + payload
    with pytest.raises(Exception, match="bad.dat at offset 0"):
        B.decode_files(files_df(spark, [("bad.dat", frame)])).count()
