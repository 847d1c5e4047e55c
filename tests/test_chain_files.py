"""Fees by stored size, the main chain in new files, and runs that start from text, on data made up for the tests."""

from __future__ import annotations

import numpy as np

from ledgerflow.operators import analytics, chain
from ledgerflow.operators import ledger as L
from ledgerflow.plans import chain_files, text_jobs
from ledgerflow.sources import blocks as B
from ledgerflow.sources import text
from test_blocks import KEY_HASH, block, files_df, tx_bytes

MINTED = (b"\0" * 32, 0xFFFFFFFF, b"minted")


def spend(tx_id, index):
    return bytes.fromhex(tx_id)[::-1], index, b"sig"


def test_fee_rates(spark):
    minted = tx_bytes([MINTED], [(50, KEY_HASH), (30, KEY_HASH)])
    paying = tx_bytes([spend(minted[1], 1), spend(minted[1], 0)], [(71, KEY_HASH)], witness=[[b"abc"], []])
    unknown = tx_bytes([spend(minted[1], 0), spend("ab" * 32, 0)], [(1, KEY_HASH)])
    beyond = tx_bytes([spend(minted[1], 7)], [(1, KEY_HASH)])
    files = files_df(spark, [("later", block([minted])[0]), ("a", block([paying, unknown, beyond])[0]), ("b", block([paying])[0])])
    got = [tuple(r) for r in analytics.fee_rates(B.decode_files(files)).collect()]
    size = len(paying[0])
    assert got == [(paying[1], size, 9, 9 / size)]


def test_main_chain_in_new_files(spark, tmp_path):
    txs = [tx_bytes([(b"\0" * 32, 0xFFFFFFFF, bytes([k]))], [(k, KEY_HASH)]) for k in range(6)]
    chain, before = [], b"\0" * 32
    for k, tx in enumerate(txs[:5]):
        frame, name = block([tx], time=1382659200 + k, prev=before)
        chain.append((frame, name))
        before = bytes.fromhex(name)[::-1]
    stale, _ = block([txs[5]], prev=bytes.fromhex(chain[1][1])[::-1])
    f = [frame for frame, _ in chain]
    # Out of order, one block twice, a stale branch, zero padding and a cut-off end.
    files = files_df(spark, [("b", f[3] + f[1] + stale + b"\0" * 90), ("a", f[4] + f[1] + f[0][:50]), ("c", f[2] + f[0])])
    folder = str(tmp_path / "chain")
    rows = chain_files.write_chain(files, folder, file_bytes=2 * len(f[0])).collect()
    starts = np.cumsum([0] + [len(x) for x in f])
    assert sorted(map(tuple, rows)) == [(k, chain[k][1], starts[k], len(f[k]) - 8) for k in range(5)]
    written = sorted((tmp_path / "chain").glob("blk*.dat"))
    assert len(written) == 3 and b"".join(p.read_bytes() for p in written) == b"".join(f)
    again = B.decode_files(B.read_block_files(spark, folder))
    assert sorted(r.tx_hash for r in L.transaction_summary(again).collect()) == sorted(name for _, name in txs[:5])


def test_unspent_set_by_height(spark):
    first = tx_bytes([MINTED], [(50, KEY_HASH), (0, KEY_HASH)])
    second = tx_bytes([spend(first[1], 0), spend("ab" * 32, 1)], [(30, KEY_HASH), (19, KEY_HASH)])
    third = tx_bytes([spend(second[1], 1)], [(19, KEY_HASH)])
    decoded = B.decode_files(files_df(spark, [("a", block([first])[0]), ("b", block([second, third], time=1382659300)[0]),
                                              ("c", block([first], time=1382659400)[0])]))
    blocks = {r.tx_hash + r.path: r.block_hash for r in decoded.collect()}
    hashes = [blocks[first[1] + "a"], blocks[second[1] + "b"], blocks[first[1] + "c"]]
    heights = spark.createDataFrame([(name, k) for k, name in enumerate(hashes)], "block_hash string, height long")
    got = sorted(tuple(r) for r in chain.unspent_set_by_height(decoded, heights).collect())
    # The second block spends an output of its own; the third repeats a transaction.
    assert got == [(0, hashes[0], 2, 50), (1, hashes[1], 3, 49), (2, hashes[2], 3, 49)]


def test_run_from_text_twice_into_the_same_place(spark, tmp_path):
    a, b, c = "a" * 64, "b" * 64, "c" * 64
    lines = [("x/csv/outputs/part-0", 1, f"{a},0,10,payer"), ("x/csv/outputs/part-0", 2, f"{a},01,30,"), ("x/csv/outputs/part-0", 3, "log text"),
             ("x/csv/outputs/part-1", 1, f"{b},0,8,payee"), ("x/csv/outputs/part-1", 2, f"{b},0,8,payee"),
             ("x/csv/inputs_mapping/part-0", 1, f"{b},0,{a},00,2013-10-20T00:00:00"),
             ("x/csv/inputs_mapping/part-0", 2, f"{b},1,{a},1,2013-10-20T00:00:00"),
             ("x/csv/inputs_mapping/part-0", 3, f"{b},2,{c},1,2013-10-20T00:00:00"), ("x/csv/inputs_mapping/part-0", 4, f"{b},1")]
    lines = spark.createDataFrame(lines, "path string, line_no long, line string")
    paths = [str(tmp_path / name) for name in ("resolved", "rejected", "flows")]
    for _ in range(2):
        outputs = text_jobs.resolve_from_text(lines, *paths[:2])
        flows = text_jobs.flows_from_text(outputs, paths[0], paths[2])
        assert sorted((r.payer_address or "", r.value) for r in flows.collect()) == [("", 6.0)] * 2 + [("payer", 2.0)] * 2
        assert sorted(r.value for r in spark.read.text(paths[2]).collect()) == [f",payee,6.00,{b}"] * 2 + [f"payer,payee,2.00,{b}"] * 2
        assert sorted(r.line_no for r in spark.read.parquet(paths[1]).collect()) == [3, 4]
    anywhere = text.read_kind(text.read_text_lines(spark, paths[0]), text.anywhere(text.RESOLVED_INPUTS))[0]
    assert sorted(tuple(r) for r in anywhere.collect()) == [(b, 0, 10, "payer"), (b, 1, 30, None)]
