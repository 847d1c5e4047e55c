"""Stored ledger tables after each batch, and after a stop at every write, on a ledger made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import batches, staged
from ledgerflow.plans import incremental as I
from ledgerflow.session import new_folder
from test_blocks import block, tx_bytes


def paid(value, owner):
    return value, b"\x76\xa9\x14" + bytes([owner]) * 20 + b"\x88\xac"


def made_up_files():
    """Four block files; the second spends outputs of the third, and the fourth holds the first's block again."""
    first = tx_bytes([(b"\0" * 32, 0xFFFFFFFF, b"a")], [paid(50, 1), paid(7, 2)])
    late = tx_bytes([(b"\0" * 32, 0xFFFFFFFF, b"b")], [paid(30, 3)])
    spend = tx_bytes([(bytes.fromhex(first[1])[::-1], 0, b""), (bytes.fromhex(late[1])[::-1], 0, b"")], [paid(60, 4), paid(20, 1)])
    blocks = [block([tx])[0] for tx in (first, spend, late)]
    return [("a", blocks[0]), ("b", blocks[1]), ("c", blocks[2]), ("d", blocks[0])]


def rows(df):
    return sorted(map(repr, df.collect()))


def same_as_whole_run(spark, store, files):
    whole = new_folder(spark, "whole")
    staged.run_staged(spark, files, whole)
    for step, tables in staged.STEP_TABLES.items():
        for name in tables:
            assert rows(I.ledger_table(spark, store, name)) == rows(staged.step_table(spark, whole, step, name)), name


def test_ledger_follows_files(spark):
    store, files = new_folder(spark, "store"), made_up_files()
    for n in range(1, 5):
        arrived = spark.createDataFrame(files[:n], "path string, content binary")
        I.extend_ledger(spark, arrived, store)
        same_as_whole_run(spark, store, arrived)
    before = rows(I.ledger_table(spark, store, "addrs"))
    I.extend_ledger(spark, arrived, store)
    assert before and rows(I.ledger_table(spark, store, "addrs")) == before


class Stopped(Exception):
    pass


def stop_after(monkeypatch, writes):
    """Let a batch write so many tables, then fail, as if the job had died: nothing is cleaned up."""
    write, done = batches.Batch.write, []

    def failing(batch, table, df):
        if len(done) == writes:
            raise Stopped
        done.append(table)
        return write(batch, table, df)

    monkeypatch.setattr(batches.Batch, "write", failing)
    monkeypatch.setattr(batches, "remove_folder", lambda *_: None)


@pytest.mark.parametrize("writes", range(6))
def test_stopped_batch_can_be_run_again(spark, monkeypatch, writes):
    store, files = new_folder(spark, "store"), spark.createDataFrame(made_up_files(), "path string, content binary")
    I.extend_ledger(spark, files.filter("path < 'c'"), store)
    before = rows(I.ledger_table(spark, store, "addrs"))
    with monkeypatch.context() as patch:
        stop_after(patch, writes)
        with pytest.raises(Stopped):
            I.extend_ledger(spark, files, store)
    assert rows(I.ledger_table(spark, store, "addrs")) == before
    I.extend_ledger(spark, files, store)
    same_as_whole_run(spark, store, files)


@pytest.mark.parametrize("writes", range(3))
def test_stopped_balances_can_be_updated_again(spark, monkeypatch, writes):
    store = I.UnspentStore(spark, new_folder(spark, "store"))
    outputs = spark.createDataFrame([("t1", 0, 5, "x"), ("t1", 1, 6, None), ("t2", 0, 7, "y"), ("t2", 0, 7, "y"), ("t3", 0, 0, "x")],
                                    I.COLUMNS["outputs"])
    refs = spark.createDataFrame([("t2", 0, "t1", 0), ("t4", 0, "t3", 0)],
                                 "tx_hash string, input_index bigint, prev_tx_hash string, output_index bigint")
    store.apply(outputs.filter("tx_hash = 't1'"), refs.filter("tx_hash = 't4'"))  # t3 is spent before it arrives
    assert rows(store.balances()) == ["Row(address='x', balance=5)"]
    with monkeypatch.context() as patch:
        stop_after(patch, writes)
        with pytest.raises(Stopped):
            store.apply(outputs, refs)
    assert rows(store.balances()) == ["Row(address='x', balance=5)"]
    for _ in range(2):
        store.apply(outputs, refs)
        assert rows(store.balances()) == ["Row(address='y', balance=7)"]
        assert rows(store.unspent().select("tx_hash", "output_index")) == [
            "Row(tx_hash='t1', output_index=1)", "Row(tx_hash='t2', output_index=0)"]


def test_failed_batch_leaves_no_files(spark):
    root = new_folder(spark, "store")
    with pytest.raises(Stopped), batches.BatchStore(spark, root).batch() as batch:
        folder = batch.write("t", spark.range(3)).inputFiles()[0]
        raise Stopped
    assert not batches.exists(spark, folder)


def test_one_row_per_transaction(spark):
    root = new_folder(spark, "store")
    given = spark.createDataFrame([("a", 5, 3, 1, 1), ("a", 6, 2, 1, 1), ("a", 7, 2, 1, 1), ("b", 1, 1, 1, 1)],
                                  "tx_hash string, tx_value bigint, t bigint, num_inputs bigint, num_outputs bigint").select(
        "tx_hash", "tx_value", F.timestamp_seconds("t").alias("timestamp"), "num_inputs", "num_outputs")
    for part in ("tx_value = 6", "tx_value = 5 or tx_hash = 'b'", "tx_value > 5", "tx_value > 5"):
        I.merge_transactions(spark, given.filter(part), root)
    assert sorted((r.tx_hash, r.tx_value) for r in I.keyed_transactions(spark, root).collect()) == [("a", 7), ("b", 1)]
