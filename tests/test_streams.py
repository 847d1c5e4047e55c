"""Streaming jobs in the arrival orders that are hard to get right."""

from __future__ import annotations

import os
import time

import pytest

from ledgerflow.streaming import jobs as S

OUTPUTS = [("t1", 0, 50, "a"), ("t1", 0, 70, "b"), ("t2", 0, 30, "a"), ("t3", 1, 5, None)]
SPENDS = [("t9", 0, "t1", 0, None)]


@pytest.mark.parametrize("order", ["outputs first", "spends first"])
def test_conflicting_outputs_are_all_taken_back(spark, tmp_path, order):
    outs, refs = str(tmp_path / "outs"), str(tmp_path / "refs")
    spark.createDataFrame([], S.OUTPUTS_DDL).write.parquet(outs)
    spark.createDataFrame([], S.INPUT_REFS_DDL).write.parquet(refs)
    steps = [(OUTPUTS, S.OUTPUTS_DDL, outs), (SPENDS, S.INPUT_REFS_DDL, refs)]
    for rows, ddl, path in steps if order == "outputs first" else steps[::-1]:
        spark.createDataFrame(rows, ddl).write.mode("append").parquet(path)
        S.await_query(S.stream_address_balances(
            spark.readStream.schema(S.OUTPUTS_DDL).parquet(outs), spark.readStream.schema(S.INPUT_REFS_DDL).parquet(refs),
            str(tmp_path / "store"), str(tmp_path / "checkpoint")))
    assert [tuple(r) for r in S.balances_table(spark, str(tmp_path / "store")).collect()] == [("a", 30)]


def test_balances_are_folded_by_joins(spark, tmp_path):
    """Nothing is called for each outpoint, and as in the batch job a missing index matches nothing."""
    outs, refs = str(tmp_path / "outs"), str(tmp_path / "refs")
    spark.createDataFrame([("t1", None, 5, "a"), ("t1", 0, 7, "a")], S.OUTPUTS_DDL).write.parquet(outs)
    spark.createDataFrame([("t9", 0, "t1", None, None), ("t9", 1, "t1", 0, None)], S.INPUT_REFS_DDL).write.parquet(refs)
    query = S.stream_address_balances(
        spark.readStream.schema(S.OUTPUTS_DDL).parquet(outs), spark.readStream.schema(S.INPUT_REFS_DDL).parquet(refs),
        str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    S.await_query(query)
    assert not query.lastProgress["stateOperators"]
    assert [tuple(r) for r in S.balances_table(spark, str(tmp_path / "store")).collect()] == [("a", 5)]


def test_old_block_file_landing_late_is_decoded(spark, data_root, tmp_path):
    files = [r for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "blk_files.parquet")).collect() if r.length][:2]
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    os.mkdir(landing)
    counts = []
    for k, row in enumerate(files):
        path = os.path.join(landing, os.path.basename(row.path))
        with open(path, "wb") as f:
            f.write(row.content)
        os.utime(path, (time.time() - k * 20 * 86400,) * 2)
        S.await_query(S.stream_decode_blocks(spark, landing, out, checkpoint))
        counts.append(S.decoded_table(spark, out, "transactions").count())
    assert 0 < counts[0] < counts[1]
