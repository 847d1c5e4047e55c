"""Watch lists against a small ledger; addresses, amounts and labels are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.addresses import address_hash_col, b58check
from ledgerflow.plans import ledger_jobs as J
from ledgerflow.streaming.jobs import INPUT_REFS_DDL, OUTPUTS_DDL

A, A_SCRIPT, B, C = (b58check(bytes([version]) + bytes([n]) * 20) for version, n in ((0, 1), (5, 1), (0, 2), (0, 3)))


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("watched"))
    spark.createDataFrame([("t1", 0, 50, A), ("t1", 1, 20, B), ("t1", 1, 20, B), ("t2", 0, 60, f" {A_SCRIPT}\n"), ("t2", 1, 5, C), ("t3", 0, 1, "no address"),
                           ("t3", 1, 2, None)], OUTPUTS_DDL).write.parquet(f"{root}/ledger_outputs.parquet")
    spark.createDataFrame([("t2", 0, "t1", 0, None)], INPUT_REFS_DDL).write.parquet(f"{root}/input_refs.parquet")
    spark.createDataFrame([(f"{A_SCRIPT} ", "x"), (A, "y"), (C[:-1], "cut short"), (None, "z"), (b58check(bytes(21)), "never paid")],
                          "address string, label string").write.parquet(f"{root}/watch_addresses.parquet")
    return root


def test_watch_list_meets_only_addresses_of_the_ledger(spark, tables_dir):
    assert sorted(r["watched"] for r in J.watched_addresses(spark, tables_dir).collect()) == sorted([A, f" {A_SCRIPT}\n"])


def test_watched_owners(spark, tables_dir):
    got = {r["owner_id"]: tuple(r)[1:] for r in J.watched_owners_job(spark, tables_dir).collect()}
    assert got == {A: (1, 1, ["x", "y"], 0), f" {A_SCRIPT}\n": (1, 1, ["x", "y"], 60)}


def test_a_join_on_the_hash_decodes_each_address_once(spark):
    texts = spark.createDataFrame([(A,), (B,)], "address string")
    hashes = texts.select(address_hash_col(F.col("address")).alias("h"))
    found = hashes.join(spark.createDataFrame([("01" * 20,)], "h string"), "h", "left_semi")
    assert [r["h"] for r in found.collect()] == ["01" * 20]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
