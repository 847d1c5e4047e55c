"""Address functions against known Base58Check vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import addresses as A

H1 = "5cc87f4a3fdfe3a2346b6953267ca867282630d3"
H2 = "991fd9bf50ad8d6a551efceb5c228d21bcc0fe92"
# The public key paid by the first block's coinbase output.
GENESIS_KEY = ("04678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb649f6bc3f4cef38c4f3"
               "5504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5f")

# (script hex, address by the script-blind rule, address by script type)
VECTORS = [
    ("76a914" + H1 + "88ac", "19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT", "19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT"),
    ("76a914" + H2 + "88ac", "1ExeYNH35c2aKBpoEnth1SyWZthrff5CyJ", "1ExeYNH35c2aKBpoEnth1SyWZthrff5CyJ"),
    ("76a914" + "00" * 20 + "88ac", "1111111111111111111114oLvT2", "1111111111111111111114oLvT2"),
    ("a914" + H1 + "87", "19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT", "3A9cGz1Nqq7LFVfS9p3MTwzXRCHP6yHLP1"),
    ("41" + GENESIS_KEY + "ac", "16vnCVoNE3iPshKedcAE51jjP4USoo5twU", "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"),
    ("6a02abcd", "1JjSAzMdhXLZ", None),
    ("", "1Wh4bh", None),
]


def test_output_addresses(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "script_hex string").select(
        "script_hex", F.unhex("script_hex").alias("script"))
    rows = df.select("script_hex", A.compat_address_col(F.col("script")).alias("compat"),
                     A.standard_address_col(F.col("script")).alias("standard")).collect()
    got = {r["script_hex"]: (r["compat"], r["standard"]) for r in rows}
    for script, compat, standard in VECTORS:
        assert got[script] == (compat, standard)


def test_key_hash_and_address(spark):
    r = spark.createDataFrame([(GENESIS_KEY,)], "k string").select(
        A.key_hash160_col(F.unhex("k")).alias("h"), A.key_address_col(F.unhex("k")).alias("a")).first()
    assert r["h"] == "62e907b15cbf27d5425399ebf6f0fb50ebb88f18"
    assert r["a"] == "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"


@pytest.mark.parametrize("address, expected", [
    ("19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViT", H1),
    ("1ExeYNH35c2aKBpoEnth1SyWZthrff5CyJ", H2),
    ("19TbMSWwHvnxAKy12iNm3KdbGfzfaMFViU", None),   # one character changed: checksum fails
    ("not an address", None),
])
def test_address_hash(spark, address, expected):
    got = spark.createDataFrame([(address,)], "a string").select(
        A.address_hash_col(F.col("a")).alias("h")).first()["h"]
    assert got == expected
