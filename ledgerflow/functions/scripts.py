"""Output-script classification as native binary expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _byte(script: Column, pos: int) -> Column:
    """Unsigned value of the 1-based byte ``pos`` (negative counts from the end)."""
    return F.conv(F.hex(F.substring(script, pos, 1)), 16, 10).cast("int")


def script_type(script: Column) -> Column:
    """Script type name; the first matching rule wins.

    key_hash (76 a9 14 <20> 88 ac), script_hash (a9 14 <20> 87), pay_to_key
    (21 <33> ac or 41 <65> ac), witness_key_hash (00 14 <20>), data (6a ...),
    empty, multisig (first byte 51..60, last byte ae), other.
    """
    n = F.length(script)
    head = F.hex(F.substring(script, 1, 3))
    first = _byte(script, 1)
    last = _byte(script, -1)
    return (
        F.when(
            (n == 25) & (head == F.lit("76A914")) & (F.hex(F.substring(script, 24, 2)) == F.lit("88AC")),
            F.lit("key_hash"),
        )
        .when(
            (n == 23) & (F.hex(F.substring(script, 1, 2)) == F.lit("A914")) & (last == 0x87),
            F.lit("script_hash"),
        )
        .when(
            (((n == 35) & (first == 0x21)) | ((n == 67) & (first == 0x41))) & (last == 0xAC),
            F.lit("pay_to_key"),
        )
        .when((n == 22) & (F.hex(F.substring(script, 1, 2)) == F.lit("0014")), F.lit("witness_key_hash"))
        .when((n > 0) & (first == 0x6A), F.lit("data"))
        .when(n == 0, F.lit("empty"))
        .when((first >= 0x51) & (first <= 0x60) & (last == 0xAE), F.lit("multisig"))
        .otherwise(F.lit("other"))
    )
