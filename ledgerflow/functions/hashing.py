"""Hash expressions that stay inside the JVM (whole-stage codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the integer transaction id: the Mersenne prime 2^31 - 1.
INT_ID_MODULUS = 2147483647

# Hash of a coinbase input's "previous transaction": 32 zero bytes in hex.
ZERO_HASH = "0" * 64
# Output index a coinbase input carries: 0xffffffff.
COINBASE_INDEX = 4294967295


def reverse_hex_bytes(hex_col: Column) -> Column:
    """Reverse the byte order of a lower-case hex string (display <-> internal order).

    ``reverse`` works on characters, so the string is split into two-character
    byte groups first; this keeps the result byte-safe.
    """
    return F.array_join(F.reverse(F.regexp_extract_all(hex_col, F.lit("(..)"), 1)), "")


def double_sha256_hex(bin_col: Column) -> Column:
    """Lower-case hex of SHA-256(SHA-256(bytes)), in internal byte order."""
    return F.sha2(F.unhex(F.sha2(bin_col, 256)), 256)


def record_id(bin_col: Column) -> Column:
    """Display id of a header or transaction: byte-reversed double SHA-256 in hex."""
    return reverse_hex_bytes(double_sha256_hex(bin_col))


def int_id(hash_col: Column) -> Column:
    """A 64-hex-digit hash read as one big-endian number, modulo 2^31 - 1.

    Horner's rule over sixteen 4-digit chunks: the running value stays below
    2^31 and each step multiplies by 2^16, so no step leaves the long range.
    The result is a bucket for sharding or sampling; different hashes share ids.
    """
    acc = F.lit(0).cast("long")
    for start in range(1, 65, 4):
        chunk = F.conv(F.substring(hash_col, start, 4), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(65536) + chunk, F.lit(INT_ID_MODULUS))
    return F.when(hash_col.isNotNull(), acc)


def is_coinbase_ref(prev_hash: Column, output_index: Column) -> Column:
    return (prev_hash == F.lit(ZERO_HASH)) & (output_index == F.lit(COINBASE_INDEX))
