"""Base58Check addresses and 20-byte key hashes.

Spark has neither Base58 nor RIPEMD-160, so these run as Arrow-batched UDFs:
one small per-value helper, applied to whole Arrow arrays.  Addresses are
computed once per output, before any join multiplies rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The Base58 alphabet: digits and letters without 0, O, I and l.
B58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_B58_INDEX = {c: i for i, c in enumerate(B58_ALPHABET)}

# Version bytes: 0 for key-hash addresses, 5 for script-hash addresses.
PUBKEY_HASH_VERSION = 0
SCRIPT_HASH_VERSION = 5


def dsha256(data: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(data).digest()).digest()


def hash160(data: bytes) -> bytes:
    """RIPEMD-160 of SHA-256."""
    return hashlib.new("ripemd160", hashlib.sha256(data).digest()).digest()


def b58encode(data: bytes) -> str:
    n = int.from_bytes(data, "big")
    out = []
    while n:
        n, r = divmod(n, 58)
        out.append(B58_ALPHABET[r])
    zeros = len(data) - len(data.lstrip(b"\x00"))
    return "1" * zeros + "".join(reversed(out))


def b58check(payload: bytes) -> str:
    return b58encode(payload + dsha256(payload)[:4])


def b58decode_check(text: str | None) -> bytes | None:
    """The 25 bytes of a valid address (trimmed, Base58, checksum ok), else None."""
    if text is None:
        return None
    text = text.strip()
    if not text:
        return None
    n = 0
    for ch in text:
        d = _B58_INDEX.get(ch)
        if d is None:
            return None
        n = n * 58 + d
    ones = len(text) - len(text.lstrip("1"))
    body = n.to_bytes((n.bit_length() + 7) // 8, "big") if n else b""
    raw = b"\x00" * ones + body
    if len(raw) != 25 or dsha256(raw[:21])[:4] != raw[21:]:
        return None
    return raw


def compat_payload_hash(script: bytes) -> bytes:
    """The 20 bytes after the first 0x14 byte, else the first 20; shorter if cut."""
    i = script.find(b"\x14")
    return script[i + 1 : i + 21] if i >= 0 else script[:20]


def compat_address(script: bytes) -> str:
    """Address of any script by the script-type-blind rule (never None)."""
    return b58check(bytes([PUBKEY_HASH_VERSION]) + compat_payload_hash(script))


def standard_address(script: bytes) -> str | None:
    """Address by script type: key-hash, script-hash, pay-to-key; None otherwise."""
    n = len(script)
    if n == 25 and script[:3] == b"\x76\xa9\x14" and script[23:] == b"\x88\xac":
        return b58check(bytes([PUBKEY_HASH_VERSION]) + script[3:23])
    if n == 23 and script[:2] == b"\xa9\x14" and script[22] == 0x87:
        return b58check(bytes([SCRIPT_HASH_VERSION]) + script[2:22])
    if (n == 35 and script[0] == 0x21 or n == 67 and script[0] == 0x41) and script[-1] == 0xAC:
        return b58check(bytes([PUBKEY_HASH_VERSION]) + hash160(script[1:-1]))
    return None


def _map_binary(fn, arr: pa.Array) -> pa.Array:
    return pa.array([None if v is None else fn(v) for v in arr.to_pylist()], type=pa.string())


@F.arrow_udf(StringType())
def _compat_address_udf(scripts: pa.Array) -> pa.Array:
    return _map_binary(compat_address, scripts)


@F.arrow_udf(StringType())
def _standard_address_udf(scripts: pa.Array) -> pa.Array:
    return _map_binary(standard_address, scripts)


@F.arrow_udf(StringType())
def _hash160_hex_udf(keys: pa.Array) -> pa.Array:
    return _map_binary(lambda k: hash160(k).hex() if k else None, keys)


@F.arrow_udf(StringType())
def _key_address_udf(keys: pa.Array) -> pa.Array:
    return _map_binary(
        lambda k: b58check(bytes([PUBKEY_HASH_VERSION]) + hash160(k)) if k else None, keys
    )


@F.arrow_udf(StringType())
def _address_hash_udf(texts: pa.Array) -> pa.Array:
    out = []
    for t in texts.to_pylist():
        raw = b58decode_check(t)
        out.append(raw[1:21].hex() if raw is not None else None)
    return pa.array(out, type=pa.string())


def compat_address_col(script: Column) -> Column:
    return _compat_address_udf(script)


def standard_address_col(script: Column) -> Column:
    return _standard_address_udf(script)


def key_hash160_col(public_key: Column) -> Column:
    """Hex RIPEMD-160(SHA-256(key)); NULL for a NULL or empty key."""
    return _hash160_hex_udf(public_key)


def key_address_col(public_key: Column) -> Column:
    return _key_address_udf(public_key)


def address_hash_col(address: Column) -> Column:
    """Hex of the 20-byte hash inside a valid address, else NULL."""
    # Marked so that a join on the hash does not call it once more in a filter, with a second Python worker for every task.
    return _address_hash_udf.asNondeterministic()(address)
