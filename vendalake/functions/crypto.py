"""HMAC-SHA256 as built-in column expressions (RFC 2104), no Python UDF.

``HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m))`` where ``K'`` is the
key padded to the 64-byte block (hashed first when longer). The two padded
keys are binary literals, so they appear in query plans and event logs: treat
plans of signature checks as sensitive.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(message: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the message's UTF-8 bytes keyed with ``key``'s UTF-8 bytes."""
    ipad, opad = _pads(key.encode("utf-8"))
    data = F.encode(message, "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), data), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)
