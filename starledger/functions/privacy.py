"""Column privacy: keyed pseudonymisation, masking and surrogate keys.

`hmac_sha256` is HMAC-SHA256 (RFC 2104) built from Spark's own `sha2`, `concat` and `unhex`, so a
whole table is protected inside the JVM with no Python worker. The inner and outer pads derived
from the key are literals of the plan; where query plans or event logs are shared with people who
must not learn the key, use `method="arrow"`, which computes the same digest in an Arrow-batched
pandas UDF whose key never appears in the plan text.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starledger.functions._cols import as_col

SHA256_BLOCK = 64
INNER_PAD_BYTE = 0x36
OUTER_PAD_BYTE = 0x5C


class MissingKeyError(ValueError):
    """Raised when a keyed privacy operation is asked to run without a key."""


def _key_bytes(key: str | bytes | None) -> bytes:
    if key is None or (isinstance(key, (str, bytes)) and len(key) == 0):
        raise MissingKeyError("an HMAC key is required to pseudonymise personal data")
    return key.encode("utf-8") if isinstance(key, str) else bytes(key)


def hmac_pads(key: str | bytes) -> tuple[bytes, bytes]:
    """Inner and outer pads of RFC 2104 for SHA-256: the key (hashed when longer than one block),
    zero-padded to 64 bytes and XOR-ed with 0x36 and 0x5c."""
    k = _key_bytes(key)
    if len(k) > SHA256_BLOCK:
        k = hashlib.sha256(k).digest()
    k = k.ljust(SHA256_BLOCK, b"\x00")
    return bytes(b ^ INNER_PAD_BYTE for b in k), bytes(b ^ OUTER_PAD_BYTE for b in k)


def _hmac_expression(c: Column, key: str | bytes) -> Column:
    ipad, opad = hmac_pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), c.cast("binary")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def _hmac_arrow(c: Column, key: str | bytes) -> Column:
    k = _key_bytes(key)

    @F.pandas_udf(StringType())
    def digest(values: pd.Series) -> pd.Series:
        return values.map(
            lambda v: None if v is None else hmac.new(k, v.encode("utf-8"), hashlib.sha256).hexdigest()
        )

    return digest(c)


def hmac_sha256(c: Column | str, key: str | bytes | None, method: str = "expression") -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 text under the key. Case-sensitive, no trimming;
    NULL stays NULL. A missing or empty key raises `MissingKeyError`."""
    _key_bytes(key)
    c = as_col(c)
    if method == "expression":
        return _hmac_expression(c, key)
    if method == "arrow":
        return _hmac_arrow(c, key)
    raise ValueError(f"unknown HMAC method {method!r}")


def mask_middle(c: Column | str) -> Column:
    """Up to 4 code points become all `*`; longer text keeps its first 2 and last 2 code points
    with one `*` for each between. Length is preserved; NULL stays NULL; '' stays ''."""
    c = as_col(c)
    n = F.char_length(c)
    return F.when(n <= 4, F.repeat(F.lit("*"), n)).otherwise(
        F.overlay(c, F.repeat(F.lit("*"), n - 4), F.lit(3))
    )


def surrogate_key(c: Column | str) -> Column:
    """Deterministic surrogate key: unsalted SHA-256 of the UTF-8 text as 64 lower-case hex
    digits. NULL gives NULL."""
    return F.sha2(as_col(c), 256)
