"""Column privacy policy: which personal columns are hashed or masked.

The customer policy hashes both names and masks the address after trimming U+0020 spaces. Birth
date, city, state and postal code pass through, so policed output is pseudonymous, not anonymous.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.privacy import _key_bytes, hmac_sha256, mask_middle
from starledger.functions.text import trim_spaces

HASH = "hash"
MASK = "mask"

CUSTOMER_POLICY: Mapping[str, str] = {"first_name": HASH, "last_name": HASH, "address": MASK}


def apply_policy(df: DataFrame, policy: Mapping[str, str], key: str | bytes | None, hmac_method: str = "expression") -> DataFrame:
    """Trim, then hash or mask each policed column in place; other columns are unchanged.
    Hashing needs a key; a policy with a hashed column and no key raises."""
    if HASH in policy.values():
        _key_bytes(key)
    replaced = {}
    for column, action in policy.items():
        trimmed = trim_spaces(column)
        if action == HASH:
            replaced[column] = hmac_sha256(trimmed, key, hmac_method)
        elif action == MASK:
            replaced[column] = mask_middle(trimmed)
        else:
            raise ValueError(f"unknown privacy action {action!r} for column {column!r}")
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])
