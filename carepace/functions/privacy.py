"""HMAC pseudonymization of identifiers exported from the protected warehouse."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MIN_SECRET_BYTES = 16

# Block size of SHA-256, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymize(
    spark: SparkSession, id_column: str, namespace: str, secret: bytes
) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``namespace:id`` for each id in ``id_column``, preserving nulls.

    Identifiers are short and guessable, so an unkeyed hash could be brute-forced. HMAC prevents this for anyone
    without the secret, while pseudonyms in the same namespace still work as join keys.

    The key is passed as data through a scalar subquery, never as a literal, so it does not appear in query plans or
    event logs, regardless of the session configuration.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(
            f"the pseudonym secret needs at least {MIN_SECRET_BYTES} bytes"
        )
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key_df = spark.createDataFrame(
            pa.table({"padded_key": [bytes(byte ^ pad for byte in key)]})
        )
        return F.sha2(F.concat(padded_key_df.scalar(), message), 256)

    inner_hash = hash_with_key(
        _INNER_PAD, F.concat(F.lit(f"{namespace}:"), id_column).cast("binary")
    )
    return hash_with_key(_OUTER_PAD, F.unhex(inner_hash))
