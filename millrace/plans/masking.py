"""Copies of the shop tables in which customers can't be recognised."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8


def masked_id(column: str, secret: str) -> Column:
    """A 64-bit id under a keyed permutation: equal ids stay equal, different ones different, NULL stays NULL.

    A Feistel network with SHA-256 as its round function.  The keys of the rounds are
    derived from the secret, so that the secret itself is in no query plan.
    """
    half = 0xFFFFFFFF
    left, right = F.shiftrightunsigned(column, 32), F.col(column).bitwiseAND(F.lit(half))
    for number in range(ROUNDS):
        key = hmac.new(secret.encode(), f"customer id, round {number}".encode(), hashlib.sha256).hexdigest()
        digest = F.sha2(F.concat(F.lit(key), right.cast("string")), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def masked_column(table: DataFrame, column: str, secret: str) -> DataFrame:
    """``table`` with the ids of ``column`` masked, all columns in their order.

    Each distinct id is masked where it is read; no join or shuffle is needed.
    """
    return table.withColumn(column, masked_id(column, secret).cast(table.schema[column].dataType))


def masked_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with masked ids, and names that say nothing about the stored ones; missing names stay missing."""
    masked = masked_column(customers, "id", secret)
    return masked.withColumns({
        "first_name": F.when(F.col("first_name").isNotNull(), F.lit("Customer")),
        "last_name": F.when(F.col("last_name").isNotNull(), F.coalesce(F.hex("id"), F.lit("unknown"))),
    })
