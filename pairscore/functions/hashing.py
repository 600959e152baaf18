"""Hashed term buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairscore import NUM_BUCKETS


def bucket_of(term: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Non-negative remainder of Spark's 32-bit Murmur3 hash (seed 42) of the term.

    Spark's ``hash`` hashes the UTF-8 bytes and mixes each of the last one to
    three bytes, sign-extended, as a block of its own.  Different terms that share
    a bucket add up in every count built on it.
    """
    term = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.hash(term), F.lit(num_buckets)).cast("int")
