"""Deterministic, hash-based assignment of rows to training, validation and test sets.

A row's split depends only on its key, so it is stable across runs, partitioning schemes and
task retries, and can be reproduced in any engine that supports MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN_FRACTION = 0.7


def key_hash(key: Column, seed: int = SEED) -> Column:
    """Return the first 32 bits of the MD5 of ``'<seed>:<key>'``, or null for a null key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_fraction(key: Column, seed: int = SEED) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    return key_hash(key, seed) / float(2**32)


def is_training(key: Column, share: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return true for approximately ``share`` of the keys. Null keys go to the holdout set."""
    return F.coalesce(key_fraction(key, seed) < share, F.lit(False))


def fold_number(key: Column, num_folds: int, seed: int = SEED) -> Column:
    """Return the key's 0-based cross-validation fold."""
    return key_hash(key, seed) % num_folds
