"""Job and entity keys, and deterministic pseudo-random values derived from them."""

from __future__ import annotations

from jobtriage.functions.sql import literal

# Ids are only unique within an account, so every key includes `account_id`.
JOB_KEY = ("account_id", "job_id")
ENTITY_KEY = ("entity_type", "account_id", "own_id")


def format_key(id_column: str) -> str:
    """Format the key as `account|id` for display and export. Null if the id is null."""
    return f"concat(account_id, '|', string({id_column}))"


def job_hash(seed: int, salt: str) -> str:
    """Return a seeded 64-bit hash of the job key.

    Unlike `rand`, it is unaffected by row order, partitioning and task retries.
    Different salts give independent values, even with the same seed.
    """
    return f"xxhash64({literal(salt)}, {int(seed)}L, account_id, job_id)"


def job_uniform_random(seed: int, salt: str) -> str:
    """Return a deterministic pseudo-random number in [0, 1) for each job."""
    return f"(shiftrightunsigned({job_hash(seed, salt)}, 11) / {literal(2.0**53)})"
