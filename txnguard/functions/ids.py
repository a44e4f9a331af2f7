"""Transaction ids that stay fixed when a task is retried.

A random ``uuid()`` column changes whenever Spark recomputes a lost
partition, and the rules read their input several times. Instead, an id is
a version-4-shaped UUID derived by SHA-256 from a per-run random key and
the row's position in its source file. Within a run every read of the
input sees the same ids; a new run draws a new key and so new ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def new_run_key() -> str:
    return uuid.uuid4().hex


def uuid_from_position(run_key: str, *position: Column) -> Column:
    """Lower-case 8-4-4-4-12 UUID text from a hash of the run key and position."""
    parts = [F.lit(run_key)] + [F.coalesce(c.cast("string"), F.lit("")) for c in position]
    digest = F.sha2(F.concat_ws("\u0001", *parts), 256)
    # Version nibble 4 and RFC 4122 variant, as random UUIDs have.
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-4"),
        F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )
