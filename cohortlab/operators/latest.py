"""Latest version of each keyed line, for feeds that resend corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: list[str], version: str, dealt_by: str | list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in the keys and the version must be exact copies, so no tie is
    left to break. Keys are nearly unique in such feeds, so rows are shuffled by
    key once and sorted there once, instead of being sorted before it too. With
    ``dealt_by``, one or more columns that follow from the keys, they are shuffled
    by those instead, and a merge join on just those columns needs no other
    shuffle. The result does not depend on input order, and merging a batch twice
    changes nothing, which makes it safe to re-run.
    """
    dealt = [dealt_by] if isinstance(dealt_by, str) else dealt_by or keys
    by = list(dict.fromkeys([*dealt, *keys]))
    others = [c for c in df.columns if c not in by]
    best = F.max_by(F.struct(*others), F.col(version)).alias("_best")
    return df.repartition(*dealt).groupBy(*by).agg(best).select(*by, "_best.*").select(*df.columns)


def merge_latest(current: DataFrame, batch: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The current table after merging ``batch`` into it, latest version winning."""
    return latest_versions(current.unionByName(batch), keys, version)
