"""Keep one row per key: the latest version, or any copy of identical rows.

Both are hash aggregates with a map-side partial step, so a hot key is
collapsed before the shuffle instead of being sorted as a window would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col``.

    Rows that tie on keys and version must be copies of each other (as the
    delivery feed guarantees for restatements), so the pick is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version_col)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are identical copies."""
    return df.dropDuplicates(list(keys))


def current_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """The current delivery report: the latest restatement of each ad and day."""
    return latest_per_key(ad_spend, ["ad_id", "report_date"], "loaded_at")


def unique_visits(ad_visits: DataFrame) -> DataFrame:
    """The visit log with repeated deliveries of a visit counted once."""
    return one_per_key(ad_visits, ["visit_id"])
