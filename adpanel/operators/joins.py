"""Join helpers: null-safe multi-column joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have before it is broadcast.  Rule tables,
# release calendars and one-row aggregates sit far below this; anything that
# grows with the number of facilities is left to the adaptive planner, which
# turns a sort-merge join into a broadcast join at run time when the shuffled
# side turns out small (spark.sql.adaptive.autoBroadcastJoinThreshold).
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows``
    rows; a larger side is returned unhinted and joins by shuffle.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side is unexpectedly large."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``on`` where null matches null (like ``<=>``), keeping one
    copy of the key columns (the left one)."""
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns]
    )
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in on])


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate is broadcast, so ``df`` is streamed once with no shuffle and
    each input row yields exactly one output row."""
    return df.join(F.broadcast(one_row), how="left_outer", on=F.lit(True))
