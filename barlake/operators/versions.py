"""Every version of each bar with the span of time in which it was current.

A download repeats two years of history, mostly unchanged. Runs of downloads that
agree are one version here, so the table grows with revisions, not with downloads,
and the bars known at any time are a plain filter on two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.cleaning import RANK_FIELDS, is_valid
from barlake.schemas import BAR_COLUMNS, MEASURES


def bar_versions(typed: DataFrame) -> DataFrame:
    """One row per version of each ``(ticker, trade_date)``, current from ``known_from`` until just before ``known_to``.

    ``typed`` holds typed records with lineage; invalid ones and those without a download minute are ignored.
    Of several records of one download the one counts that :func:`~barlake.operators.cleaning.latest_snapshot_wins` would keep.
    Values that come back after a change are a version of their own. The newest version has no ``known_to``.
    """
    best = F.max(F.when(is_valid(), F.struct(*RANK_FIELDS[1:]))).alias("best")
    # One shuffle by bar serves the grouping and the windows. Combining before it would save little, as every download is kept.
    # Records without a date are left out first, as a ticker's would all meet in one task.
    dated = typed.where(F.col("snapshot_at").isNotNull() & F.col("trade_date").isNotNull()).repartition("ticker", "trade_date")
    downloads = dated.groupBy("ticker", "trade_date", "snapshot_at").agg(best).where(F.col("best").isNotNull())
    by_download = Window.partitionBy("ticker", "trade_date").orderBy("snapshot_at")
    values = F.struct(*[F.col(f"best.{m}") for m in MEASURES])
    begun = downloads.withColumn("begins", ~values.eqNullSafe(F.lag(values).over(by_download))).where("begins")
    return begun.select(
        "ticker",
        "trade_date",
        *[F.col(f"best.{m}").alias(m) for m in MEASURES],
        F.col("snapshot_at").alias("known_from"),
        F.lead("snapshot_at").over(by_download).alias("known_to"),
    )


def bars_at(versions: DataFrame, instant) -> DataFrame:
    """The bars as they were known at ``instant``."""
    current = (F.col("known_from") <= instant) & (F.col("known_to").isNull() | (F.col("known_to") > instant))
    return versions.where(current).select(*BAR_COLUMNS)
