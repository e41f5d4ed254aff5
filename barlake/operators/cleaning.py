"""From bronze text to typed bars: validity, typing, deduplication, time travel.

A bronze record is *valid* when its date starts with a real ``yyyy-MM-dd`` and
its close is plain number text.  Silver keeps valid records typed.  Because a
snapshot re-downloads two years of history, one session appears in many files;
two policies are offered:

* :func:`silver_bars` drops only rows equal in all seven columns, which keeps
  a session several times when downloads disagree (the historical behaviour);
* :func:`latest_snapshot_wins` keeps one bar per ``(ticker, trade_date)``,
  from the newest download, which is what indicators are computed on.

Deduplication is a grouped ``max`` over a ranking struct, so Spark combines
repeats map-side before the shuffle: a ticker that holds a large share of all
records is reduced per task first and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.parsing import parse_date_text, parse_integer_text, parse_number_text
from barlake.schemas import BAR_COLUMNS, BRONZE_COLUMNS, LINEAGE_BAR_COLUMNS, MEASURES

# Order in which downloads of one session compete; the greatest wins.
# Null fields rank lowest, so a record without a download minute loses.
RANK_FIELDS = ["snapshot_at", "source_file", "close", "open", "high", "low", "volume"]


def typed_records(bronze: DataFrame) -> DataFrame:
    """Bronze with the session date and measures parsed; unparsable text is null."""
    return bronze.select(
        "ticker",
        "source_file",
        "line_no",
        "snapshot_at",
        parse_date_text("date").alias("trade_date"),
        *[parse_number_text(c).alias(c) for c in MEASURES],
    )


def is_valid() -> F.Column:
    """A typed record is valid when it has a session date and a close."""
    return F.col("trade_date").isNotNull() & F.col("close").isNotNull()


def valid_records(bronze: DataFrame) -> DataFrame:
    """Typed records that have a session date and a close."""
    return typed_records(bronze).where(
        F.col("trade_date").isNotNull() & F.col("close").isNotNull()
    )


def silver_bars(bronze: DataFrame) -> DataFrame:
    """Valid typed bars, dropping rows equal in all seven columns.

    Texts of the same number ('10.0', '10.00') give one row; a session can
    still occur several times when downloads disagree.
    """
    # Validity is a function of the grouping keys, so it is carried through the
    # aggregate and applied after it (a filter before it would parse twice).
    grouped = typed_records(bronze).groupBy(*BAR_COLUMNS).agg(F.max(is_valid()).alias("_ok"))
    return grouped.where(F.col("_ok")).select(*BAR_COLUMNS)


def latest_snapshot_wins(typed: DataFrame) -> DataFrame:
    """One bar per ``(ticker, trade_date)``, from the newest download.

    ``typed`` holds typed records with lineage (:func:`typed_records`; invalid
    ones may be included and are ignored).  Ties on the download minute go to
    the greatest source file, then the greatest measures.  Arrival order plays
    no part, so an old download that lands late never replaces a newer one,
    and loading a file twice changes nothing.

    Validity is decided inside the aggregate rather than by a filter before
    it: a filter would be pushed below the projection and parse every record
    twice, while here each record is parsed once and groups without a valid
    record are dropped after the aggregate.
    """
    valid = F.col("trade_date").isNotNull() & F.col("close").isNotNull()
    best = F.max(F.when(valid, F.struct(*[F.col(c) for c in RANK_FIELDS]))).alias("best")
    return (
        typed.groupBy("ticker", "trade_date")
        .agg(best)
        .where(F.col("best").isNotNull())
        .select(
            "ticker",
            "trade_date",
            *[F.col("best." + c).alias(c) for c in MEASURES],
            F.col("best.snapshot_at").alias("snapshot_at"),
            F.col("best.source_file").alias("source_file"),
        )
    )


def bars_as_of(typed: DataFrame, as_of) -> DataFrame:
    """The bars as known at ``as_of``: only downloads made by then take part."""
    known = typed.where(F.col("snapshot_at").isNotNull() & (F.col("snapshot_at") <= as_of))
    return latest_snapshot_wins(known)


def needed_records(bronze: DataFrame, keep_from) -> DataFrame:
    """Bronze without the records that no reader of the bars as known at ``keep_from`` or later can meet.

    A valid record goes when a download made by ``keep_from`` holds a higher-ranked one of the same session. Records
    without a session date or a close all stay, as the quarantine lists them. Repeated deliveries give one row per record.
    """
    rank = F.struct("snapshot_at", "source_file", *[parse_number_text(c).alias(c) for c in RANK_FIELDS[2:]])
    ranked = bronze.select(*BRONZE_COLUMNS, parse_date_text("date").alias("trade_date"), rank.alias("rank"))
    valid = F.col("trade_date").isNotNull() & F.col("rank.close").isNotNull()
    settled = ranked.where(valid & (F.col("snapshot_at") <= keep_from)).groupBy("ticker", "trade_date").agg(F.max("rank").alias("best"))
    # Rejected records take no part in the join: most have no date, so a ticker's would all meet under one key.
    current = ranked.where(valid).join(settled, ["ticker", "trade_date"], "left").where(F.col("best").isNull() | (F.col("rank") >= F.col("best")))
    return current.select(*BRONZE_COLUMNS).unionByName(ranked.where(~valid).select(*BRONZE_COLUMNS)).distinct()


def rejection_reason(typed: DataFrame) -> F.Column:
    return F.when(F.col("trade_date").isNull(), F.lit("no_date")).otherwise(F.lit("bad_close"))


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Records that silver drops, one row per ``(source_file, line_no)``, with the reason.

    'no_date' when the date is missing or does not parse, else 'bad_close'.
    A file delivered twice still gives one row per record.
    """
    typed = typed_records(bronze)
    bad = typed.where(F.col("trade_date").isNull() | F.col("close").isNull())
    return bad.select(
        "source_file", "line_no", "ticker", rejection_reason(bad).alias("reason")
    ).distinct()


def duplicate_bar_keys(silver: DataFrame) -> DataFrame:
    """Sessions that silver holds more than once, with the spread of their closes."""
    return (
        silver.groupBy("ticker", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("versions") > 1)
    )


def bar_revisions(typed: DataFrame) -> DataFrame:
    """How later downloads revised each session.

    ``typed`` holds typed records with lineage; invalid ones are ignored.
    ``versions`` counts distinct measure tuples (nulls equal); ``last_close`` is
    the close of the bar that :func:`latest_snapshot_wins` keeps and
    ``first_close`` that of the lowest-ranked download.  Sessions never revised
    are absent.
    """
    rank = F.when(is_valid(), F.struct(*[F.col(c) for c in RANK_FIELDS]))
    # First level: one row per distinct valid tuple, repeats combined map-side.
    tuples = (
        typed.groupBy("ticker", "trade_date", *MEASURES)
        .agg(F.max(rank).alias("top"), F.min(rank).alias("bottom"))
        .where(F.col("top").isNotNull())
    )
    per_key = tuples.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("top").alias("top"),
        F.min("bottom").alias("bottom"),
    )
    return per_key.where(F.col("versions") > 1).select(
        "ticker",
        "trade_date",
        "versions",
        F.col("bottom.close").alias("first_close"),
        F.col("top.close").alias("last_close"),
        ((F.try_divide(F.col("top.close"), F.col("bottom.close")) - 1) * 100).alias("change_pct"),
    )


# The staging macro's field order: position -> meaning.
MACRO_FIELD_ORDER = ["date", "open", "high", "low", "close", "volume"]
# Field order of the landed CSV files.
LANDED_FIELD_ORDER = ["date", "close", "high", "low", "open", "volume"]


def stage_positional(
    bronze: DataFrame, ticker: str, field_order: list[str] | None = None
) -> DataFrame:
    """Stage one ticker's records by field position, with a literal ticker.

    The landed fields are taken by position 0 to 5 and named by
    ``field_order`` (default: date, open, high, low, close, volume).  Because
    landed files hold date, close, high, low, open, volume, the default order
    swaps open and close; pass :data:`LANDED_FIELD_ORDER` to read them right.
    Rows with a null date or the word 'Date' are dropped; repeats stay.
    """
    order = field_order or MACRO_FIELD_ORDER
    date = F.col(LANDED_FIELD_ORDER[order.index("date")])
    rows = bronze.where((F.col("ticker") == F.lit(ticker)) & date.isNotNull() & (date != F.lit("Date")))
    return staged_fields(rows.withColumn("ticker", F.lit(ticker)), LANDED_FIELD_ORDER, order)


def staged_fields(rows: DataFrame, fields: list[str], field_order: list[str]) -> DataFrame:
    """Typed bars from text ``fields``, named by position as ``field_order`` says, with the rows' ``ticker``."""
    named = dict(zip(field_order, map(F.col, fields)))
    return rows.select(
        parse_date_text(named["date"]).alias("trade_date"),
        *[parse_number_text(named[c]).alias(c) for c in ("open", "high", "low", "close")],
        parse_integer_text(named["volume"]).alias("volume"),
        "ticker",
    )
