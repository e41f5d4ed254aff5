"""Market reads over gold: latest quotes, history, chart series and board.

``market_status`` keeps only tickers that traded on the latest session of the
whole table (the historical read), while ``latest_bar`` keeps every ticker's
newest bar, stale ones included.  The latest date is a one-row aggregate, the
only side ever broadcast here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.formatting import json_record, price_text
from barlake.functions.symbols import normalize_symbol_text
from barlake.schemas import GOLD_COLUMNS


def latest_trade_date(bars: DataFrame) -> DataFrame:
    """Exactly one row: the greatest session date (null when there are no bars)."""
    return bars.agg(F.max("trade_date").alias("latest_date"))


def on_latest_date(rows: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Rows whose date is the latest session of ``latest`` (default: of ``rows``)."""
    latest = latest if latest is not None else latest_trade_date(rows)
    return rows.where(F.col("trade_date") == latest.select("latest_date").scalar())


def market_status(gold: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """All gold rows on the latest session of the whole table."""
    return on_latest_date(gold, latest)


def market_status_json(status: DataFrame) -> DataFrame:
    """Market status as one JSON object per row, null fields kept."""
    return status.select(json_record(status, GOLD_COLUMNS).alias("record"))


def newest_first():
    return Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())


def latest_bar(rows: DataFrame) -> DataFrame:
    """Each ticker's row with the greatest date, whether or not it is stale."""
    rank = F.row_number().over(newest_first())
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def recent_bars(rows: DataFrame, n: int = 60) -> DataFrame:
    """Each ticker's rows of its ``n`` latest dates (values computed beforehand)."""
    rank = F.row_number().over(newest_first())
    return rows.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def price_range(recent: DataFrame, pad_low: float = 0.98, pad_high: float = 1.02) -> DataFrame:
    """Padded vertical axis range of each ticker's closes."""
    return recent.groupBy("ticker").agg(
        (F.min("close") * F.lit(pad_low)).alias("price_lower"),
        (F.max("close") * F.lit(pad_high)).alias("price_upper"),
    )


def stale_tickers(bars: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Tickers whose newest bar is older than the latest session of the table."""
    latest = latest if latest is not None else latest_trade_date(bars)
    newest = latest.select("latest_date").scalar()
    last = bars.groupBy("ticker").agg(F.max("trade_date").alias("last_trade_date"))
    return last.where(F.col("last_trade_date") < newest).select(
        "ticker",
        "last_trade_date",
        F.datediff(newest, F.col("last_trade_date")).alias("days_behind"),
    )


def market_board(history_on_latest: DataFrame, currency: str = "R$") -> DataFrame:
    """One row per ticker on the latest date: close, price text and signal."""
    return history_on_latest.select(
        "ticker",
        "trade_date",
        "close",
        price_text("close", currency).alias("price_text"),
        F.coalesce(F.col("signal"), F.lit("NEUTRAL")).alias("signal"),
    )


def for_symbol(rows: DataFrame, symbol: str) -> DataFrame:
    """Rows of the ticker a user typed, in any case, spacing or suffix form."""
    return rows.where(F.col("ticker") == F.lit(normalize_symbol_text(symbol)))


def with_sequence(rows: DataFrame) -> DataFrame:
    """Number each ticker's rows 1, 2, ... in ascending date."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return rows.withColumn("seq", F.row_number().over(w))


def ticker_history(gold: DataFrame, symbol: str) -> DataFrame:
    """One ticker's gold rows in date order, numbered."""
    return with_sequence(for_symbol(gold, symbol)).orderBy("trade_date")


def ticker_chart(inputs: DataFrame, symbol: str, n: int = 60) -> DataFrame:
    """The last ``n`` closes of one ticker with its bands, numbered in date order."""
    recent = recent_bars(for_symbol(inputs, symbol), n)
    return with_sequence(recent.select("ticker", "trade_date", "close", "band_upper", "band_lower"))


# Column names under which callers supply chart series, best first.
SERIES_ALIASES = {
    "trade_date": ["trade_date", "data_referencia", "date", "Date"],
    "close": ["close", "preco_fechamento", "Close", "price"],
    "band_upper": ["band_upper", "bband_superior", "upper_band"],
    "band_lower": ["band_lower", "bband_inferior", "lower_band"],
}

_SERIES_TYPES = {"trade_date": "date", "close": "double", "band_upper": "double", "band_lower": "double"}


def conform_series(history: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Project date, close and both bands from whichever alias columns are present.

    Each output takes the first non-null value among the aliases the input has
    (a 0 is a value, not a gap); an output with no alias present is a typed null.
    """
    aliases = aliases or SERIES_ALIASES
    present = set(history.columns)
    out = []
    for name, names in aliases.items():
        have = [F.col(f"`{a}`").cast(_SERIES_TYPES.get(name, "double")) for a in names if a in present]
        if not have:
            value = F.lit(None).cast(_SERIES_TYPES.get(name, "double"))
        elif len(have) == 1:
            value = have[0]
        else:
            value = F.coalesce(*have)
        out.append(value.alias(name))
    keep = [F.col("ticker")] if "ticker" in present else []
    return history.select(*keep, *out)


def one_row_per_ticker(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Reduce rows to one per ticker: the row greatest in ``order_by`` wins.

    The order must be total for a repeatable answer.
    """
    others = [c for c in rows.columns if c != "ticker"]
    key = F.struct(*[F.col(c) for c in order_by])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), key).alias("best")
    return rows.groupBy("ticker").agg(best).select("ticker", *[F.col("best." + c).alias(c) for c in others])
