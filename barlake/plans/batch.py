"""Read-only jobs over the landed tables.

Every job takes the folder holding the landed tables (``price_lines``,
``provider_bars``, ``landing_dirs``, ``ticker_requests``, ``decision_log``, one
Parquet table each) and returns a lazy DataFrame: nothing is collected, and
Catalyst sees the whole chain from the scans to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import backtest, cleaning, indicators, market, quality, sessions, signals, universe
from barlake.functions.paths import LANDING_FOLDER
from barlake.functions.symbols import normalize_symbol_text
from barlake.plans.clock import instant
from barlake.schemas import BAR_COLUMNS, DECISION_INPUT_COLUMNS, GOLD_COLUMNS, LINEAGE_BAR_COLUMNS
from barlake.sources.landing import bronze_from_records, conform_records
from barlake.sources.provider import fetch_daily_bars as _fetch
from barlake.sources.tables import preview_table as _preview
from barlake.sources.tables import read_landed

DEFAULT_AS_OF = "2024-07-01 00:00:00"
DEFAULT_SYMBOL = " qbrx11.sa"


# -- shared inputs ---------------------------------------------------------------

def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_records(read_landed(spark, tables_dir, "price_lines"))


def ticker_records(spark: SparkSession, tables_dir: str, ticker: str) -> DataFrame:
    """Landed records of one ticker. Its folder stands in their path, a test that reaches the scan."""
    return landed_records(spark, tables_dir).where(F.col("source_file").contains(f"{LANDING_FOLDER}/{ticker}/"))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_from_records(landed_records(spark, tables_dir))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.typed_records(bronze(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.valid_records(bronze(spark, tables_dir))


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per ticker and session, newest download winning."""
    return cleaning.latest_snapshot_wins(typed(spark, tables_dir)).select(*BAR_COLUMNS)


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.gold_performance(bars(spark, tables_dir))


def inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.decision_inputs(bars(spark, tables_dir))


def rule_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.rule_inputs(bars(spark, tables_dir))


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest session: the greatest date of any valid record equals gold's."""
    return market.latest_trade_date(valid(spark, tables_dir))


# -- bronze and silver -----------------------------------------------------------

def count_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_by_ticker(bronze(spark, tables_dir))


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.snapshot_catalog(landed_records(spark, tables_dir))


def silver_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.silver_bars(bronze(spark, tables_dir))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejected_rows(bronze(spark, tables_dir))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejection_summary(rejected_rows(spark, tables_dir))


def latest_snapshot_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.latest_snapshot_wins(typed(spark, tables_dir)).select(*LINEAGE_BAR_COLUMNS)


def bars_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cleaning.bars_as_of(typed(spark, tables_dir), instant(as_of)).select(*LINEAGE_BAR_COLUMNS)


def duplicate_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_bar_keys(silver_bars(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.bar_revisions(typed(spark, tables_dir))


def stage_positional(spark: SparkSession, tables_dir: str, ticker: str = "QBRX11", field_order=None) -> DataFrame:
    return cleaning.stage_positional(bronze_from_records(ticker_records(spark, tables_dir, ticker)), ticker, field_order)


def approx_distinct_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_bar_keys(typed(spark, tables_dir))


def not_null_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_checks(silver_bars(spark, tables_dir), gold(spark, tables_dir))


def empty_ticker_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    dirs = read_landed(spark, tables_dir, "landing_dirs")
    return quality.empty_ticker_folders(dirs, bronze(spark, tables_dir))


# -- gold and indicators ---------------------------------------------------------

def gold_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold(spark, tables_dir)


def gold_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    known = cleaning.bars_as_of(typed(spark, tables_dir), instant(as_of)).select(*BAR_COLUMNS)
    return indicators.gold_performance(known)


def daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars(spark, tables_dir).select(
        "ticker", "trade_date", indicators.daily_return().alias("return_pct")
    )


def moving_average(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    return bars(spark, tables_dir).select(
        "ticker", "trade_date", indicators.moving_average(n).alias("sma_7")
    )


def average_volume(spark: SparkSession, tables_dir: str, n: int = 21) -> DataFrame:
    return bars(spark, tables_dir).select(
        "ticker", "trade_date", indicators.average_volume(n).alias("avg_volume_21")
    )


def bollinger_bands(spark: SparkSession, tables_dir: str, n: int = 20, k: float = 2.0) -> DataFrame:
    narrow = bars(spark, tables_dir).select("ticker", "trade_date", "close")
    return indicators.with_bollinger_bands(narrow, n, k).select("ticker", "trade_date", "band_upper", "band_lower")


def exponential_average(spark: SparkSession, tables_dir: str, n: int = 21) -> DataFrame:
    narrow = bars(spark, tables_dir).select("ticker", "trade_date", "close")
    out = indicators.with_recursive_indicators(narrow, ema_period=n, rsi=False)
    return out.select("ticker", "trade_date", "ema_21")


def relative_strength(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    narrow = bars(spark, tables_dir).select("ticker", "trade_date", "close")
    out = indicators.with_recursive_indicators(narrow, rsi_period=n, ema=False)
    return out.select("ticker", "trade_date", "rsi_14")


def decision_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs(spark, tables_dir)


def missing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that a ticker lacks within its history; the return of the next bar spans them."""
    held = valid(spark, tables_dir).select("ticker", "trade_date").distinct()
    return sessions.missing_sessions(held, sessions.session_calendar(valid(spark, tables_dir)))


# -- market reads ----------------------------------------------------------------

def latest_trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_date(spark, tables_dir)


def market_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_status(gold(spark, tables_dir), latest_date(spark, tables_dir))


def market_status_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_status_json(market_status(spark, tables_dir))


def stale_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.stale_tickers(bars(spark, tables_dir), latest_date(spark, tables_dir))


def latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.latest_bar(inputs(spark, tables_dir)).select(*DECISION_INPUT_COLUMNS)


def recent_bars(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    return market.recent_bars(gold(spark, tables_dir), n).select(*GOLD_COLUMNS)


def price_range(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    recent = market.recent_bars(bars(spark, tables_dir).select("ticker", "trade_date", "close"), n)
    return market.price_range(recent)


def preview_table(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return _preview(gold(spark, tables_dir), n)


def symbol_bars(spark: SparkSession, tables_dir: str, symbol: str) -> DataFrame:
    """The whole bar history of one typed symbol, filtered as early as possible.

    The ticker's whole history is kept, so values equal those of the full table.
    """
    records = ticker_records(spark, tables_dir, normalize_symbol_text(symbol))
    one = cleaning.latest_snapshot_wins(cleaning.typed_records(bronze_from_records(records)))
    return market.for_symbol(one.select(*BAR_COLUMNS), symbol)


def ticker_history(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    return market.with_sequence(indicators.gold_performance(symbol_bars(spark, tables_dir, symbol)))


def ticker_chart(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, n: int = 60) -> DataFrame:
    one = symbol_bars(spark, tables_dir, symbol)
    banded = indicators.with_bollinger_bands(one.select("ticker", "trade_date", "close"))
    return market.with_sequence(market.recent_bars(banded, n))


def conform_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart histories of all tickers as older callers name their columns, conformed to the current names."""
    charts = indicators.with_bollinger_bands(bars(spark, tables_dir).select("ticker", "trade_date", "close"))
    aliased = charts.select(
        "ticker",
        F.col("trade_date").alias("data_referencia"),
        F.col("close").alias("preco_fechamento"),
        F.col("band_upper").alias("bband_superior"),
        F.col("band_lower").alias("bband_inferior"),
    )
    return market.conform_series(aliased)


def signal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.signal_history(rule_inputs(spark, tables_dir))


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.signal_summary(signal_history(spark, tables_dir))


def rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positions that the rule would have opened and closed on each ticker's history."""
    return backtest.rule_trades(signal_history(spark, tables_dir))


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker how many of the rule's positions gained and what all of them together return."""
    return backtest.trade_summary(rule_backtest(spark, tables_dir))


def market_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = signal_history(spark, tables_dir)
    on_latest = market.on_latest_date(history, latest_date(spark, tables_dir))
    return market.market_board(on_latest)


def newest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gold row per ticker, its newest, reduced as the home page does with the rows it is sent."""
    return market.one_row_per_ticker(gold(spark, tables_dir), ["trade_date"]).select(*GOLD_COLUMNS)


# -- symbols, universe and provider ----------------------------------------------

def normalize_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.normalize_ticker(read_landed(spark, tables_dir, "ticker_requests"))


def ticker_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    requested = universe.requested_tickers(read_landed(spark, tables_dir, "ticker_requests"))
    return universe.ticker_universe(bronze(spark, tables_dir), requested)


def fetch_daily_bars(spark: SparkSession, tables_dir: str, as_of="2024-12-31") -> DataFrame:
    provider = read_landed(spark, tables_dir, "provider_bars")
    return _fetch(provider, ticker_universe(spark, tables_dir), as_of)


def provider_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    provider = read_landed(spark, tables_dir, "provider_bars")
    return quality.provider_revisions(bars(spark, tables_dir), provider)


# -- audit reads -----------------------------------------------------------------

def audit_latest_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.collapse_audit(read_landed(spark, tables_dir, "decision_log"))


def decision_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    decided = audit_latest_decisions(spark, tables_dir)
    return signals.decision_outcomes(decided, bars(spark, tables_dir))
