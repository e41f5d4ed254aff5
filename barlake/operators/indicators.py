"""Per-ticker indicators over deduplicated bars.

Windows count bars, not calendar days, and gaps are not filled.  Every window
shares one specification -- partitioned by ticker, ordered by date -- so Spark
plans one exchange and one sort for all of them.  A ticker holds at most one
bar per session (about 250 a year), so a window partition is bounded by the
length of the calendar, never by how often a ticker was downloaded.

The exponential mean and Wilder's RSI are recursive: each value reads the
previous output, which a window frame cannot do.  They run in one
``applyInPandas`` pass per ticker, placed after the windows so that it reuses
their partitioning by ticker and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barlake.schemas import BAR_COLUMNS, DECISION_INPUT_COLUMNS, GOLD_COLUMNS, STORED_INPUT_SCHEMA


def bar_window(partition: str = "ticker", order: str = "trade_date"):
    return Window.partitionBy(partition).orderBy(order)


def _frame(n: int):
    return bar_window().rowsBetween(-(n - 1), Window.currentRow)


def daily_return() -> Column:
    """Percent change from the previous bar's close; null on the first bar or after a 0 close."""
    previous = F.lag("close").over(bar_window())
    return (F.try_divide(F.col("close"), previous) - 1) * 100


def moving_average(n: int = 7) -> Column:
    """Mean close of this bar and up to ``n - 1`` bars before it; short frames averaged."""
    return F.avg("close").over(_frame(n))


def average_volume(n: int = 21) -> Column:
    """Mean of the non-null volumes of this bar and up to ``n - 1`` before it."""
    return F.avg("volume").over(_frame(n))


def with_bollinger_bands(
    df: DataFrame, n: int = 20, k: float = 2.0, upper: str = "band_upper", lower: str = "band_lower"
) -> DataFrame:
    """Add the upper and lower band: ``n``-bar mean close +/- ``k`` population deviations.

    Null until a ticker has ``n`` bars.  When every close in the frame is equal both bands are exactly that close.
    """
    frame = _frame(n)
    low, high = F.min("close").over(frame), F.max("close").over(frame)
    mean, spread = F.avg("close").over(frame), F.lit(float(k)) * F.stddev_pop("close").over(frame)
    full = F.count("close").over(frame) == n
    return df.select(
        "*",
        F.when(full, F.when(low == high, low).otherwise(mean + spread)).alias(upper),
        F.when(full, F.when(low == high, low).otherwise(mean - spread)).alias(lower),
    )


def with_gold_columns(bars: DataFrame, sma_period: int = 7) -> DataFrame:
    """Gold: bars plus ``return_pct`` and ``sma_7``."""
    return bars.select(
        *BAR_COLUMNS,
        daily_return().alias("return_pct"),
        moving_average(sma_period).alias("sma_7"),
    )


def _recursive_kernel(ema_period: int, rsi_period: int, want_ema: bool, want_rsi: bool):
    """Build the per-ticker pandas function; self-contained so it ships by value."""

    def kernel(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("trade_date", kind="stable").reset_index(drop=True)
        close = pdf["close"].astype("float64")
        if want_ema:
            # A value that is no number leaves none after it, as each mean rests on the one before.
            usable = np.logical_and.accumulate(np.isfinite(close.to_numpy()))
            pdf["ema_21"] = close.ewm(span=ema_period, adjust=False).mean().where(usable)
        if want_rsi:
            n = rsi_period
            rsi = np.full(len(close), np.nan)
            if len(close) > n:
                change = np.diff(close)

                def smoothed(moves):
                    seeded = pd.Series(np.concatenate([[moves[:n].mean()], moves[n:]]))
                    return seeded.ewm(alpha=1 / n, adjust=False).mean().to_numpy()

                gain = smoothed(np.where(change > 0, change, 0.0))
                total = gain + smoothed(np.where(change < 0, -change, 0.0))
                rsi[n:] = np.where(total == 0, 50.0, 100.0 * gain / np.where(total == 0, 1.0, total))
            pdf["rsi_14"] = rsi
        return pdf

    return kernel


def with_recursive_indicators(
    df: DataFrame,
    ema_period: int = 21,
    rsi_period: int = 14,
    ema: bool = True,
    rsi: bool = True,
) -> DataFrame:
    """Append ``ema_21`` and/or ``rsi_14`` (one pandas pass per ticker).

    EMA: ``a = 2 / (n + 1)``, ``e1 = c1``, ``ei = (1 - a) e(i-1) + a ci``.
    RSI: Wilder smoothing seeded with the plain mean of the first ``n``
    changes; ``100 G / (G + L)``, 50 when ``G + L = 0``, null for the first
    ``n`` bars.  A ticker's group is bounded by its number of sessions.
    """
    fields = list(df.schema.fields)
    if ema:
        fields.append(StructField("ema_21", DoubleType()))
    if rsi:
        fields.append(StructField("rsi_14", DoubleType()))
    kernel = _recursive_kernel(ema_period, rsi_period, ema, rsi)
    out = df.groupBy("ticker").applyInPandas(kernel, schema=StructType(fields))
    # NaN marks "no value" inside pandas; expose it as null.
    fixes = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("rsi_14",) if rsi}
    return out.withColumns(fixes) if fixes else out


def gold_performance(bars: DataFrame) -> DataFrame:
    """The gold table: every bar with its daily return and 7-bar mean close."""
    return with_gold_columns(bars).select(*GOLD_COLUMNS)


def rule_inputs(bars: DataFrame, volume_period: int = 21, ema_period: int = 21) -> DataFrame:
    """What the buy/sell rule reads of every bar, and nothing else: return, volume, mean volume, close and EMA."""
    windowed = bars.select(
        "ticker",
        "trade_date",
        "close",
        "volume",
        daily_return().alias("return_pct"),
        average_volume(volume_period).alias("avg_volume_21"),
    )
    return with_recursive_indicators(windowed, ema_period, rsi=False)


def decision_inputs(
    bars: DataFrame,
    volume_period: int = 21,
    ema_period: int = 21,
    band_period: int = 20,
    band_width: float = 2.0,
    rsi_period: int = 14,
) -> DataFrame:
    """Gold plus the rule inputs and advertised indicators, over each ticker's whole history."""
    windowed = bars.select(
        *BAR_COLUMNS,
        daily_return().alias("return_pct"),
        moving_average(7).alias("sma_7"),
        average_volume(volume_period).alias("avg_volume_21"),
    )
    windowed = with_bollinger_bands(windowed, band_period, band_width)
    full = with_recursive_indicators(windowed, ema_period, rsi_period)
    return full.select(*DECISION_INPUT_COLUMNS)


#: Bars before the first new one that the windows look back on. The RSI has a state after fewer bars than these.
LOOK_BACK = 21


def _continuation():
    """Build the function that gives EMA-21 and RSI-14 of the rows that are not ``known``, from the state of the last known one, or from the first bar where there is none; self-contained so it ships by value."""

    def kernel(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("trade_date", kind="stable").reset_index(drop=True)
        close, known = pdf["close"].to_numpy("float64"), int(pdf["known"].sum())
        last = pdf.iloc[known - 1] if known else None

        def smoothed(values, weight):
            return pd.Series(values).ewm(alpha=weight, adjust=False).mean().to_numpy()

        ema = pdf["ema_21"].to_numpy("float64").copy()
        chain = np.concatenate([ema[known - 1 : known], close[known:]]) if known else close
        usable = np.logical_and.accumulate(np.isfinite(chain))
        ema[known:] = np.where(usable, smoothed(chain, 2 / 22), np.nan)[min(known, 1) :]

        n, change = 14, np.diff(close)
        moves = {"avg_gain": np.where(change > 0, change, 0.0), "avg_loss": np.where(change < 0, -change, 0.0)}
        for name, move in moves.items():
            state = pdf[name].to_numpy("float64").copy()
            if last is not None and not pd.isna(last[name]):
                state[known:] = smoothed(np.concatenate([[last[name]], move[known - 1 :]]), 1 / n)[1:]
            elif len(close) > n:
                state[n:] = smoothed(np.concatenate([[move[:n].mean()], move[n:]]), 1 / n)
            pdf[name] = state
        total = pdf["avg_gain"] + pdf["avg_loss"]
        pdf["rsi_14"] = np.where(total == 0, 50.0, 100 * pdf["avg_gain"] / total.where(total != 0, 1.0))
        return pdf.assign(ema_21=ema)[~pdf["known"]]

    return kernel


def continued_inputs(rows: DataFrame) -> DataFrame:
    """Decision inputs, with the state to continue them, of the bars in ``rows`` that are not ``known``.

    ``rows`` has the stored columns of the last :data:`LOOK_BACK` known bars of a ticker, or of all if it has fewer, and the new
    bars after them with nothing but their measures. Without known bars everything is computed from the first bar on, so a
    table built in portions equals one built at once.
    """
    windowed = rows.select(
        *BAR_COLUMNS, "known", "ema_21", "avg_gain", "avg_loss",
        daily_return().alias("return_pct"), moving_average(7).alias("sma_7"), average_volume(21).alias("avg_volume_21"),
    )
    banded = with_bollinger_bands(windowed).withColumn("rsi_14", F.lit(None).cast("double"))
    done = banded.groupBy("ticker").applyInPandas(_continuation(), banded.schema)
    # NaN marks "no value" inside pandas; it is stored as null.
    state = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("ema_21", "avg_gain", "avg_loss", "rsi_14")}
    return done.withColumns(state).select(*STORED_INPUT_SCHEMA.names)


def stored_inputs(bars: DataFrame) -> DataFrame:
    """The decision inputs of whole histories, with the state from which later bars can continue them."""
    nothing = F.lit(None).cast("double")
    return continued_inputs(bars.select(*BAR_COLUMNS, F.lit(False).alias("known"), *[nothing.alias(c) for c in ("ema_21", "avg_gain", "avg_loss")]))
