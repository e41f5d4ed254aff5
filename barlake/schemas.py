"""Column lists and Spark schemas of every layer.

All stored fields are nullable.  Prices are doubles, dates are ``DateType`` and
times are UTC ``TimestampType`` values.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Header of every landed CSV snapshot, in the provider's field order.
CSV_HEADER = ["Date", "Close", "High", "Low", "Open", "Volume"]

# One landed CSV record with its lineage: the landing table.
RECORD_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("landed_at", TimestampType()),
        StructField("date", StringType()),
        StructField("close", StringType()),
        StructField("high", StringType()),
        StructField("low", StringType()),
        StructField("open", StringType()),
        StructField("volume", StringType()),
    ]
)

# All-text schema used to read a CSV snapshot file; never inferred.
CSV_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in CSV_HEADER])

BRONZE_COLUMNS = [
    "ticker",
    "source_file",
    "line_no",
    "snapshot_at",
    "date",
    "close",
    "high",
    "low",
    "open",
    "volume",
]

BRONZE_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("snapshot_at", TimestampType()),
        StructField("date", StringType()),
        StructField("close", StringType()),
        StructField("high", StringType()),
        StructField("low", StringType()),
        StructField("open", StringType()),
        StructField("volume", StringType()),
    ]
)

MEASURES = ["open", "high", "low", "close", "volume"]

# Silver: one typed bar.
BAR_COLUMNS = ["ticker", "trade_date"] + MEASURES
BAR_SCHEMA = StructType(
    [StructField("ticker", StringType()), StructField("trade_date", DateType())]
    + [StructField(c, DoubleType()) for c in MEASURES]
)

# Silver with the lineage of the download that won.
LINEAGE_BAR_COLUMNS = BAR_COLUMNS + ["snapshot_at", "source_file"]
LINEAGE_BAR_SCHEMA = StructType(
    BAR_SCHEMA.fields
    + [StructField("snapshot_at", TimestampType()), StructField("source_file", StringType())]
)

# A landed record that silver rejects, with the reason.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("ticker", StringType()),
        StructField("reason", StringType()),
    ]
)

# A version of a bar with the span of time in which it was current.
VERSION_COLUMNS = BAR_COLUMNS + ["known_from", "known_to"]
VERSION_SCHEMA = StructType(
    BAR_SCHEMA.fields
    + [StructField("known_from", TimestampType()), StructField("known_to", TimestampType())]
)

GOLD_COLUMNS = BAR_COLUMNS + ["return_pct", "sma_7"]
GOLD_SCHEMA = StructType(
    BAR_SCHEMA.fields
    + [StructField("return_pct", DoubleType()), StructField("sma_7", DoubleType())]
)

INDICATOR_COLUMNS = ["avg_volume_21", "ema_21", "band_upper", "band_lower", "rsi_14"]
DECISION_INPUT_COLUMNS = GOLD_COLUMNS + INDICATOR_COLUMNS
DECISION_INPUT_SCHEMA = StructType(
    GOLD_SCHEMA.fields + [StructField(c, DoubleType()) for c in INDICATOR_COLUMNS]
)

# The decision inputs as stored, with the smoothed gain and loss from which the RSI can be continued.
# The exponential mean is its own state.
STORED_INPUT_SCHEMA = StructType(
    DECISION_INPUT_SCHEMA.fields + [StructField(c, DoubleType()) for c in ("avg_gain", "avg_loss")]
)

# A decision as the rule emits it.
DECISION_SCHEMA = StructType(
    [
        StructField("trade_date", DateType()),
        StructField("ticker", StringType()),
        StructField("signal", StringType()),
        StructField("execution_price", DoubleType()),
        StructField("decided_at", TimestampType()),
    ]
)

# The audit table keeps its historical text form.
AUDIT_TEXT_SCHEMA = StructType(
    [
        StructField("trade_date", StringType()),
        StructField("ticker", StringType()),
        StructField("signal", StringType()),
        StructField("execution_price", DoubleType()),
        StructField("decided_at", StringType()),
    ]
)

PROVIDER_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("bar_date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

FETCHED_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)
