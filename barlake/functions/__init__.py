"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation and gives the same
answer whatever the session's ANSI or time-zone settings are.
"""

from barlake.functions.parsing import (
    parse_date_text,
    parse_integer_text,
    parse_number_text,
    parse_utc_timestamp_text,
)
from barlake.functions.paths import snapshot_from_path, snapshot_stamp, ticker_from_path
from barlake.functions.symbols import provider_symbol, stored_ticker, strip_white_space

__all__ = [
    "parse_date_text",
    "parse_integer_text",
    "parse_number_text",
    "parse_utc_timestamp_text",
    "snapshot_from_path",
    "snapshot_stamp",
    "ticker_from_path",
    "provider_symbol",
    "stored_ticker",
    "strip_white_space",
]
