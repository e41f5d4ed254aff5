"""Presentation of bars: price text and JSON records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def price_text(c, currency: str = "R$") -> Column:
    """Close as currency text with two decimals and no thousands separator.

    Java's formatter rounds half up on the shortest decimal form of the double,
    so 1.005 gives '1.01'.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.format_string(currency + " %.2f", col)


def json_record(df, columns=None) -> Column:
    """One JSON object per row with every key present; NaN and null become null."""
    names = columns or df.columns
    fields = []
    for name in names:
        dtype = df.schema[name].dataType
        value = F.col(name)
        if isinstance(dtype, (DoubleType, FloatType)):
            value = F.nanvl(value, F.lit(None).cast(dtype))
        fields.append(value.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
