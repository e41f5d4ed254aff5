"""Tolerant parsing of the text fields of landed CSV records.

The provider writes dates and numbers as text, and a landed file can carry a
second header line, cut-off records and day-first dates.  Plain casts would
throw under ANSI mode, so every parser here first checks the text's shape with
a regular expression and then uses a ``try_`` conversion: bad text becomes
null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date yyyy-MM-dd at the very start, alone or followed by a space or
# 'T' and any further text (a time, an offset).
_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"

# A date written day first and nothing else.
_DAY_FIRST = r"^([0-9]{2}/[0-9]{2}/[0-9]{4})\z"

# Plain decimal number text: optional sign, digits, optional point and
# fraction, optional exponent.  No spaces, no NaN or Infinity words.
_NUMBER = r"^[+-]?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?$"

# Whole-number text.
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c) -> Column:
    """Session date from provider text; null unless it starts with a real yyyy-MM-dd."""
    # A cast reads this form several times faster than a date pattern does.
    return F.regexp_extract(_col(c), _DATE_PREFIX, 1).try_cast("date")


def parse_day_first_text(c) -> Column:
    """Session date from text that is exactly a real dd/MM/yyyy; null for anything else."""
    return F.try_to_date(F.regexp_extract(_col(c), _DAY_FIRST, 1), "dd/MM/yyyy")


def parse_number_text(c) -> Column:
    """Double from plain decimal text; anything else (a symbol, '', NaN) gives null."""
    text = _col(c)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_integer_text(c) -> Column:
    """Long from whole-number text; other text or an overflow gives null."""
    text = _col(c)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_utc_timestamp_text(c, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp from wall-clock text read as UTC, whatever the session zone is."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(pattern + "X"))
