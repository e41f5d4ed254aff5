"""Symbol forms: the stored ticker and the provider symbol.

Users type symbols in any case, with or without the exchange suffix and with
stray white space.  The stored form is trimmed, upper-cased and has every
literal '.SA' removed; the provider form appends '.SA' unless it is present.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffix the provider expects on every symbol.
EXCHANGE_SUFFIX = ".SA"

# Leading or trailing Unicode white space (no-break space included).
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def upper_symbol(c) -> Column:
    """Trimmed and upper-cased symbol text."""
    return F.upper(strip_white_space(c))


def stored_ticker(c, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Stored ticker form: trimmed, upper-cased, every literal suffix deleted."""
    return F.replace(upper_symbol(c), F.lit(suffix), F.lit(""))


def provider_symbol(c, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Provider form: the upper-cased symbol, with the suffix appended when missing."""
    u = upper_symbol(c)
    return F.when(u.contains(suffix), u).otherwise(F.concat(u, F.lit(suffix)))


def normalize_symbol_text(symbol: str, suffix: str = EXCHANGE_SUFFIX) -> str:
    """Stored ticker form of one symbol given as a Python string (a query parameter)."""
    import re

    trimmed = re.sub(r"^\s+|\s+$", "", symbol or "")
    return trimmed.upper().replace(suffix, "")
