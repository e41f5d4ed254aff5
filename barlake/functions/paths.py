"""Lineage taken from a snapshot's path.

A snapshot is landed as ``stock_prices/<T>/<T>_<yyyyMMdd_HHmm>.csv``: the folder
names the ticker and the file-name suffix the download minute (UTC).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_FOLDER = "stock_prices"

# Folder name between 'stock_prices/' and the next '/'.
_TICKER_FOLDER = LANDING_FOLDER + r"/([^/]*)/"
# Download minute just before '.csv' at the end of the file name.
_STAMP = r"_([0-9]{8}_[0-9]{4})[.]csv$"
# Characters of a path that can belong to the stamp, with '.csv' and a line break.
_STAMP_LENGTH = 20


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ticker_from_path(c) -> Column:
    """The ticker folder of a snapshot path, exactly as written; '' when absent."""
    return F.regexp_extract(_col(c), _TICKER_FOLDER, 1)


def snapshot_from_path(c) -> Column:
    """The download minute encoded in a snapshot file name, as a UTC timestamp.

    Null when the name carries no stamp or the stamp is not a real time.
    """
    # The stamp stands at the end of the path, before a line break at most. Building a time from its parts takes
    # about half as long as reading it by a pattern, which matters as every record of a file carries the path.
    stamp = F.regexp_extract(F.substring(_col(c), -_STAMP_LENGTH, _STAMP_LENGTH), _STAMP, 1)
    year, month, day, hour, minute = [stamp.substr(*at).try_cast("int") for at in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2))]
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))


def snapshot_stamp(epoch_seconds: int) -> str:
    """The ``yyyyMMdd_HHmm`` UTC stamp of a download time given in epoch seconds."""
    import datetime as _dt

    t = _dt.datetime.fromtimestamp(int(epoch_seconds), tz=_dt.timezone.utc)
    return t.strftime("%Y%m%d_%H%M")


def snapshot_relative_path(ticker: str, stamp: str) -> str:
    """Relative path of a snapshot file inside the landing root."""
    return f"{LANDING_FOLDER}/{ticker}/{ticker}_{stamp}.csv"
