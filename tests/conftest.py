import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlake-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("barlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # A zone far from UTC and ANSI mode: results must not depend on either.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows_utc(spark, df):
    """Collect with timestamps rendered as naive UTC datetimes."""
    import datetime as dt

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # PySpark builds naive local datetimes from UTC instants; rebuild them as UTC.
    fixed = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime):
                v = dt.datetime.fromtimestamp(v.timestamp(), tz=dt.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        fixed.append(tuple(vals))
    return fixed


def duck_rows(scale_dir, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["price_lines", "provider_bars", "landing_dirs", "ticker_requests", "decision_log"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scale_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows
