"""Edge cases: short histories, idle days, reruns of the audit."""

import datetime as dt

from barlake.operators import cleaning, indicators, market
from barlake.plans import decisions
from barlake.schemas import BAR_SCHEMA, RECORD_SCHEMA
from barlake.sources.landing import bronze_from_records


def _history(spark, ticker, n):
    start = dt.date(2024, 1, 1)
    rows = [(ticker, start + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0 + i, 10.0) for i in range(n)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_recent_bars_cut_at_sixty(spark):
    bars = _history(spark, "A", 59).unionByName(_history(spark, "B", 60)).unionByName(_history(spark, "C", 61))
    gold = indicators.gold_performance(bars)
    counts = {r.ticker: r["count"] for r in market.recent_bars(gold, 60).groupBy("ticker").count().collect()}
    assert counts == {"A": 59, "B": 60, "C": 60}
    # Values are those of the full history: C's earliest kept bar still has a return.
    kept = market.recent_bars(gold, 60).where("ticker = 'C'").orderBy("trade_date").first()
    assert kept.return_pct is not None


def test_idle_day_and_close_above_high_are_kept(spark):
    t0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    f = "stock_prices/AAAA3/AAAA3_20240301_1200.csv"
    # Made-up records: an idle day with zero prices and volume, and a close a cent above high.
    rows = [
        (f, 2, t0, "2024-01-02", "10.0", "0", "0", "0", "0"),
        (f, 3, t0, "2024-01-03", "10.51", "10.5", "9.5", "9.8", "100"),
    ]
    typed = cleaning.typed_records(bronze_from_records(spark.createDataFrame(rows, RECORD_SCHEMA)))
    bars = cleaning.latest_snapshot_wins(typed).orderBy("trade_date").collect()
    assert [(b.open, b.volume) for b in bars] == [(0.0, 0.0), (9.8, 100.0)]
    assert bars[1].close > bars[1].high


def test_append_twice_and_rerun_guard(spark, tmp_path):
    audit = str(tmp_path / "audit")
    rows = [(dt.date(2024, 1, 2), "AAAA3", "BUY", 10.0, None)]
    made = spark.createDataFrame(rows, "trade_date date, ticker string, signal string, execution_price double, decided_at timestamp")
    when = "2025-01-02 21:00:00"
    decisions.append_decisions(made, audit, when)
    decisions.append_decisions(made, audit, when)
    assert decisions.read_audit(spark, audit).count() == 2
    decisions.append_decisions(made, audit, when, skip_recorded=True)
    stored = decisions.read_audit(spark, audit).collect()
    assert len(stored) == 2
    assert {(r.trade_date, r.decided_at) for r in stored} == {("2024-01-02", "2025-01-02 21:00:00")}
