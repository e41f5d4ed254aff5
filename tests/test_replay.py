"""Audit replay equals a brute-force replay of each decision on the bars known then."""

import math

from barlake.plans import batch, replay
from tests.conftest import data_dir


def _rule(ret, vol, avg, close, ema):
    vals = (ret, vol, avg, close, ema)
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
        return "NEUTRAL"
    if ret < 0 and vol < avg and close > ema:
        return "BUY"
    if ret > 0 and vol > avg and close < ema:
        return "SELL"
    return "NEUTRAL"


def _signal_on(bars, day):
    """Rule label of ``day`` over one ticker's (date, close, volume) bars in date order."""
    ema, prev, vols = None, None, []
    for d, close, volume in bars:
        ret = None if prev is None or prev == 0 else (close / prev - 1) * 100
        vols.append(volume)
        frame = [v for v in vols[-21:] if v is not None]
        avg = sum(frame) / len(frame) if frame else None
        ema = close if ema is None else ema + (2 / 22) * (close - ema)
        if d == day:
            return _rule(ret, volume, avg, close, ema)
        prev = close
    return None


def test_replay_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    valid = batch.valid(spark, folder).where("snapshot_at is not null").collect()
    decided = [r for r in batch.audit_latest_decisions(spark, folder).collect() if r.decided_at is not None]
    rank = lambda r: (r.snapshot_at, r.source_file, r.close, r.open, r.high, r.low, r.volume)
    want = {}
    for dec in decided:
        known = {}
        for r in valid:
            if r.ticker == dec.ticker and r.snapshot_at <= dec.decided_at:
                cur = known.get(r.trade_date)
                if cur is None or _key(rank(r)) > _key(rank(cur)):
                    known[r.trade_date] = r
        bars = [(d, known[d].close, known[d].volume) for d in sorted(known)]
        want[(dec.ticker, dec.trade_date)] = _signal_on(bars, dec.trade_date)
    got = {(r.ticker, r.trade_date): r.replayed_signal for r in replay.audit_replay(spark, folder).collect()}
    assert got == want


def _key(values):
    # Nulls rank lowest, as in the download order.
    return tuple((v is not None, v if v is not None else 0) for v in values)
