"""Streaming decisions: indicators and a rule decision for each new session.

Records are grouped by ticker with ``applyInPandasWithState``.  Per ticker the
state holds the last accepted session, its close, the exponential mean and
the last volumes needed by the mean-volume window: bounded whatever the
history length.  Within a micro-batch a ticker's records are taken in arrival
order (landed_at, source_file, line_no).  A valid record is accepted when its
session is later than the last accepted one; otherwise it is late or a
revision and is emitted flagged, without a decision and without touching the
state (the batch refresh corrects history).

Only the first arrival of a session in a batch can be accepted, so each task first
reduces its records to these and counts the others. A ticker that fills a whole batch
therefore reaches its state as one row a session and task, not as all its records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout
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

from barlake.functions.parsing import parse_date_text, parse_number_text
from barlake.functions.paths import ticker_from_path
from barlake.operators.signals import audit_text_rows
from barlake.plans import batch, decisions
from barlake.plans.clock import utc_text_of
from barlake.schemas import AUDIT_TEXT_SCHEMA
from barlake.sources import tables
from barlake.streaming.feed import read_record_stream, replay, run_available

OUTPUT_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("close", DoubleType()),
        StructField("return_pct", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("avg_volume_21", DoubleType()),
        StructField("ema_21", DoubleType()),
        StructField("signal", StringType()),
        StructField("status", StringType()),
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("records", LongType()),
    ]
)

STATE_SCHEMA = StructType(
    [
        StructField("last_day", LongType()),
        StructField("last_close", DoubleType()),
        StructField("ema", DoubleType()),
        StructField("volumes", StringType()),
        StructField("late", LongType()),
    ]
)


def _decider(volume_period: int, ema_period: int):
    """Build the per-ticker state function; self-contained so it ships by value."""

    def decide(key, chunks, state):
        import datetime as dt
        import json
        import math

        import pandas as pd

        epoch = dt.date(1970, 1, 1)
        alpha = 2.0 / (ema_period + 1)
        keep = volume_period - 1
        if state.exists:
            last_day, last_close, ema, volumes_text, late = state.get
            volumes = json.loads(volumes_text)
        else:
            last_day, last_close, ema, volumes, late = None, None, None, [], 0
        pdf = pd.concat(list(chunks), ignore_index=True)
        pdf = pdf.sort_values(["landed_at", "source_file", "line_no"], kind="mergesort")
        rows = []
        for rec in pdf.itertuples(index=False):
            day = (rec.trade_date - epoch).days
            close = float(rec.close)
            volume = None if rec.volume is None or pd.isna(rec.volume) else float(rec.volume)
            if last_day is not None and day <= last_day:
                late += rec.records
                rows.append((key[0], rec.trade_date, close, None, volume, None, None, None, "late",
                             rec.source_file, rec.landed_at, rec.line_no, rec.records))
                continue
            ret = None
            if last_close is not None and last_close != 0:
                ret = (close / last_close - 1) * 100
            frame = [v for v in volumes[-keep:] if v is not None] if keep > 0 else []
            if volume is not None:
                frame.append(volume)
            avg_volume = sum(frame) / len(frame) if frame else None
            ema = close if ema is None else ema + alpha * (close - ema)
            usable = all(
                v is not None and not math.isnan(v) for v in (ret, volume, avg_volume, close, ema)
            )
            signal = "NEUTRAL"
            if usable and ret < 0 and volume < avg_volume and close > ema:
                signal = "BUY"
            elif usable and ret > 0 and volume > avg_volume and close < ema:
                signal = "SELL"
            rows.append((key[0], rec.trade_date, close, ret, volume, avg_volume, ema, signal, "accepted",
                         rec.source_file, rec.landed_at, rec.line_no, 1))
            if rec.records > 1:
                late += rec.records - 1
                rows.append((key[0], rec.trade_date, close, None, volume, None, None, None, "late",
                             rec.source_file, rec.landed_at, rec.line_no, rec.records - 1))
            volumes = (volumes + [volume])[-keep:] if keep > 0 else []
            last_day, last_close = day, close
        state.update((last_day, last_close, ema, json.dumps(volumes), late))
        columns = [f.name for f in OUTPUT_SCHEMA.fields]
        yield pd.DataFrame(rows, columns=columns)

    return decide


#: Records that a task gathers before it reduces them. If more than half of them remain, they go on to the state at once.
GATHERED_RECORDS = 1 << 17


def first_arrivals(valid: DataFrame, gathered: int = GATHERED_RECORDS) -> DataFrame:
    """First arrivals of tickers and sessions within each task, with the number of ``records`` each stands for.

    A task holds about ``gathered`` records at a time, however many it reads. So where it reads many tickers, a session can
    come more than once, as it does from several tasks.
    """
    narrow = valid.select("ticker", "trade_date", "landed_at", "source_file", "line_no", "close", "volume", F.lit(1).cast("long").alias("records"))
    keys, arrival = ["ticker", "trade_date"], ["landed_at", "source_file", "line_no"]

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pc.ScalarAggregateOptions(skip_nulls=False)

        def firsts(parts: list[pa.Table]) -> pa.Table:
            rows = pa.concat_tables(parts).sort_by([(c, "ascending") for c in arrival]).group_by(keys, use_threads=False)
            found = rows.aggregate([(c, "first", whole) for c in [*arrival, "close", "volume"]] + [("records", "sum")])
            return found.rename_columns([c.removesuffix("_first").removesuffix("_sum") for c in found.column_names]).select(parts[0].column_names)

        held, count = [], 0
        for batch in batches:
            # What was reduced before states no column as free of nulls, so neither may the new rows.
            held.append(pa.table(batch.columns, batch.schema.names))
            count += batch.num_rows
            if count >= gathered:
                held = [firsts(held)]
                count = held[0].num_rows
                if 2 * count > gathered:
                    yield from held[0].to_batches()
                    held, count = [], 0
        if held:
            yield from firsts(held).to_batches()

    return narrow.mapInArrow(reduced, narrow.schema)


def decision_stream(valid: DataFrame, volume_period: int = 21, ema_period: int = 21) -> DataFrame:
    """Accepted and late records of a valid-record stream, decisions on accepted ones."""
    return first_arrivals(valid).groupBy("ticker").applyInPandasWithState(
        _decider(volume_period, ema_period),
        outputStructType=OUTPUT_SCHEMA,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def valid_arrivals(records: DataFrame) -> DataFrame:
    """Valid typed records (close and volume parsed) with their arrival time."""
    typed = records.select(
        ticker_from_path("source_file").alias("ticker"),
        "source_file",
        "line_no",
        "landed_at",
        parse_date_text("date").alias("trade_date"),
        parse_number_text("close").alias("close"),
        parse_number_text("volume").alias("volume"),
    )
    return typed.where(F.col("trade_date").isNotNull() & F.col("close").isNotNull())


def start_signals(spark: SparkSession, landing_dir: str, decisions_path: str, checkpoint: str) -> DataStreamWriter:
    decided = decision_stream(valid_arrivals(read_record_stream(spark, landing_dir)))
    return (
        decided.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", decisions_path)
    )


def replay_signals(spark: SparkSession, tables_dir: str, waves: int, root: str | None) -> str:
    """Replay the landed records through the streaming decisions; returns the folder of their output."""
    root = root or tables.new_work_dir(spark, "stream-signals")
    landing, decided, checkpoint = f"{root}/landing", f"{root}/decisions", f"{root}/_checkpoints/signals"
    replay(
        spark,
        batch.landed_records(spark, tables_dir),
        landing,
        lambda: start_signals(spark, landing, decided, checkpoint),
        waves,
    )
    return decided


def start_audit(spark: SparkSession, decisions_path: str, audit_path: str, checkpoint: str) -> DataStreamWriter:
    """Append the stream's decisions to the audit table that the daily decisions are kept in.

    A decision's time is the arrival of its bar, so a batch that runs again after a failure finds what it had appended.
    """

    def record(decided: DataFrame, batch_id: int) -> None:
        accepted = decided.where(F.col("status") == "accepted").withColumnRenamed("close", "execution_price")
        rows = audit_text_rows(accepted, utc_text_of("landed_at"))
        if tables.path_exists(spark, audit_path):
            held = tables.read_stored(spark, audit_path, schema=AUDIT_TEXT_SCHEMA)
            rows = rows.join(held, ["ticker", "trade_date", "decided_at"], "left_anti").select(*AUDIT_TEXT_SCHEMA.names)
        tables.append_table(rows, audit_path)

    stream = spark.readStream.schema(OUTPUT_SCHEMA).parquet(decisions_path)
    return stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)


def stream_signals(spark: SparkSession, tables_dir: str, waves: int = 3, root: str | None = None) -> DataFrame:
    """The decisions that the stream takes on the landed records, one for each accepted bar; the audit gets them too."""
    root = root or tables.new_work_dir(spark, "stream-signals")
    decided = replay_signals(spark, tables_dir, waves, root)
    run_available(start_audit(spark, decided, f"{root}/audit", f"{root}/_checkpoints/audit"))
    out = tables.read_stored(spark, decided, schema=OUTPUT_SCHEMA)
    return out.where(F.col("status") == "accepted").select(
        "ticker", "trade_date", "close", "signal", "source_file"
    )


def stream_decision_audit(spark: SparkSession, tables_dir: str, waves: int = 3, root: str | None = None) -> DataFrame:
    """The audit table, which starts as the recorded decisions, after the stream has added its own."""
    root = root or tables.new_work_dir(spark, "stream-audit")
    decisions.adopt_audit(spark, tables_dir, f"{root}/audit")
    stream_signals(spark, tables_dir, waves, root)
    return decisions.read_audit(spark, f"{root}/audit")


def late_records(spark: SparkSession, decisions_path: str) -> DataFrame:
    """Late or revised records per ticker, counted from the decision output."""
    out = tables.read_stored(spark, decisions_path, schema=OUTPUT_SCHEMA)
    return out.where(F.col("status") == "late").groupBy("ticker").agg(F.sum("records").alias("late_records"))


def stream_late_records(spark: SparkSession, tables_dir: str, waves: int = 3, root: str | None = None) -> DataFrame:
    """How many records of each ticker the stream flagged as late or revised, to watch feed disorder."""
    return late_records(spark, replay_signals(spark, tables_dir, waves, root))
