"""Alerts on items of watched tariff codes, raised as reports land.

The stream keeps one small state for each watched item that it has seen: the alert as it
stands. The first line of an item raises its alert, and later lines only correct it where
they hold an earlier importer, value or time. State and progress are saved together in the checkpoint, and
each micro-batch writes its alerts under its own number, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tradelens.plans.watchlist import CODE_DIGITS, MIN_DIGITS
from tradelens.sinks.history import path_exists
from tradelens.sources.reports import parse_padded
from tradelens.streaming.ingest import _run, _stage

ALERT_KEY = ["watch_code", "period", "declaration_id", "item_no"]
_VALUES = "importer string, fob double, landed long"
_RAISED = f"watch_code string, period string, declaration_id string, item_no int, is_new boolean, {_VALUES}"
ALERTS_SCHEMA = ("watch_code string, period string, declaration_id string, item_no int, is_new boolean, importer string, fob double, "
                 "first_landed timestamp, batch_id long")
#: How long an item is remembered after its last line. Reports of a month are not delivered again after a year.
KEEP_DAYS = 400


def watched_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Parsed lines of a stream with every watch code that their tariff code starts with."""
    rows, _ = parse_padded(lines, keep=("landed_at",))
    dotless = F.replace(F.col("tariff_code"), F.lit("."), F.lit(""))
    prefixes = F.array_distinct(F.array(*[F.substring(dotless, 1, n) for n in range(MIN_DIGITS, CODE_DIGITS + 1)]))
    return (rows.select("period", "declaration_id", "item_no", "importer", F.col("item_fob").alias("fob"),
                        F.unix_micros("landed_at").alias("landed"), F.explode(prefixes).alias("watch_code"))
            .join(codes, "watch_code"))


def _least(values: list) -> object:
    """The smallest value that is there, or None."""
    return min((v for v in values if not pd.isna(v)), default=None)


def _alert(keep_ms: int):
    """The step that keeps an item's alert and returns it when it is new or has changed."""

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        before = state.get if state.exists else None
        found = [before] if before else []
        for frame in frames:
            found.append(tuple(_least(frame[c].tolist()) for c in ("importer", "fob", "landed")))
        now = tuple(_least(list(column)) for column in zip(*found, strict=True))
        state.update(now)
        state.setTimeoutDuration(keep_ms)
        if before is None or now != tuple(_least([v]) for v in before):
            values = dict(zip([*ALERT_KEY, "is_new", "importer", "fob", "landed"], [*key, before is None, *now], strict=True))
            yield pd.DataFrame({name: [value] for name, value in values.items()})

    return update


def raise_alerts(lines: DataFrame, codes: DataFrame, alerts: str, checkpoint: str, keep_days: float = KEEP_DAYS) -> None:
    """Add the alerts of all newly landed files of the stream ``lines`` to the folder ``alerts``, then stop.

    ``codes`` are the watch codes of ``plans.watchlist.parse_watchlist``. An item is forgotten ``keep_days`` after its
    last line, so state doesn't grow with the history; a line that lands later than that raises a new alert.
    """
    def stage(batch: DataFrame, batch_id: int) -> None:
        _stage(batch.withColumn("first_landed", F.timestamp_micros("landed")).drop("landed"), batch_id, alerts)

    # Without this, a stream with timeouts goes on with empty micro-batches for ever.
    conf, setting = lines.sparkSession.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(setting)
    raised = watched_lines(lines, codes).groupBy(*ALERT_KEY).applyInPandasWithState(
        _alert(int(keep_days * 86_400_000)), _RAISED, _VALUES, "update", GroupStateTimeout.ProcessingTimeTimeout)
    conf.set(setting, "false")
    try:
        _run(raised, stage, checkpoint, mode="update")
    finally:
        conf.set(setting, before)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per alert as it now stands: ALERT_KEY, importer, fob, first_landed."""
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERTS_SCHEMA).drop("is_new", "batch_id")
    found = spark.read.schema(ALERTS_SCHEMA).parquet(alerts)
    return found.groupBy(*ALERT_KEY).agg(F.min("importer").alias("importer"), F.min("fob").alias("fob"), F.min("first_landed").alias("first_landed"))
