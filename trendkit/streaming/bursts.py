"""Burst alerts: one per run of busy hours, kept open in the stream's own state."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

HOUR = 3600
BASELINE_HOURS = 24
ALERT = "source string, keyword string, opened long, ended long, mentions long, peak long"


class BurstAlerts(StatefulProcessor):
    """Opens an alert when a keyword's hour bursts and closes it after the first hour that does not.

    Rows are final hourly counts of one source and keyword; hours without mentions have none. An
    hour bursts with at least ``least`` mentions and more than ``factor`` times the mean of the 24
    hours before it, as far back as the keyword's first mention. Times are in seconds.
    """

    def __init__(self, least: int = 5, factor: int = 3):
        self.least, self.factor = least, factor

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.first = handle.getValueState("first", "hour long")
        self.recent = handle.getMapState("recent", "hour long", "mentions long")
        self.alert = handle.getValueState("alert", "opened long, last long, mentions long, peak long")

    def _bursts(self, hour: int, mentions: int, recent: dict[int, int], first: int) -> bool:
        hours = min(BASELINE_HOURS, (hour - first) // HOUR)
        before = sum(n for h, n in recent.items() if hour - BASELINE_HOURS * HOUR <= h < hour)
        return hours > 0 and mentions >= self.least and mentions * hours > self.factor * before

    def _close(self, key: tuple) -> list[tuple]:
        if not self.alert.exists():
            return []
        opened, last, mentions, peak = self.alert.get()
        self.alert.clear()
        return [(*key, opened, last + HOUR, mentions, peak)]

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counts = sorted((int(h), int(n)) for part in rows for h, n in zip(part["hour"], part["mentions"]))
        if not self.first.exists():
            self.first.update((counts[0][0],))
        first = self.first.get()[0]
        recent = {h[0]: n[0] for h, n in self.recent.iterator()}
        closed = []
        for hour, mentions in counts:
            burst = self._bursts(hour, mentions, recent, first)
            recent[hour] = mentions
            self.recent.updateValue((hour,), (mentions,))
            open_alert = self.alert.get() if self.alert.exists() else None
            if open_alert and not (burst and open_alert[1] == hour - HOUR):
                closed += self._close(key)
                open_alert = None
            if burst:
                opened, _, total, peak = open_alert or (hour, hour, 0, 0)
                self.alert.update((opened, hour, total + mentions, max(peak, mentions)))
        for hour in recent:
            if hour < counts[-1][0] - BASELINE_HOURS * HOUR:
                self.recent.removeKey((hour,))
        if self.alert.exists():  # the next hour is quiet if it has not come when it is over
            self.handle.registerTimer((self.alert.get()[1] + 2 * HOUR) * 1000)
        yield self._frame(closed)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs() // 1000
        last = self.alert.get()[1] if self.alert.exists() else None
        yield self._frame(self._close(key) if last is not None and last + 2 * HOUR <= due else [])

    def _frame(self, alerts: list[tuple]) -> pd.DataFrame:
        names = [field.split()[0] for field in ALERT.split(", ")]
        return pd.DataFrame(alerts, columns=names).astype({n: "int64" for n in names[2:]})

    def close(self) -> None:
        pass


def burst_alerts(mentions: DataFrame) -> DataFrame:
    """Alerts of a watermarked stream of mentions (source, keyword, ts, mentions), each once when it ends.

    Mentions are first counted by hour, so that a busy keyword sends one row an hour to its state.
    """
    hours = (mentions.groupBy("source", "keyword", F.window("ts", "1 hour").alias("w")).agg(F.sum("mentions").alias("mentions"))
             .select("source", "keyword", "mentions", F.unix_seconds("w.start").alias("hour"), F.window_time("w").alias("at")))
    found = hours.groupBy("source", "keyword").transformWithStateInPandas(BurstAlerts(), ALERT, "Append", "EventTime")
    return found.select("source", "keyword", F.timestamp_seconds("opened").alias("opened_at"),
                        F.timestamp_seconds("ended").alias("ended_at"), "mentions", "peak")


# Ship this module's code with its Python tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
