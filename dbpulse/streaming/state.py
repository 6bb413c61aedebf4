"""Keyed streaming state: the recent snapshots of every series.

A stream hands each key's new snapshots to a function together with what it
kept of the earlier ones, so a micro-batch reads no landed history and its work
follows what arrives.  Times are microseconds since the epoch; values are
decimals, kept as text.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dbpulse.functions.columns import DEC
from dbpulse.session import ship_package

MINUTE = 60_000_000
SECOND = 1_000_000
Values = list[Decimal | None]

CRITICAL, WARNING = "CRITICAL", "WARNING"


def one_row_per_snapshot(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Greatest value of each column per key and time, within each batch of rows that a task reads.

    A status list has a row for every variable; combined before the exchange,
    a snapshot is one row or a few.
    """
    groups = [*keys, "collect_time"]

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(groups).aggregate([(c, "max") for c in columns])
            yield from found.select([*groups, *(f"{c}_max" for c in columns)]).rename_columns([*groups, *columns]).combine_chunks().to_batches()

    return rows.select(*groups, *columns).mapInArrow(combine, rows.select(*groups, *columns).schema)


def _texts(values: Values) -> list[str | None]:
    return [None if v is None else str(v) for v in values]


class Series:
    """The snapshots of one key in time order; those before ``since`` are settled and no longer change."""

    def __init__(self, state: GroupState):
        held = json.loads(state.get[0]) if state.exists else {"since": None, "rows": [], "more": None}
        self.since: int | None = held["since"]
        self.more = held["more"]
        self.rows: dict[int, Values] = {t: [None if v is None else Decimal(v) for v in values] for t, values in held["rows"]}
        self.times = list(self.rows)

    def add(self, frames: Iterable[pd.DataFrame]) -> set[int]:
        """Take new rows in and return the times that are new or changed; of several values the greatest holds."""
        fresh = set()
        for frame in frames:
            for time, *values in frame.itertuples(index=False, name=None):
                if self.since is not None and time < self.since:
                    continue
                known = self.rows.get(time)
                merged = [max((v for v in pair if v is not None), default=None) for pair in zip(known or [None] * len(values), values, strict=True)]
                if merged != known:
                    self.rows[time] = merged
                    fresh.add(time)
        self.times = sorted(self.rows)
        return fresh

    def before(self, time: int) -> int | None:
        place = bisect.bisect_left(self.times, time)
        return self.times[place - 1] if place else None

    def after(self, time: int) -> int | None:
        place = bisect.bisect_right(self.times, time)
        return self.times[place] if place < len(self.times) else None

    def keep(self, state: GroupState, since: int) -> None:
        """Store the snapshots from ``since`` on, and the one before them."""
        self.since = max(since, self.since or since)
        first = self.before(self.since)
        state.update((json.dumps({"since": self.since, "more": self.more, "rows": [
            (t, _texts(self.rows[t])) for t in self.times if t >= self.since or t == first]}),))


def _run(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], schema: str,
         step: Callable[[Series, Iterable[pd.DataFrame], GroupState], list[tuple]]) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    count = len(keys)

    def handle(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        found = step(Series(state), (frame.iloc[:, count:] for frame in frames), state)
        yield pd.DataFrame([(*key, *row) for row in found], columns=[*keys, *names], dtype=object)

    ship_package(rows.sparkSession)
    typed = rows.select(*keys, F.unix_micros("collect_time").alias("time"), *[F.col(c).cast(DEC).alias(c) for c in columns])
    return typed.groupBy(*keys).applyInPandasWithState(
        handle, ", ".join([*(f"{k} string" for k in keys), schema]), "held string", "update", GroupStateTimeout.NoTimeout)


def with_previous(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], lateness_sec: float | None = None) -> DataFrame:
    """Each arriving snapshot with the one before it: collect_time, the columns, and both again as ``prev_``.

    With ``lateness_sec``, a snapshot that arrives after a later one of its key
    takes its place in time, and the later one comes out again with its new
    predecessor; what arrives more than so many seconds behind the newest is
    left out.  Without it, snapshots come out once their minute is over, and
    never again; what arrives for such a minute is left out.  The first
    snapshot of a key has no predecessor and stays inside.
    """
    def step(series: Series, frames: Iterable[pd.DataFrame], state: GroupState) -> list[tuple]:
        fresh = series.add(frames)
        if not series.times:
            return []
        if lateness_sec is None:
            since = series.times[-1] // MINUTE * MINUTE
            due = [t for t in series.times if (series.since is None or t >= series.since) and t < since]
        else:
            since = series.times[-1] - int(lateness_sec * SECOND)
            due = sorted(fresh | {later for t in fresh if (later := series.after(t))})
        out = [(t, *_texts(series.rows[t]), earlier, *_texts(series.rows[earlier])) for t in due if (earlier := series.before(t)) is not None]
        series.keep(state, since)
        return out

    schema = ", ".join(["time bigint", *(f"{c} string" for c in columns), "prev_time bigint", *(f"prev_{c} string" for c in columns)])
    paired = _run(rows, keys, columns, schema, step)
    return paired.select(*keys, F.timestamp_micros("time").alias("collect_time"), *[F.col(c).cast(DEC).alias(c) for c in columns],
                         F.timestamp_micros("prev_time").alias("prev_collect_time"),
                         *[F.col(f"prev_{c}").cast(DEC).alias(f"prev_{c}") for c in columns])


def alert_level(threads: Decimal | None, waits: Decimal | None) -> str | None:
    """Level of a snapshot by running threads and current row-lock waits; None is normal."""
    if (threads or 0) >= 50 or (waits or 0) >= 10:
        return CRITICAL
    return WARNING if (threads or 0) >= 30 else None


def _greatest(a: str | None, b: Decimal | None) -> str | None:
    return a if b is None else str(b) if a is None else str(max(Decimal(a), b))


def _episodes(series: Series, gap: int, until: float = float("inf")) -> list[list]:
    """[start, end, snapshots, level, most threads, most waits] of every run of alerts before ``until``.

    ``more`` is the run that the last settled snapshot belonged to, which may go on.
    """
    found, last = ([list(series.more)], series.more[1]) if series.more else ([], None)
    for time in series.times:
        if time < (series.since or 0) or time >= until:
            continue
        threads, waits = series.rows[time]
        level = alert_level(threads, waits)
        if level:
            if last is None or time - last > gap:
                found.append([time, time, 0, level, None, None])
            run = found[-1]
            highest = CRITICAL if CRITICAL in (run[3], level) else WARNING
            run[1:] = [time, run[2] + 1, highest, _greatest(run[4], threads), _greatest(run[5], waits)]
        last = time if level else None
    return found


def episode_step(gap_sec: float, lateness_sec: float) -> Callable[[Series, Iterable[pd.DataFrame], GroupState], list[tuple]]:
    """What new snapshots of one key change about its episodes; settled ones are folded into ``more``."""
    def step(series: Series, frames: Iterable[pd.DataFrame], state: GroupState) -> list[tuple]:
        gap = int(gap_sec * SECOND)
        known = {run[0]: run for run in _episodes(series, gap)}
        if not series.add(frames):
            return []
        now = {run[0]: run for run in _episodes(series, gap)}
        since = series.times[-1] - int(lateness_sec * SECOND)
        settled = [t for t in series.times if (series.since or 0) <= t < since]
        if settled:
            last = _episodes(series, gap, since)[-1:]
            series.more = last[0] if last and last[0][1] == settled[-1] else None
        series.keep(state, since)
        return [tuple(run) for start, run in now.items() if known.get(start) != run] + [
            (start, None, None, None, None, None) for start in known if start not in now]

    return step


def alert_episodes(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], gap_sec: float = 15.0, lateness_sec: float = 86400.0) -> DataFrame:
    """Changes to each key's alert episodes, runs of snapshots with an ``alert_level`` at most ``gap_sec`` apart.

    Columns: start_time, end_time, snapshots, highest_level and the greatest of
    both values.  A late snapshot may join, split or move episodes: those that
    are no more come out without an end.  What arrives more than
    ``lateness_sec`` behind the newest snapshot is left out.
    """
    schema = "start bigint, ended bigint, snapshots bigint, highest_level string, most_threads string, most_waits string"
    found = _run(rows, keys, columns, schema, episode_step(gap_sec, lateness_sec))
    return found.select(*keys, F.timestamp_micros("start").alias("start_time"), F.timestamp_micros("ended").alias("end_time"), "snapshots",
                        "highest_level", F.col("most_threads").cast(DEC).alias("peak_threads_running"), F.col("most_waits").cast(DEC).alias("peak_lock_waits"))
