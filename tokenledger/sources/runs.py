"""Runs that replace stored tables all or nothing, however they are stopped.

A run is logged with the tables it will write, stages the complete new content of each, publishes
them, moves its job's cursor and is logged as ended.  Before any run reads or writes a table, runs
that stopped earlier and write one of the same tables are settled: if all was staged, they are
published and their cursor moves; if not, nothing was published yet, and they are dropped.  New
input is then read by a run of its own.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger.sources.store import Store


@dataclass
class Output:
    """One staged output of a run; ``publish_as`` names the target table (None: staging only).

    ``reads`` names stored tables that it is built from, besides the target.  ``gathered`` tells that each task of
    ``build`` holds few partitions of the target, which then needs no shuffle to be published.
    """

    name: str
    schema: T.StructType
    build: Callable[[dict[str, DataFrame]], DataFrame]
    publish_as: str | None = None
    partition_by: Sequence[str] = field(default_factory=tuple)
    bucket_by: Sequence[str] = field(default_factory=tuple)
    reads: Sequence[str] = field(default_factory=tuple)
    gathered: bool = False


def _publish(store: Store, run: str, outputs: Sequence[Output]) -> None:
    for out in outputs:
        if out.publish_as is not None:
            store.publish(store.staging(run, out.name), out.publish_as, out.schema, out.partition_by, out.bucket_by, out.gathered)


def _describe(outputs: Sequence[Output]) -> str:
    return json.dumps([[o.name, o.schema.json(), o.publish_as, list(o.partition_by), list(o.bucket_by)] for o in outputs])


def _described(text: str) -> list[Output]:
    return [
        Output(name, T.StructType.fromJson(json.loads(schema)), lambda staged: None, table, days, keys)
        for name, schema, table, days, keys in json.loads(text)
    ]


def settle(store: Store, outputs: Sequence[Output]) -> None:
    """Publish or drop stopped runs that write a table which ``outputs`` read or write."""
    tables = {table for out in outputs for table in (out.publish_as, *out.reads) if table}
    for row in store.unfinished_runs():
        stopped = _described(row["outputs"])
        if tables.isdisjoint(out.publish_as for out in stopped):
            continue
        if all(store.staged(store.staging(row["run"], out.name)) for out in stopped):
            _publish(store, row["run"], stopped)
            _move_cursors(store, {row["job"]: row["hi"], **json.loads(row["cursors"] or "{}")})
        store.end_run(row["run"])


def _move_cursors(store: Store, cursors: dict[str, int]) -> None:
    for job, hi in cursors.items():
        store.set_cursor(job, hi)


def run(store: Store, job: str, hi: int, outputs: Sequence[Output], cursors: dict[str, int] | None = None) -> None:
    """Stage and publish every output, then set the job's cursor to ``hi``; call ``settle`` first.

    ``cursors`` names further jobs whose input the run has read, and how far.
    """
    name = uuid.uuid4().hex
    store.start_run(job, hi, name, _describe(outputs), json.dumps(cursors) if cursors else None)
    staged: dict[str, DataFrame] = {}
    for out in outputs:
        # Staging is read back whole, so it is written flat; the day layout is applied on publishing.
        path = store.staging(name, out.name)
        store.write(out.build(staged).select(*[f.name for f in out.schema.fields]), path)
        staged[out.name] = store.spark.read.schema(out.schema).parquet(path)
    _publish(store, name, outputs)
    _move_cursors(store, {job: hi, **(cursors or {})})
    store.end_run(name)
    for out in outputs:
        store.remove_own(store.staging(name, out.name))


def run_snapshot(store: Store, job: str, outputs: Sequence[Output]) -> int:
    """Run a job without an event cursor; returns its run number, which grows with every run."""
    settle(store, outputs)
    number = max(int(time.time() * 1000), (store.cursor(job) or 0) + 1)
    run(store, job, number, outputs)
    return number


def days_of(delta: DataFrame) -> list[dt.date]:
    """The days of a staged delta: at most one value per calendar day."""
    return [row["day"] for row in delta.select("day").distinct().where("day is not null").collect()]


def on_days_of(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored rows on the days of a staged delta, as literals, so that only those day folders are read."""
    return stored.where(F.col("day").isin(days_of(delta)))


def after_run(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """A day-partitioned table as it will stand when the staged days have replaced its own."""
    return stored.where(~F.col("day").isin(days_of(staged))).unionByName(staged)
