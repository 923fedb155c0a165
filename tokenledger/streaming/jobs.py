"""Structured Streaming forms of the incremental jobs.

Sources are folders of Parquet files read as streams with an explicit schema.
Each micro-batch goes through ``foreachBatch`` into the same staged merge the
batch jobs use, keyed by the batch id instead of a time range: a batch id at
or below the job's logged cursor was applied already and is skipped, so a
restart from the checkpoint applies no batch twice.  Late rows are merged
into their own day.  Repeated deliveries of an event are counted once across
batches by keeping the keys of applied events in a day-partitioned table and
anti-joining each batch against the days it touches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tokenledger import schemas
from tokenledger.functions import hour_bucket, utc_day, with_packed, with_unpacked
from tokenledger.operators import ledger as ledger_ops
from tokenledger.operators import positions as position_ops
from tokenledger.operators import prices as price_ops
from tokenledger.operators.events import SWAP_KEY, TRANSFER_KEY
from tokenledger.plans.jobs import (
    DAY_PARTITIONED,
    flow_outputs,
    merge_closes,
    touched_days,
)
from tokenledger.sources.loaders import split_rejected, transfer_rejection
from tokenledger.sources.runs import Output, days_of, on_days_of, run, settle
from tokenledger.sources.store import Store

SEEN_SWAPS = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("logindex", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)
SEEN_TRANSFERS = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)
SCALED_TRANSFERS = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.IntegerType()),
        T.StructField("from_addr", T.StringType()),
        T.StructField("to_addr", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
SWAPS_WITH_DAY = T.StructType(schemas.SWAPS.fields + [T.StructField("day", T.DateType())])
TRANSFERS_WITH_DAY = T.StructType(schemas.TRANSFERS.fields + [T.StructField("day", T.DateType())])


def read_stream(
    spark: SparkSession,
    source: str | DataFrame,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The input stream: a folder of Parquet files read in arrival order with an explicit schema,
    or a streaming DataFrame built by the caller (Kafka, a table, ...) with the columns of ``schema``.
    """
    if isinstance(source, DataFrame):
        if not source.isStreaming:
            raise ValueError("expected a streaming DataFrame or a folder of files")
        return source.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def apply_batch_once(store: Store, job: str, batch_id: int, outputs: Sequence[Output]) -> bool:
    """Stage and publish one micro-batch unless the job's log shows it applied; True if applied now."""
    settle(store, outputs)
    done = store.cursor(job)
    if done is not None and batch_id <= done:
        return False
    run(store, job, batch_id, outputs)
    return True


def _batches_of(spark: SparkSession, job: str, checkpoint: str) -> str:
    """Name under which a checkpoint's batches are logged: a new checkpoint counts its batches from 0 again."""
    return f"{job} {json.loads(spark.read.text(f'{checkpoint}/metadata').first()[0])['id']}"


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _unseen(store: Store, events: DataFrame, seen_table: str, seen_schema: T.StructType, key: list[str]) -> DataFrame:
    """Distinct events whose key is not in the seen-keys table, each task holding a range of days.

    Keys are looked up only for days that have seen some.  Copies of an event share its key and day.
    """
    place = ["day", *key]
    texts = [name for name, kind in events.dtypes if kind == "string"]
    seen = on_days_of(store.read(seen_table, seen_schema).select(*place), events)
    days = days_of(seen)
    known = F.coalesce(F.col("day").isin(days), F.lit(False))
    short = with_packed(events, *texts)
    fresh = short.where(~known).repartitionByRange(*place).distinct()
    if days:
        keys = with_packed(seen, *(name for name in key if name in texts))
        late = short.where(known).repartition(*place).distinct().join(keys, place, "left_anti")
        fresh = fresh.unionByName(late.repartitionByRange(*place))
    return with_unpacked(fresh, *texts)


def _seen_output(store: Store, seen_table: str, seen_schema: T.StructType, key: list[str]) -> Output:
    def build(staged: dict) -> DataFrame:
        new = staged["events"].select(*key, "day")
        stored = on_days_of(store.read(seen_table, seen_schema), new)
        return stored.unionByName(new)

    return Output(seen_table, seen_schema, build, seen_table, DAY_PARTITIONED, gathered=True)


# -- daily prices -------------------------------------------------------------------------------


def stream_daily_prices(
    spark: SparkSession,
    source: str | DataFrame,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain daily closes from a swap stream; a late swap wins only if its event is newer."""
    job = "stream_daily_prices"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def merged(_: dict) -> DataFrame:
            new = price_ops.daily_close(batch)
            stored = touched_days(store.read("daily_prices", schemas.DAILY_PRICES), new)
            return merge_closes(stored, new, ["token", "day"])

        apply_batch_once(
            store, _batches_of(spark, job, checkpoint), batch_id, [Output("daily_prices", schemas.DAILY_PRICES, merged, "daily_prices", DAY_PARTITIONED)]
        )

    stream = read_stream(spark, source, schemas.SWAPS, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, job)


# -- swap flows and balances --------------------------------------------------------------------


def stream_swap_balances(
    spark: SparkSession,
    source: str | DataFrame,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain swap daily flows and balances per maker and token from a swap stream."""
    job = "stream_swap_balances"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def events(_: dict) -> DataFrame:
            return _unseen(store, batch.withColumn("day", utc_day("ts")), "seen_swaps", SEEN_SWAPS, SWAP_KEY)

        def delta(staged: dict) -> DataFrame:
            return position_ops.sum_daily_flows(position_ops.swap_flow_legs(staged["events"]))

        outputs = [
            Output("events", SWAPS_WITH_DAY, events),
            _seen_output(store, "seen_swaps", SEEN_SWAPS, SWAP_KEY),
            *flow_outputs(store, delta, "swap", schemas.BALANCES),
        ]
        apply_batch_once(store, _batches_of(spark, job, checkpoint), batch_id, outputs)

    stream = read_stream(spark, source, schemas.SWAPS, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, job)


# -- transfer flows and balances ------------------------------------------------------------------


def stream_transfer_balances(
    spark: SparkSession,
    source: str | DataFrame,
    token_decimals: DataFrame,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain transfer daily flows and balances from a transfer stream (decimals as a static lookup)."""
    job = "stream_transfer_balances"

    def handle(batch: DataFrame, batch_id: int) -> None:
        def events(_: dict) -> DataFrame:
            scaled = ledger_ops.scaled_rows(batch, token_decimals).withColumn("day", utc_day("ts"))
            return _unseen(store, scaled, "seen_transfers", SEEN_TRANSFERS, TRANSFER_KEY)

        def delta(staged: dict) -> DataFrame:
            return ledger_ops.transfer_daily_flows(ledger_ops.ledger_in_order(staged["events"]))

        outputs = [
            Output("events", SCALED_TRANSFERS, events),
            _seen_output(store, "seen_transfers", SEEN_TRANSFERS, TRANSFER_KEY),
            *flow_outputs(store, delta, "transfer", schemas.TRANSFER_BALANCES, in_order=True),
        ]
        apply_batch_once(store, _batches_of(spark, job, checkpoint), batch_id, outputs)

    stream = read_stream(spark, source, schemas.TRANSFERS, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, job)


# -- ingest ---------------------------------------------------------------------------------------


def stream_load_transfers(
    spark: SparkSession,
    source: str | DataFrame,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Continuously validate transfer logs, quarantine bad rows and append new events by day.

    New rows are those whose ``(tx_hash, log_index)`` is not yet in the table
    on the days the batch touches, so a replayed batch appends nothing twice.
    Rejected rows go to ``stream_quarantine_transfers``, apart from those of batch loads.  They are written
    per checkpoint and batch, so that a replay replaces its own rows and no others.
    """
    target = store.path("transfers")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes.  Its files are read for each, as they are far smaller than the rows in memory.
        accepted, rejected = split_rejected(batch, transfer_rejection(batch))
        origin = {"stream": F.lit(_batches_of(spark, "load", checkpoint)), "batch_id": F.lit(batch_id)}
        rejected.withColumns(origin).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *origin
        ).parquet(store.path("stream_quarantine_transfers"))
        new = _unseen(store, accepted.withColumn("day", utc_day("ts")), "transfers", TRANSFERS_WITH_DAY, TRANSFER_KEY)
        columns = [f.name for f in TRANSFERS_WITH_DAY.fields]
        new.select(*columns).write.mode("append").partitionBy("day").parquet(target)

    stream = read_stream(spark, source, schemas.TRANSFERS, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now, "stream_load_transfers")


# -- hourly closes ----------------------------------------------------------------------------------


def hourly_closes_stream(swap_stream: DataFrame, delay: str = "1 hour", label_minutes: int = 30) -> DataFrame:
    """Each token's hourly close, emitted once when the hour is closed by the watermark.

    Swaps arriving more than ``delay`` after the newest event time seen may miss
    their (already emitted) hour; that is the lateness allowance.
    """
    legs = price_ops.with_leg_price(price_ops.legs_of(swap_stream)).withColumn(
        "event_time", F.timestamp_seconds("ts")
    )
    closes = (
        legs.withWatermark("event_time", delay)
        .groupBy("token", F.window("event_time", "1 hour").alias("hour"))
        .agg(
            F.max_by(
                F.struct("ts", "logindex", "price_usd"), F.struct("ts", "logindex", "side")
            ).alias("last")
        )
    )
    return closes.select(
        "token",
        hour_bucket(F.unix_seconds("hour.start"), label_minutes).alias("bucket"),
        F.col("last.ts").alias("ts"),
        F.col("last.logindex").alias("logindex"),
        F.col("last.price_usd").alias("price_usd"),
    )


def stream_hourly_prices(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    checkpoint: str,
    delay: str = "1 hour",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append closed hours of a swap stream to a Parquet table at ``output_dir``."""
    stream = read_stream(spark, source, schemas.SWAPS, max_files_per_trigger)
    writer = (
        hourly_closes_stream(stream, delay)
        .writeStream.queryName("stream_hourly_prices")
        .outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
