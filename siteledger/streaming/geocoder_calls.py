"""Monitor the geocoding service from the stream of its responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from siteledger.operators.ordering import with_running_total
from siteledger.operators.skew import join_group_aggregates, lookup_join
from siteledger.session import materialize_sized, new_scratch_folder
from siteledger.sources.keyed_table import DELETED_COLUMN, KeyedTable
from siteledger.sources.schemas import LONG, TEXT, TIMESTAMP, build_schema
from siteledger.sources.tables import table_path
from siteledger.streaming.runner import (
    AppendTable,
    TriggerConfig,
    read_stream,
    run_stream,
)

COUNTED_OUTCOMES = ("ok", "empty", "timeout", "quota")

# A gap longer than this between consecutive rejected calls starts a new outage.
OUTAGE_GAP_SECONDS = 300

OUTAGES_SCHEMA = build_schema(
    first_call=TIMESTAMP, last_call=TIMESTAMP, calls=LONG, addresses=LONG
)

# Rejected calls per address and time slot. The slot length equals the outage gap, so a slot never spans two outages.
REJECTED_CALLS_SCHEMA = build_schema(
    slot=LONG,
    full_address=TEXT,
    first_call=TIMESTAMP,
    last_call=TIMESTAMP,
    calls=LONG,
    day=LONG,
)

_GAP_MICROS = OUTAGE_GAP_SECONDS * 1_000_000
_SLOTS_PER_DAY = 86_400 // OUTAGE_GAP_SECONDS


def aggregate_hourly_health(calls: DataFrame) -> DataFrame:
    """Aggregate call counts, outcome counts and mean latency per UTC hour and sector, deduplicating by `call_id`."""
    outcome = col("outcome")
    hour = timestamp_seconds(floor(unix_seconds("called_at") / 3600) * 3600)
    return (
        calls.select(
            "call_id", hour.alias("hour_start"), "sector", "outcome", "latency_ms"
        )
        .dropDuplicates(["call_id"])
        .groupBy("hour_start", "sector")
        .agg(
            count("*").alias("calls"),
            *(
                count_if(outcome == name).alias(f"n_{name}")
                for name in COUNTED_OUTCOMES
            ),
            count_if(~outcome.isin(*COUNTED_OUTCOMES)).alias("n_other"),
            avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def _time_slot(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / OUTAGE_GAP_SECONDS)


def _call_range_aggs() -> list[Column]:
    return [
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    ]


def _slot_to_day(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_DAY).alias("day")


def merge_into_outages(rejected_calls: DataFrame) -> DataFrame:
    """Sessionize `REJECTED_CALLS_SCHEMA` rows into `OUTAGES_SCHEMA` rows. Only adjacent slots can be close enough to merge."""
    slots = materialize_sized(
        rejected_calls.groupBy("slot").agg(
            *_call_range_aggs(), count("*").alias("rows")
        )
    )
    previous_slots = slots.select(
        (col("slot") + 1).alias("slot"), col("last_call").alias("call_before")
    )
    starts_outage = when(
        unix_micros("first_call") - unix_micros("call_before") <= _GAP_MICROS, 0
    ).otherwise(1)
    outage_slots = with_running_total(
        slots.join(previous_slots, "slot", "left"),
        [],
        ["slot"],
        starts_outage,
        "outage",
    )
    return (
        join_group_aggregates(
            rejected_calls,
            materialize_sized(outage_slots.select("slot", "rows", "outage")),
            ["slot"],
            "rows",
        )
        .groupBy("outage")
        .agg(
            *_call_range_aggs(),
            F.sum("calls").alias("calls"),
            count_distinct("full_address").alias("addresses"),
        )
        .drop("outage")
    )


def compute_outage_changes(
    outages: DataFrame, rejected_calls: AppendTable, new_rejections: DataFrame
) -> DataFrame:
    """Return the upserts and deletes to apply to `outages` after appending `new_rejections` to `rejected_calls`.

    Only outages that overlap or are adjacent to a new slot are recomputed, reading only their day partitions. If a
    late-arriving call moves an outage's start back or merges it with an earlier outage, its old row is deleted.
    """
    slot = col("slot")
    min_slot, max_slot = new_rejections.agg(
        zeroifnull(F.min(slot)), zeroifnull(F.max(slot))
    ).first()
    start, end = (
        timestamp_seconds(lit(bound * OUTAGE_GAP_SECONDS))
        for bound in (min_slot - 1, max_slot + 2)
    )
    outages = outages.filter((col("last_call") >= start) & (col("first_call") < end))

    nearby_slots = new_rejections.select(
        explode(sequence(slot - 1, slot + 1)).alias("slot")
    ).distinct()
    outage_slots = outages.select(
        "first_call",
        explode(sequence(_time_slot("first_call"), _time_slot("last_call"))).alias(
            "slot"
        ),
    )
    affected_outages = (
        outage_slots.join(nearby_slots, "slot", "left_semi")
        .select("first_call")
        .distinct()
    )
    affected_slots = (
        outage_slots.join(affected_outages, "first_call", "left_semi")
        .select("slot")
        .union(new_rejections.select("slot"))
    )
    affected_slots = materialize_sized(affected_slots.distinct())

    days = ",".join(
        str(row.day)
        for row in affected_slots.select(_slot_to_day(slot)).distinct().collect()
    )
    affected_calls = lookup_join(
        rejected_calls.read(f"day={{{days}}}"),
        affected_slots,
        ["slot"],
        "left_semi",
        ["full_address"],
    )
    return (
        merge_into_outages(affected_calls)
        .join(affected_outages, "first_call", "full")
        .withColumn(DELETED_COLUMN, isnull("calls"))
    )


def run_health_stream(
    spark: SparkSession, calls: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert hourly service metrics into the `hours` table under `output` and return that table."""
    hourly_metrics = aggregate_hourly_health(
        read_stream(spark, calls, "geocoder_calls", pace)
    )
    table = KeyedTable(
        spark, f"{output}/hours", hourly_metrics.schema, ["hour_start", "sector"]
    )
    run_stream(
        hourly_metrics,
        lambda batch_df, _: table.merge(batch_df),
        output,
        pace,
        mode="update",
    )
    return table.read()


def run_outage_stream(
    spark: SparkSession, calls: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Track periods of quota rejections in the `outages` table under `output` and return that table.

    Spark's session windows would need a watermark, which drops late calls, and would put all calls in one
    group. Instead, rejected calls are stored per slot, and each batch recomputes only the outages it affects.
    """
    rejected_calls = AppendTable(spark, f"{output}/refusals", REJECTED_CALLS_SCHEMA)
    outages = KeyedTable(spark, f"{output}/outages", OUTAGES_SCHEMA, ["first_call"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rejections = batch_df.groupBy(
            _time_slot("called_at").alias("slot"), "full_address"
        ).agg(
            F.min("called_at").alias("first_call"),
            F.max("called_at").alias("last_call"),
            count("*").alias("calls"),
        )
        stored_rejections = rejected_calls.append(
            new_rejections.select("*", _slot_to_day(col("slot"))), batch_id, "day"
        )
        outages.merge(
            compute_outage_changes(outages.read(), rejected_calls, stored_rejections)
        )

    quota_rejections = read_stream(spark, calls, "geocoder_calls", pace).filter(
        col("outcome") == "quota"
    )
    run_stream(
        quota_rejections.select("call_id", "called_at", "full_address").dropDuplicates(
            ["call_id"]
        ),
        process_batch,
        output,
        pace,
    )
    return outages.read()


def stream_geocoder_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoding service's call counts, outcomes and latency per hour and sector."""
    return run_health_stream(
        spark,
        table_path(data_dir, "geocoder_calls"),
        new_scratch_folder(spark, "health"),
    )


def stream_quota_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which the geocoding service rejected calls because the quota was exceeded."""
    return run_outage_stream(
        spark,
        table_path(data_dir, "geocoder_calls"),
        new_scratch_folder(spark, "outages"),
    )
