"""The travel-time capture plan: planned routes, their routing requests and coverage of the plan."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from railgauge.functions.dates import (
    NETWORK_TIME_ZONE,
    TIME_SLOTS,
    resolve_time_slots,
    in_calendar,
)
from railgauge.functions.geo import format_coordinates, haversine_km
from railgauge.operators.lookups import build_lookup_table
from railgauge.operators.ordering import with_row_number
from railgauge.operators.routes import ROUTE_KEY
from railgauge.runtime import checkpoint

STATIONS_PER_BLOCK = 256


def filter_interchange_stations(stations: DataFrame) -> DataFrame:
    """Return the stations between which travel is measured: interchanges with a latitude, deduplicated by code."""
    interchanges = stations.filter("is_interchange AND latitude IS NOT NULL")
    return build_lookup_table(
        interchanges, "station_code", "id", ["name_en", "latitude", "longitude"]
    )


def _build_planned_routes(stations: DataFrame, block_size: int) -> DataFrame:
    """Return each unordered pair of interchanges as the structs ``start`` (the lower code) and ``end``.

    The plan covers every pair, so the output is quadratic, but the work is proportional to the output size.
    Stations are grouped into blocks of bounded size, and each pair of blocks is a unit of work.
    """
    numbered = with_row_number(
        checkpoint(filter_interchange_stations(stations)),
        ["station_code"],
        "position",
        first=0,
    )
    station = struct("station_code", "name_en", "latitude", "longitude")
    blocks = numbered.groupBy(expr(f"position div {block_size}").alias("block")).agg(
        collect_list(station)
    )
    start_block = explode(sequence(lit(0), "block")).alias("block")
    return (
        blocks.toDF("block", "ends")
        .select(start_block, "ends")
        .repartition(stations.sparkSession.sparkContext.defaultParallelism)
        .join(blocks.toDF("block", "starts"), "block")
        .select(explode("starts").alias("start"), "ends")
        .select("start", explode("ends").alias("end"))
        .filter("start.station_code < end.station_code")
    )


def build_station_pairs(
    stations: DataFrame, block_size: int = STATIONS_PER_BLOCK
) -> DataFrame:
    """Return the planned routes with their station names and haversine distance."""
    start, end = col("start"), col("end")
    return _build_planned_routes(stations, block_size).select(
        start["station_code"].alias("from_station_code"),
        end["station_code"].alias("to_station_code"),
        start["name_en"].alias("from_station_name"),
        end["name_en"].alias("to_station_name"),
        haversine_km(start, end).alias("distance_km"),
    )


def route_requests(
    stations: DataFrame, service_date: date, slot: str | None = None
) -> DataFrame:
    """Build one routing request per planned route for the given time slot, or for all four slots by default."""
    departures = [
        struct(
            lit(name).alias("time_slot"),
            lit(_get_departure_epoch(service_date, name)).cast("long").alias("epoch"),
        )
        for name in resolve_time_slots(slot)
    ]
    start, end = col("start"), col("end")
    requests = _build_planned_routes(stations, STATIONS_PER_BLOCK).select(
        "*", inline(array(*departures))
    )
    return requests.select(
        start["station_code"].alias("from_station_code"),
        end["station_code"].alias("to_station_code"),
        "time_slot",
        format_coordinates(start).alias("origins"),
        format_coordinates(end).alias("destinations"),
        lit("transit").alias("mode"),
        lit("rail").alias("transit_mode"),
        col("epoch").alias("departure_epoch"),
    )


def _get_departure_epoch(service_date: date, slot: str) -> int:
    return int(
        datetime.combine(
            service_date, TIME_SLOTS[slot].departure, NETWORK_TIME_ZONE
        ).timestamp()
    )


def capture_coverage(travel: DataFrame, stations: DataFrame) -> DataFrame:
    """Count measured and missing planned routes per day and time slot, including days with no data.

    A route is planned if both stations are interchanges and in code order, so the pairs are never materialized.
    """
    station_codes = filter_interchange_stations(stations).select("station_code")
    in_range_df = travel.filter(in_calendar(col("captured_date")))
    routes = (
        in_range_df.filter(col("time_slot").isin(*TIME_SLOTS))
        .join(
            station_codes.toDF("start"),
            col("from_station_code") == col("start"),
            "left",
        )
        .join(station_codes.toDF("end"), col("to_station_code") == col("end"), "left")
        .withColumn("is_planned", coalesce(col("start") < col("end"), lit(False)))
        # Partial aggregation collapses all unplanned routes of a day and slot into one row before the shuffle.
        .groupBy(
            "captured_date",
            "time_slot",
            "is_planned",
            *(when(col("is_planned"), col(c)) for c in ROUTE_KEY),
        )
        .agg(count("*").alias("samples"), count("duration_seconds").alias("timed"))
    )
    counts = routes.groupBy("captured_date", "time_slot").agg(
        expr("count_if(is_planned AND timed > 0) AS measured_pairs"),
        expr("sum(IF(is_planned, 0, samples)) AS unplanned_rows"),
    )
    # The calendar range limits both this grid and the counts to a few thousand days with four slots each.
    grid = (
        in_range_df.agg(
            sequence(F.min("captured_date"), F.max("captured_date")).alias("days")
        )
        .select(explode("days").alias("captured_date"))
        .withColumn("time_slot", explode(lit(list(TIME_SLOTS))))
        .withColumn(
            "planned_pairs",
            station_codes.selectExpr("count(*) * (count(*) - 1) div 2").scalar(),
        )
    )
    return grid.join(
        broadcast(counts), ["captured_date", "time_slot"], "left"
    ).selectExpr(
        "captured_date",
        "time_slot",
        "planned_pairs",
        "coalesce(measured_pairs, 0) AS measured_pairs",
        "planned_pairs - coalesce(measured_pairs, 0) AS missing_pairs",
        "coalesce(unplanned_rows, 0) AS unplanned_rows",
    )
