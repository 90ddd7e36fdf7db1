"""Star schema dimensions, fact tables and the reports built on them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, isnull, lit

from railgauge.functions.dates import date_dimension_key, date_literal
from railgauge.operators.lookups import build_lookup_table
from railgauge.operators.ordering import with_row_number

END_OF_TIME = date(9999, 12, 31)

_COLUMNS_PRESERVED_ON_UPDATE = ("zone", "effective_from", "effective_to")

_HAS_SPEED_FILTER = (
    "FILTER (WHERE duration_seconds > 0 AND distance_meters IS NOT NULL)"
)
_TRAVEL_AGGREGATES = {
    "samples": "count(*)",
    "timed": "count(duration_seconds)",
    "seconds": "sum(duration_seconds)",
    "moving_meters": f"sum(distance_meters) {_HAS_SPEED_FILTER}",
    "moving_seconds": f"sum(duration_seconds) {_HAS_SPEED_FILTER}",
}


def build_station_dimension(
    staged: DataFrame, load_date: date, first_key: int = 1
) -> DataFrame:
    """Build dimension rows from staged stations, assigning surrogate keys in station code order."""
    return with_row_number(staged, ["station_code"], "station_key", first_key).select(
        "station_key",
        *staged.columns,
        lit(None).cast("string").alias("zone"),
        date_literal(load_date).alias("effective_from"),
        date_literal(END_OF_TIME).alias("effective_to"),
    )


def merge_station_dimension(
    existing: DataFrame, staged: DataFrame, load_date: date
) -> DataFrame:
    """Upsert staged stations by code (SCD Type 1), assigning new surrogate keys after the current maximum.

    Rows are never deleted and keys never change, because existing facts reference them.
    """
    max_key = existing.agg(F.max("station_key")).first()[0] or 0
    updated = staged.join(
        existing.select("station_code", "station_key", *_COLUMNS_PRESERVED_ON_UPDATE),
        "station_code",
    )
    retained = existing.join(staged, "station_code", "left_anti")
    inserted = build_station_dimension(
        staged.join(existing, "station_code", "left_anti"), load_date, max_key + 1
    )
    return inserted.unionByName(updated).unionByName(retained)


def with_ridership_keys(ridership: DataFrame, dim_line: DataFrame) -> DataFrame:
    """Add dimension keys to combined or stacked ridership and rename its measures to match the fact table.

    Duplicate line names resolve to the lowest key. Unmatched lines and dates get null keys.
    """
    line_keys = build_lookup_table(dim_line, "line_name", "line_key", ["line_key"])
    return (
        ridership.join(line_keys, "line_name", "left")
        .withColumns(
            {
                "date_id": date_dimension_key(col("period_date")),
                "station_key": lit(None).cast("long"),
            }
        )
        .withColumnsRenamed(
            {
                "daily_avg_passengers": "daily_passengers",
                "total_passengers": "monthly_passengers",
            }
        )
        .drop("period_date", "line_name", "operator")
    )


def build_ridership_facts(
    combined_ridership: DataFrame, dim_line: DataFrame
) -> DataFrame:
    """Build one fact per combined ridership row. Measures are at line level, so ``station_key`` is null."""
    return with_ridership_keys(combined_ridership, dim_line).select(
        "ridership_id",
        "date_id",
        "station_key",
        "line_key",
        "daily_passengers",
        "monthly_passengers",
        "revenue_thb",
        "data_source",
        "grain",
    )


def with_station_keys(travel: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Add the origin and destination station keys. Unmatched codes get null keys."""
    for prefix in ("from", "to"):
        station_keys = dim_station.selectExpr(
            f"station_code AS {prefix}_station_code",
            f"station_key AS {prefix}_station_key",
        )
        travel = travel.join(station_keys, f"{prefix}_station_code", "left")
    return travel


def build_travel_facts(travel: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Build one fact per measurement. Unmatched stations and dates get null keys."""
    return with_station_keys(travel, dim_station).select(
        col("id").alias("travel_time_id"),
        date_dimension_key(col("captured_date")).alias("date_id"),
        "from_station_key",
        "to_station_key",
        "time_slot",
        "duration_seconds",
        "distance_meters",
    )


def key_coverage(
    table_name: str, facts: DataFrame, foreign_keys: list[str]
) -> DataFrame:
    """Count total and unmatched (null-key) fact rows for each foreign key column."""
    counts = facts.agg(
        count("*").alias("fact_count"),
        *(count_if(isnull(key)).alias(key) for key in foreign_keys),
    )
    return counts.unpivot(
        "fact_count", foreign_keys, "key_column", "unmatched_count"
    ).select(
        lit(table_name).alias("table_name"),
        "key_column",
        "fact_count",
        "unmatched_count",
    )


def _join_date_dimension(
    facts: DataFrame, dim_date: DataFrame, *attributes: str
) -> DataFrame:
    # The date dimension has one row per calendar day, so it is small enough to broadcast.
    return facts.join(broadcast(dim_date.select("date_id", *attributes)), "date_id")


def route_quarter_sums(
    travel: DataFrame, dim_date: DataFrame, route_key: Sequence[str]
) -> DataFrame:
    """Pre-aggregate rows with a ``date_id`` by route, quarter and time slot for :func:`build_travel_report`."""
    grouped = _join_date_dimension(travel, dim_date, "year", "quarter").groupBy(
        *route_key, "year", "quarter", "time_slot"
    )
    return grouped.agg(
        *(expr(sql_expr).alias(name) for name, sql_expr in _TRAVEL_AGGREGATES.items())
    )


def build_travel_report(sums: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Report travel time and speed by line pair, quarter and slot from :func:`route_quarter_sums` with station keys."""
    for prefix in ("from", "to"):
        line_lookup = dim_station.selectExpr(
            f"station_key AS {prefix}_station_key", f"line_name AS {prefix}_line"
        )
        sums = sums.join(line_lookup, f"{prefix}_station_key")
    return sums.groupBy("year", "quarter", "from_line", "to_line", "time_slot").agg(
        expr("sum(samples) AS sample_count"),
        expr("try_divide(sum(seconds), sum(timed)) / 60 AS avg_duration_minutes"),
        expr("3.6D * sum(moving_meters) / sum(moving_seconds) AS speed_kmh"),
    )


def build_ridership_report(
    facts: DataFrame, dim_date: DataFrame, dim_line: DataFrame
) -> DataFrame:
    """Report ridership, ridership per kilometre and revenue per passenger by line, grain and fiscal year."""
    non_null_filter = (
        "FILTER (WHERE revenue_thb IS NOT NULL AND monthly_passengers IS NOT NULL)"
    )
    facts_with_year = _join_date_dimension(
        facts.filter("line_key IS NOT NULL"), dim_date, "fiscal_year"
    )
    yearly_stats = facts_with_year.groupBy("line_key", "grain", "fiscal_year").agg(
        count("*").alias("fact_count"),
        expr(
            "try_divide(double(sum(daily_passengers)), count(daily_passengers)) AS avg_daily_passengers"
        ),
        expr(f"double(sum(revenue_thb) {non_null_filter}) AS revenue"),
        expr(f"double(sum(monthly_passengers) {non_null_filter}) AS passengers"),
    )
    return yearly_stats.join(dim_line, "line_key").selectExpr(
        "line_key",
        "line_name",
        "operator",
        "grain",
        "fiscal_year",
        "fact_count",
        "avg_daily_passengers",
        "try_divide(avg_daily_passengers, total_length_km) AS daily_passengers_per_km",
        "try_divide(revenue, passengers) AS revenue_per_passenger",
    )
