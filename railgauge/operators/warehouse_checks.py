"""Data quality assertions and diagnostic queries for warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    max_by,
    when,
    zeroifnull,
)

from railgauge.functions.dates import format_timestamp_ntz
from railgauge.functions.names import (
    FISCAL_LINE_KEYWORDS,
    MONTHLY_LINE_KEYWORDS,
    REPORT_TOTAL,
)
from railgauge.operators import quality
from railgauge.operators.columns import union_all
from railgauge.operators.quality import Assertion
from railgauge.operators.ridership import LINE_MONTH_KEY
from railgauge.operators.routes import ROUTE_GROUP_KEY, ROUTE_SLOT_KEY

RelationLoader = Callable[[str], DataFrame]

DAILY_PASSENGERS_RANGE = (0, 2_000_000)
ACCEPTED_LINES = {
    "stage_monthly_ridership": tuple(MONTHLY_LINE_KEYWORDS),
    "stage_fiscal_ridership": tuple(FISCAL_LINE_KEYWORDS),
}


def _not_null_assertions(*columns: str) -> list[Assertion]:
    return [Assertion(column, "not_null") for column in columns]


def _primary_key_assertions(column: str) -> list[Assertion]:
    return [Assertion(column, "not_null"), Assertion(column, "unique")]


ASSERTIONS = {
    "monthly_ridership": [
        *_primary_key_assertions("id"),
        *_not_null_assertions("line_name"),
    ],
    "fiscal_ridership": [
        *_primary_key_assertions("id"),
        *_not_null_assertions("fiscal_year"),
    ],
    "stations": [
        *_primary_key_assertions("station_code"),
        *_not_null_assertions("name_en"),
    ],
    "travel_times": _primary_key_assertions("id"),
    "stage_monthly_ridership": [
        *_not_null_assertions("line_name", "daily_avg_passengers"),
        Assertion(
            "line_name", "accepted_values", ACCEPTED_LINES["stage_monthly_ridership"]
        ),
    ],
    "stage_fiscal_ridership": [
        *_not_null_assertions("line_name", "fiscal_year"),
        Assertion(
            "line_name", "accepted_values", ACCEPTED_LINES["stage_fiscal_ridership"]
        ),
    ],
    "stage_stations": [
        *_primary_key_assertions("station_code"),
        *_not_null_assertions("name_en", "latitude", "longitude"),
    ],
    "ridership_combined": [
        *_primary_key_assertions("ridership_id"),
        *_not_null_assertions("line_name", "period_date"),
        Assertion("daily_avg_passengers", "range", DAILY_PASSENGERS_RANGE),
    ],
    "line_comparison": _not_null_assertions(
        "line_name", "avg_daily_passengers", "market_share_pct"
    ),
    "peak_analysis": _not_null_assertions("avg_duration_minutes"),
}

# Columns that identify a row, for models where valid raw data can still fail a not-null assertion.
ROW_KEYS = {
    "stage_monthly_ridership": ("id",),
    "stage_stations": ("station_code",),
    "line_comparison": LINE_MONTH_KEY,
    "peak_analysis": ROUTE_GROUP_KEY,
}

# Natural keys of the raw tables. Uniqueness is only enforced on id, so these may contain duplicates.
NATURAL_KEYS = {
    "monthly_ridership": LINE_MONTH_KEY,
    "fiscal_ridership": ("source_file", "fiscal_year", "quarter", "line_name"),
    "travel_times": (*ROUTE_SLOT_KEY, "captured_at"),
    "stations": ("name_en",),
}


def _union_with_label(
    dfs_by_name: dict[str, DataFrame], label_column: str = "relation"
) -> DataFrame:
    return union_all(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def find_null_violations(load_relation: RelationLoader) -> DataFrame:
    """Return the rows that violate not-null assertions in the models listed in ``ROW_KEYS``."""

    def find_violations(name: str) -> DataFrame:
        columns = [
            assertion.column
            for assertion in ASSERTIONS[name]
            if assertion.check == "not_null"
        ]
        return quality.find_null_values(load_relation(name), columns, ROW_KEYS[name])

    return _union_with_label({name: find_violations(name) for name in ROW_KEYS})


def find_duplicate_natural_keys(load_relation: RelationLoader) -> DataFrame:
    """Return duplicate natural keys in the raw tables, with the row count and min and max id of each."""

    def find_duplicates(name: str) -> DataFrame:
        df = load_relation(name)
        key_columns = NATURAL_KEYS[name]
        if "quarter" in key_columns:
            df = df.fillna({"quarter": "annual"})
        key_exprs = [
            (
                format_timestamp_ntz(col(column))
                if column == "captured_at"
                else col(column).cast("string")
            )
            for column in key_columns
        ]
        duplicates = quality.find_duplicate_keys(
            df, key_columns, F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
        return duplicates.select(
            concat_ws("|", *key_exprs).alias("key_value"),
            "row_count",
            "first_id",
            "last_id",
        )

    return _union_with_label(
        {name: find_duplicates(name) for name in NATURAL_KEYS}, "table_name"
    )


def find_unknown_lines(load_relation: RelationLoader) -> DataFrame:
    """Return line names that staging could not map to an accepted line for their feed."""
    return _union_with_label(
        {
            name: quality.find_unaccepted_values(
                load_relation(name), "line_name", lines
            )
            for name, lines in ACCEPTED_LINES.items()
        }
    )


def find_out_of_range_ridership(combined_ridership: DataFrame) -> DataFrame:
    """Return the rows whose average daily passenger count is outside ``DAILY_PASSENGERS_RANGE``."""
    violations = quality.find_out_of_range_rows(
        combined_ridership, "daily_avg_passengers", *DAILY_PASSENGERS_RANGE
    )
    return violations.select(
        "ridership_id", "line_name", "period_date", "daily_avg_passengers"
    )


def find_missing_dimension_rows(
    ridership: DataFrame,
    travel: DataFrame,
    calendar: DataFrame,
    lines: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Return orphan keys: dates, lines and stations referenced by facts but missing from the dimensions."""
    dates = calendar.select("full_date")
    line_names = lines.select("line_name")
    station_codes = stations.select("station_code")
    return _union_with_label(
        {
            "ridership_combined": quality.find_orphan_keys(
                ridership, {"period_date": dates, "line_name": line_names}
            ),
            "travel_times": quality.find_orphan_keys(
                travel,
                {
                    "captured_date": dates,
                    "from_station_code": station_codes,
                    "to_station_code": station_codes,
                },
            ),
        }
    )


def reconcile_report_totals(staged_fiscal: DataFrame) -> DataFrame:
    """Compare each report's stated total with the sum of its lines, deduplicated to the latest row per line."""
    report_key = ("source_file", "fiscal_year", "quarter")
    passengers = col("passengers")
    is_total = col("line_name") == REPORT_TOTAL
    return (
        staged_fiscal.dropna(subset=["source_file", "total_passengers"])
        .groupBy(*report_key, "line_name")
        .agg(max_by("total_passengers", "id").alias("passengers"))
        .groupBy(*report_key)
        .agg(
            F.max(when(is_total, passengers)).alias("stated_total"),
            zeroifnull(F.sum(when(~is_total, passengers))).alias("lines_total"),
            count_if(~is_total).alias("line_count"),
        )
        .filter("stated_total IS NOT NULL")
        .selectExpr(
            "*",
            "CAST(stated_total - lines_total AS decimal(28,2)) AS difference",
            "stated_total = lines_total AS is_consistent",
        )
    )
