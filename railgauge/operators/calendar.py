"""The date dimension and public holidays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_format,
    dayofweek,
    element_at,
    isnotnull,
    lit,
    month,
    quarter,
    rpad,
    weekofyear,
    year,
)

from railgauge.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    THAI_DAY_NAMES,
    date_literal,
    date_to_int,
    fiscal_year,
    is_weekend,
)

# English day and month names are padded with spaces to the length of the longest.
_NAME_WIDTH = 9


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day, with Sunday as day 0 of the week. :func:`merge_holidays` fills in the holidays."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    day = col("full_date")
    return offsets.select(
        date_add(date_literal(start), col("id").cast("int")).alias("full_date")
    ).select(
        date_to_int(day).alias("date_id"),
        day,
        (dayofweek(day) - 1).alias("day_of_week"),
        rpad(date_format(day, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        element_at(lit(THAI_DAY_NAMES), dayofweek(day)).alias("day_name_th"),
        is_weekend(day).alias("is_weekend"),
        lit(False).alias("is_thai_holiday"),
        lit(None).cast("string").alias("holiday_name"),
        weekofyear(day).alias("week_of_year"),
        month(day).alias("month"),
        rpad(date_format(day, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        fiscal_year(day).alias("fiscal_year"),
    )


def merge_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Populate the calendar's holiday flag and name. If a date has several names, use the first in sort order."""
    holiday_names = holidays.groupBy("holiday_date").agg(
        F.min("holiday_name").alias("listed_name")
    )
    return (
        calendar.join(holiday_names, col("full_date") == col("holiday_date"), "left")
        .withColumns(
            {
                "is_thai_holiday": isnotnull("holiday_date"),
                "holiday_name": col("listed_name"),
            }
        )
        .select(*calendar.columns)
    )


def flag_holidays(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``: whether ``date_col`` is in ``holidays``. Duplicate holidays do not duplicate rows."""
    # Distinct dates are always safe to broadcast: even every day of ten thousand years would be a small table.
    holiday_dates = broadcast(holidays.select("holiday_date").distinct())
    joined = df.join(holiday_dates, col(date_col) == col("holiday_date"), "left")
    return joined.withColumn("is_holiday", isnotnull("holiday_date")).drop(
        "holiday_date"
    )
