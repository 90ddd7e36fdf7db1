"""Declared schemas and constraints for the input and star schema tables."""

from pyspark.sql.types import StructType

SCHEMAS = {
    "monthly_ridership": """
        id bigint NOT NULL, report_month date NOT NULL, line_name string NOT NULL,
        daily_avg_passengers decimal(18,2), monthly_total_passengers decimal(18,2),
        revenue_thb decimal(18,2), extracted_at timestamp_ntz""",
    "fiscal_ridership": """
        id bigint NOT NULL, fiscal_year int NOT NULL, quarter string, line_name string NOT NULL,
        daily_avg_passengers decimal(18,2), total_passengers decimal(18,2), revenue_thb decimal(18,2),
        source_file string, extracted_at timestamp_ntz""",
    "stations": """
        id bigint NOT NULL, station_code string NOT NULL, name_en string NOT NULL, name_th string,
        line_name string NOT NULL, operator string NOT NULL, latitude decimal(10,7),
        longitude decimal(10,7), opened_date date, num_exits int, is_interchange boolean,
        interchange_lines array<string>, loaded_at timestamp_ntz""",
    "station_changes": """
        change_id bigint NOT NULL, station_code string NOT NULL, name_en string NOT NULL, name_th string,
        line_name string NOT NULL, operator string NOT NULL, latitude decimal(10,7),
        longitude decimal(10,7), opened_date date, num_exits int, is_interchange boolean,
        interchange_lines array<string>, loaded_at timestamp_ntz""",
    "travel_times": """
        id bigint NOT NULL, from_station_code string NOT NULL, to_station_code string NOT NULL,
        time_slot string NOT NULL, duration_seconds int, distance_meters int,
        captured_date date NOT NULL, captured_at timestamp_ntz""",
    "rail_lines": """
        line_key bigint NOT NULL, line_code string NOT NULL, line_name string NOT NULL,
        operator string NOT NULL, color string, total_stations int, total_length_km decimal(6,2),
        opened_date date, fare_min_thb decimal(6,2), fare_max_thb decimal(6,2)""",
    "ridership_backfill": """
        row_id bigint NOT NULL, report_month string, line_name string, daily_avg_passengers string,
        monthly_total_passengers string, revenue_thb string, extracted_at string""",
    "ridership_pages": """
        page_id bigint NOT NULL, url string NOT NULL, fetched_at timestamp_ntz NOT NULL, html string""",
    "report_pages": """
        source_file string NOT NULL, page_num int NOT NULL, page_text string,
        grids array<array<array<string>>>, read_error string""",
    "route_responses": """
        response_id bigint NOT NULL, from_station_code string NOT NULL, to_station_code string NOT NULL,
        captured_at timestamp_ntz NOT NULL, body string""",
    "trips": """
        trip_id bigint NOT NULL, trip_date date, trip_hour int, origin string, destination string,
        travel_time_min double""",
    "journeys": "request_id bigint NOT NULL, origin string, destination string, trip_date date, trip_hour int",
    "station_demand": """
        site_id bigint NOT NULL, site_code string, site_name string, line_name string, latitude double,
        longitude double, is_interchange boolean, daily_est bigint, zone string""",
    "public_holidays": "holiday_date date NOT NULL, holiday_name string",
    "dim_station": """
        station_key bigint NOT NULL, station_code string NOT NULL, name_en string NOT NULL, name_th string,
        line_name string NOT NULL, operator string NOT NULL, latitude decimal(10,7),
        longitude decimal(10,7), opened_date date, num_exits int, is_interchange boolean,
        interchange_lines array<string>, zone string, effective_from date, effective_to date""",
    "fact_ridership": """
        ridership_id bigint NOT NULL, date_id int, station_key bigint, line_key bigint,
        daily_passengers decimal(18,2), monthly_passengers decimal(18,2), revenue_thb decimal(18,2),
        data_source string NOT NULL, grain string NOT NULL""",
    "fact_travel_time": """
        travel_time_id bigint NOT NULL, date_id int, from_station_key bigint, to_station_key bigint,
        time_slot string NOT NULL, duration_seconds int, distance_meters int""",
}

# Business keys that must be unique. The first column of each table is its primary key.
UNIQUE_KEY_COLUMNS = {
    "stations": "station_code",
    "rail_lines": "line_code",
    "dim_station": "station_code",
}

# Maximum string length, in code points, that the warehouse accepts for each column name.
MAX_TEXT_LENGTHS = {
    "quarter": 10,
    "station_code": 20,
    "from_station_code": 20,
    "to_station_code": 20,
    "line_code": 20,
    "time_slot": 20,
    "color": 20,
    "line_name": 50,
    "operator": 50,
    "name_en": 100,
    "name_th": 100,
    "source_file": 255,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def get_schema(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def verify_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in get_schema(table)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
