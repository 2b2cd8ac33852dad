"""Column definitions and schemas for weather readings and the tables that store them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def combine(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


class ReadingField(NamedTuple):
    """A column of a flattened reading and its source JSON path in the API response."""

    name: str
    type: DataType
    path: str


# The 32 columns of a flattened reading, in storage order.
READING_FIELDS = (
    ReadingField("city_id", BIGINT, "id"),
    ReadingField("city_name", STRING, "name"),
    ReadingField("country_code", STRING, "sys.country"),
    ReadingField("longitude", DOUBLE, "coord.lon"),
    ReadingField("latitude", DOUBLE, "coord.lat"),
    ReadingField("weather_id", INT, "weather.id"),
    ReadingField("weather_main", STRING, "weather.main"),
    ReadingField("weather_description", STRING, "weather.description"),
    ReadingField("weather_icon", STRING, "weather.icon"),
    ReadingField("temp_celsius", DOUBLE, "main.temp"),
    ReadingField("feels_like_celsius", DOUBLE, "main.feels_like"),
    ReadingField("temp_min_celsius", DOUBLE, "main.temp_min"),
    ReadingField("temp_max_celsius", DOUBLE, "main.temp_max"),
    ReadingField("pressure_hpa", DOUBLE, "main.pressure"),
    ReadingField("humidity_percent", DOUBLE, "main.humidity"),
    ReadingField("sea_level_hpa", DOUBLE, "main.sea_level"),
    ReadingField("ground_level_hpa", DOUBLE, "main.grnd_level"),
    ReadingField("wind_speed_mps", DOUBLE, "wind.speed"),
    ReadingField("wind_direction_deg", DOUBLE, "wind.deg"),
    ReadingField("wind_gust_mps", DOUBLE, "wind.gust"),
    ReadingField("cloudiness_percent", DOUBLE, "clouds.all"),
    ReadingField("visibility_meters", DOUBLE, "visibility"),
    ReadingField("rain_1h_mm", DOUBLE, "rain.1h"),
    ReadingField("rain_3h_mm", DOUBLE, "rain.3h"),
    ReadingField("snow_1h_mm", DOUBLE, "snow.1h"),
    ReadingField("snow_3h_mm", DOUBLE, "snow.3h"),
    ReadingField("dt_unix", BIGINT, "dt"),
    ReadingField("timezone_offset_sec", INT, "timezone"),
    ReadingField("sunrise_unix", BIGINT, "sys.sunrise"),
    ReadingField("sunset_unix", BIGINT, "sys.sunset"),
    ReadingField("extracted_at", STRING, "extracted_at"),
    ReadingField("extraction_source", STRING, "extraction_source"),
)

# A record's source file and its position in that file. "First" always refers to this ordering.
SOURCE_METADATA = columns(source_file=STRING, source_pos=INT)
FLAT_READING = columns(**{field.name: field.type for field in READING_FIELDS})
READING_TIMES = columns(
    dt_datetime=TIMESTAMP,
    sunrise_datetime=TIMESTAMP,
    sunset_datetime=TIMESTAMP,
    extracted_at_datetime=TIMESTAMP,
)
DERIVED_FIELDS = columns(
    temp_category=STRING,
    humidity_category=STRING,
    wind_strength=STRING,
    daylight_hours=DOUBLE,
    heat_index_diff=DOUBLE,
    is_raining=BOOLEAN,
    is_snowing=BOOLEAN,
    weather_severity=DOUBLE,
    date=DATE,
    hour=INT,
    day_of_week=STRING,
    month=STRING,
)
READING = combine(FLAT_READING, READING_TIMES)
ENRICHED_READING = combine(READING, DERIVED_FIELDS)
STAGED_READING = combine(SOURCE_METADATA, READING)
PROCESSED_READING = combine(SOURCE_METADATA, ENRICHED_READING)

FILE = columns(file_name=STRING, modified_at=TIMESTAMP, content=STRING)
CITY_LIST = columns(city_query=STRING, collector=STRING)
API_RESPONSE = columns(
    run_id=STRING,
    request_pos=INT,
    city_query=STRING,
    fetched_at=TIMESTAMP,
    status_code=INT,
    error_text=STRING,
    body=STRING,
)
RAW_READING = combine(SOURCE_METADATA, columns(payload=STRING))

WEATHER_FACT = combine(columns(id=BIGINT), READING, columns(loaded_at=TIMESTAMP))
CITY_DIMENSION = columns(
    city_id=BIGINT,
    city_name=STRING,
    country_code=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    timezone_offset_sec=INT,
    first_seen=TIMESTAMP,
    last_updated=TIMESTAMP,
)
LOAD_HISTORY = columns(
    id=BIGINT,
    load_timestamp=TIMESTAMP,
    records_loaded=BIGINT,
    source_file=STRING,
    status=STRING,
    error_message=STRING,
    duration_seconds=DOUBLE,
)

TABLES = {
    "city_list": CITY_LIST,
    "api_responses": API_RESPONSE,
    "raw_files": FILE,
    "raw_readings": RAW_READING,
    "processed_files": FILE,
    "staged_readings": STAGED_READING,
    "weather_fact": WEATHER_FACT,
    "city_dimension": CITY_DIMENSION,
    "load_history": LOAD_HISTORY,
    "run_logs": FILE,
}
