"""Declared schemas of the source tables.

Every source is read with its schema spelt out, so a change in the files is
caught at the scan instead of drifting through inferred types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "int": IntegerType(), "bigint": LongType(), "double": DoubleType(), "string": StringType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(),
}


def flat_schema(columns: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text; decimals as ``decimal(p,s)``."""
    fields = []
    for part in columns.replace("decimal(18,2)", "decimal18_2").split(","):
        name, type_name = part.split()
        data_type = DecimalType(18, 2) if type_name == "decimal18_2" else _TYPES[type_name]
        fields.append(StructField(name, data_type, True))
    return StructType(fields)

_HEAD = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz"

SCHEMAS: dict[str, StructType] = {
    "energy_readings": flat_schema(
        f"{_HEAD}, date_key int, time_key string, building_id string, device_id string, "
        "kwh double, voltage double, current double, quality_flag string, ts string"),
    "traffic_readings": flat_schema(
        f"{_HEAD}, date_key int, time_key string, zone_id string, device_id string, "
        "vehicle_count int, avg_speed_kmh double, ts string"),
    "bus_pings": flat_schema(
        f"{_HEAD}, date_key int, time_key string, bus_id string, route_id string, zone_id string, "
        "lat double, lon double, speed_kmh double, occupancy_est int, ts string"),
    "bin_readings": flat_schema(
        f"{_HEAD}, date_key int, time_key string, zone_id string, building_id string, "
        "container_id string, fill_level_percent int, truck_id string, ts string"),
    "emergency_calls": flat_schema(
        f"{_HEAD}, call_id string, date_key int, time_key string, zone_id string, "
        "building_id string, event_type_id string, priority_level string, "
        "reported_at timestamp_ntz, resolved_at timestamp_ntz, response_time_minutes int, ts string"),
    "building_snapshots": flat_schema(
        "snapshot_date date, building_id string, building_name string, zone_id string, "
        "building_type string, owner_name string, address string, lat double, lon double, "
        "status string"),
    "devices": flat_schema(
        "device_id string, device_type string, building_id string, install_date date, "
        "status string, manufacturer string"),
    "city_codes": flat_schema(
        "code_type string, code string, name string, description string, lat_min double, "
        "lat_max double, lon_min double, lon_max double, start_point string, end_point string, "
        "distance_km double, capacity_tons double, fuel_type string, status string"),
    "transactions": flat_schema(
        "transaction_id string, customer_id string, product_id string, quantity string, "
        "transaction_date string, branch string, source_file string, line_no int, "
        "file_modified timestamp_ntz"),
    "product_catalog": flat_schema("id bigint, name string, price double"),
    "shop_customers": flat_schema(
        "id bigint, first_name string, last_name string, address string"),
    "people_records": flat_schema(
        "id bigint, name string, city string, salary bigint, date_of_birth date"),
}

# The five sensor topics and the table that holds each topic's decoded messages.
TOPIC_TABLES = {
    "energy": "energy_readings",
    "traffic": "traffic_readings",
    "bus_gps": "bus_pings",
    "waste": "bin_readings",
    "emergency": "emergency_calls",
}

READING_TABLES = list(TOPIC_TABLES.values())

REGISTER_TABLES = ["building_snapshots", "devices", "city_codes"]

RETAIL_TABLES = ["transactions", "product_catalog", "shop_customers"]

SOURCE_TABLES = READING_TABLES + REGISTER_TABLES + RETAIL_TABLES + ["people_records"]

# Orders table produced by the retail loads.
ORDERS_SCHEMA = flat_schema(
    "transaction_id bigint, product_id bigint, quantity bigint, product_name string, "
    "amount decimal(18,2), customer_full_name string, transaction_date string, branch string, "
    "transaction_date_key int")

ORDER_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]
