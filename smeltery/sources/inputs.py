"""The register's input tables: one Parquet file or folder each, read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

_RECORD = "municipio_id string, municipio_name string, state string"

INPUT_SCHEMAS = {
    "feed_lines": "file_id bigint, line_no bigint, line string",
    "feed_files": (
        "file_id bigint, file_name string, delivered_at timestamp_ntz, declared_lines bigint"
    ),
    "municipios_raw": _RECORD,
    "municipios_loads": f"{_RECORD}, ingestion_date date",
    "municipio_changes": (
        f"change_id bigint, op string, {_RECORD}, successor_id string, "
        "changed_at timestamp_ntz, published_at timestamp_ntz"
    ),
    "export_files": (
        "export_id bigint, sender string, exported_at timestamp_ntz, charset string, "
        "delimiter string, content binary"
    ),
    "distritos_raw": (
        "distrito_id string, distrito_name string, municipio_id string, population string, "
        "area_km2 string, created_on string"
    ),
    "reviewed_pairs": (
        "pair_id bigint, left_name string, left_state string, right_name string, "
        "right_state string, same_place boolean"
    ),
    "zone_rules": "rule_id bigint, zone string, states array<string>",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema, which avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
