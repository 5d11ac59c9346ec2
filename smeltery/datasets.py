"""Dataset definitions: the configuration for refreshing a feed from bronze through gold."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from smeltery.operators.cleaning import UNKNOWN
from smeltery.sources.feeds import Feed

# State codes for each of Brazil's five regions.
REGIONS = {
    "SUDESTE": ("SP", "RJ", "MG", "ES"),
    "SUL": ("RS", "SC", "PR"),
    "CENTRO_OESTE": ("GO", "MT", "MS", "DF"),
    "NORDESTE": ("BA", "PE", "CE", "MA", "PB", "PI", "RN", "AL", "SE"),
    "NORTE": ("AM", "PA", "AC", "AP", "RO", "RR", "TO"),
}


@dataclass(frozen=True)
class Classification:
    """Derives silver column `target` as the first group containing the cleaned `source` value."""

    source: str
    target: str
    groups: Mapping[str, Sequence[str]]
    default: str = UNKNOWN


@dataclass(frozen=True, kw_only=True)
class Dataset:
    """A feed and its transformation rules.

    Attributes:
        name: the dataset name used in logs and reports.
        feed: the source of the raw rows. Only required for the bronze layer.
        columns: the feed's column names, in order.
        required: non-nullable columns. Silver drops rows with a null in any of them.
        types: the columns to cast in silver, mapped to their Spark types.
        strict: whether an invalid cast fails the silver refresh instead of producing null.
        text_columns: the columns to trim and upper-case in silver.
        classifications: the derived columns to add in silver.
        fault_rule: a SQL predicate that marks a cleaned row as invalid for the quality gate. By
            default, a row is invalid if any required column is null.
        summary_keys: the grouping keys for the gold aggregation.
        count_column: the name of the row count column in gold.
    """

    name: str
    feed: Feed | None = None
    columns: Sequence[str]
    required: Sequence[str] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    strict: bool = False
    text_columns: Sequence[str] = ()
    classifications: Sequence[Classification] = ()
    fault_rule: str | None = None
    summary_keys: Sequence[str]
    count_column: str = "row_count"
    bronze_table: str
    silver_table: str
    gold_table: str

    @property
    def verdicts_table(self) -> str:
        """The name of the audit table that stores quality gate results."""
        return f"audit.{self.name}_verdicts"

    def fed_by(self, feed: Feed) -> "Dataset":
        """Return a copy of this dataset that reads from `feed`."""
        return replace(self, feed=feed)


MUNICIPIOS = Dataset(
    name="municipios",
    columns=("municipio_id", "municipio_name", "state"),
    required=("municipio_id",),
    types={"municipio_id": "int"},
    text_columns=("municipio_name", "state"),
    classifications=(Classification("state", "region", REGIONS),),
    fault_rule=f"municipio_id IS NULL OR region = '{UNKNOWN}'",
    summary_keys=("state",),
    count_column="municipality_count",
    bronze_table="bronze.municipios",
    silver_table="silver.municipios",
    gold_table="gold.municipios_by_state",
)

DISTRITOS = Dataset(
    name="distritos",
    columns=(
        "distrito_id",
        "distrito_name",
        "municipio_id",
        "population",
        "area_km2",
        "created_on",
    ),
    required=("distrito_id",),
    types={
        "distrito_id": "bigint",
        "municipio_id": "int",
        "population": "int",
        "area_km2": "decimal(12,2)",
        "created_on": "date",
    },
    text_columns=("distrito_name",),
    fault_rule="distrito_id IS NULL OR municipio_id IS NULL",
    summary_keys=("municipio_id",),
    count_column="district_count",
    bronze_table="bronze.distritos",
    silver_table="silver.distritos",
    gold_table="gold.distritos_by_municipio",
)

BUILT_IN_DATASETS = {dataset.name: dataset for dataset in (MUNICIPIOS, DISTRITOS)}


def parse_datasets(json_text: str) -> list[Dataset]:
    """Parse dataset definitions from a JSON array of objects with `Dataset` attributes.

    An object named after a built-in dataset only needs the fields it overrides, such as its feed.
    """
    return [_from_attributes(attributes) for attributes in json.loads(json_text)]


def _from_attributes(attributes: dict) -> Dataset:
    if "feed" in attributes:
        attributes["feed"] = Feed(**attributes["feed"])
    if "classifications" in attributes:
        specs = attributes["classifications"]
        attributes["classifications"] = [Classification(**spec) for spec in specs]
    built_in = BUILT_IN_DATASETS.get(attributes.get("name"))
    return replace(built_in, **attributes) if built_in else Dataset(**attributes)
