"""Name and state repair, and record matching to recover missing ids and detect duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from smeltery.datasets import MUNICIPIOS
from smeltery.functions.labels import first_matching_label
from smeltery.functions.text import REPLACEMENT_CHARACTER, letters_and_digits, repair
from smeltery.operators.graphs import connected_components
from smeltery.operators.grouping import summarize
from smeltery.operators.skew import find_hot_keys, lookup_join
from smeltery.operators.typos import one_edit_pairs
from smeltery.plans.register import (
    KNOWN_STATES,
    unambiguous_states_by_id,
    clean_rows,
    has_known_state,
    has_name,
    has_usable_id,
    silver_rows,
)
from smeltery.sources.inputs import read_input
from smeltery.sources.scratch import materialize

_NAME_STATE_KEY = ["municipio_name", "state"]


def _rows_with_name_and_state(raw: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a name and a known state."""
    return clean_rows(raw.where(has_name())).where(has_known_state())


def repaired_names(raw: DataFrame) -> DataFrame:
    """Map each distinct raw name to its repaired form, repairing each name only once."""
    names = raw.select(col("municipio_name").alias("raw_name")).where(
        isnotnull("raw_name")
    )
    repaired = col("repaired_name")
    return (
        summarize(names, ["raw_name"], "row_count")
        .withColumn("repaired_name", repair(col("raw_name")))
        .select(
            "raw_name",
            repaired,
            repaired.contains(REPLACEMENT_CHARACTER).alias("has_lost_characters"),
            "row_count",
        )
    )


def repaired_states(raw: DataFrame) -> DataFrame:
    """Infer the state of each distinct silver record whose state is unknown.

    `repair` names the first rule that applies: the code is valid once dots and padding are removed,
    the code is in the name column, or all other rows with the same id and a known state agree.
    """
    silver = silver_rows(raw)
    unresolved = materialize(
        summarize(silver.where(~has_known_state()), MUNICIPIOS.columns, "rows")
    )
    candidates = {
        "respelled": letters_and_digits(col("state")),
        "swapped": letters_and_digits(col("municipio_name")),
        "same_id": col("state_of_id"),
    }
    is_valid = {name: state.isin(*KNOWN_STATES) for name, state in candidates.items()}
    inferred = coalesce(
        *[when(is_valid[name], state) for name, state in candidates.items()]
    )
    hot_keys = find_hot_keys(unresolved.rows, ["municipio_id"], unresolved.count)
    return lookup_join(
        unresolved.rows,
        unambiguous_states_by_id(silver),
        ["municipio_id"],
        hot=hot_keys,
    ).select(
        *MUNICIPIOS.columns,
        col("rows").alias("row_count"),
        first_matching_label(is_valid, "none").alias("repair"),
        inferred.alias("repaired_state"),
    )


def find_shared_names(raw: DataFrame) -> DataFrame:
    """Find names that occur with a usable id in at least two of the 27 known states."""
    states = collect_set("state")
    return (
        _rows_with_name_and_state(raw)
        .where(has_usable_id())
        .groupBy("municipio_name")
        .agg(
            size(states).alias("state_count"),
            count_distinct("municipio_id").alias("id_count"),
            array_join(sort_array(states), ",").alias("states"),
        )
        .where(col("state_count") >= 2)
    )


def _match_key() -> Column:
    """Build a join key from a cleaned row's state and normalized name; null for unknown states."""
    normalized_name = letters_and_digits(col("municipio_name"))
    return when(has_known_state(), concat("state", normalized_name)).alias("match_key")


def recover_ids(df: DataFrame, delivery: DataFrame) -> DataFrame:
    """Look up ids in `delivery` for each name and state in `df` that lacks a usable id."""
    missing_ids = summarize(
        clean_rows(df).where(~has_usable_id()), _NAME_STATE_KEY, "row_count"
    )
    # A name that normalizes to an empty string must not match anything.
    keyed = missing_ids.select("*", _match_key()).withColumn(
        "match_key", nullif("match_key", "state")
    )
    unresolved = materialize(keyed)
    id_lookup = (
        clean_rows(delivery)
        .where(has_usable_id())
        .groupBy(_match_key())
        .agg(
            count_distinct("municipio_id").alias("ids"),
            F.min("municipio_id").alias("only_id"),
        )
    )
    hot_keys = find_hot_keys(unresolved.rows, ["match_key"], unresolved.count)
    match_count = coalesce("ids", lit(0))
    status = first_matching_label(
        {"unmatched": match_count == 0, "matched": match_count == 1}, "ambiguous"
    )
    return lookup_join(unresolved.rows, id_lookup, ["match_key"], hot=hot_keys).select(
        *_NAME_STATE_KEY,
        "row_count",
        match_count.alias("candidates"),
        status.alias("status"),
        when(match_count == 1, col("only_id")).alias("municipio_id"),
    )


def find_near_duplicate_names(raw: DataFrame) -> DataFrame:
    """Find name pairs at edit distance 1 within a known state, with each name's row count."""
    names = summarize(_rows_with_name_and_state(raw), _NAME_STATE_KEY, "rows")
    return one_edit_pairs(names, "municipio_name", within=["state"]).select(
        "a.state",
        col("a.municipio_name").alias("name_a"),
        col("b.municipio_name").alias("name_b"),
        col("a.rows").alias("rows_a"),
        col("b.rows").alias("rows_b"),
    )


def cluster_ids(raw: DataFrame) -> DataFrame:
    """Cluster the usable ids that share a name within a known state, directly or transitively.

    Each id is linked only to the smallest id with the same name and state. This gives the same
    connected components as linking all pairs, with one edge per row.
    """
    named_ids = (
        _rows_with_name_and_state(raw)
        .where(has_usable_id())
        .select(*_NAME_STATE_KEY, "municipio_id")
    )
    min_ids = (
        named_ids.groupBy(*_NAME_STATE_KEY)
        .agg(F.min("municipio_id").alias("a"), F.max("municipio_id").alias("largest"))
        .where(col("a") != col("largest"))
    )
    edges = lookup_join(named_ids, min_ids, _NAME_STATE_KEY).select(
        "a", col("municipio_id").alias("b")
    )
    components = connected_components(edges.where(col("a") != col("b")))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    members = lookup_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "municipio_id"
    )
    return (
        clean_rows(raw)
        .where(has_usable_id())
        .select("municipio_id")
        .distinct()
        .join(members, "municipio_id", "left")
        .select(
            "municipio_id",
            coalesce("smallest", "municipio_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def repair_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw names to a standard form, repairing corruption that trimming alone doesn't fix."""
    return repaired_names(read_input(spark, data_dir, "municipios_raw"))


def repair_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the state of records with an unknown region, if inferable from the delivery."""
    return repaired_states(read_input(spark, data_dir, "municipios_raw"))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names for which a lookup without the state is ambiguous."""
    return find_shared_names(read_input(spark, data_dir, "municipios_raw"))


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing ids in archived rows by matching name and state to the current delivery."""
    loads = read_input(spark, data_dir, "municipios_loads")
    return recover_ids(loads, read_input(spark, data_dir, "municipios_raw"))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names within a state that differ by a single typo."""
    return find_near_duplicate_names(read_input(spark, data_dir, "municipios_raw"))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that appear to be duplicate registrations of the same municipality."""
    return cluster_ids(read_input(spark, data_dir, "municipios_raw"))
