"""Change data capture (CDC) jobs that apply and audit the register's change log.

The log has at-least-once delivery and no ordering guarantee. Every job orders changes by event
time, so duplicate and late-arriving events do not affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from smeltery.functions.labels import first_matching_label
from smeltery.operators.graphs import follow_links
from smeltery.operators.grouping import summarize
from smeltery.operators.ordering import (
    OrderedRows,
    next_value,
    min_after,
    previous_value,
    sum_before,
)
from smeltery.operators.skew import find_hot_keys, lookup_join
from smeltery.plans.register import (
    CHANGE_ORDER,
    rows_with_integer_id,
    is_delete,
    get_latest_changes,
    records,
    get_valid_changes,
    with_region,
)
from smeltery.sources.inputs import read_input
from smeltery.warehouse import MergeCounts, MergeRule, Warehouse, scratch_warehouse

CURRENT_RECORDS = "silver.municipios_current"

_ID_KEY = ["municipio_id"]

_CDC_MERGE_RULE = MergeRule("municipio_id", "is_deleted", CHANGE_ORDER, tombstones=True)
_UPSERT_RULE = MergeRule("municipio_id", newer_by=CHANGE_ORDER)

# Table property holding the sequence number of the last state count update applied to the table.
_UPDATE = "smeltery.update"


def build_initial_records(delivery_df: DataFrame) -> DataFrame:
    """Build the initial merge target from a full delivery: one record per id, no changes applied."""
    cdc_defaults = {
        "change_id": lit(None).cast("bigint"),
        "changed_at": lit(None).cast("timestamp_ntz"),
        "is_deleted": lit(False),
    }
    return with_region(records(delivery_df)).withColumns(cdc_defaults)


def initialize_records_table(
    warehouse: Warehouse, table: str, delivery_df: DataFrame
) -> None:
    """Overwrite a records table with a full delivery, discarding previously merged changes."""
    warehouse.publish(build_initial_records(delivery_df), table)


def merge_changes(
    warehouse: Warehouse, table: str, changes_df: DataFrame
) -> MergeCounts:
    """Merge the latest change for each id into a records table, in one pass and one commit.

    Deletes remove the record; inserts and updates are both treated as upserts.

    The log can be merged in batches, in any order. Each row tracks the change that last wrote it
    and deleted ids keep a tombstone, so stale changes that arrive late are ignored.
    """
    latest_df = with_region(
        get_latest_changes(get_valid_changes(changes_df), "municipio_name", "state")
    )
    source_df = latest_df.withColumn("is_deleted", is_delete())
    return warehouse.merge(source_df, table, _CDC_MERGE_RULE)


def read_current_records(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the current records from a CDC target table, excluding tombstones."""
    return (
        warehouse.read(table).where(~col("is_deleted")).drop("changed_at", "is_deleted")
    )


def _filter_newer_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Keep changes for new ids or newer than the existing row, adding that row's other columns."""
    sequence_key = struct(*CHANGE_ORDER)
    last_applied_df = existing_df.withColumn("_known", sequence_key).drop(*CHANGE_ORDER)
    is_newer = isnull("_known") | (sequence_key > col("_known"))
    return (
        changes_df.join(last_applied_df, _ID_KEY, "left").where(is_newer).drop("_known")
    )


@dataclass(frozen=True)
class StateCounts:
    """A gold table of municipality counts per state, maintained incrementally from changes.

    Attributes:
        gold: Table of counts per state.
        members: Table of each id's `place` (the state it is counted under, or null if deleted)
            and the change that set it, which older changes cannot overwrite.
        moves: Table of the ids changed by the latest update, with their origin and target states.

    An update is committed when its moves are written. The moves table records the update number,
    and gold records the same number once the moves are applied. If an update is interrupted
    between the two writes, the next update completes it.
    """

    warehouse: Warehouse
    gold: str = "gold.current_municipios_by_state"
    members: str = "silver.municipio_states"
    moves: str = "silver.municipio_moves"

    def start(self, current_df: DataFrame) -> None:
        """Recompute all counts from `current_df`, which must have one record per id."""
        initial_members_df = current_df.select(
            *_ID_KEY,
            # Wrap in a struct to distinguish a null state from a deleted or unknown id.
            struct("state").alias("place"),
            lit(None).cast("timestamp_ntz").alias("changed_at"),
            lit(None).cast("bigint").alias("change_id"),
        )
        members_df = self.warehouse.publish_and_read(initial_members_df, self.members)
        counts_df = summarize(
            members_df.select("place.state"), ["state"], "municipality_count"
        )
        self._publish(counts_df, self.gold, self._update_of(self.moves))

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Apply changes to the counts and return each state's arrivals and departures.

        Only changes newer than the last one applied to their id take effect, so the log can be
        replayed or applied in batches in any order.
        """
        update_number = self._update_of(self.moves)
        if self._update_of(self.gold) < update_number:
            self._finish(update_number)
        self._publish(self._find_moves(changes_df), self.moves, update_number + 1)
        self._finish(update_number + 1)
        count_before = col("municipality_count") - col("arrivals") + col("departures")
        return self._gold_with_traffic().select(
            "state",
            count_before.alias("count_before"),
            "arrivals",
            "departures",
            "municipality_count",
        )

    def _find_moves(self, changes_df: DataFrame) -> DataFrame:
        existing_df = self.warehouse.read(self.members).withColumnRenamed(
            "place", "origin"
        )
        target = when(~is_delete(), struct("state")).alias("target")
        latest_df = get_latest_changes(get_valid_changes(changes_df), "state")
        return _filter_newer_changes(
            existing_df, latest_df.select(*_ID_KEY, *CHANGE_ORDER, target)
        )

    def _finish(self, update_number: int) -> None:
        member_updates_df = self.warehouse.read(self.moves).withColumnRenamed(
            "target", "place"
        )
        self.warehouse.merge(member_updates_df, self.members, _UPSERT_RULE)
        count_after = col("municipality_count") + col("arrivals") - col("departures")
        counts_df = self._gold_with_traffic().where(count_after > 0)
        self._publish(
            counts_df.select("state", count_after.alias("municipality_count")),
            self.gold,
            update_number,
        )

    def _gold_with_traffic(self) -> DataFrame:
        """Return each state's stored count with its arrivals and departures from the moves table."""
        endpoints_df = (
            self.warehouse.read(self.moves)
            .where(~equal_null("origin", "target"))
            .unpivot([], ["origin", "target"], "end", "place")
            .where(isnotnull("place"))
            .select("place.state", "end")
        )
        return (
            endpoints_df.unionByName(
                self.warehouse.read(self.gold), allowMissingColumns=True
            )
            .groupBy("state")
            .agg(
                coalesce(F.sum("municipality_count"), lit(0)).alias(
                    "municipality_count"
                ),
                count_if(col("end") == "target").alias("arrivals"),
                count_if(col("end") == "origin").alias("departures"),
            )
        )

    def _publish(self, df: DataFrame, table: str, update_number: int) -> None:
        self.warehouse.publish(df, table, properties={_UPDATE: str(update_number)})

    def _update_of(self, table: str) -> int:
        return int(self.warehouse.properties(table).get(_UPDATE, 0))


def build_version_history(changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each id, with version numbers and validity intervals.

    No-op changes do not create a version. A delete closes the current version.
    """
    record = when(~is_delete(), struct("municipio_name", "state")).alias("record")
    after_image = struct(record).alias("effect")
    after_images_df = get_valid_changes(changes_df).select(
        *_ID_KEY, *CHANGE_ORDER, after_image
    )
    opens_version = isnotnull("effect.record")
    return (
        OrderedRows.of(after_images_df, _ID_KEY, CHANGE_ORDER)
        .measure(before=previous_value(col("effect")))
        # Duplicates are adjacent and have the same values, so the no-op filter also removes them.
        .where(~equal_null("effect", "before"))
        .measure(
            earlier_versions=sum_before(opens_version.cast("int")),
            valid_to=next_value(col("changed_at")),
        )
        .where(opens_version)
        .rows()
        .select(
            *_ID_KEY,
            (col("earlier_versions") + 1).cast("int").alias("version_no"),
            "effect.record.*",
            col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def counts_at_month_ends(delivery_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Count ids per state at each month end in the log's range, including months with no changes.

    To avoid exploding every id across every month, this computes the net change per state and
    month, then forward-fills each running total until it next changes.
    """
    month = trunc(col("changed_at").cast("date"), "month")
    valid_df = get_valid_changes(changes_df).withColumn("month", month)
    month_range = valid_df.agg(F.min("month"), F.max("month")).first()
    first_month, last_month = (lit(bound).cast("date") for bound in month_range)
    initial_df = records(delivery_df).select(
        *_ID_KEY,
        first_month.alias("month"),
        lit(None).cast("string").alias("op"),
        "state",
    )
    monthly_df = get_latest_changes(valid_df, "state", within=["month"]).select(
        *initial_df.columns
    )
    # Initial records have a null op, so they sort before any change in the first month.
    id_window = Window.partitionBy(*_ID_KEY).orderBy("month", "op")
    deltas_df = (
        initial_df.union(monthly_df)
        .withColumn("until", lead("month").over(id_window))
        .where(~is_delete())
        .unpivot("state", ["month", "until"], "edge", "since")
        .where(isnotnull("since"))
        .groupBy("state", "since")
        .agg(F.sum(when(col("edge") == "month", 1).otherwise(-1)).alias("step"))
    )
    state_window = Window.partitionBy("state").orderBy("since")
    end_month = coalesce(add_months(lead("since").over(state_window), -1), last_month)
    return (
        deltas_df.withColumns(
            {
                "municipality_count": F.sum("step").over(state_window),
                "through": end_month,
            }
        )
        .where(col("municipality_count") > 0)
        .withColumn(
            "month", explode(sequence("since", "through", expr("INTERVAL 1 MONTH")))
        )
        .select(last_day("month").alias("month_end"), "state", "municipality_count")
    )


def audit_sequence(delivery_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Find changes that conflict with their id's history or were published after a later change."""
    valid_df = get_valid_changes(changes_df).select(
        *_ID_KEY, *CHANGE_ORDER, "op", "published_at"
    )
    hot_keys = find_hot_keys(valid_df, _ID_KEY)
    deduplicated_df = (
        OrderedRows.of(valid_df, _ID_KEY, CHANGE_ORDER, hot_keys)
        .measure(
            before=previous_value(struct("change_id", "op")),
            next_published=min_after(col("published_at")),
        )
        # Duplicates of a change are adjacent in the sort order, so keep only the first.
        .where(~equal_null("before.change_id", "change_id"))
        .rows()
    )
    delivered_ids_df = (
        rows_with_integer_id(delivery_df)
        .groupBy(*_ID_KEY)
        .agg(lit(True).alias("delivered"))
    )
    record_exists = coalesce(col("before.op") != "D", "delivered", lit(False))
    op = col("op")
    conflict_label = first_matching_label(
        {
            "insert_of_existing": (op == "I") & record_exists,
            "update_of_missing": (op == "U") & ~record_exists,
            "delete_of_missing": (op == "D") & ~record_exists,
        }
    )
    out_of_order_label = when(
        col("next_published") < col("published_at"), "out_of_order"
    )
    return (
        lookup_join(deduplicated_df, delivered_ids_df, _ID_KEY, hot=hot_keys)
        .select(
            "change_id",
            explode(array(conflict_label, out_of_order_label)).alias("finding"),
            *_ID_KEY,
        )
        .where(isnotnull("finding"))
    )


def resolve_successors(changes_df: DataFrame) -> DataFrame:
    """Resolve the successor chain for each id whose latest change is a delete."""
    retired_df = get_latest_changes(
        get_valid_changes(changes_df), "successor_id"
    ).where(is_delete())
    paths_df = follow_links(
        retired_df.select(
            col("municipio_id").alias("node"), col("successor_id").alias("next")
        )
    )
    outcome = first_matching_label(
        {"cycle": col("loops"), "ended": isnull("last")}, "resolved"
    )
    return paths_df.select(
        col("node").alias("municipio_id"),
        outcome.alias("outcome"),
        col("last").alias("current_id"),
        col("hops").cast("int"),
    )


def cdc_merge_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load a full delivery into silver, merge the change log, and return the current records."""
    warehouse = warehouse or scratch_warehouse(spark)
    initialize_records_table(
        warehouse, CURRENT_RECORDS, read_input(spark, data_dir, "municipios_raw")
    )
    merge_changes(
        warehouse, CURRENT_RECORDS, read_input(spark, data_dir, "municipio_changes")
    )
    return read_current_records(warehouse, CURRENT_RECORDS)


def cdc_update_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Initialize state counts from a full delivery, apply the change log, and report the deltas."""
    state_counts = StateCounts(warehouse or scratch_warehouse(spark))
    state_counts.start(records(read_input(spark, data_dir, "municipios_raw")))
    return state_counts.apply(read_input(spark, data_dir, "municipio_changes"))


def cdc_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the history of each municipality's name and state, built from the change log."""
    warehouse = warehouse or scratch_warehouse(spark)
    versions_df = build_version_history(
        read_input(spark, data_dir, "municipio_changes")
    )
    return warehouse.publish_and_read(versions_df, "silver.municipios_versions")


def cdc_gold_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of municipalities per state as of each month end."""
    delivery_df = read_input(spark, data_dir, "municipios_raw")
    return counts_at_month_ends(
        delivery_df, read_input(spark, data_dir, "municipio_changes")
    )


def cdc_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting and out-of-order changes, which indicate lost or delayed events."""
    delivery_df = read_input(spark, data_dir, "municipios_raw")
    return audit_sequence(delivery_df, read_input(spark, data_dir, "municipio_changes"))


def resolve_successor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired id to its current successor, across any number of municipality mergers."""
    return resolve_successors(read_input(spark, data_dir, "municipio_changes"))
