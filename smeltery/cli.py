"""Command-line interface. Every command logs its status and duration, and propagates errors.

Catalogs, storage and credentials come from the Spark session: configure them with
``spark-submit --conf`` or in ``spark-defaults.conf``.
"""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from fractions import Fraction
from pathlib import Path

from pyspark.sql import SparkSession

from smeltery.datasets import BUILT_IN_DATASETS, MUNICIPIOS, Dataset, parse_datasets
from smeltery.jobs import JOBS
from smeltery.plans.changes import merge_changes
from smeltery.plans.exports import append_new_files
from smeltery.plans.gates import QualityGate, publish_with_quality_gate
from smeltery.plans.incremental import catch_up, write_bronze_load
from smeltery.plans.maintenance import maintain_archive, reload_date
from smeltery.plans.refresh import (
    LAYERS,
    describe_layers,
    refresh,
    refresh_datasets,
    runs_to_df,
    rollback_last_refresh,
)
from smeltery.reporting import reported
from smeltery.sources.feeds import Feed, text_schema
from smeltery.sources.inputs import INPUT_SCHEMAS
from smeltery.sources.scratch import scratch_cleanup
from smeltery.streaming.changes import (
    start_change_log,
    start_daily_counts,
    start_upserts,
)
from smeltery.streaming.landing import LandingZone
from smeltery.streaming.layers import start_bronze, start_silver_and_gold, stream_load
from smeltery.streaming.runs import StreamRun, await_queries
from smeltery.warehouse import (
    FolderWarehouse,
    VersionedTable,
    Warehouse,
    open_warehouse,
)

_TABLE = "NAMESPACE.TABLE"
_CommandAdder = Callable[..., ArgumentParser]

_CHANGE_STREAMS = {
    "change-log": start_change_log,
    "upserts": start_upserts,
    "daily-counts": start_daily_counts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one that is stopped afterwards."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        stream=sys.stdout, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("smeltery").setLevel(args.log_level.upper())
    if args.run is _list_jobs:
        _list_jobs()
        return

    active_session = SparkSession.getActiveSession()
    with reported(args.command):
        spark = (
            active_session
            or SparkSession.builder.appName(f"smeltery {args.command}").getOrCreate()
        )
        try:
            args.run(
                open_warehouse(spark, args.catalog, args.root, args.provider), args
            )
        finally:
            if not active_session:
                spark.stop()


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    refresh(warehouse, _resolve_dataset(args), args.layers, args.run_date)


def _refresh_all(warehouse: Warehouse, args: Namespace) -> None:
    datasets = parse_datasets(args.definitions.read_text(encoding="utf-8"))
    runs = refresh_datasets(warehouse, datasets, args.layers, args.run_date)
    runs_to_df(warehouse.spark, runs).show(len(runs), truncate=False)
    if errors := [run.error for run in runs if run.error]:
        raise ExceptionGroup("not every dataset was refreshed", errors)


def _undo(warehouse: Warehouse, args: Namespace) -> None:
    rollback_last_refresh(_require_folder_warehouse(warehouse), _resolve_dataset(args))


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    catch_up(warehouse, _resolve_dataset(args), args.redo)


def _status(warehouse: Warehouse, args: Namespace) -> None:
    describe_layers(warehouse, _resolve_dataset(args)).show()


def _list_jobs() -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(warehouse: Warehouse, args: Namespace) -> None:
    job = JOBS[args.job]
    available_kwargs = {
        "warehouse": warehouse,
        "run_date": args.run_date,
        "folder": args.folder,
    }
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if value and name in job_params
    }
    if "folder" in job_params and not args.folder:
        raise ValueError(f"{args.job} needs --folder for its files")
    with scratch_cleanup(warehouse.spark):
        result_df = job(warehouse.spark, args.data, **job_kwargs)
        if args.output:
            warehouse.publish(result_df, args.output)
        else:
            result_df.show()


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    spark = warehouse.spark
    landing = LandingZone(args.landing, args.files_per_batch)
    run = StreamRun(warehouse, args.progress, args.interval)
    dataset = _resolve_dataset(args)
    if args.stream == "load":
        records_df = landing.read_records(
            spark, dataset.columns, args.format, _parse_options(args)
        )
        stream_load(records_df, run, dataset, args.run_date or date.today())
    elif args.stream == "bronze":
        read_stream = landing.read_bundles if args.bundles else landing.read_feed
        manifest_df = warehouse.read(args.manifest) if args.manifest else None
        await_queries(
            start_bronze(
                read_stream(spark, dataset.columns),
                run,
                manifest_df,
                dataset,
                args.run_date,
            )
        )
    elif args.stream == "layers":
        schema = text_schema(dataset.columns).add("ingestion_date", "date")
        await_queries(
            start_silver_and_gold(landing.read_rows(spark, schema), run, dataset)
        )
    else:
        changes_df = landing.read_rows(spark, INPUT_SCHEMAS["municipio_changes"])
        await_queries(_CHANGE_STREAMS[args.stream](changes_df, run))


def _run_quality_gate(warehouse: Warehouse, args: Namespace) -> None:
    gate = QualityGate(args.most_faults, args.least_volume)
    dataset = _resolve_dataset(args)
    verdicts_df = publish_with_quality_gate(
        warehouse, warehouse.read(args.table), gate, dataset
    )
    verdicts_df.orderBy("ingestion_date", ascending=False).show()


def _append_exports(warehouse: Warehouse, args: Namespace) -> None:
    exports_df = warehouse.spark.read.schema(INPUT_SCHEMAS["export_files"]).parquet(
        args.files
    )
    append_new_files(warehouse, args.table, exports_df)


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    changes_df = warehouse.spark.read.schema(
        INPUT_SCHEMAS["municipio_changes"]
    ).parquet(args.changes)
    merge_changes(warehouse, args.table, changes_df)


def _reload(warehouse: Warehouse, args: Namespace) -> None:
    dataset = _resolve_dataset(args)
    if dataset.feed is None:
        raise ValueError("reload needs --input, or a dataset that has a feed")
    raw_df = dataset.feed.read(warehouse.spark, dataset.columns)
    if args.table:
        reload_date(warehouse, args.table, raw_df, args.date, dataset)
    else:
        write_bronze_load(warehouse, dataset, raw_df, args.date)
        catch_up(warehouse, dataset, redo=[args.date])


def _maintain(warehouse: Warehouse, args: Namespace) -> None:
    maintain_archive(
        _require_folder_warehouse(warehouse),
        args.table,
        args.retention_days,
        args.file_mb << 20,
    )
    _list_orphaned_folders(warehouse, args)


def _list_versions(warehouse: Warehouse, args: Namespace) -> None:
    table = VersionedTable(_require_folder_warehouse(warehouse), args.table)
    if args.roll_back_to is not None:
        table.roll_back_to(args.roll_back_to)
    for version in table.versions:
        print(version.number, version.operation, version.label)


def _list_orphaned_folders(warehouse: Warehouse, args: Namespace) -> None:
    table = VersionedTable(_require_folder_warehouse(warehouse), args.table)
    retained_versions = table.versions[::-1][: args.keep_versions]
    for path in table.warehouse.leftovers(
        args.table, keep=[version.path for version in retained_versions]
    ):
        print(path)


def _require_folder_warehouse(warehouse: Warehouse) -> FolderWarehouse:
    if not isinstance(warehouse, FolderWarehouse):
        raise ValueError(
            f"in {warehouse.catalog}, use the table format's own procedures for this"
        )
    return warehouse


def _parse_options(args: Namespace) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.option)


def _resolve_dataset(args: Namespace) -> Dataset:
    """Return the named dataset, or the first one defined, with CLI overrides applied."""
    definitions_json = (
        args.definitions.read_text(encoding="utf-8") if args.definitions else "[]"
    )
    user_datasets = parse_datasets(definitions_json)
    datasets_by_name = BUILT_IN_DATASETS | {
        dataset.name: dataset for dataset in user_datasets
    }
    name = args.dataset or (user_datasets or [MUNICIPIOS])[0].name
    if name not in datasets_by_name:
        raise ValueError(
            f"unknown dataset {name}; choose from {sorted(datasets_by_name)}"
        )
    overrides = {
        "feed": args.input and Feed(args.input, args.format, _parse_options(args)),
        "strict": args.strict,
        "bronze_table": args.bronze_table,
        "silver_table": args.silver_table,
        "gold_table": args.gold_table,
    }
    return replace(
        datasets_by_name[name],
        **{key: value for key, value in overrides.items() if value},
    )


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--catalog", help="catalog of the tables (default: the session's)"
    )
    common_parser.add_argument(
        "--root", help="folder for new namespaces of the session catalog"
    )
    common_parser.add_argument(
        "--provider", default="iceberg", help="table format of another catalog"
    )
    common_parser.add_argument(
        "--log-level", default=os.environ.get("LOG_LEVEL", "INFO")
    )

    parser = ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, parents=[common_parser, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    run_date_parser = ArgumentParser(add_help=False)
    run_date_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="date for bronze rows"
    )
    dataset = _build_dataset_parser()
    _add_refresh_commands(add_command, dataset, run_date_parser)
    _add_job_commands(add_command, dataset, run_date_parser)
    _add_table_commands(add_command, dataset)
    return parser


def _build_dataset_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--definitions", type=Path, help="JSON file of dataset definitions"
    )
    parser.add_argument(
        "--dataset", help=f"one of those, or of {', '.join(BUILT_IN_DATASETS)}"
    )
    parser.add_argument("--input", help="file or folder that bronze loads")
    parser.add_argument("--format", default="csv", help="format of the input")
    parser.add_argument(
        "--option", action="append", default=[], help="reader option, KEY=VALUE"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on values of the wrong type"
    )
    for layer in LAYERS:
        parser.add_argument(f"--{layer}-table", metavar=_TABLE)
    return parser


def _add_refresh_commands(
    add_command: _CommandAdder, dataset: ArgumentParser, run_date_parser: ArgumentParser
) -> None:
    layers_parser = ArgumentParser(add_help=False)
    layers_parser.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    for layer in LAYERS:
        single_layer_parser = add_command(
            layer, _refresh, f"replace the {layer} table", dataset, run_date_parser
        )
        single_layer_parser.set_defaults(layers=[layer])
    add_command(
        "refresh",
        _refresh,
        "replace several layers in order",
        dataset,
        layers_parser,
        run_date_parser,
    )
    refresh_all_parser = add_command(
        "refresh-all",
        _refresh_all,
        "refresh a list of datasets",
        layers_parser,
        run_date_parser,
    )
    refresh_all_parser.add_argument(
        "definitions", type=Path, help="JSON file of dataset definitions"
    )
    add_command(
        "undo", _undo, "put back the tables that the latest refresh replaced", dataset
    )
    catch_up_parser = add_command(
        "catch-up", _catch_up, "take new and changed bronze loads to gold", dataset
    )
    catch_up_parser.add_argument(
        "--redo", nargs="+", type=date.fromisoformat, default=(), metavar="DATE"
    )
    add_command("status", _status, "show each layer's size and date", dataset)


def _add_job_commands(
    add_command: _CommandAdder, dataset: ArgumentParser, run_date_parser: ArgumentParser
) -> None:
    add_command("jobs", _list_jobs, "list the jobs that `run` knows")

    job_parser = add_command(
        "run", _run_job, "run a job over a folder of input tables", run_date_parser
    )
    job_parser.add_argument("job", choices=JOBS, metavar="JOB")
    job_parser.add_argument("--data", required=True, help="folder of the input tables")
    job_parser.add_argument("--output", metavar=_TABLE, help="publish the result here")
    job_parser.add_argument("--folder", help="where an export job puts its files")

    stream_parser = add_command(
        "stream",
        _stream,
        "run a streaming job over a landing folder",
        dataset,
        run_date_parser,
    )
    stream_parser.add_argument(
        "stream", choices=["load", "bronze", "layers", *_CHANGE_STREAMS]
    )
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which files appear"
    )
    stream_parser.add_argument(
        "--progress", required=True, help="shared folder for the checkpoints"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, and look for new files this often"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=LandingZone.files_per_batch
    )
    stream_parser.add_argument(
        "--bundles", action="store_true", help="feed files land in bundles"
    )
    stream_parser.add_argument(
        "--manifest", metavar=_TABLE, help="dates the feed files"
    )


def _add_table_commands(add_command: _CommandAdder, dataset: ArgumentParser) -> None:
    table_parser = ArgumentParser(add_help=False)
    table_parser.add_argument("table", metavar=_TABLE)

    gate_parser = add_command(
        "gate",
        _run_quality_gate,
        "publish a bronze table's new loads if they pass",
        table_parser,
        dataset,
    )
    gate_parser.add_argument(
        "--most-faults", type=Fraction, default=QualityGate.most_faults
    )
    gate_parser.add_argument(
        "--least-volume", type=Fraction, default=QualityGate.least_volume
    )

    merge_parser = add_command(
        "merge",
        _merge,
        "merge a change log into a table of current records",
        table_parser,
    )
    merge_parser.add_argument(
        "--changes", required=True, help="Parquet file or folder with the changes"
    )

    append_parser = add_command(
        "append-exports",
        _append_exports,
        "append newly landed export files",
        table_parser,
    )
    append_parser.add_argument(
        "--files", required=True, help="Parquet file or folder with the exports"
    )

    reload_parser = add_command(
        "reload", _reload, "add or replace the load of one date", dataset
    )
    reload_parser.add_argument(
        "table", nargs="?", metavar=_TABLE, help="only in this silver history"
    )
    reload_parser.add_argument("--date", required=True, type=date.fromisoformat)

    retention_parser = ArgumentParser(add_help=False)
    retention_parser.add_argument(
        "--keep-versions", type=int, metavar="COUNT", help="default: all"
    )
    maintain_parser = add_command(
        "maintain",
        _maintain,
        "expire old loads and merge small files",
        table_parser,
        retention_parser,
    )
    maintain_parser.add_argument("--retention-days", required=True, type=int)
    maintain_parser.add_argument(
        "--file-mb", type=int, default=256, help="size of the merged files"
    )

    versions_parser = add_command(
        "versions",
        _list_versions,
        "list a table's versions, or restore one",
        table_parser,
    )
    versions_parser.add_argument("--roll-back-to", type=int, metavar="NUMBER")

    add_command(
        "leftovers",
        _list_orphaned_folders,
        "list the folders that a table no longer needs",
        table_parser,
        retention_parser,
    )
