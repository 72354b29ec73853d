"""Refresh a lakehouse or run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from tellerlake.clock import Clock
from tellerlake.jobs import all_jobs
from tellerlake.layers.feeds import FEEDS
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.plans.dashboard import FILTER_FIELDS
from tellerlake.streaming.erasure import erase
from tellerlake.streaming.export import export_widgets
from tellerlake.streaming.refresh import Refresh
from tellerlake.streaming.rollback import withdraw


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tellerlake").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tellerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh = subparsers.add_parser(
        "refresh", help="carry new CSV files into every table of a lakehouse"
    )
    refresh.add_argument(
        "--customers", required=True, help="folder of customer CSV files"
    )
    refresh.add_argument(
        "--transactions", required=True, help="folder of transaction CSV files"
    )
    refresh.add_argument(
        "--lake", required=True, help="folder of the tables; created on the first run"
    )
    refresh.add_argument(
        "--history", help="folder of landed input tables from before the CSV files"
    )
    refresh.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day to measure ages on (default: today)",
    )
    refresh.add_argument(
        "--schema",
        help="catalog schema in which this run and all later ones publish gold",
    )
    refresh.set_defaults(command=_run_refresh)

    filter_parser = argparse.ArgumentParser(add_help=False)
    filter_parser.add_argument(
        "--filter",
        type=_parse_key_value,
        action="append",
        metavar="FIELD=VALUE",
        help="a dashboard filter",
    )

    run = subparsers.add_parser("run", parents=[filter_parser], help="run one job")
    run.add_argument(
        "job", choices=list(all_jobs()), metavar="job", help="a name that `list` shows"
    )
    run.add_argument(
        "--data", required=True, help="a lakehouse, or a folder of input tables"
    )
    run.add_argument("--lake", help="folder for the tables that the job keeps")
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    run.set_defaults(command=_run)

    export = subparsers.add_parser(
        "export",
        parents=[filter_parser],
        help="export the data of all dashboard widgets",
    )
    export.add_argument("--lake", required=True, help="a refreshed lakehouse")
    export.add_argument(
        "--target",
        required=True,
        help="folder of the export, which takes the place of the last one",
    )
    export.set_defaults(command=_run_export)

    rollback = subparsers.add_parser(
        "rollback", help="withdraw the loads of some export days from a lakehouse"
    )
    rollback.add_argument("--lake", required=True, help="a refreshed lakehouse")
    rollback.add_argument(
        "--feed", required=True, choices=[feed.name for feed in FEEDS]
    )
    rollback.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        action="append",
        help="an export day in UTC",
    )
    rollback.set_defaults(command=_run_rollback)

    erasure = subparsers.add_parser(
        "erase", help="write the successor of a lakehouse without some customers"
    )
    erasure.add_argument("--lake", required=True, help="a refreshed lakehouse")
    erasure.add_argument(
        "--ids", required=True, help="a Parquet table with the column customer_id"
    )
    erasure.add_argument("--target", required=True, help="new folder for the successor")
    erasure.set_defaults(command=_run_erase)

    subparsers.add_parser("list", help="show all jobs").set_defaults(command=_list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    """Get or create the Spark session. The master and all tuning come from spark-submit or the Spark defaults."""
    return (
        SparkSession.builder.appName("tellerlake")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _run_refresh(options: argparse.Namespace) -> None:
    now = Clock.now()
    clock = Clock(options.as_of or now.as_of, now.run_time)
    lake = Lakehouse(_get_spark_session(), options.lake)
    if options.schema:
        lake.publish_gold_in(options.schema)
    refresh = Refresh(
        lake, options.customers, options.transactions, clock, options.history
    )
    refresh.run()
    print("Refused files:")
    refresh.refused_files().show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_kwargs = {
        name: value
        for name, value in (
            ("lake_dir", options.lake),
            ("choices", _collect_choices(options)),
        )
        if value
    }
    if unsupported := set(job_kwargs) - set(inspect.signature(job).parameters):
        raise SystemExit(
            f"{options.job} takes no {' and no '.join(sorted(unsupported))}"
        )
    result_df = job(_get_spark_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _run_export(options: argparse.Namespace) -> None:
    export = export_widgets(
        Lakehouse(_get_spark_session(), options.lake),
        options.target,
        _collect_choices(options),
    )
    print(*export.current_paths())


def _run_rollback(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    batches = spark.range(1).withColumns(
        {"feed": lit(options.feed), "batch_date": explode(lit(options.day))}
    )
    withdraw(Lakehouse(spark, options.lake), batches).groupBy("outcome").count().show()


def _run_erase(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    erase(
        Lakehouse(spark, options.lake),
        spark.read.parquet(options.ids),
        options.target,
        Clock.now(),
    )
    print(
        f"Use {options.target} from now on. The erased rows remain in {options.lake} until you remove it."
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    field, separator, value = text.partition("=")
    if not separator or field not in FILTER_FIELDS:
        raise argparse.ArgumentTypeError(
            f"expected FIELD=VALUE with one of {', '.join(FILTER_FIELDS)}"
        )
    return field, value


def _collect_choices(options: argparse.Namespace) -> dict[str, str]:
    filters = dict(options.filter or [])
    if len(filters) < len(options.filter or []):
        raise SystemExit("a filter can have only one value")
    return filters


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:<32}{inspect.getdoc(job).splitlines()[0]}")
