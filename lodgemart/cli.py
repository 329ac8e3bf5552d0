"""Command-line interface to load a delivery, publish reports, or run a single job or query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lodgemart.catalog import discover_jobs
from lodgemart.config import Settings
from lodgemart.ingest.staging import Delivery, add_staged_load
from lodgemart.plans.daily import run_daily
from lodgemart.plans.layout import OutputLayout
from lodgemart.plans.rebuild import publish_reports
from lodgemart.session import build_session
from lodgemart.sources.csv_exports import list_landed_loads
from lodgemart.sources.encodings import codec_name
from lodgemart.streaming.runner import Pace
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 for success, 1 for failure."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    for name in options.needed_paths:
        vars(options)[name] = vars(options)[name] or getattr(
            options.settings.paths, name
        )
        if not vars(options)[name]:
            parser.error(
                f"give --{name}, or set {name} under [paths] in the settings file"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lodgemart").setLevel(logging.INFO)
    return options.command(options)


def _cmd_daily(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    result = run_daily(
        spark,
        _build_delivery(spark, options),
        OutputLayout.under(options.output),
        options.settings,
        replace_reviews=options.replace_reviews,
    )
    return 0 if result.succeeded else 1


def _cmd_stage(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    try:
        add_staged_load(spark, _build_delivery(spark, options), options.data)
    except (FileExistsError, FileNotFoundError) as error:
        logging.getLogger(__name__).error("nothing was staged: %s", error)
        return 1
    return 0


def _cmd_reports(options: argparse.Namespace) -> int:
    layout = OutputLayout.under(options.output)
    warehouse = Warehouse(
        build_session(options.master), layout.warehouse, options.settings.tiers
    )
    if not warehouse.exists:
        logging.getLogger(__name__).error("there is no warehouse at %s", warehouse.root)
        return 1
    publish_reports(warehouse, layout.reports, options.settings)
    return 0


def _cmd_run(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    settings = options.settings
    available_kwargs = {
        "output_dir": options.output,
        "rules": settings.quality,
        "tiers": settings.tiers,
        "band_pct": settings.fair_band_pct,
        "settings": settings,
        "pace": Pace(interval=options.every),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    return _output_result(
        job(build_session(options.master), options.data, **job_kwargs), options.result
    )


def _cmd_sql(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    StarSchema.open(spark, options.data).create_views()
    return _output_result(
        spark.sql(options.file.read_text(encoding="utf-8-sig")), options.result
    )


def _output_result(result: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)
    return 0


def _cmd_list(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build_delivery(spark: SparkSession, options: argparse.Namespace) -> Delivery:
    export_paths = [
        (
            f"{path}/load_date={options.load_date}"
            if list_landed_loads(spark, path)
            else path
        )
        for path in (options.listings, options.reviews)
    ]
    return Delivery(
        options.load_date, *export_paths, options.encoding or options.settings.encoding
    )


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_args.add_argument(
        "--settings",
        type=_load_settings,
        default=Settings(),
        help="a TOML file of paths and limits",
    )
    delivery_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    delivery_args.add_argument(
        "--listings", help="the listings export: a CSV file or a folder of them"
    )
    delivery_args.add_argument(
        "--reviews", help="the reviews export: a CSV file or a folder of them"
    )
    delivery_args.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="by default, today",
    )
    delivery_args.add_argument(
        "--encoding",
        type=codec_name,
        help="of both exports; by default, that of the settings",
    )
    query_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    query_args.add_argument(
        "--data",
        required=True,
        help="a folder of <table>.parquet, or a written warehouse",
    )
    query_args.add_argument(
        "--result",
        help="a new folder for the result as Parquet; by default its top is shown",
    )

    parser = argparse.ArgumentParser(prog="lodgemart", description=__doc__)
    parser.set_defaults(needed_paths=())
    subparsers = parser.add_subparsers(required=True, metavar="command")

    daily = subparsers.add_parser(
        "daily",
        parents=[delivery_args],
        help="stage, check, clean and load one delivery",
    )
    daily.add_argument(
        "--output", help="the folder for staging, quality reports and warehouse"
    )
    daily.add_argument(
        "--replace-reviews",
        action="store_true",
        help="drop this date's review facts first",
    )
    daily.set_defaults(
        command=_cmd_daily, needed_paths=("listings", "reviews", "output")
    )

    reports = subparsers.add_parser(
        "reports", parents=[common_args], help="publish the three business reports"
    )
    reports.add_argument("--output", help="the folder that the daily job writes to")
    reports.set_defaults(command=_cmd_reports, needed_paths=("output",))

    stage = subparsers.add_parser(
        "stage",
        parents=[delivery_args],
        help="add a delivery to the staged tables only",
    )
    stage.add_argument(
        "--data",
        required=True,
        help="the folder of raw_listings.parquet and raw_reviews.parquet",
    )
    stage.set_defaults(command=_cmd_stage, needed_paths=("listings", "reviews"))

    run = subparsers.add_parser("run", parents=[query_args], help="run one job")
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of the names that 'list' prints",
    )
    run.add_argument(
        "--output",
        help="where a job that writes tables keeps them; by default, scratch space",
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, like '5 minutes'",
    )
    run.set_defaults(command=_cmd_run)

    sql = subparsers.add_parser(
        "sql", parents=[query_args], help="run a Spark SQL query on the star schema"
    )
    sql.add_argument("file", type=Path, help="the file that holds the query")
    sql.set_defaults(command=_cmd_sql)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    return parser
