"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from slabledger.jobs import (
    database,
    documents,
    maintenance,
    models,
    population,
    sales,
    searches,
    validation,
)
from slabledger.queries.catalog import describe_queries, run_query
from slabledger.session import build_session
from slabledger.streaming import monitoring
from slabledger.streaming.population import stream_population
from slabledger.streaming.sales import stream_daily_runs, stream_hits, stream_pages

JOBS: list[Callable[..., DataFrame]] = [
    sales.full_load,
    sales.daily_update,
    sales.insert_hits,
    sales.insert_hits_by_day,
    sales.apply_corrections,
    sales.sweep_withdrawn,
    sales.rebuild_sales,
    population.refresh_population,
    population.resume_population,
    population.load_sales_and_population,
    documents.load_documents,
    documents.migrate_documents,
    documents.export_hits,
    searches.import_sheets,
    searches.report_integrity,
    searches.list_pending_searches,
    searches.plan_page_requests,
    searches.plan_daily_requests,
    searches.plan_population_requests,
    validation.validate_pages,
    validation.validate_hits,
    validation.validate_population,
    database.sync_database,
    database.send_hits,
    models.train_price_model,
    models.predict_prices,
    models.suggest_cards,
    stream_pages,
    stream_hits,
    stream_daily_runs,
    stream_population,
    monitoring.watch_items,
    monitoring.watch_fetches,
    monitoring.watch_backlog,
    maintenance.adopt_table,
    maintenance.index_sales,
    maintenance.show_table,
    maintenance.find_sales,
    maintenance.compact_table,
    maintenance.list_obsolete,
    maintenance.lay_out_sales,
    run_query,
]

OPTION_HELP = {
    "search_list": "location of the search list",
    "query_sheets": "location of the uploaded sheets",
    "pages": "location of the landed search pages",
    "daily_pages": "location of the landed pages of daily crawls",
    "hits": "location of the handed-over hits",
    "responses": "location of the landed population lookups",
    "output": "folder of the warehouse",
    "run_id": "name of this run; a run that is finished is not done again",
    "stop_at_own_items": "read past items stored under other searches, which finds more sales",
    "all_grade_keys": "keep every grade key, even those that mean the same grade",
    "files_per_batch": "most files in one micro-batch",
    "every": "keep running and look for files this often, such as '5 minutes'",
    "cutoff": "first day that the model does not learn from, as YYYY-MM-DD",
    "since": "first day to predict, as YYYY-MM-DD",
    "table": "name of the table",
    "search": "text of a search",
    "item_id": "id of an item",
    "source": "location of existing Parquet files",
    "name": "name of the query",
    "folder": "folder of the dataset",
    "save_to": "new folder for the result",
    "url": "JDBC URL of the database",
    "user": "database user",
    "password_variable": "environment variable that holds the database password",
    "connections": "database connections to use at once",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `JOBS`."""
    parser = argparse.ArgumentParser(prog="slabledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            epilog=describe_queries() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.annotation is bool:
            kwargs = {"action": "store_true"}
        elif parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            arg_type = int if parameter.annotation in (int, int | None) else str
            kwargs = {"type": arg_type, "default": parameter.default}
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(option, help=OPTION_HELP[parameter.name], **kwargs)
    parser.add_argument(
        "--conf", action="append", default=[], help="Spark setting as NAME=VALUE"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slabledger").setLevel(logging.INFO)
    spark = build_session(f"slabledger {job.__name__}", spark_conf)
    job(spark, **options).show(num_rows, truncate=False)
