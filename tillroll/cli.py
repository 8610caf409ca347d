"""Command-line interface with one subcommand per job, taking the job's input and output paths."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    audits,
    bronze,
    daily,
    erasure,
    gold,
    predictions,
    refresh,
    silver,
    upkeep,
)
from tillroll.queries import all_queries
from tillroll.session import start_session
from tillroll.sources.tables import replace_table
from tillroll.streaming import runs

_MAX_DISPLAY_ROWS = 30


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory and optionally write the result as Parquet."""
    result_df = all_queries()[name](spark, data_dir)
    return replace_table(result_df, output_uri) if output_uri else result_df


COMMANDS: dict[str, Callable[..., object]] = {
    "refresh": refresh.refresh_from_export,
    "ingest": bronze.ingest_export,
    "ingest-uploads": bronze.ingest_upload_files,
    "gate": bronze.gate_feed,
    "clean": silver.build_silver,
    "clean-with-rejects": silver.build_silver_with_rejects,
    "gold": gold.build_gold,
    "segment": gold.build_segments,
    "train-segments": gold.build_segment_model,
    "assign-segments": gold.assign_segments,
    "export-facts": gold.build_fact_export,
    "outlook": predictions.build_outlook,
    "forecast": predictions.build_forecast,
    "recommend": predictions.build_recommendations,
    "audit-bronze": audits.audit_bronze,
    "audit-silver": audits.audit_silver,
    "audit-gold": audits.audit_gold,
    "reconcile": audits.reconcile_layers,
    "merge": upkeep.apply_delivery,
    "daily": daily.run_deliveries,
    "compact": bronze.compact_table,
    "erase": erasure.erase_listed,
    "erase-lapsed": erasure.erase_lapsed,
    "follow-export": runs.follow_export,
    "follow-feed": runs.follow_feed,
    "follow-live-sales": runs.follow_live_sales,
    "follow-enrichment": runs.follow_enrichment,
    "follow-audit": runs.follow_audit,
    "query": run_query,
}


def _get_docstring_summary(func: Callable[..., object]) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument if required, otherwise as an option."""
    default = parameter.default
    option = "--" + parameter.name.replace("_", "-")
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is None:
        parser.add_argument(option)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Exit non-zero on failure."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    if command == "query" and args["name"] not in all_queries():
        parser.error(
            f"there is no query {args['name']!r}; 'tillroll queries' lists them"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result = COMMANDS[command](start_session(f"tillroll {command}"), **args)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
