"""Rating analytics on Spark: load, split, explore, model and serve movie ratings."""

import argparse
import logging
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.grids import inclusive_grid
from ratewright.plans.analysis import run_analysis
from ratewright.plans.experiments import run_experiment
from ratewright.plans.settings import RunSettings
from ratewright.queries.catalogue import QUERIES
from ratewright.runtime.scratch import clear_scratch
from ratewright.runtime.session import build_session
from ratewright.sources.clustered import ClusteredTable
from ratewright.sources.dataset import Dataset
from ratewright.sources.export import FORMATS, write_results
from ratewright.sources.table import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in a dedicated Spark session."""
    args = parse_arguments(argv)
    if args.command == "list":
        print(format_query_list())
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    with build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        try:
            run_command(spark, args)
        finally:
            clear_scratch(spark)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command and its options from ``argv``, defaulting to ``sys.argv``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    common_parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="also write the whole result to this new folder",
    )
    common_parser.add_argument(
        "--format", choices=FORMATS, default="csv", help="format of the export"
    )

    tuning_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    defaults = RunSettings()
    tuning_parser.add_argument(
        "--output", required=True, help="folder for the published tables"
    )
    tuning_parser.add_argument(
        "--seed", type=int, default=defaults.seed, help="seed of both holdouts"
    )
    tuning_parser.add_argument(
        "--share",
        type=Fraction,
        default=defaults.share,
        help="share of each holdout, such as 0.2",
    )
    tuning_parser.add_argument(
        "--grid",
        type=_parse_float_grid,
        default=defaults.full_grid,
        help="penalties, as 2,3,5 or START:STOP:STEP",
    )

    parser = argparse.ArgumentParser(prog="ratewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    analyse_parser = subparsers.add_parser(
        "analyse",
        parents=[tuning_parser],
        help="run or resume the whole analysis on raw files",
    )
    analyse_parser.add_argument(
        "--ratings",
        required=True,
        help="file or folder of user::movie::rating::time lines",
    )
    analyse_parser.add_argument(
        "--movies", required=True, help="file or folder of movie::title::genres lines"
    )
    analyse_parser.add_argument(
        "--movie-grid",
        type=_parse_float_grid,
        default=defaults.movie_grid,
        help="penalties of the movie model",
    )

    experiment_parser = subparsers.add_parser(
        "experiment",
        parents=[tuning_parser],
        help="split, tune and validate on Parquet tables",
    )
    experiment_parser.add_argument(
        "--data", required=True, help="folder with ratings.parquet and movies.parquet"
    )

    query_parser = subparsers.add_parser(
        "query",
        parents=[common_parser],
        help="run one query on a folder of Parquet tables",
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data",
        required=True,
        help="folder with ratings.parquet, movies.parquet and so on",
    )
    query_parser.add_argument(
        "--output", help="folder for the tables that the query publishes"
    )

    table_parser = subparsers.add_parser(
        "table", parents=[common_parser], help="show or export a published table"
    )
    table_parser.add_argument("path")

    lookup_parser = subparsers.add_parser(
        "lookup",
        parents=[common_parser],
        help="fetch the rows of a few ids from a clustered table",
    )
    lookup_parser.add_argument("path")
    lookup_parser.add_argument(
        "key",
        help="a column that the table is clustered by, such as user_id or movie_id",
    )
    lookup_parser.add_argument("ids", type=int, nargs="+", metavar="ID")

    args = parser.parse_args(argv)
    if args.command == "query" and args.output and not QUERIES[args.name].publishes:
        parser.error(
            f"{args.name} publishes no tables; use --export to keep its result"
        )
    return args


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the command's result, then export and print it if requested."""
    result_df = _compute_result(spark, args)
    if args.export:
        write_results(result_df, args.export, args.format)
    if args.show:
        result_df.show(args.show, truncate=80)


def format_query_list() -> str:
    """Format all query names and descriptions, grouped by topic."""
    lines = []
    for topic, queries in groupby(QUERIES.values(), key=lambda query: query.topic):
        lines += [topic, *[f"  {query.name:<34}{query.purpose}" for query in queries]]
    return "\n".join(lines)


def _parse_float_grid(text: str) -> list[float]:
    if ":" in text:
        start, stop, step = map(float, text.split(":"))
        return inclusive_grid(start, stop, step) if step > 0 else []
    return sorted(set(map(float, text.split(","))))


def _compute_result(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "analyse":
        settings = RunSettings(args.seed, args.share, args.movie_grid, args.grid)
        return run_analysis(spark, args.ratings, args.movies, args.output, settings)
    if args.command == "experiment":
        dataset = Dataset(spark, args.data)
        settings = RunSettings(args.seed, args.share, full_grid=args.grid)
        return run_experiment(dataset.ratings, dataset.movies, args.output, settings)
    if args.command == "table":
        return Table(spark, args.path).read()
    if args.command == "lookup":
        return ClusteredTable(spark, args.path).rows_with(args.key, args.ids)
    output_args = [args.output] if args.output else []
    return QUERIES[args.name].run(spark, args.data, *output_args)
