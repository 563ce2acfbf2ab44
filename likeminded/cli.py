"""Command-line interface for evaluating the recommender on CSV files and running jobs."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from likeminded.plans import (
    abuse,
    evaluation,
    learning,
    maintenance,
    recommendation,
    selection,
    similarity,
    statistics,
    streams,
    validation,
)
from likeminded.recommender import ALL_PAIRS, PAIRING_STRATEGIES, Recommender
from likeminded.sources.csv_files import InputError
from likeminded.workspace import scratch_scope

JOB_MODULES = (
    evaluation,
    selection,
    statistics,
    similarity,
    recommendation,
    validation,
    abuse,
    maintenance,
    streams,
    learning,
)

_STAGES = ("similarities", "neighbour_ratings", "predictions", "matched")
_NUM_PREVIEW_USERS = 3


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        with scratch_scope(spark):
            if command == "evaluate":
                _evaluate(spark, **options)
            else:
                _run(spark, get_jobs()[command], **options)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _evaluate(
    spark: SparkSession,
    base: str,
    pairing: str,
    cap: int | None,
    stages: list[int] | None,
) -> None:
    recommender = Recommender.from_csv(spark, base, pairing, cap)
    report_df = recommender.report()
    if stages is not None:
        user_ids = stages or [
            row["user_id"] for row in report_df.head(_NUM_PREVIEW_USERS)
        ]
        preview = recommender.for_users(user_ids)
        for stage in _STAGES:
            print(f"{stage} of the users {user_ids}")
            getattr(preview, stage).show()
    print("best-predicted users")
    report_df.show()


def _run(
    spark: SparkSession, job: Callable[..., DataFrame], save: str | None, **options
) -> None:
    result_df = job(spark, **options)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="likeminded", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    evaluate_parser = subparsers.add_parser(
        "evaluate", help="Run the recommender on CSV files."
    )
    evaluate_parser.add_argument(
        "base", help="the location of ratings.csv and movies.csv"
    )
    evaluate_parser.add_argument(
        "--pairing", choices=PAIRING_STRATEGIES, default=ALL_PAIRS
    )
    evaluate_parser.add_argument(
        "--cap", type=int, help="use only this many ratings, in file order"
    )
    evaluate_parser.add_argument(
        "--stages",
        nargs="*",
        type=int,
        metavar="USER_ID",
        help="preview every stage for these users, or for the best-predicted ones",
    )

    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=str if param.default is None else type(param.default),
                default=param.default,
                # The library default writes to a scratch directory whose path is never reported.
                required=param.name == "output_dir",
            )
    return parser
