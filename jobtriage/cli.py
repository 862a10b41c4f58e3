"""Run the triage jobs from the command line or with spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from jobtriage.operators.features import EXTENDED_FEATURES, MODEL_FEATURES
from jobtriage.plans.end_to_end import STAGES, TriageRun
from jobtriage.policy import Policy
from jobtriage.registry import JOBS, STREAMS
from jobtriage.session import build_session
from jobtriage.sources.catalog import SourceError, Sources
from jobtriage.sources.csv_tables import write_csv
from jobtriage.sources.schemas import COHORT, FREE_TEXT_TABLES
from jobtriage.sources.storage import Output
from jobtriage.sources.streams import DEFAULT_BATCH_BYTES

# Options forwarded as keyword arguments to any job that accepts them.
_JOB_OPTIONS = (
    "as_of",
    "policy",
    "seed",
    "noise_rate",
    "cohort",
    "model_path",
    "recommended_on",
)
_REQUIRED = inspect.Parameter.empty


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobtriage").setLevel(logging.INFO)
    try:
        options.command(options)
    except SourceError as error:
        raise SystemExit(f"error: {error}") from error


def _list(_: argparse.Namespace) -> None:
    """List the available jobs and what each returns."""
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run the full pipeline, skipping previously completed stages, or run a single stage."""
    sources = _build_sources(options)
    features = EXTENDED_FEATURES if options.extended_features else MODEL_FEATURES
    kwargs = _build_job_kwargs(options, TriageRun)
    pipeline = TriageRun(
        sources, Output(sources.spark, options.output), features=features, **kwargs
    )
    if options.stage:
        pipeline.run_stage(options.stage)
    else:
        pipeline.run(resume=not options.fresh)


def _job(options: argparse.Namespace) -> None:
    """Run a single job and show or save its result."""
    sources = _build_sources(options)
    job = JOBS[options.name]
    result_df = job(sources.spark, sources, **_build_job_kwargs(options, job, "output"))
    if options.save is None:
        result_df.show(options.rows, truncate=60)
    elif options.save.endswith(".csv"):
        write_csv(result_df, options.save)
    else:
        result_df.write.parquet(options.save)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables as Parquet files arrive in the source folders."""
    sources = _build_sources(options)
    job_class = STREAMS[options.name]
    job = job_class(
        sources.spark, options.output, **_build_job_kwargs(options, job_class)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.writer(sources, options.batch_bytes).trigger(
        **trigger
    ).start().awaitTermination()


def _export(options: argparse.Namespace) -> None:
    """Export output tables to csv/NAME.csv under the output folder."""
    output = Output(_get_session(), options.output)
    for name in options.tables:
        write_csv(
            output.read(name), f"{output.folder}/csv/{name}.csv", mode="overwrite"
        )


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_sources(options: argparse.Namespace) -> Sources:
    return Sources(
        _get_session(),
        options.source,
        dict(options.table),
        options.multiline,
        options.csv_range_bytes,
    )


def _build_job_kwargs(
    options: argparse.Namespace, job: Callable, *extra_options: str
) -> dict:
    option_values = {
        name: getattr(options, name) for name in (*_JOB_OPTIONS, *extra_options)
    }
    kwargs = {name: value for name, value in option_values.items() if value is not None}
    parameters = inspect.signature(job).parameters
    for name in option_values:
        option = f"--{name.replace('_', '-')}"
        if name in kwargs and name not in parameters:
            raise SystemExit(f"error: {job.__name__} takes no {option}")
        if (
            name not in kwargs
            and name in parameters
            and parameters[name].default is _REQUIRED
        ):
            raise SystemExit(f"error: {job.__name__} needs {option}")
    if "cohort" in kwargs:
        cohort_source = Sources(_get_session(), locations={COHORT: options.cohort})
        kwargs["cohort"] = cohort_source.read(COHORT)
    return kwargs


def _policy_file(path: str) -> Policy:
    try:
        fields = json.loads(Path(path).read_text(encoding="utf-8")).items()
        return Policy(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields
            }
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _table_location(text: str) -> tuple[str, str]:
    name, location = text.split("=", 1)
    return name, location


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_arg = common_parser.add_argument
    add_arg("--source", metavar="FOLDER", help="folder of the source tables")
    add_arg(
        "--table",
        type=_table_location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="a source table that lies elsewhere: a path, or table:CATALOG_NAME",
    )
    add_arg(
        "--multiline",
        nargs="*",
        default=FREE_TEXT_TABLES,
        metavar="NAME",
        help="the CSV tables whose fields may hold line breaks; by default those with free text",
    )
    add_arg(
        "--csv-range-bytes",
        type=int,
        metavar="N",
        help="how much of such a CSV file one task reads",
    )
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="ages run to 00:00 UTC of it",
    )
    add_arg(
        "--policy",
        type=_policy_file,
        metavar="FILE",
        help="JSON with fields of the policy",
    )
    add_arg("--seed", type=int, help="seed of the label noise and the split")
    add_arg(
        "--noise-rate",
        type=float,
        help="share of labels that step to a neighbouring category",
    )
    add_arg(
        "--cohort", metavar="LOCATION", help="table with the account_id values to keep"
    )
    add_arg("--model-path", metavar="PATH", help="the model table of an earlier run")
    add_arg(
        "--recommended-on",
        type=date.fromisoformat,
        metavar="DATE",
        help="the date a backtest replays",
    )

    parser = argparse.ArgumentParser(prog="jobtriage", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("list", _list)

    add_arg = add_command("run", _run, common_parser)
    add_arg(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder for the tables of all stages",
    )
    add_arg("--stage", choices=STAGES, help="run only this stage")
    add_arg("--fresh", action="store_true", help="redo finished stages too")
    add_arg(
        "--extended-features",
        action="store_true",
        help="train on 73 features instead of 63",
    )

    add_arg = add_command("job", _job, common_parser)
    add_arg("name", choices=JOBS, metavar="NAME", help="a job that `list` names")
    add_arg(
        "--output",
        metavar="FOLDER",
        help="folder for the tables that the job itself stores",
    )
    add_arg(
        "--save",
        metavar="PATH",
        help="a new folder for the result, as CSV if it ends in .csv",
    )
    add_arg("--rows", type=int, default=30, help="rows to show when nothing is saved")

    add_arg = add_command("stream", _stream, common_parser)
    add_arg("name", choices=STREAMS)
    add_arg(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder for tables and checkpoint",
    )
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    add_arg(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="most bytes of a table in a batch",
    )

    add_arg = add_command("export", _export)
    add_arg("tables", nargs="+", metavar="NAME")
    add_arg(
        "--output", required=True, metavar="FOLDER", help="folder that holds the tables"
    )
    return parser
