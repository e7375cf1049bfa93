"""Command-line interface to list, describe and run jobs, and to find superseded output versions."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from siftframe.jobs import (
    Job,
    discover_jobs,
    get_job_options,
    get_job_summary,
    has_output_dir,
)
from siftframe.runtime.session import build_session
from siftframe.runtime.workspace import resolve_output_path
from siftframe.sources.versions import publish, find_superseded_versions

BOOLEANS = {"true": True, "false": False}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    parser = _parser()
    args = parser.parse_args(argv)
    if "job" in args and args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; 'list' shows them all")

    if args.command == "list":
        width = max(map(len, jobs))
        print(
            "\n".join(
                f"{name:{width}}  {get_job_summary(job)}" for name, job in jobs.items()
            )
        )
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]))
        for name, default in get_job_options(jobs[args.job]).items():
            print(
                f"  --set {name}={','.join(default) if isinstance(default, tuple) else default}"
            )
    elif args.command == "superseded":
        for version in find_superseded_versions(
            build_session(args.master, dict(args.conf)), args.output_dir
        ):
            print(version.path)
    else:
        try:
            options = {
                name: _parse_option_value(jobs[args.job], name, text)
                for name, text in args.set
            }
        except ValueError as error:
            parser.error(str(error))
        _run_job(jobs[args.job], options, args)


def _parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    session_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        "siftframe", description="Prepare, explore and segment tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    subparsers.add_parser(
        "describe", help="explain a job and show its options"
    ).add_argument("job")
    run_parser = subparsers.add_parser(
        "run",
        parents=[session_parser],
        help="run a job and show the start of its result",
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder of the source tables"
    )
    run_parser.add_argument(
        "--output-dir", help="where to save the result and the job's other tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_pair,
        metavar="NAME=VALUE",
        help="a job option",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="how many rows to print"
    )
    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[session_parser],
        help="print the saved versions that may be removed",
    )
    superseded_parser.add_argument(
        "--output-dir", required=True, help="the folder that jobs have saved to"
    )
    return parser


def _run_job(job: Job, options: Mapping[str, object], args: argparse.Namespace) -> None:
    spark = build_session(args.master, dict(args.conf))
    result_df = job(
        spark,
        args.data_dir,
        *([args.output_dir] if has_output_dir(job) else []),
        **options,
    )
    if args.output_dir:
        output_path = resolve_output_path(spark, args.output_dir, f"results/{args.job}")
        result_df = publish(spark, output_path, {"rows": result_df})["rows"]
        print(f"Saved the result under {output_path}")
    result_df.show(args.show)


def _parse_option_value(job: Job, name: str, text: str) -> object:
    """Parse a value as the type of the option's default. Tuple values are comma-separated."""
    defaults = get_job_options(job)
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no option {name!r}; it has {list(defaults)}"
        )
    match defaults[name]:
        case bool() if text.lower() not in BOOLEANS:
            raise ValueError(f"{name} is true or false, not {text!r}")
        case bool():
            return BOOLEANS[text.lower()]
        case int() | float() as number:
            return type(number)(text)
        case tuple():
            return tuple(filter(None, text.split(",")))
        case _:
            return text


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value
