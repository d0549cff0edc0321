"""Command-line interface. See ``python -m playledger --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from playledger.jobs import JOBS
from playledger.plans.feeds.intake import summarize_landing
from playledger.plans.loads.maintenance import register_sql_views
from playledger.runtime import build_session
from playledger.sources.landing import import_landing_folders
from playledger.sources.warehouse import Warehouse
from playledger.streaming.runner import TriggerConfig


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playledger")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_cmd = subparsers.add_parser(
        "describe", help="show what a job does and its options"
    )
    describe_cmd.add_argument("job", choices=JOBS, metavar="job")

    run_cmd = subparsers.add_parser("run", help="run a job")
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument(
        "location", help="a warehouse, or a folder of feeds and Parquet extracts"
    )
    run_cmd.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="job options",
    )
    run_cmd.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run_cmd.add_argument(
        "--every", help="keep a stream running at this interval, such as '5 minutes'"
    )
    run_cmd.add_argument(
        "--files-per-batch", type=int, help="limit the size of a stream's batches"
    )

    import_cmd = subparsers.add_parser(
        "import", help="import the new files of landing folders"
    )
    import_cmd.add_argument(
        "landing", help="the folder that has one subfolder per feed"
    )
    import_cmd.add_argument(
        "location", help="the folder that jobs can then read the feeds from"
    )

    declare_cmd = subparsers.add_parser(
        "declare", help="declare a warehouse's tables and report for SQL"
    )
    declare_cmd.add_argument("warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(JOBS[args.job]), end="\n\n")
        for name, default in (JOBS[args.job].__kwdefaults__ or {}).items():
            print(f"  {name}={getattr(default, 'value', default)}")
    elif args.command == "import":
        raw = import_landing_folders(build_session(), args.landing, args.location)
        summarize_landing(raw).orderBy("feed", "landed_date").show(truncate=False)
    elif args.command == "declare":
        register_sql_views(Warehouse(build_session(), args.warehouse))
    else:
        _run_job(parser, args)


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job, options = JOBS[args.job], dict(args.options)
    if args.every or args.files_per_batch:
        options["pace"] = TriggerConfig(args.files_per_batch, args.every)
    unknown_options = options.keys() - (job.__kwdefaults__ or {}).keys()
    if unknown_options:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    result = job(build_session(), args.location, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
