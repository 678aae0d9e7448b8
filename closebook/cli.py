"""Month-end accruals and retentions of construction subcontracts."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from closebook import analysis, controls, models, plans, reports, streaming, worksheets
from closebook.params import DEFAULTS, CloseParams
from closebook.plans.extract_changes import compare_extracts
from closebook.plans.file_check import check_extract_files, read_saved_faults
from closebook.session import build_session
from closebook.sources.database import Database, IncompleteCopyError, RemoteTable
from closebook.sources.layout import cluster_extracts
from closebook.sources.schemas import CLOSE_TABLES, SCHEMAS, SchemaError
from closebook.sources.scratch import cached
from closebook.sources.text import load_statement_text
from closebook.sources.versioned import VersionedTable
from closebook.sources.versions import ConcurrentWriteError, VersionLog

JOB_PACKAGES = (reports, plans, analysis, controls, models, worksheets)
JOBS = {
    name: getattr(package, name) for package in JOB_PACKAGES for name in package.__all__
}
STREAMS = {
    name.removeprefix("follow_"): getattr(streaming, name)
    for name in streaming.__all__
    if name.startswith("follow_")
}

_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    IncompleteCopyError,
    OSError,
    ValueError,
)
_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PARAM_OPTIONS = {
    "period": {
        "metavar": "YYYYMM",
        "help": f"the month being closed ({DEFAULTS.period})",
    },
    "period_from": {
        "metavar": "YYYYMM",
        "help": "start of the window (23 months earlier)",
    },
    "period_to": {"metavar": "YYYYMM", "help": "end of the window (2 months later)"},
    "cutoff": {
        **_DATE_ARGUMENT,
        "help": "last day for retentions (end of the following month)",
    },
    "companies": {"nargs": "+", "metavar": "CODE", "help": "the companies that report"},
    "accrual_statuses": {
        "nargs": "+",
        "metavar": "LABEL",
        "help": "statuses that accrue",
    },
    "retention_statuses": {
        "nargs": "+",
        "metavar": "LABEL",
        "help": "statuses for retentions",
    },
    "ap_doc_type": {
        "metavar": "CODE",
        "help": "type of the payables that post an invoice",
    },
    "excluded_cost_centers": {
        "nargs": "*",
        "metavar": "CODE",
        "help": "centres that never accrue",
    },
    "with_vat": {
        "type": int,
        "metavar": "FLAG",
        "help": "VAT flag of accrued statements",
    },
    "legal_name": {"metavar": "NAME", "help": "accrue only for this buying company"},
    "ap_posting_period": {
        "metavar": "YYYYMM",
        "help": "accrue only payables of this month",
    },
    "invoiced_from": {
        **_DATE_ARGUMENT,
        "help": "accrue only invoices issued from this day on",
    },
    "project_status": {
        "type": int,
        "metavar": "N",
        "help": "retentions only of such projects",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except _EXPECTED_ERRORS as error:
        print(f"closebook: {error}", file=sys.stderr)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    """List the jobs and the streams."""
    for package in JOB_PACKAGES:
        print(_docstring_summary(package))
        for name in package.__all__:
            print(f"  {name:<32} {_docstring_summary(JOBS[name])}")
    print(_docstring_summary(streaming))
    for name, job in STREAMS.items():
        print(f"  {name:<32} {_docstring_summary(job)}")


def _check(arguments: argparse.Namespace) -> None:
    """Check every file of an extract, save the findings, and fail if any file is faulty."""
    spark = build_session()
    batches = check_extract_files(
        spark, arguments.source, arguments.target, arguments.tables
    )
    _show_all(batches.orderBy("table_name", "batch"))
    faults = read_saved_faults(spark, arguments.target)
    if faulty_files := faults.select("path").distinct().count():
        faults.select("path", "description").orderBy("path").show(
            arguments.rows, truncate=False
        )
        raise SchemaError(f"faulty files: {faulty_files}")


def _compare(arguments: argparse.Namespace) -> None:
    """Save what changed since an earlier extract, and show the statements that it concerns most."""
    spark = build_session()
    changes = compare_extracts(
        spark, arguments.earlier, arguments.source, arguments.target
    )
    most_first = (changes["added_rows"] + changes["removed_rows"]).desc()
    changes.orderBy(most_first, "table_name", "statement_id").show(
        arguments.rows, truncate=False
    )


def _close(arguments: argparse.Namespace) -> None:
    """Save the three reports of a month-end close, and show their control totals."""
    params = _build_params(arguments)
    totals = plans.month_end_close(
        build_session(), arguments.source, params, arguments.target
    )
    _show_all(totals.orderBy("report", "company_id"))


def _run(arguments: argparse.Namespace) -> None:
    """Run any job, save its result if there is a target, and show its first rows."""
    job = JOBS[arguments.job]
    params = _build_params(arguments)
    spark = build_session()
    result = _call_with_accepted_args(
        job,
        spark=spark,
        source=arguments.source,
        folder=arguments.source,
        params=params,
        target=arguments.target,
    )
    if arguments.target and "target" not in inspect.signature(job).parameters:
        table = VersionedTable(spark, arguments.target)
        table.overwrite(result)
        result = table.read()
    result.show(arguments.rows, truncate=False)


def _follow(arguments: argparse.Namespace) -> None:
    """Keep a stored result current from files that land in <feeds>/<table>."""
    job = STREAMS[arguments.stream]
    params = _build_params(arguments)
    spark = build_session()
    accepted = inspect.signature(job).parameters
    if "source" in accepted and not arguments.source:
        raise ValueError(
            f"{arguments.stream} needs --source for the tables that are not fed"
        )
    feeds = {
        table: streaming.read_feed(spark, f"{arguments.feeds}/{table}", table)
        for table in SCHEMAS
        if table in accepted
    }
    stream = _call_with_accepted_args(
        job, source=arguments.source, target=arguments.target, params=params, **feeds
    )
    if arguments.compact:
        stream.compact()
    stream.start(arguments.every).awaitTermination()
    stream.result().show(arguments.rows, truncate=False)


def _extract(arguments: argparse.Namespace) -> None:
    """Copy tables out of a database into a folder of extracts."""
    settings = json.loads(Path(arguments.connection).read_text(encoding="utf-8"))
    tables = {
        name: RemoteTable(**remote) for name, remote in settings.pop("tables").items()
    }
    Database(tables=tables, **settings).copy_to(build_session(), arguments.target)
    print(f"Copied {', '.join(tables)} to {arguments.target}")


def _arrange(arguments: argparse.Namespace) -> None:
    """Copy extracts into the order in which a monthly close reads least."""
    cluster_extracts(build_session(), arguments.source, arguments.target)


def _load_text(arguments: argparse.Namespace) -> None:
    """Load statements from comma-separated files, and count the records that don't parse."""
    multiline = not arguments.single_line
    loaded = load_statement_text(
        build_session(), arguments.text, arguments.target, multiline
    )
    print(f"Accepted {loaded.accepted().count()} records")
    _show_all(loaded.quarantined().groupBy("problem").count())


def _unused_folders(arguments: argparse.Namespace) -> None:
    """List the folders of a stored result that its current version no longer uses."""
    for path in VersionLog(build_session(), arguments.target).unused_folders():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closebook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *folders: str, with_settings: bool = False) -> Any:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=_docstring_summary(run), description=_docstring_summary(run)
        )
        sub.set_defaults(command=run)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if with_settings:
            group = sub.add_argument_group("settings of the close")
            for setting, options in _PARAM_OPTIONS.items():
                group.add_argument(f"--{setting.replace('_', '-')}", **options)
        return sub

    command(_list)
    check = command(_check, "source", "target")
    check.add_argument(
        "--tables", nargs="+", choices=SCHEMAS, default=CLOSE_TABLES, metavar="NAME"
    )
    compare = command(_compare, "earlier", "source", "target")
    command(_close, "source", "target", with_settings=True)
    run = command(_run, "source", with_settings=True)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` shows"
    )
    run.add_argument("--target", metavar="FOLDER")
    follow = command(_follow, "feeds", "target", with_settings=True)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument("--source", metavar="FOLDER")
    follow.add_argument(
        "--every", help="keep running, with a batch every '5 minutes', say"
    )
    follow.add_argument(
        "--compact", action="store_true", help="fold earlier batches first"
    )
    for previewing in (check, compare, run, follow):
        previewing.add_argument(
            "--rows", type=int, default=30, help="rows to show (30)"
        )
    extract = command(_extract, "target")
    extract.add_argument(
        "--connection", required=True, metavar="FILE", help="settings, as JSON"
    )
    command(_arrange, "source", "target")
    load = command(_load_text, "text", "target")
    load.add_argument("--single-line", action="store_true", help="no field spans lines")
    command(_unused_folders, "target")
    return parser


def _build_params(arguments: argparse.Namespace) -> CloseParams:
    given = {
        name: value
        for name in _PARAM_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    return CloseParams.for_period(**{"period": DEFAULTS.period} | given)


def _call_with_accepted_args(job: Callable, **offered: Any) -> Any:
    """Call `job` with those of the `offered` arguments that it takes."""
    accepted = inspect.signature(job).parameters
    return job(**{name: value for name, value in offered.items() if name in accepted})


def _docstring_summary(documented: object) -> str:
    return inspect.getdoc(documented).splitlines()[0]


def _show_all(totals: DataFrame) -> None:
    with cached(totals):
        totals.show(totals.count(), truncate=False)
