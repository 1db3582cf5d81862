"""Run any job from the command line. Job parameters with simple types are exposed as options."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from samplelink import jobs
from samplelink.schemas import SOURCE_SCHEMAS
from samplelink.session import build_session
from samplelink.sources.lab_files import SAMPLE_HEADERS, FileRules, Headers
from samplelink.sources.tables import JdbcSource, FolderSource, InboxSource, Source
from samplelink.study import LAYOUTS, DEFAULT_STUDY, SheetLayout

DATABASE_TABLES = ("captures", "captures_2012")

# Read credentials from the environment, since command-line arguments are visible to other users.
LOGIN_VARIABLES = {"user": "SAMPLELINK_DB_USER", "password": "SAMPLELINK_DB_PASSWORD"}

OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.annotation in OPTION_TYPES
    }


def _has_parameter(job: Callable, name: str) -> bool:
    return name in inspect.signature(job).parameters


def _make_key_value_parser(
    choices: Collection[str],
) -> Callable[[str], tuple[str, str]]:
    """Return a parser for ``NAME=VALUE`` arguments whose name must be one of ``choices``."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator or key not in choices:
            raise argparse.ArgumentTypeError(
                f"expected NAME=VALUE for {', '.join(choices)}"
            )
        return key, value

    return parse_key_value


def _add_key_value_option(
    parser: argparse.ArgumentParser,
    flag: str,
    metavar: str,
    choices: Collection[str],
    help_text: str,
) -> None:
    parser.add_argument(
        flag,
        type=_make_key_value_parser(choices),
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--source", default=".", help="folder of the source tables")
    parser.add_argument(
        "--format", default="parquet", help="their format: parquet, orc or csv"
    )
    parser.add_argument(
        "--database", metavar="JDBC_URL", help="read the capture tables from here"
    )
    columns = [
        f"{table}.{name}"
        for table in DATABASE_TABLES
        for name in SOURCE_SCHEMAS[table].names
    ]
    _add_key_value_option(
        parser, "--relation", "TABLE=NAME", DATABASE_TABLES, "its name in the database"
    )
    _add_key_value_option(
        parser, "--column", "TABLE.COLUMN=NAME", columns, "its name in the database"
    )
    parser.add_argument(
        "--result", help="new folder to keep the returned rows in, as Parquet"
    )
    parser.set_defaults(inbox=None, file_pattern=[], sheet=[], header=[])
    return parser


def _add_file_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--inbox", help="read the lab files from this folder of raw files"
    )
    layout_names = [layout.name for layout in LAYOUTS]
    if _has_parameter(job, "headers"):
        _add_key_value_option(
            parser, "--header", "COLUMN=HEADER", SAMPLE_HEADERS, "the lab's own header"
        )
    elif any(_has_parameter(job, name) for name in ("study", "layouts", "layout")):
        layout_columns = [
            f"{name}.{column}" for name in layout_names for column in SAMPLE_HEADERS
        ]
        _add_key_value_option(
            parser,
            "--sheet",
            "LAYOUT=NAME",
            layout_names,
            "the sheet to read in workbooks",
        )
        _add_key_value_option(
            parser,
            "--header",
            "LAYOUT.COLUMN=HEADER",
            layout_columns,
            "the lab's own header",
        )
        if not _has_parameter(job, "name_part"):
            _add_key_value_option(
                parser,
                "--file-pattern",
                "LAYOUT=REGEX",
                layout_names,
                "how file names start",
            )


def build_parser() -> argparse.ArgumentParser:
    common_parser = _build_common_parser()
    parser = argparse.ArgumentParser(prog="samplelink", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.split("\n")[0],
            description=description,
        )
        for option in _get_job_options(job).values():
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag, default=option.default, **OPTION_TYPES[option.annotation]
            )
        if _has_parameter(job, "study"):
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="stop on a link that is not unique",
            )
        if job in jobs.RAW_FILE_JOBS:
            _add_file_options(subparser, job)
    return parser


def _filter_by_prefix(
    prefix: str, pairs: Sequence[tuple[str, str]]
) -> list[tuple[str, str]]:
    return [
        (key.removeprefix(prefix), value)
        for key, value in pairs
        if key.startswith(prefix)
    ]


def _group_headers(pairs: Sequence[tuple[str, str]]) -> Headers:
    return {
        column: [header for key, header in pairs if key == column]
        for column, _ in pairs
    }


def _apply_file_overrides(layout: SheetLayout, args: argparse.Namespace) -> SheetLayout:
    file_rules = FileRules(
        dict(args.file_pattern).get(layout.name, layout.files.name_pattern),
        dict(args.sheet).get(layout.name, layout.files.sheet_name),
        _group_headers(_filter_by_prefix(f"{layout.name}.", args.header)),
    )
    return replace(layout, files=file_rules)


def _source(args: argparse.Namespace) -> Source:
    source = dict.fromkeys(SOURCE_SCHEMAS, FolderSource(args.source, args.format))
    if args.database:
        credentials = {
            key: os.environ[env_var]
            for key, env_var in LOGIN_VARIABLES.items()
            if env_var in os.environ
        }
        column_mappings = {
            table: dict(_filter_by_prefix(f"{table}.", args.column))
            for table in DATABASE_TABLES
        }
        jdbc_source = JdbcSource(
            args.database, dict(args.relation), credentials, columns=column_mappings
        )
        source |= dict.fromkeys(DATABASE_TABLES, jdbc_source)
    if args.inbox:
        source["lab_files"] = InboxSource(args.inbox)
    return source


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    kwargs = {name: getattr(args, name) for name in _get_job_options(job)}
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    layouts = tuple(
        _apply_file_overrides(layout, args)
        for layout in defaults.get("layouts", LAYOUTS)
    )
    if "study" in defaults:
        kwargs["study"] = replace(DEFAULT_STUDY, layouts=layouts, strict=args.strict)
    if "layouts" in defaults:
        kwargs["layouts"] = layouts
    if "layout" in defaults:
        kwargs["layout"] = _apply_file_overrides(defaults["layout"], args)
    if "headers" in defaults:
        kwargs["headers"] = _group_headers(args.header)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if (args.relation or args.column) and not args.database:
        parser.error("--relation and --column need --database")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("samplelink").setLevel(logging.INFO)
    job = getattr(jobs, args.job)
    result_df = job(build_session(), _source(args), **_build_job_kwargs(job, args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
