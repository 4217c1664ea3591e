"""Command-line interface. Any interrupted command can be rerun to complete its work.

Commands fail if the existing output was produced from different inputs or parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from difflib import get_close_matches
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from keymend.plans.addresses.linking import link_with_map_server
from keymend.plans.directory.entries import BASE_DN, MAIL_DOMAIN
from keymend.plans.directory.views import define_people_view, define_position_view
from keymend.plans.groups.membership import get_groups_for_users
from keymend.plans.ledger.correction import LedgerLocations, correct_ledger
from keymend.plans.ledger.crosswalk import load_crosswalk, read_raw_crosswalk
from keymend.plans.ledger.undo import restore
from keymend.plans.logins.catalog import SYSTEM_DATABASES
from keymend.plans.logins.database_users import relink_orphans
from keymend.plans.logins.moving import publish_migration
from keymend.plans.logins.scripts import export_scripts
from keymend.registry import Query, all_queries
from keymend.session import build_session
from keymend.sources.jobs import Job
from keymend.sources.remote import Remote
from keymend.sources.schemas import SCHEMAS
from keymend.sources.tables import read_table
from keymend.sources.workspace import temporary_tables
from keymend.streaming.runner import Target


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "run":
        args.parameters = _parse_parameters(args.query, args.set)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("keymend").setLevel(logging.INFO)
    # Persistent views need a metastore: the configured one, or a local one in the working directory.
    settings = (
        {"spark.sql.catalogImplementation": "hive"}
        if args.command == "publish-views"
        else {}
    )
    spark = build_session(f"keymend {args.command}", settings=settings)
    try:
        with temporary_tables(spark):
            args.action(spark, args)
    except FileExistsError as exc:
        raise SystemExit(str(exc)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keymend", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")

    def add_command(
        name: str, action, *required: str, has_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*required, "output") if has_output else required:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    run_parser = add_command("run", _run, "extracts")
    run_parser.add_argument("query", type=_batch_query, help='a name from "list"')
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )

    stream_parser = add_command("stream", _stream, "extracts")
    stream_parser.add_argument(
        "query",
        choices=[
            n for n, q in all_queries().items() if _accepts_parameter(q, "target")
        ],
    )
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream_parser.add_argument(
        "--snapshot", help="when the stream stops, publish its result here"
    )

    add_command(
        "correct-ledger", _correct_ledger, "crosswalk", "headers", "lines", "assets"
    )
    add_command("undo-correction", _undo_correction, "correction")
    add_command("load-crosswalk", _load_crosswalk, "csv", "table")

    link_parser = add_command(
        "link-addresses", _link, "url", "map-table", "staging-table", "roads", "civic"
    )
    link_parser.add_argument(
        "--options-file", type=Path, help="JDBC options, one key=value on each line"
    )
    link_parser.add_argument("--connections", type=int, default=Remote.connections)

    groups_parser = add_command("user-groups", _user_groups, "entries")
    groups_parser.add_argument("--base", default=BASE_DN)
    groups_parser.add_argument(
        "--account", action="append", help="may be repeated; default: everybody"
    )

    export_parser = add_command("export-logins", _export_logins, "servers", "catalog")
    export_parser.add_argument("--login", help="script only the login of this name")

    relink_parser = add_command("relink-users", _relink_users, "users", "catalog")
    relink_parser.add_argument(
        "--skip", nargs="*", default=SYSTEM_DATABASES, metavar="DATABASE"
    )

    add_command("migrate-servers", _migrate_servers, "servers", "catalog", "users")

    views_parser = add_command(
        "publish-views", _publish_views, "entries", "positions", has_output=False
    )
    for view_option in ("--people-view", "--position-view"):
        views_parser.add_argument(
            view_option, required=True, type=_qualified_name, metavar="DATABASE.NAME"
        )
    views_parser.add_argument("--base", default=BASE_DN)
    views_parser.add_argument("--mail-domain", default=MAIL_DOMAIN)
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a directory of extracts and publish its result or, for a job, all its tables."""
    if _accepts_parameter(args.query, "output"):
        args.query(spark, args.extracts, output=args.output, **args.parameters)
        return
    job = Job(
        spark,
        args.query.__name__,
        args.output,
        [f"{args.extracts}/"],
        parameters=args.parameters,
    )
    if not job.is_done():
        job.publish(args.query(spark, args.extracts, **args.parameters))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming query over a directory of extracts."""
    result = all_queries()[args.query](
        spark, args.extracts, Target(args.output, args.every)
    )
    if args.snapshot:
        Job(spark, args.query, args.snapshot, [f"{args.extracts}/"]).publish(result)


def _correct_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remap headers, distribution lines and asset lines to their new accounts."""
    inputs = LedgerLocations(args.crosswalk, args.headers, args.lines, args.assets)
    correct_ledger(spark, inputs, args.output)


def _undo_correction(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the original lines from the output folder of ledger_remap_rollback."""
    restore(spark, args.correction, args.output)


def _load_crosswalk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a manually entered crosswalk into a catalog table."""
    load_crosswalk(read_raw_crosswalk(spark, args.csv), args.table, args.output)


def _link(spark: SparkSession, args: argparse.Namespace) -> None:
    """Link local roads and addresses to the map table in a remote database."""
    lines = args.options_file.read_text().splitlines() if args.options_file else []
    server = Remote(
        args.url,
        _parse_key_value_pairs([line for line in lines if line.strip()]),
        args.connections,
    )
    tables = args.map_table, args.staging_table, args.roads, args.civic
    link_with_map_server(spark, server, *tables, args.output)


def _user_groups(spark: SparkSession, args: argparse.Namespace) -> None:
    """List direct and nested group memberships for some or all users."""
    parameters = {"base": args.base, "accounts": args.account}
    job = Job(spark, "user_groups", args.output, [args.entries], parameters=parameters)
    entries = read_table(spark, args.entries, SCHEMAS["directory_entries"])
    job.publish(get_groups_for_users(entries, args.base, args.account))


def _export_logins(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each server's login migration script."""
    export_scripts(spark, args.servers, args.catalog, args.output, args.login)


def _relink_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relink orphaned database users to SQL logins with matching names."""
    relink_orphans(spark, args.users, args.catalog, args.output, args.skip)


def _migrate_servers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate each server's logins and database users to its target server."""
    publish_migration(spark, args.servers, args.catalog, args.users, args.output)


def _publish_views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or replace the people and position views in the catalog."""
    define_people_view(
        spark, args.entries, args.base, args.mail_domain, args.people_view
    )
    define_position_view(spark, args.positions, args.people_view, args.position_view)


def _qualified_name(name: str) -> str:
    if "." not in name:
        raise argparse.ArgumentTypeError(
            f"{name} names no database, so the view would end with the command"
        )
    return name


def _batch_query(name: str) -> Query:
    queries = {
        name: query
        for name, query in all_queries().items()
        if not _accepts_parameter(query, "target")
    }
    if name not in queries:
        suggestions = ", ".join(get_close_matches(name, queries, cutoff=0))
        raise argparse.ArgumentTypeError(
            f"{name} is no batch query; the closest are {suggestions}"
        )
    return queries[name]


def _accepts_parameter(query: Query, parameter: str) -> bool:
    return parameter in inspect.signature(query).parameters


def _parse_parameters(query: Query, settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` settings using the query's parameter type annotations."""
    parameter_types = {
        name: parameter.annotation
        for name, parameter in inspect.signature(query).parameters.items()
        if name not in ("spark", "folder", "output")
    }
    parsed: dict[str, Any] = {}
    for name, text in _parse_key_value_pairs(settings).items():
        if name not in parameter_types:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}, only {list(parameter_types)}"
            )
        try:
            parsed[name] = _parse_value(text, parameter_types[name])
        except ValueError as exc:
            raise SystemExit(f"bad value for {name}: {exc}") from None
    return parsed


def _parse_value(text: str, target_type: Any) -> Any:
    if target_type in (Sequence[str], Sequence[str] | None):
        return text.split(",")
    if target_type is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"{text} is neither true nor false")
        return text.lower() == "true"
    return {int: int, float: float, date: date.fromisoformat}.get(target_type, str)(
        text
    )


def _parse_key_value_pairs(settings: Sequence[str]) -> dict[str, str]:
    if not all("=" in setting for setting in settings):
        raise SystemExit("settings are written as name=value")
    return dict(setting.split("=", 1) for setting in settings)
