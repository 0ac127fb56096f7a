"""Command-line interface. Each command runs one job and prints its results as JSON.

The exit status is 1 if a quality check failed, so that a scheduler can block downstream jobs.
"""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from decimal import Decimal
from inspect import getdoc, getmembers, isfunction, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from giftledger.operators.cleaning import ACCENTED_PARTY_RULES
from giftledger.operators.reports import CURRENT_YEARS
from giftledger.plans import (
    cap_status,
    compliance,
    exports,
    gold,
    ingest,
    maintenance,
    merges,
    named_rebuild,
    new_filings,
    publishing,
    silver,
)
from giftledger.plans.rebuild import MASKING, STAGES, RebuildPipeline
from giftledger.plans.run import ChecksFailedError, JobResult, JobRun
from giftledger.queries import compliance as compliance_queries
from giftledger.queries import dashboard, filings, jobs, models, quality, totals
from giftledger.rules import CapRules, FederalRules
from giftledger.schemas import INGESTED_AT
from giftledger.session import get_session
from giftledger.sources import tables
from giftledger.sources.catalog import CONTRIBUTIONS, RAW_CONTRIBUTIONS
from giftledger.sources.landing import SOURCE_ENCODING
from giftledger.sources.named import Schema
from giftledger.sources.warehouse import Warehouse
from giftledger.star import Star
from giftledger.streaming.alerts import stream_cap_alerts
from giftledger.streaming.batches import read_stream
from giftledger.streaming.ingest import (
    MAX_BATCH_BYTES,
    stream_bronze,
    stream_contributions,
)
from giftledger.streaming.totals import stream_party_totals, stream_weekly_receipts

Command = Callable[[SparkSession, Namespace], JobResult]

QUERIES = {
    name: function
    for module in (
        filings,
        totals,
        compliance_queries,
        dashboard,
        quality,
        models,
        jobs,
    )
    for name, function in getmembers(module, isfunction)
    if list(signature(function).parameters) == ["spark", "data_dir"]
}


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def amount(text: str) -> Decimal:
    """Parse a monetary amount as an exact decimal."""
    try:
        return Decimal(text)
    except ArithmeticError as error:
        raise ValueError(text) from error


def party_rules(path: str) -> list[tuple[list[str], str]]:
    """Load party rules from a JSON array of objects with a ``contains`` list and a ``label``."""
    try:
        raw_rules = json.loads(Path(path).read_text(encoding="utf-8"))
        rules = [(rule["contains"], rule["label"]) for rule in raw_rules]
    except (OSError, KeyError) as error:
        raise ValueError(path) from error
    if not all(substrings and isinstance(substrings, list) for substrings, _ in rules):
        raise ValueError(path)
    return rules


_LOCATIONS = {
    "--source": "the all-years CSV file, or a folder of them",
    "--landing": "the folder of delivered CSV files",
    "--bronze": "the folder of the bronze table",
    "--silver": "the folder of the star",
    "--gold": "the folder of the gold tables",
    "--warehouse": "the root folder of all layers",
    "--data": "the folder of the tables to read",
    "--target": "the folder to write",
    "--log": "the path of the quality log",
    "--checkpoint": "the folder that records the stream's progress",
}
_OPTIONS = {
    name: {"required": True, "help": text} for name, text in _LOCATIONS.items()
} | {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "see the list below",
    },
    "table": {"choices": sorted(exports.EXPORTABLE)},
    "--output": {
        "help": "store the result at this path instead of showing its first rows"
    },
    "--encoding": {
        "default": SOURCE_ENCODING,
        "help": "of the CSV files (default: %(default)s)",
    },
    "--warn-only": {
        "action": "store_true",
        "help": "log failed checks, but do not fail",
    },
    "--fold-accents": {
        "action": "store_true",
        "help": "keep the base letters of accents",
    },
    "--privileged": {"action": "store_true", "help": "publish without masks"},
    "--restart": {
        "action": "store_true",
        "help": "start from nothing instead of continuing",
    },
    "--stage": {"choices": (*STAGES, MASKING), "help": "run only this stage"},
    "--masked-target": {"help": "also publish masked donor tables to this folder"},
    "--years": {
        "type": int,
        "nargs": "+",
        "help": "the fiscal years to select (default: all)",
    },
    "--since": {
        "type": utc_time,
        "help": "take the rows loaded from this time on (default: all)",
    },
    "--interval": {
        "help": "keep running at this interval instead of stopping when caught up"
    },
    "--compared-years": {"type": int, "nargs": "+", "default": CURRENT_YEARS},
    "--files": {
        "nargs": "+",
        "help": "load only these paths within the landing folder",
    },
    "--party-rules": {
        "type": party_rules,
        "default": ACCENTED_PARTY_RULES,
        "help": "a JSON file",
    },
    "--max-batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "default: %(default)s",
    },
    "--schemas": {
        "required": True,
        "nargs": 4,
        "metavar": ("BRONZE", "SILVER", "GOLD", "OPS"),
    },
}
_CHECK_OPTIONS = ("--log", "--warn-only")
_STREAM_OPTIONS = ("--checkpoint", "--interval")

# argparse settings for each threshold type.
_RULE_OPTIONS = {
    Decimal: {"type": amount},
    int: {"type": int},
    str: {},
    tuple: {"nargs": "+"},
    bool: {"action": "store_true"},
}

_COMMANDS: dict[str, tuple[Command, Sequence[str], type | None]] = {}


def _command(
    name: str, *options: str, rules: type | None = None
) -> Callable[[Command], Command]:
    """Register a command. Each field of ``rules`` becomes an option, parsed into ``args.rules``."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options, rules
        return handler

    return register


def _create_run(spark: SparkSession, args: Namespace) -> JobRun:
    return JobRun(spark, args.log, fail_on_checks=not args.warn_only)


def _filter_ingested_since(df: DataFrame, args: Namespace) -> DataFrame:
    return df.filter(col(INGESTED_AT) >= args.since) if args.since else df


def _await_stream(query: StreamingQuery) -> JobResult:
    query.awaitTermination()
    return JobResult()


def _gift_stream_arguments(spark: SparkSession, args: Namespace) -> tuple:
    contributions_df = read_stream(
        spark, CONTRIBUTIONS, CONTRIBUTIONS.path(args.silver)
    )
    return (
        Star.read(spark, args.silver),
        contributions_df,
        args.gold,
        args.checkpoint,
        args.interval,
    )


@_command("split", "--source", "--target", "--encoding")
def _split(spark: SparkSession, args: Namespace) -> JobResult:
    """Split the source CSV by fiscal year, rescuing records without a valid date."""
    result = ingest.split_by_year(spark, args.source, args.target, args.encoding)
    return JobResult(metrics=dict(sorted(result.tables["manifest"].collect())))


@_command("ingest", "--landing", "--files", "--bronze", "--encoding", *_CHECK_OPTIONS)
def _ingest(spark: SparkSession, args: Namespace) -> JobResult:
    """Overwrite the bronze table from the landing files."""
    sources = (
        [f"{args.landing}/{name}" for name in args.files]
        if args.files
        else args.landing
    )
    return ingest.ingest_bronze(
        _create_run(spark, args), sources, args.bronze, args.encoding
    )


@_command("transform", "--bronze", "--silver", *_CHECK_OPTIONS)
def _transform(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild the star schema from the bronze table."""
    return silver.transform_silver(_create_run(spark, args), args.bronze, args.silver)


@_command("clean-donors", "--silver", "--fold-accents", *_CHECK_OPTIONS)
def _clean_donors(spark: SparkSession, args: Namespace) -> JobResult:
    """Normalize the stored donors' names and postal codes."""
    return silver.clean_contributors(
        _create_run(spark, args), args.silver, args.fold_accents
    )


@_command("validate", "--silver", *_CHECK_OPTIONS)
def _validate(spark: SparkSession, args: Namespace) -> JobResult:
    """Validate the star schema's row counts, primary keys and foreign keys."""
    return silver.validate_star(_create_run(spark, args), Star.read(spark, args.silver))


@_command("check-nulls", "--silver", *_CHECK_OPTIONS)
def _check_nulls(spark: SparkSession, args: Namespace) -> JobResult:
    """Check the fact table for contributions with a null recipient, date or amount."""
    return silver.check_fact_nulls(
        _create_run(spark, args), CONTRIBUTIONS.read(spark, args.silver)
    )


@_command("aggregate", "--silver", "--gold", *_CHECK_OPTIONS)
def _aggregate(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild the five gold aggregates."""
    return gold.aggregate_gold(
        _create_run(spark, args), Star.read(spark, args.silver), args.gold
    )


@_command("compliance", "--silver", "--gold", *_CHECK_OPTIONS, rules=CapRules)
def _compliance(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild the compliance flags and the disclosure list."""
    star = Star.read(spark, args.silver)
    return compliance.apply_compliance_rules(
        _create_run(spark, args), star, args.gold, args.rules
    )


@_command(
    "rebuild",
    "--landing",
    "--warehouse",
    "--stage",
    "--restart",
    "--masked-target",
    "--encoding",
    "--warn-only",
    rules=CapRules,
)
def _rebuild(spark: SparkSession, args: Namespace) -> JobResult:
    """Run the full pipeline from the landing files, resuming an unfinished rebuild."""
    pipeline = RebuildPipeline(
        spark,
        args.landing,
        Warehouse(args.warehouse),
        rules=args.rules,
        fail_on_checks=not args.warn_only,
        encoding=args.encoding,
        masked_target=args.masked_target,
    )
    if args.stage:
        return pipeline.run_stage(args.stage)
    results = pipeline.run(resume=not args.restart)
    return JobResult(
        outcomes=[
            outcome for result in results.values() for outcome in result.outcomes
        ],
        metrics={stage: result.metrics for stage, result in results.items()},
    )


@_command("rebuild-named", "--schemas", "--warn-only", rules=CapRules)
def _rebuild_named(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild the silver and gold tables from bronze, using catalog table names."""
    layers = named_rebuild.LayerSchemas._make(
        Schema.open(spark, name) for name in args.schemas
    )
    result = named_rebuild.rebuild_named(
        layers, args.rules, fail_on_checks=not args.warn_only
    )
    reconciliation_rows = result.tables[named_rebuild.RECONCILIATION].collect()
    return replace(
        result, metrics={row.table_name: row.asDict() for row in reconciliation_rows}
    )


@_command(
    "apply-filings",
    "--bronze",
    "--silver",
    "--gold",
    "--since",
    *_CHECK_OPTIONS,
    rules=CapRules,
)
def _apply_filings(spark: SparkSession, args: Namespace) -> JobResult:
    """Apply new bronze rows to the star schema, gold and compliance tables as one batch."""
    batch_df = _filter_ingested_since(RAW_CONTRIBUTIONS.read(spark, args.bronze), args)
    return new_filings.apply_filings(
        _create_run(spark, args), batch_df, args.silver, args.gold, args.rules
    )


@_command("party-history", "--bronze", "--silver", "--party-rules")
def _party_history(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild each recipient's party history across all loads."""
    bronze_df = RAW_CONTRIBUTIONS.read(spark, args.bronze)
    return merges.write_party_history(bronze_df, args.silver, args.party_rules)


@_command(
    "dashboard",
    "--silver",
    "--target",
    "--years",
    "--compared-years",
    rules=FederalRules,
)
def _dashboard(spark: SparkSession, args: Namespace) -> JobResult:
    """Rebuild the dashboard datasets."""
    return publishing.publish_dashboard(
        Star.read(spark, args.silver),
        args.target,
        args.years,
        args.rules,
        args.compared_years,
    )


@_command("publish-donors", "--silver", "--target", "--privileged")
def _publish_donors(spark: SparkSession, args: Namespace) -> JobResult:
    """Publish the donor and top-donor tables with PII masked."""
    return publishing.publish_donors(
        Star.read(spark, args.silver), args.target, args.privileged
    )


@_command("export", "table", "--gold", "--target")
def _export(spark: SparkSession, args: Namespace) -> JobResult:
    """Export a gold table as sorted CSV."""
    return exports.export_csv(spark, args.gold, args.table, args.target)


@_command("repair-encoding", "--silver")
def _repair_encoding(spark: SparkSession, args: Namespace) -> JobResult:
    """Repair mojibake in the stored star schema and report remaining encoding artifacts."""
    return maintenance.repair_stored_encoding(spark, args.silver)


@_command("repair-cities", "--silver")
def _repair_cities(spark: SparkSession, args: Namespace) -> JobResult:
    """Uppercase the stored donors' cities and repair the spellings of Montréal."""
    return maintenance.canonicalize_stored_cities(spark, args.silver)


@_command("repair-parties", "--silver", "--party-rules")
def _repair_parties(spark: SparkSession, args: Namespace) -> JobResult:
    """Replace the stored recipients' corrupted party names with their canonical labels."""
    result = maintenance.canonicalize_stored_parties(
        spark, args.silver, args.party_rules
    )
    return JobResult(metrics=dict(result.tables["parties"].collect()))


@_command("cluster", "--silver")
def _cluster(spark: SparkSession, args: Namespace) -> JobResult:
    """Cluster the stored fact table by received date."""
    return maintenance.cluster_contributions(spark, args.silver)


@_command("merge", "--bronze", "--silver", "--since")
def _merge(spark: SparkSession, args: Namespace) -> JobResult:
    """Upsert the donors, recipients and events of new filings into the stored dimensions."""
    batch_df = _filter_ingested_since(RAW_CONTRIBUTIONS.read(spark, args.bronze), args)
    return merges.merge_dimensions(batch_df, args.silver)


@_command("refresh-gold", "--silver", "--gold", "--since", *_CHECK_OPTIONS)
def _refresh_gold(spark: SparkSession, args: Namespace) -> JobResult:
    """Refresh the gold aggregates for the fiscal years affected by new contributions."""
    star = Star.read(spark, args.silver)
    batch_df = _filter_ingested_since(star.contributions, args)
    return gold.refresh_gold(_create_run(spark, args), star, batch_df, args.gold)


@_command("refresh-cap-status", "--silver", "--gold", "--restart", rules=CapRules)
def _refresh_cap_status(spark: SparkSession, args: Namespace) -> JobResult:
    """Add new contributions to the stored donor-year totals and record status changes."""
    job = cap_status.build_cap_status if args.restart else cap_status.refresh_cap_status
    return job(Star.read(spark, args.silver), args.gold, args.rules)


@_command("stream-bronze", "--landing", "--bronze", "--encoding", *_STREAM_OPTIONS)
def _stream_bronze(spark: SparkSession, args: Namespace) -> JobResult:
    """Append unprocessed landing files to the bronze table."""
    paths = args.landing, args.bronze, args.checkpoint
    return _await_stream(stream_bronze(spark, *paths, args.interval, args.encoding))


@_command(
    "stream-contributions",
    "--bronze",
    "--silver",
    "--max-batch-bytes",
    *_STREAM_OPTIONS,
)
def _stream_contributions(spark: SparkSession, args: Namespace) -> JobResult:
    """Clean and deduplicate new bronze rows and append them to the fact table."""
    bronze_path = RAW_CONTRIBUTIONS.path(args.bronze)
    bronze_df = read_stream(spark, RAW_CONTRIBUTIONS, bronze_path, args.max_batch_bytes)
    return _await_stream(
        stream_contributions(bronze_df, args.silver, args.checkpoint, args.interval)
    )


@_command("stream-party-totals", "--silver", "--gold", *_STREAM_OPTIONS)
def _stream_party_totals(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update the totals per party and fiscal year."""
    return _await_stream(stream_party_totals(*_gift_stream_arguments(spark, args)))


@_command("stream-weekly-receipts", "--silver", "--gold", *_STREAM_OPTIONS)
def _stream_weekly_receipts(spark: SparkSession, args: Namespace) -> JobResult:
    """Incrementally update the receipts per week and party."""
    return _await_stream(stream_weekly_receipts(*_gift_stream_arguments(spark, args)))


@_command("stream-cap-alerts", "--silver", "--gold", *_STREAM_OPTIONS, rules=CapRules)
def _stream_cap_alerts(spark: SparkSession, args: Namespace) -> JobResult:
    """Append an alert for each donor-year that exceeds the cap."""
    return _await_stream(
        stream_cap_alerts(*_gift_stream_arguments(spark, args), rules=args.rules)
    )


@_command("query", "query", "--data", "--output")
def _query(spark: SparkSession, args: Namespace) -> JobResult:
    """Show or store the result of a named query."""
    query = QUERIES[args.query]
    if not args.output:
        query(spark, args.data).show(truncate=40)
        return JobResult()
    tables.validate_overwrite_path(spark, args.output)
    output_df = tables.replace_table(query(spark, args.data), args.output)
    return JobResult(metrics={"rows": output_df.count()})


def _add_thresholds(parser: ArgumentParser, rules: type) -> None:
    group = parser.add_argument_group("thresholds", getdoc(rules))
    for rule in fields(rules):
        group.add_argument(
            f"--{rule.name.replace('_', '-')}",
            default=rule.default,
            help="default: %(default)s",
            **_RULE_OPTIONS[type(rule.default)],
        )


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse a command's options, attaching its ``handler`` and any ``rules``."""
    parser = ArgumentParser(prog="giftledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options, rules) in _COMMANDS.items():
        summary = getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler, rule_set=rules)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if rules:
            _add_thresholds(subparser, rules)
    query_help = (
        f"{name}\n    {getdoc(query)}" for name, query in sorted(QUERIES.items())
    )
    subparsers.choices["query"].epilog = "\n".join(query_help)

    args = parser.parse_args(argv)
    if args.rule_set:
        try:
            args.rules = args.rule_set(
                *(getattr(args, f.name) for f in fields(args.rule_set))
            )
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("giftledger").setLevel(logging.INFO)
    try:
        result = args.handler(get_session(), args)
    except ChecksFailedError as error:
        print(f"checks failed in {error}", file=sys.stderr)
        return 1
    checks = {outcome.title: outcome.status for outcome in result.outcomes}
    if result.metrics or checks:
        print(
            json.dumps(
                {"metrics": result.metrics, "checks": checks}, indent=2, default=str
            )
        )
    return 0
