"""Run the outreach jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carepace.config import (
    DEFAULT_LOOKBACK,
    CampaignRun,
    LateArrivalWindow,
    Safeguards,
    require_time_zone,
    utc_day,
)
from carepace.operators.pacing import (
    DEFAULT_TARGET,
    DEFAULT_WEEK_COUNT,
    build_default_calendar,
)
from carepace.plans import bronze, campaign, reporting
from carepace.plans.campaign import Step, WarehouseStateError
from carepace.plans.sending import SendFeedback
from carepace.queries import all_queries
from carepace.reports.protected import get_pseudonym_secret
from carepace.session import build_session
from carepace.sources import catalog
from carepace.sources.dataset import Dataset
from carepace.sources.landing import LandedFeed, read_landing_folder
from carepace.sources.warehouse import Warehouse

# Exit code for a run halted by a failed data quality check.
EXIT_HALTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carepace").setLevel(logging.INFO)
    try:
        return options.command(
            SparkSession.getActiveSession() or build_session(options.local_cores),
            options,
        )
    except WarehouseStateError as error:
        raise SystemExit(str(error)) from error


def _launch(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(spark, options)
    run = CampaignRun(options.campaign, 1, options.run_time)
    bronze.load_bronze(warehouse, _read_landed_feeds(spark, options))
    calendar = build_default_calendar(
        spark, run.campaign_id, utc_day(run.run_time), options.target, options.weeks
    )
    campaign.launch_campaign(warehouse, calendar, run)
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(spark, options)
    run = CampaignRun(options.campaign, options.week, options.run_time)
    week_updates = _table(spark, options.week_updates, catalog.WEEKS.schema)
    safeguards = _build_safeguards(
        options, recheck=options.recheck, tier_floor=options.high_tier_floor
    )
    completed = campaign.run_campaign(
        warehouse,
        run,
        _read_landed_feeds(spark, options),
        week_updates,
        options.stop_after,
        safeguards,
    )
    return 0 if completed else EXIT_HALTED


def _send_cycle(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_active_warehouse(spark, options)
    run = CampaignRun(options.campaign, options.week, options.run_time)
    landed_feeds = _read_landed_feeds(spark, options)
    feedback = _read_feedback(spark, options)
    completed = campaign.run_campaign(
        warehouse,
        run,
        landed_feeds,
        safeguards=_build_safeguards(options),
        feedback=feedback,
    )
    return 0 if completed else EXIT_HALTED


def _recheck(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = _open_active_warehouse(spark, options)
    landed_feeds = _read_landed_feeds(spark, options)
    feedback = _read_feedback(spark, options)
    passed = campaign.recheck_campaigns(
        warehouse,
        options.run_time,
        feedback,
        landed_feeds,
        safeguards=_build_safeguards(options),
    )
    return 0 if passed else EXIT_HALTED


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    reporting.publish_reports(
        _open_active_warehouse(spark, options), get_pseudonym_secret(spark)
    )
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return 0


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if options.take_over:
        campaign.take_over(
            warehouse,
            Dataset(spark, options.take_over).initial_rows(
                *catalog.BRONZE, *catalog.GOLD
            ),
        )
    campaign.require_no_open_take_over(warehouse)
    return warehouse


def _open_active_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse[catalog.UNIVERSE].exists():
        raise SystemExit(
            f"{options.warehouse} has no patient universe yet; use 'launch' or 'run' first"
        )
    return warehouse


def _table(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path else None


def _read_feedback(spark: SparkSession, options: argparse.Namespace) -> SendFeedback:
    return SendFeedback(
        _table(spark, options.responses, catalog.VENDOR_RESPONSES),
        _table(spark, options.patient_responses, catalog.PATIENT_RESPONSES),
        _table(spark, options.suppressions, catalog.LATE_SUPPRESSIONS),
    )


def _build_safeguards(options: argparse.Namespace, **kwargs) -> Safeguards:
    late_window = options.last_run and LateArrivalWindow(
        options.last_run, timedelta(days=options.look_back_days)
    )
    return Safeguards(options.reject_payloads, late_window, **kwargs)


def _read_landed_feeds(
    spark: SparkSession, options: argparse.Namespace
) -> dict[LandedFeed, DataFrame]:
    return read_landing_folder(spark, options.landing) if options.landing else {}


def _parse_aware_datetime(text: str) -> datetime:
    try:
        return require_time_zone(datetime.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    batch_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    batch_args.add_argument(
        "--run-time",
        required=True,
        type=_parse_aware_datetime,
        help="such as 2026-10-05T08:00:00Z",
    )
    batch_args.add_argument(
        "--landing", help="folder with CSV files under intake/, vip/ and outcomes/"
    )
    campaign_args = argparse.ArgumentParser(add_help=False, parents=[batch_args])
    campaign_args.add_argument("--campaign", required=True, help="campaign id")
    bootstrap_args = argparse.ArgumentParser(add_help=False)
    bootstrap_args.add_argument(
        "--take-over", help="folder of Parquet tables with which a new warehouse starts"
    )

    safeguard_args = argparse.ArgumentParser(add_help=False)
    safeguard_args.add_argument(
        "--reject-payloads",
        action="store_true",
        help="quarantine intake rows with invalid payloads",
    )
    safeguard_args.add_argument(
        "--last-run",
        type=_parse_aware_datetime,
        help="set aside old events that were loaded after this time",
    )
    safeguard_args.add_argument(
        "--look-back-days",
        type=int,
        default=DEFAULT_LOOKBACK.days,
        help="age from which an event is old",
    )
    feedback_args = argparse.ArgumentParser(add_help=False)
    feedback_args.add_argument(
        "--responses",
        required=True,
        help="Parquet table of the vendor's answers by dispatch id",
    )
    feedback_args.add_argument(
        "--patient-responses", help="Parquet table of answers by campaign and patient"
    )
    feedback_args.add_argument(
        "--suppressions", help="Parquet table of patients to hold back"
    )

    parser = argparse.ArgumentParser(prog="carepace", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    launch_parser = subparsers.add_parser(
        "launch",
        parents=[campaign_args, bootstrap_args],
        help="enter a campaign and plan its first week",
    )
    launch_parser.add_argument(
        "--target", type=int, default=DEFAULT_TARGET, help="patients to reach in all"
    )
    launch_parser.add_argument(
        "--weeks", type=int, default=DEFAULT_WEEK_COUNT, help="length of the campaign"
    )
    launch_parser.set_defaults(command=_launch)

    run_parser = subparsers.add_parser(
        "run",
        parents=[campaign_args, bootstrap_args, safeguard_args],
        help="do the weekly run and release its messages",
    )
    run_parser.add_argument("--week", required=True, type=int)
    run_parser.add_argument(
        "--week-updates", help="Parquet rows to merge into the calendar"
    )
    run_parser.add_argument(
        "--stop-after", type=Step, choices=list(Step), default=Step.OUTBOX
    )
    run_parser.add_argument(
        "--recheck",
        action="store_true",
        help="first suppress planned rows that are no longer eligible",
    )
    run_parser.add_argument(
        "--high-tier-floor",
        type=Fraction,
        help="share of the slots kept for the HIGH tier, such as 1/4",
    )
    run_parser.set_defaults(command=_run)

    send_cycle_parser = subparsers.add_parser(
        "send-cycle",
        parents=[campaign_args, feedback_args, safeguard_args],
        help="settle, recheck and refill one week on fresh data",
    )
    send_cycle_parser.add_argument("--week", required=True, type=int)
    send_cycle_parser.set_defaults(command=_send_cycle)

    recheck_parser = subparsers.add_parser(
        "recheck",
        parents=[batch_args, feedback_args, safeguard_args],
        help="withdraw and replace messages of all running campaigns",
    )
    recheck_parser.set_defaults(command=_recheck)

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[warehouse_args],
        help="store the reports and the protected extract",
    )
    publish_parser.set_defaults(command=_publish)

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help=", ".join(all_queries())
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of Parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    query_parser.set_defaults(command=_query)
    return parser
