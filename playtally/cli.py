"""Run a job from an input folder to an output folder."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally import queries
from playtally.functions.draws import DEFAULT_SEED
from playtally.models import churn
from playtally.models.features import build_modelling_table
from playtally.operators.games import dim_games
from playtally.operators.players import compute_player_totals
from playtally.plans import (
    analysis,
    figures,
    history,
    incremental,
    ingest,
    refresh,
    warehouse,
)
from playtally.plans.backfill import run_backfill
from playtally.plans.catalog_updates import run_catalog_update
from playtally.plans.cleaning import run_cleaning
from playtally.plans.model_refresh import ChurnModelRegistry
from playtally.plans.restatement import restate_daily_report
from playtally.session import build_session
from playtally.sources import replies
from playtally.sources.inputs import read_catalogs, read_input, scan_events
from playtally.sources.scratch import store_parquet
from playtally.sources.warehouse import Warehouse
from playtally.streaming import loading, players, reports
from playtally.streaming.job import stream_input, stream_upload_folder

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

STREAMS = {
    "event-files": loading.EventFileLoader,
    "session-facts": loading.LiveSessionFact,
    "daily-active": reports.LiveDailyActivity,
    "hourly-revenue": reports.LiveHourlyRevenue,
    "trending-games": reports.TrendingGames,
    "experiment-monitor": reports.ExperimentMonitor,
    "player-state": players.LivePlayerProfiles,
    "play-visits": players.LiveVisits,
    "inactivity-alerts": players.InactivityAlerts,
    "churn-scoring": players.LiveChurnScores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    result = args.run(spark, args)
    if result is not None:
        result.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=30, help="how many result rows to print"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; it overrides this package's defaults",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, with_io_dirs: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if with_io_dirs:
            command.add_argument("input", help="the folder to read")
            command.add_argument("output", help="the folder to write")
        return command

    add_command("ingest", _ingest).add_argument(
        "--keep-catalogs", action="store_true", help="replace only the event log"
    )
    add_command("uploads", _uploads)
    add_command("clean", _clean)
    add_command("warehouse", _warehouse)
    add_command("backfill", _backfill)
    command = add_command("analysis", _analysis)
    command.add_argument(
        "--no-trial-effect", action="store_true", help="run an A/A test"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    command.add_argument(
        "--only", nargs="+", choices=analysis.ANALYSES, default=analysis.ANALYSES
    )
    add_command("figures", _figures)
    add_command("headlines", _headlines)
    command = add_command("refresh", _refresh)
    command.add_argument(
        "--run-id", required=True, help="repeat an id to resume that run"
    )
    command.add_argument("--until", choices=refresh.STAGES, default="figures")
    add_command("readout", _readout)
    add_command("restate", _restate)
    add_command("update-catalogs", _update_catalogs)
    add_command("price-history", _price_history)
    for command in (
        add_command("load-batch", _load_batch),
        add_command("player-history", _player_history),
    ):
        command.add_argument(
            "--batch", type=int, required=True, help="its number, counted from 0"
        )
    add_command("train-model", _train_model)
    add_command("refresh-model", _refresh_model).add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="use what had arrived by then",
    )
    command = add_command("stream", _stream)
    command.add_argument(
        "--job", choices=STREAMS, required=True, metavar="JOB", help="see below"
    )
    _add_choices_to_help(command, STREAMS)
    command.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    command.add_argument("--model", help="churn-scoring: the saved model file")
    command.add_argument(
        "--csv", action="store_true", help="event-files: input holds the uploads"
    )
    command = add_command("query", _query, with_io_dirs=False)
    command.add_argument(
        "name", choices=queries.discover_queries(), metavar="name", help="see below"
    )
    _add_choices_to_help(command, queries.discover_queries())
    command.add_argument("input", help="the folder of input tables")
    command.add_argument(
        "--save", help="a folder to store the whole result in, as Parquet"
    )
    command = add_command("sql", _sql, with_io_dirs=False)
    command.add_argument("warehouse", help="the warehouse folder")
    command.add_argument("text", help="a query over its four tables")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_choices_to_help(
    command: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = {
        name: choice.__doc__.splitlines()[0] for name, choice in choices.items()
    }
    command.epilog = "\n".join(
        f"{name:30}{summary}" for name, summary in summaries.items()
    )


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest landed API responses and the event log into the raw CSV datasets."""
    return ingest.run_ingest(spark, args.input, args.output, not args.keep_catalogs)


def _uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load uploaded CSV event files and quarantine invalid lines."""
    quarantine_df = ingest.load_event_files(spark, args.input, args.output).quarantine
    return quarantine_df.groupBy("reason").count()


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Write a clean event log and quarantine events of unknown type."""
    run_cleaning(spark, args.input, args.output)


def _warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build, validate and export the star schema."""
    return warehouse.run_warehouse(spark, args.input, args.output)


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the warehouse with new CSV uploads. The first run builds it from the event log."""
    return run_backfill(spark, args.input, args.output).orderBy("date")


def _analysis(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a warehouse's reports, A/B test, churn scores and segments."""
    return analysis.run_analysis(
        spark, args.input, args.output, not args.no_trial_effect, args.seed, args.only
    )


def _figures(spark: SparkSession, args: Arguments) -> DataFrame:
    """Derive the dashboard's figures from the result tables."""
    return figures.run_figures(spark, args.input, args.output)


def _headlines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Derive the report's headline metrics from the result tables."""
    return figures.run_headlines(spark, args.input, args.output)


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run warehouse, analysis and figures in one resumable run."""
    return refresh.run_refresh(spark, args.input, args.output, args.run_id, args.until)


def _readout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run significance tests for every recorded experiment."""
    return analysis.run_experiment_readout(spark, args.input, args.output)


def _restate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restate the stored daily report to include late-arriving events."""
    return restate_daily_report(scan_events(spark, args.input), args.output)


def _update_catalogs(spark: SparkSession, args: Arguments) -> None:
    """Merge landed API responses into both stored catalogs."""
    for service in replies.SERVICES:
        run_catalog_update(spark, service, args.input, args.output)


def _load_batch(spark: SparkSession, args: Arguments) -> None:
    """Merge one batch of events into the fact table, player table and activity sketches."""
    incremental.run_batch_load(spark, args.input, args.output, args.batch)


def _player_history(spark: SparkSession, args: Arguments) -> None:
    """Merge one batch of events into the SCD Type 2 history of player type and region."""
    history.PlayerHistoryLoader(spark, args.output).load(
        args.batch, scan_events(spark, args.input)
    )


def _price_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Derive each app's price periods from store API responses and measure activity per period."""
    return history.run_price_history(spark, args.input, args.output)


def _train_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit the churn model on all players, and save it as model.json."""
    model = churn.fit_final_model(build_modelling_table(scan_events(spark, args.input)))
    churn.save_model(spark, model, f"{args.output}/model.json")
    return churn.model_terms(spark, model)


def _refresh_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain the churn model, check for drift, and promote it if it is better."""
    events = scan_events(spark, args.input).filter(incremental.arrived_by(args.as_of))
    registry = ChurnModelRegistry(spark, args.output)
    registry.refresh(compute_player_totals(events), args.as_of)
    return registry.history()


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start or resume a streaming job."""
    static_inputs = []
    if args.job == "session-facts":
        static_inputs = [dim_games(*read_catalogs(spark, args.input))]
    elif args.job == "experiment-monitor":
        static_inputs = [read_input(spark, args.input, "experiment_assignments")]
    elif args.job == "churn-scoring":
        static_inputs = [
            churn.load_model(spark, args.model or f"{args.output}/model.json")
        ]
    job = STREAMS[args.job](spark, args.output, *static_inputs)

    if args.job != "event-files":
        source = stream_input(spark, args.input, "player_events")
    elif args.csv:
        source = stream_upload_folder(spark, args.input)
    else:
        source = stream_input(spark, args.input, "event_files")
    job.start(source, args.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the named queries."""
    result = queries.discover_queries()[args.name](spark, args.input)
    return store_parquet(result, f"{args.save}/{args.name}") if args.save else result


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a read-only SQL query against a stored warehouse."""
    return Warehouse(spark, args.warehouse).query(args.text)
