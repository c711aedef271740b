"""The jobs as commands, for a shell or a scheduler. A failed step ends the command with a non-zero status."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendcast.jobs import (
    appending,
    loading,
    planning,
    refresh,
    scoring,
    setup,
    training,
)
from spendcast.operators.splits import FOLDS
from spendcast.regression.basis import DEGREE
from spendcast.regression.training import R2_THRESHOLD, Gate
from spendcast.session import create_session
from spendcast.sources import tables
from spendcast.sources.csv_folder import read_deliveries
from spendcast.sources.model_store import MODEL_NAME, ModelStore, StoredModel
from spendcast.sources.sql import run_sql
from spendcast.sources.tables import (
    BUDGET_PROPOSALS,
    CAMPAIGN_SPEND,
    MONTHLY_REVENUE,
    SLIDER_MOVES,
    SPEND_OUTCOMES,
)
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.loading import (
    start_file_correction_stream,
    start_folder_polling,
)
from spendcast.streaming.models import (
    start_incremental_training,
    start_continuous_retraining,
    start_model_monitoring,
)
from spendcast.streaming.monthly import (
    start_monthly_spend_stream,
    start_monthly_spend_and_revenue_stream,
)
from spendcast.streaming.planning import (
    start_latest_plans_stream,
    start_live_forecast_stream,
    start_proposal_forecast_stream,
)
from spendcast.streaming.runner import REFRESH_INTERVAL, RETRAINING_INTERVAL

FEEDS = {"spend": loading.SPEND_FEED, "revenue": loading.REVENUE_FEED}


@dataclass(frozen=True)
class Commands:
    """One method per command. Inputs are read from `source`, and everything is written to `target`."""

    options: argparse.Namespace
    source: Warehouse
    target: Warehouse

    def setup(self) -> None:
        """Create or replace the base tables, load both CSV folders and insert the starting budgets."""
        folders = self.options.spend_folder, self.options.revenue_folder
        setup.initialize_base_tables(
            *folders, self.target, database=self.options.database
        ).show(truncate=False)

    def load(self) -> None:
        """Load the new CSV files of a folder."""
        verdicts = loading.load_files(
            self._deliveries(), self._feed(), self.target, strict=self.options.strict
        )
        verdicts.groupBy("status").count().show()

    def check(self) -> None:
        """Write the lines of a folder that would fail the load to the quarantine table."""
        loading.quarantine_bad_lines(self._deliveries(), self._feed(), self.target)
        self.target.read(self._feed().quarantine).groupBy("reason").count().show()

    def append(self) -> None:
        """Append a table's rows to a base table, and quarantine those whose text is too long."""
        into = tables.table_named(self.options.into)
        appending.append_valid_rows(self._table(), into, self.target)
        appending.build_length_report(into, self.target).show(truncate=False)

    def refresh(self) -> None:
        """Rebuild both monthly tables; schedule this every 3 minutes."""
        refresh.refresh_monthly_tables(*self._actuals(), self.target)

    def retrain(self) -> None:
        """Rebuild the monthly features, train, and store the model if it passes; schedule this every 5 minutes."""
        print(
            training.retrain(*self._actuals(), self.target, self._settings()).to_json()
        )

    def train(self) -> None:
        """Train on the labeled rows, and store the model if it passes."""
        print(
            training.train_and_gate(
                self._table(), ModelStore(self.target), self._settings()
            ).to_json()
        )

    def publish(self) -> None:
        """Train on the labeled rows and publish the next version, whatever its scores."""
        store = ModelStore(self.target)
        training.train_and_publish(self._table(), store, self._settings())
        store.listing().filter("is_latest").show(truncate=False)

    def tune(self) -> None:
        """Choose the degree by cross-validation on a table, and publish the winner."""
        options = self.options
        store = ModelStore(self.target)
        report = training.tune_and_publish(
            self._holder(options.table),
            options.table,
            store,
            options.degrees,
            options.folds,
            options.model,
        )
        print(json.dumps(report._asdict()))

    def score(self) -> None:
        """Score a table that has the four spends, and save the result under another name."""
        options, store = self.options, self._store()
        source = self._holder(options.table), options.table
        scoring.score_table(
            *source, self.target, options.into, store, options.model, options.version
        )

    def forecast(self) -> None:
        """Write the forecast of every valid proposal, and set the others aside."""
        forecasts = planning.forecast_proposals(
            self.source.read(BUDGET_PROPOSALS), self._stored().model, self.target
        )
        self.target.overwrite(tables.PROPOSAL_FORECASTS, forecasts)

    def forecast_from_actuals(self) -> None:
        """Run the whole chain from the base tables to a published model and its forecasts."""
        proposals = self.source.read(BUDGET_PROPOSALS)
        planning.forecast_from_actuals(
            *self._actuals(), proposals, self.target, self._settings()
        )

    def save_budgets(self) -> None:
        """Append the saved proposals, with their forecasts, to the warehouse's budget table."""
        planning.save_budgets(
            self.source.read(BUDGET_PROPOSALS), self._stored().model, self.target
        )

    def rescore(self) -> None:
        """After a new model, refresh the saved forecasts and the lookup of all slider settings."""
        model = self._stored().model
        planning.rescore_saved_budgets(model, self.target)
        planning.save_forecast_lookup(
            self.target.read(tables.BUDGETS), model, self.target
        )

    def query(self) -> None:
        """Run a ready-made query from spendcast.plans, such as campaigns.campaign_efficiency."""
        module, _, function = self.options.name.partition(".")
        plan = getattr(importlib.import_module(f"spendcast.plans.{module}"), function)
        self._deliver(plan(self.source.spark, self.source.root))

    def sql(self) -> None:
        """Run a query or an INSERT on tables and models by name, binding the values to its ? markers."""
        self._deliver(
            run_sql(
                [self.target, self.source],
                self.options.text,
                self.options.values,
                self._store(),
            )
        )

    def stream_files(self) -> None:
        """Load CSV files as they appear or change in a folder."""
        start_folder_polling(
            self.options.folder, self._feed(), self.target, self.options.every
        ).awaitTermination()

    def stream_corrections(self) -> None:
        """Keep the monthly tables current from tables of deliveries in which later files correct earlier ones."""
        deliveries = map(
            self.source.read_stream, (tables.SPEND_FILES, tables.REVENUE_FILES)
        )
        start_file_correction_stream(
            *deliveries, self.target, self.options.every
        ).awaitTermination()

    def stream_spend(self) -> None:
        """Keep the monthly spend current."""
        start_monthly_spend_stream(
            self.source.read_stream(CAMPAIGN_SPEND), self.target, self.options.every
        ).awaitTermination()

    def stream_months(self) -> None:
        """Keep the table of monthly spend and revenue current."""
        start_monthly_spend_and_revenue_stream(
            *self._streamed_actuals(), self.target, self.options.every
        ).awaitTermination()

    def stream_proposals(self) -> None:
        """Keep each planner's latest saved plan current."""
        proposals = self.source.read_stream(BUDGET_PROPOSALS)
        start_latest_plans_stream(
            proposals, self._stored, self.target, self.options.every
        ).awaitTermination()

    def stream_forecasts(self) -> None:
        """Forecast each arriving proposal with the version that is then the latest."""
        proposals = self.source.read_stream(BUDGET_PROPOSALS)
        start_proposal_forecast_stream(
            proposals, self._stored, self.target, self.options.every
        ).awaitTermination()

    def stream_sliders(self) -> None:
        """Keep each planner's live budget and forecast current."""
        moves = self.source.read_stream(SLIDER_MOVES)
        start_live_forecast_stream(
            moves, self._stored, self.target, self.options.every
        ).awaitTermination()

    def stream_scores(self) -> None:
        """Watch a stored model's accuracy per month."""
        outcomes = self.source.read_stream(SPEND_OUTCOMES)
        start_model_monitoring(
            outcomes, self._stored(), self.target, self.options.every
        ).awaitTermination()

    def stream_training(self) -> None:
        """Keep the model fitted to all labeled rows so far."""
        outcomes = self.source.read_stream(SPEND_OUTCOMES)
        start_incremental_training(
            outcomes, self.target, self.options.every, self._settings()
        ).awaitTermination()

    def stream_retraining(self) -> None:
        """Retrain on monthly features as spend and revenue arrive, publishing each model that passes."""
        actuals = self._streamed_actuals()
        start_continuous_retraining(
            *actuals, self.target, self.options.every, self._settings()
        ).awaitTermination()

    def _actuals(self) -> tuple[DataFrame, DataFrame]:
        return self.source.read(CAMPAIGN_SPEND), self.source.read(MONTHLY_REVENUE)

    def _streamed_actuals(self) -> tuple[DataFrame, DataFrame]:
        return self.source.read_stream(CAMPAIGN_SPEND), self.source.read_stream(
            MONTHLY_REVENUE
        )

    def _deliveries(self) -> DataFrame:
        return read_deliveries(self.source.spark, self.options.folder)

    def _feed(self) -> loading.Feed:
        options = self.options
        return FEEDS[options.feed]._replace(
            delimiter=options.delimiter, header_lines=options.header_lines
        )

    def _holder(self, table_name: str) -> Warehouse:
        return (
            self.target
            if self.target.exists(tables.table_named(table_name))
            else self.source
        )

    def _table(self) -> DataFrame:
        return self._holder(self.options.table).read(
            tables.table_named(self.options.table)
        )

    def _store(self) -> ModelStore:
        return ModelStore(self._holder(tables.STORED_MODELS.name))

    def _stored(self) -> StoredModel:
        return self._store().load(self.options.model, self.options.version)

    def _settings(self) -> training.TrainingSettings:
        options = self.options
        gate = Gate(options.train_threshold, options.test_threshold)
        return training.TrainingSettings(
            options.folds, options.degree, gate, options.save, options.model
        )

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = create_session()
    target = Warehouse(spark, options.warehouse)
    options.run(
        Commands(
            options,
            Warehouse(spark, options.source) if options.source else target,
            target,
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendcast", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables that jobs write"
    )
    parser.add_argument(
        "--source", help="folder of the input tables, if they lie elsewhere"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        sub.set_defaults(run=method)
        for add_options in option_groups:
            add_options(sub)
        return sub

    command(Commands.setup, _setup_options)
    load = command(Commands.load, _folder_options)
    load.add_argument(
        "--strict", action="store_true", help="load nothing if any line is bad"
    )
    command(Commands.check, _folder_options)
    command(Commands.refresh)
    limited = [table.name for table in tables.BASE_TABLES if table.max_lengths]
    command(Commands.append, _table_argument).add_argument("into", choices=limited)
    for method in (Commands.retrain, Commands.forecast_from_actuals):
        command(method, _training_options)
    for method in (Commands.train, Commands.publish):
        command(method, _labeled_table_option, _training_options)
    command(Commands.tune, _labeled_table_option, _tuning_options)
    command(Commands.score, _table_argument, _model_options).add_argument(
        "into", help="name of the scored table"
    )
    for method in (Commands.forecast, Commands.save_budgets, Commands.rescore):
        command(method, _model_options)
    command(Commands.query, _output_options).add_argument(
        "name", help="module.function"
    )
    command(Commands.sql, _sql_options, _output_options)
    command(Commands.stream_files, _folder_options, _stream_options)
    for method in (
        Commands.stream_spend,
        Commands.stream_months,
        Commands.stream_corrections,
    ):
        command(method, _stream_options)
    planning_streams = (
        Commands.stream_proposals,
        Commands.stream_forecasts,
        Commands.stream_sliders,
    )
    for method in (*planning_streams, Commands.stream_scores):
        command(method, _model_options, _stream_options)
    for method in (Commands.stream_training, Commands.stream_retraining):
        command(method, _training_options, _stream_options).set_defaults(
            every=RETRAINING_INTERVAL
        )
    return parser


def _setup_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("spend_folder")
    parser.add_argument("revenue_folder")
    parser.add_argument(
        "--database",
        default=setup.DATABASE,
        help="catalog database for the base tables",
    )


def _folder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("feed", choices=FEEDS)
    parser.add_argument("folder")
    parser.add_argument(
        "--delimiter", default=",", help="a comma, semicolon, vertical bar or tab"
    )
    parser.add_argument("--header-lines", type=int, default=1)


def _table_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "table", help="name of a table in the warehouse or, failing that, the source"
    )


def _labeled_table_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        default=SPEND_OUTCOMES.name,
        help="any table with the four spends and revenue",
    )


def _tuning_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", default=MODEL_NAME, help="name to store the model under"
    )
    parser.add_argument("--folds", type=int, default=FOLDS)
    parser.add_argument(
        "--degrees", type=int, nargs="+", default=training.CANDIDATE_DEGREES
    )


def _training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", default=MODEL_NAME, help="name to store the model under"
    )
    parser.add_argument("--folds", type=int, default=FOLDS)
    parser.add_argument("--degree", type=int, default=DEGREE)
    gate = parser.add_argument_group(
        "quality gate", "for the commands that store only a model that passes"
    )
    gate.add_argument("--train-threshold", type=float, default=R2_THRESHOLD)
    gate.add_argument("--test-threshold", type=float, default=R2_THRESHOLD)
    gate.add_argument(
        "--no-save",
        dest="save",
        action="store_false",
        help="report the scores and store nothing",
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        default=MODEL_NAME,
        help="from the warehouse or, if it has none, the source",
    )
    parser.add_argument("--version", help="by default the latest")


def _sql_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("text")
    parser.add_argument("values", nargs="*")


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --output"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", default=REFRESH_INTERVAL, help="interval between batches"
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="stop when nothing is left",
    )
