"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from leadsmith.errors import LeadsmithError
from leadsmith.jobs import (
    backtest,
    cycles,
    experiments,
    exploration,
    features,
    ingestion,
    intake,
    monitoring,
    promotion,
    scoring,
    training,
)
from leadsmith.runtime import build_session
from leadsmith.streaming import monitors, rows
from leadsmith.streaming.feeds import TriggerConfig

COMMANDS: dict[str, Callable] = {
    "load-leads": ingestion.load_leads,
    "land-csv-folder": ingestion.land_csv_folder,
    "load-csv-files": ingestion.load_csv_files,
    "load-and-score-folder": intake.load_and_score_folder,
    "validate-csv-lines": ingestion.validate_csv_lines,
    "append-labelled-uploads": ingestion.append_labelled_uploads,
    "check-lead-table": ingestion.check_lead_table,
    "copy-to-database": ingestion.copy_to_database,
    "export-warehouse-pages": ingestion.export_warehouse_pages,
    "explore": exploration.explore,
    "export-clean-dataset": features.export_clean_dataset,
    "narrow-binary-columns": features.narrow_binary_columns,
    "declare-preparation": features.declare_preparation,
    "fit-preparation": features.fit_preparation,
    "apply-preparation": features.apply_preparation,
    "baseline-tree": experiments.baseline_tree,
    "leaderboard": experiments.leaderboard,
    "cross-validate": experiments.cross_validated_metrics,
    "grid-search": experiments.grid_search,
    "stack": experiments.stacked_ensemble,
    "logistic-effects": experiments.logistic_effects,
    "train": training.train,
    "train-tuned": training.train_tuned,
    "train-tracked": training.train_tracked,
    "retrain": training.retrain,
    "retrain-from-warehouse": training.retrain_from_warehouse,
    "export-pipeline": training.export_pipeline,
    "backtest-retraining": backtest.backtest_retraining,
    "promote": promotion.promote_if_better,
    "restore-model": promotion.restore_model,
    "list-runs": promotion.list_runs,
    "explain": training.explain_tuned,
    "rank-by-permutation": training.rank_by_permutation,
    "smoke-test": scoring.smoke_test,
    "score-to-json": scoring.score_to_json,
    "score-csv-files": scoring.score_csv_files,
    "hot-leads": scoring.hot_leads,
    "check-any-drift": monitoring.check_any_drift,
    "check-dataset-drift": monitoring.check_dataset_drift,
    "backfill-daily-drift": monitoring.backfill_daily_drift,
    "compare-fill-strategies": monitoring.compare_fill_strategies,
    "save-baseline-summary": monitoring.save_baseline_summary,
    "check-against-summary": monitoring.check_against_summary,
    "retrain-on-drift": cycles.retrain_on_drift,
    "ingest-and-retrain": cycles.ingest_and_retrain,
    "stream-csv-lines": rows.stream_csv_lines,
    "stream-scores": rows.stream_scores,
    "stream-drift": monitors.stream_drift,
    "stream-missing-shares": monitors.stream_missing_shares,
    "stream-labels": monitors.stream_labels,
    "stream-metrics": monitors.stream_metrics,
}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add options from the job's signature. Paths are required; complex parameters like grids keep their defaults."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(
                option,
                required=True,
                type=int if parameter.annotation == "int" else str,
            )
        elif default is None:
            subparser.add_argument(option)
        elif isinstance(default, int):
            subparser.add_argument(
                option, type=int, default=default, help="default: %(default)s"
            )
        elif isinstance(default, TriggerConfig):
            subparser.add_argument(
                "--poll-seconds",
                type=int,
                help="keep running, and look for new files this often",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
    subparser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="how many rows of the result to print",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadsmith", description="Lead conversion scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its result. Return exit code 1 if its input is missing or invalid."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("show")
    if "files_per_batch" in args:
        args["pace"] = TriggerConfig(
            args.pop("poll_seconds"), args.pop("files_per_batch")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadsmith").setLevel(logging.INFO)
    try:
        result = COMMANDS[command](build_session(f"leadsmith {command}"), **args)
    except LeadsmithError as error:
        print(f"leadsmith {command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)
    elif result is not None:
        print(json.dumps(result))
    return 0
