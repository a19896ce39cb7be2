"""Run a job from the command line with ``python -m widescore JOB ...`` or through ``spark-submit``.

A cohort may be CSV with a header, Parquet, or a table that another job has published.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from widescore.cohort import DEFAULT_ROLES, SCORE_PREFIX, Cohort, Roles
from widescore.errors import InputError
from widescore.jobs import (
    deliveries,
    explore,
    merge,
    reduction_studies,
    searches,
    submissions,
    validate,
)
from widescore.jobs import train_and_score as main_job
from widescore.models.risk_model import RiskModel
from widescore.models.stored_terms import PRODUCTION_MODEL
from widescore.operators.features import feature_table
from widescore.operators.screening import (
    SCORING_THRESHOLD,
    STRONG_THRESHOLD,
    TUNING_THRESHOLD,
)
from widescore.session import build_session
from widescore.sources.deliveries import discover_score_columns, read_deliveries
from widescore.sources.folders import VersionedFolder
from widescore.sources.tables import read_cohort
from widescore.streaming import feeds, monitoring, scoring

MAX_DISPLAY_ROWS = 200
FILES_PER_BATCH = 1000
DEFAULT_HELP = "default: %(default)r"


def parse_int_list(listed: str) -> tuple[int, ...]:
    return tuple(map(int, listed.split(",")))


@dataclass(frozen=True)
class Commands:
    """CLI subcommands, one method per job. Required parameters become positional arguments; the rest become options."""

    spark: SparkSession
    roles: Roles
    files_per_batch: int = FILES_PER_BATCH

    def train_and_score(
        self,
        train: str,
        test: str,
        output: str,
        threshold: float = SCORING_THRESHOLD,
        with_forests: bool = False,
        screen_inside_folds: bool = False,
        single_file: bool = False,
    ) -> None:
        """Screen features, tune and refit a model, then publish it with risk predictions for the test cohort."""
        candidates = main_job.both_families() if with_forests else None
        main_job.train_and_score(
            self._cohort(train),
            self._cohort(test),
            output,
            candidates,
            threshold,
            screen_inside_folds,
            single_file,
        )

    def score(
        self, model: str, cohort: str, output: str, single_file: bool = False
    ) -> None:
        """Score a cohort with a saved model."""
        main_job.score_cohort(
            RiskModel.load(self.spark, model), self._cohort(cohort), output, single_file
        )

    def explore(self, train: str, threshold: float = STRONG_THRESHOLD) -> DataFrame:
        """Profile a cohort, compare logistic regression with a random forest and report explained variance."""
        with feature_table(self._cohort(train)) as table:
            return explore.explore(table, threshold).frame(self.spark)

    def tune_logistic(
        self, train: str, threshold: float = TUNING_THRESHOLD, save_model: str = ""
    ) -> DataFrame:
        """Cross-validate regularization strengths for logistic regression and refit the best model."""
        with feature_table(self._cohort(train)) as table:
            search_result = searches.tune_logistic(table, threshold)
        if save_model:
            search_result.model.save(self.spark, save_model)
        return search_result.frame(self.spark, "c double")

    def tune_forest(
        self,
        train: str,
        output: str,
        threshold: float = TUNING_THRESHOLD,
        wide_grid: bool = False,
    ) -> DataFrame:
        """Run a random forest grid search and save the best model. Rerun with the same output path to resume."""
        search = searches.tune_forest_widely if wide_grid else searches.tune_forest
        with feature_table(self._cohort(train)) as table:
            search_result = search(table, f"{output}/journal", threshold)
        search_result.model.save(self.spark, f"{output}/model")
        return search_result.frame(self.spark, searches.FOREST_KEY)

    def pca_linear(
        self, train: str, components: int = 100, exact: bool = False
    ) -> DataFrame:
        """Compare two linear models on randomized or exact principal components."""
        with feature_table(self._cohort(train)) as table:
            return reduction_studies.linear_models_on_components(
                table, components, randomized=not exact
            )

    def pca_sweep(
        self,
        train: str,
        components: parse_int_list = reduction_studies.FULL_WIDTH_COUNTS,
    ) -> DataFrame:
        """Compare two linear models across a comma-separated list of randomized PCA component counts."""
        with feature_table(self._cohort(train)) as table:
            return reduction_studies.linear_models_by_components(table, components)

    def pca_trees(
        self, train: str, components: int = 15, threshold: float = STRONG_THRESHOLD
    ) -> DataFrame:
        """Compare a random forest with boosted trees on principal components. Use --components 0 to skip PCA."""
        with feature_table(self._cohort(train)) as table:
            return reduction_studies.tree_models_on_components(
                table, components, threshold
            )

    def validate(self, train: str, test: str, output: str) -> DataFrame:
        """Split the train and test cohorts into accepted and quarantined records."""
        validation_df = validate.validate_cohorts(
            self._cohort(train), self._cohort(test), output
        )
        return validation_df.groupBy("dataset", "status").count()

    def ingest(
        self, delivered: str, output: str, score_prefix: str = SCORE_PREFIX
    ) -> DataFrame:
        """Load a directory of delivered CSV files, or a table of raw CSV lines, into typed tables."""
        lines = read_deliveries(self.spark, delivered)
        names = discover_score_columns(lines, score_prefix, self.roles)
        return (
            deliveries.ingest(lines, output, names, self.roles)
            .groupBy("status")
            .count()
        )

    def score_deliveries(
        self,
        delivered: str,
        terms: str,
        output: str,
        model_name: str = PRODUCTION_MODEL,
        prefix: str = "test_",
        score_prefix: str = SCORE_PREFIX,
    ) -> None:
        """Score delivered files whose names start with the given prefix. Rerun with the same output path to resume."""
        lines = read_deliveries(self.spark, delivered).where(
            col("file_name").startswith(prefix)
        )
        names = discover_score_columns(lines, score_prefix, self.roles)
        deliveries.score_deliveries(
            lines, self.spark.read.parquet(terms), output, names, model_name, self.roles
        )

    def export(
        self, predictions: str, output: str, single_file: bool = False
    ) -> DataFrame:
        """Write a CSV submission for each model with valid predictions and list the rejected models."""
        predictions_df = self.spark.read.parquet(predictions)
        return submissions.export_submissions(
            predictions_df, output, self.roles, single_file
        ).refused()

    def merge(self, cohort: str, arrivals: str, output: str) -> DataFrame:
        """Merge new samples into the stored cohort, initializing it from the input cohort on the first run."""
        if not VersionedFolder(self.spark, output).current():
            merge.store_cohort(self._cohort(cohort), output)
        return (
            merge.merge_arrivals(self.spark.read.parquet(arrivals), output, self.roles)
            .groupBy("action")
            .count()
        )

    def stream_scores(
        self, arrivals: str, terms: str, output: str, every: str = ""
    ) -> DataFrame:
        """Score each incoming sample exactly once."""
        scoring.start_outcome_sink(
            self._outcomes(arrivals, terms), output, every
        ).awaitTermination()
        return (
            scoring.read_outcomes(self.spark, output)
            .groupBy("status", "reason")
            .count()
        )

    def stream_risks(
        self, arrivals: str, terms: str, output: str, every: str = ""
    ) -> DataFrame:
        """Upsert the latest risk prediction for each person."""
        scoring.start_latest_risk_upsert(
            self._outcomes(arrivals, terms), output, every
        ).awaitTermination()
        return scoring.read_latest_risks(self.spark, output).describe("probability")

    def stream_audit(self, arrivals: str, output: str, every: str = "") -> DataFrame:
        """Maintain daily counts of invalid and late-arriving samples."""
        n_scores = len(self._arriving_scores(arrivals))
        monitoring.start_daily_audit(
            self._arrivals(arrivals), n_scores, output, every
        ).awaitTermination()
        return (
            VersionedFolder(self.spark, output)
            .read(monitoring.AUDIT_SCHEMA)
            .orderBy(desc("sample_day"))
        )

    def stream_drift(
        self, arrivals: str, train: str, output: str, every: str = ""
    ) -> DataFrame:
        """Monitor each score's running mean and standard deviation for drift from the training cohort."""
        monitoring.start_drift_monitor(
            self._arrivals(arrivals), self._cohort(train), output, every
        ).awaitTermination()
        return (
            VersionedFolder(self.spark, output)
            .read(monitoring.DRIFT_SCHEMA)
            .orderBy(F.abs("mean_shift").desc())
        )

    def stream_screen(self, people: str, output: str, every: str = "") -> DataFrame:
        """Update each score's AUC as labelled records arrive."""
        stream = feeds.read_cohort_stream(
            self.spark, people, files_per_batch=self.files_per_batch, roles=self.roles
        )
        monitoring.start_feature_screening(stream, output, every).awaitTermination()
        return (
            VersionedFolder(self.spark, output)
            .read(monitoring.SCREEN_SCHEMA)
            .orderBy(desc("auc"))
        )

    def _cohort(self, path: str) -> Cohort:
        return read_cohort(self.spark, path, self.roles)

    def _arrivals(self, path: str) -> DataFrame:
        return feeds.read_arrivals_stream(
            self.spark, path, self.files_per_batch, self.roles
        )

    def _arriving_scores(self, path: str) -> tuple[str, ...]:
        """Return the score names stored in the source files, or infer them from the most common score count so far."""
        return Cohort.from_frame(self.spark.read.parquet(path), self.roles).score_names

    def _outcomes(self, arrivals: str, terms: str) -> DataFrame:
        names = self._arriving_scores(arrivals)
        return scoring.score_arrivals(
            self._arrivals(arrivals),
            self.spark.read.parquet(terms),
            names,
            roles=self.roles,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="widescore", description=__doc__)
    for role, name in vars(DEFAULT_ROLES).items():
        parser.add_argument(
            f"--{role}-column", default=name, metavar="NAME", help=DEFAULT_HELP
        )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help=f"for streams; {DEFAULT_HELP}",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, command in vars(Commands).items():
        if callable(command) and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            _add_command_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("widescore").setLevel(logging.INFO)
    command = args.pop("command")
    roles = Roles(**{role: args.pop(f"{role}_column") for role in vars(DEFAULT_ROLES)})
    commands = Commands(build_session(), roles, args.pop("files_per_batch"))
    try:
        report_df = command(commands, **args)
    except InputError as exc:
        sys.exit(f"widescore: {exc}")
    if report_df is not None:
        report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=parameter.annotation,
                default=parameter.default,
                help=DEFAULT_HELP,
            )
