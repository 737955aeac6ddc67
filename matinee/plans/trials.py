"""Jobs that analyse the logs of past hyperparameter tuning studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.tables import SourceTables
from matinee.towers import history
from matinee.towers.stopping import DECAY_PATIENCE, STARTUP_TRIALS, STOP_PATIENCE


def early_stop_points(
    spark: SparkSession, data_dir: str, patience: int = STOP_PATIENCE
) -> DataFrame:
    """Find where early stopping would have ended each logged run.

    A run stops at its first non-finite validation error, or after ``patience`` checks without improvement.
    """
    return history.early_stops(SourceTables(spark, data_dir)["trial_checks"], patience)


def learning_rate_schedule(
    spark: SparkSession, data_dir: str, patience: int = DECAY_PATIENCE
) -> DataFrame:
    """Replay a reduce-on-plateau learning rate schedule over each logged run.

    The rate is divided by 10 when more than ``patience`` consecutive checks fail to improve the best error by 0.01%.
    """
    tables = SourceTables(spark, data_dir)
    return history.rate_schedule(
        tables["trial_checks"], tables["tuning_trials"], patience
    )


def median_prune(
    spark: SparkSession, data_dir: str, startup_trials: int = STARTUP_TRIALS
) -> DataFrame:
    """Find which logged trials median pruning would have stopped, and at which validation check.

    A trial is pruned once its best error exceeds the median error of the study's earlier completed trials at the same
    check. Pruning requires at least ``startup_trials`` earlier completed trials.
    """
    tables = SourceTables(spark, data_dir)
    return history.median_prunes(
        tables["trial_checks"], tables["tuning_trials"], startup_trials
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's trial count, best trial and that trial's hyperparameters.

    Only completed trials are eligible. They are ranked by their final validation error, not their lowest.
    """
    tables = SourceTables(spark, data_dir)
    return history.best_trials(tables["trial_checks"], tables["tuning_trials"])
