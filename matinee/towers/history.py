"""Replay of early stopping, learning rate decay and pruning rules over all logged training runs at once.

The log has a row per ``trial_id`` and ``check_no`` with the validation error ``val_mse``, and may contain duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import finite_or_null
from matinee.operators.medians import with_preceding_median
from matinee.operators.ordering import OrderedGroups
from matinee.operators.records import with_record_low_flags
from matinee.runtime.tasks import run_concurrently
from matinee.towers import stopping


def early_stops(checks: DataFrame, patience: int = stopping.STOP_PATIENCE) -> DataFrame:
    """Return the check at which each trial would have stopped early, the reason, and its best check up to then."""
    with_best = (
        _with_previous_min_error(checks)
        .derive(
            record="if(error < coalesce(earlier_low, double('inf')), struct(step, check_no, error), NULL)"
        )
        .running(best=("max", "record"))
        .rows
    )
    reason = f"CASE WHEN error IS NULL THEN 'not_finite' WHEN step - best.step >= {patience} THEN 'plateau' END"
    outcomes = (
        with_best.withColumn("reason", F.expr(reason))
        .groupBy("trial_id")
        .agg(
            F.expr(
                "min(struct(check_no, reason, best)) FILTER (WHERE reason IS NOT NULL) AS stop"
            ),
            F.expr("max(best) AS last_best"),
        )
    )
    return outcomes.selectExpr(
        "trial_id", "stop", "if(stop IS NULL, last_best, stop.best) AS best"
    ).selectExpr(
        "trial_id",
        "stop.check_no AS stop_check",
        "stop.reason AS stop_reason",
        "best.check_no AS best_check",
        "best.error AS best_mse",
    )


def rate_schedule(
    checks: DataFrame, trials: DataFrame, patience: int = stopping.DECAY_PATIENCE
) -> DataFrame:
    """Replay reduce-on-plateau scheduling, returning the best error, stall count and learning rate at each check."""
    groups = _with_previous_min_error(checks)
    # Each improvement is measured against the last accepted one, which a window function cannot express. Only a new
    # minimum (or a negative error, for which the threshold is reversed) can qualify, so scan only those sequentially.
    candidates = groups.rows.filter(
        "error < greatest(coalesce(earlier_low, double('inf')), 0)"
    )
    candidates = candidates.select("trial_id", "check_no", "error")
    flagged = with_record_low_flags(
        candidates,
        "trial_id",
        "check_no",
        "error",
        1 - stopping.DECAY_THRESHOLD,
        "improved",
    )
    with_decays = (
        groups.annotate(flagged.drop("error"), ["trial_id", "check_no"])
        .running(best=("max", "if(improved, struct(step, error), NULL)"))
        .derive(since_best="step - coalesce(best.step, -1)")
        .running(
            n_decays=("sum", f"int(since_best > 0 AND since_best % {patience + 1} = 0)")
        )
        .rows
    )
    return with_decays.join(
        trials.select("trial_id", "learning_rate"), "trial_id"
    ).selectExpr(
        "trial_id",
        "check_no",
        "best.error AS best_mse",
        f"int(since_best % {patience + 1}) AS n_stalls",
        f"learning_rate * pow({stopping.DECAY_FACTOR}D, n_decays) AS learning_rate",
    )


def median_prunes(
    checks: DataFrame, trials: DataFrame, startup_trials: int = stopping.STARTUP_TRIALS
) -> DataFrame:
    """Return the first check at which each trial's running minimum error exceeds its peers' median at that check.

    Peers are the earlier completed trials in the same study. Trials with fewer than ``startup_trials`` are not pruned.
    """
    trials = trials.selectExpr(
        "trial_id", "study_id", "trial_state = 'complete' AS is_complete"
    )
    by_study, by_trial = run_concurrently(
        trials.sparkSession,
        lambda: OrderedGroups.of(trials, ["study_id"], ["trial_id"]),
        lambda: _order_checks_by_trial(
            _deduplicate_checks(checks).filter("error IS NOT NULL")
        ),
    )
    peer_counts = by_study.preceding(n_peers=("sum", "int(is_complete)")).rows
    with_best = by_trial.running(best_mse=("min", "error")).rows
    with_median = with_preceding_median(
        with_best.join(peer_counts, "trial_id").withColumn(
            "peer_error", F.expr("if(is_complete, error, NULL)")
        ),
        ["study_id", "check_no"],
        "trial_id",
        "peer_error",
        "median_mse",
    )
    prunable = with_median.filter(
        f"n_peers >= {startup_trials} AND best_mse - median_mse > {stopping.PRUNE_MARGIN}"
    )
    first_prunes = prunable.groupBy("trial_id").agg(
        F.expr("min(check_no) AS prune_check"),
        F.expr("min_by(best_mse, check_no) AS best_mse"),
        F.expr("min_by(median_mse, check_no) AS median_mse"),
    )
    return peer_counts.drop("is_complete").join(first_prunes, "trial_id", "left")


def best_trials(checks: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each study's trial counts and its completed trial with the lowest final error, with hyperparameters."""
    logged = checks.filter("val_mse IS NOT NULL").withColumn(
        "error", finite_or_null("val_mse")
    )
    outcomes = logged.groupBy("trial_id").agg(
        F.expr("max_by(error, check_no) AS last_mse"),
        F.expr("min(error) AS lowest_mse"),
    )
    result = "struct(last_mse, trial_id, lowest_mse, layer_units, dropout)"
    eligible = trials.join(outcomes, "trial_id", "left").selectExpr(
        "study_id",
        f"if(trial_state = 'complete' AND last_mse IS NOT NULL, {result}, NULL) AS result",
    )
    studies = eligible.groupBy("study_id").agg(
        F.expr("count(*) AS n_trials"),
        F.expr("count(result) AS n_eligible"),
        F.expr("min(result) AS best"),
    )
    best_columns = [
        "best.last_mse",
        "best.lowest_mse",
        "best.layer_units",
        "best.dropout",
    ]
    return studies.selectExpr(
        "study_id",
        "n_trials",
        "n_eligible",
        "best.trial_id AS best_trial_id",
        *best_columns,
    )


def _deduplicate_checks(checks: DataFrame) -> DataFrame:
    """Return the distinct checks with a non-null ``val_mse``. ``error`` is null for NaN or infinite values."""
    logged = checks.filter("val_mse IS NOT NULL")
    return logged.select(
        "trial_id", "check_no", finite_or_null("val_mse").alias("error")
    ).distinct()


def _order_checks_by_trial(checks: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(checks, ["trial_id"], ["check_no"])


def _with_previous_min_error(checks: DataFrame) -> OrderedGroups:
    """Return each trial's checks with a zero-based ``step`` and the minimum finite error of the preceding checks."""
    return _order_checks_by_trial(_deduplicate_checks(checks)).preceding(
        step=("sum", "1"), earlier_low=("min", "error")
    )
