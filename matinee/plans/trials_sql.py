"""DuckDB reference queries for the trial log jobs, replaying each run's validation checks in order."""

_STEPS = """steps AS (
    SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY check_no) AS step
    FROM (SELECT DISTINCT trial_id, check_no, val_mse FROM trial_checks WHERE val_mse IS NOT NULL))"""

EARLY_STOPS = f"""
WITH RECURSIVE {_STEPS},
walk(trial_id, step, check_no, reason, best_check, best_mse, stalls) AS (
    SELECT DISTINCT trial_id, 0::BIGINT, NULL::INT, NULL::VARCHAR, NULL::INT, NULL::DOUBLE, 0 FROM steps
    UNION ALL
    SELECT trial_id, step, check_no,
        CASE WHEN NOT isfinite(val_mse) THEN 'not_finite' WHEN NOT improves AND stalls = 2 THEN 'plateau' END,
        if(improves, check_no, best_check), if(improves, val_mse, best_mse), if(improves, 0, stalls + 1)
    FROM (
        SELECT steps.*, best_check, best_mse, stalls,
            isfinite(val_mse) AND val_mse < coalesce(best_mse, 'inf') AS improves
        FROM walk JOIN steps ON steps.trial_id = walk.trial_id AND steps.step = walk.step + 1 WHERE reason IS NULL))
SELECT trial_id, if(reason IS NULL, NULL, check_no) AS stop_check, reason AS stop_reason, best_check, best_mse
FROM walk QUALIFY step = max(step) OVER (PARTITION BY trial_id)"""

LEARNING_RATE_SCHEDULES = f"""
WITH RECURSIVE {_STEPS},
walk(trial_id, step, check_no, best_mse, n_stalls, learning_rate) AS (
    SELECT trial_id, 0::BIGINT, NULL::INT, NULL::DOUBLE, 0, learning_rate FROM tuning_trials
    UNION ALL
    SELECT trial_id, step, check_no, if(improves, val_mse, best_mse), if(improves OR n_stalls = 10, 0, n_stalls + 1),
        if(NOT improves AND n_stalls = 10, learning_rate * 0.1, learning_rate)
    FROM (
        SELECT steps.*, best_mse, n_stalls, learning_rate,
            isfinite(val_mse) AND val_mse < coalesce(best_mse * 0.9999, 'inf') AS improves
        FROM walk JOIN steps ON steps.trial_id = walk.trial_id AND steps.step = walk.step + 1))
SELECT trial_id, check_no, best_mse, n_stalls, learning_rate FROM walk WHERE step > 0"""

MEDIAN_PRUNES = f"""
WITH {_STEPS},
finite AS (
    SELECT *, min(val_mse) OVER (PARTITION BY trial_id ORDER BY check_no) AS best_mse
    FROM steps WHERE isfinite(val_mse)),
peers AS (
    SELECT trial.trial_id, trial.study_id, peer.trial_id AS peer_id
    FROM tuning_trials trial LEFT JOIN tuning_trials peer
        ON peer.study_id = trial.study_id AND peer.trial_id < trial.trial_id AND peer.trial_state = 'complete'),
counted AS (SELECT trial_id, study_id, count(peer_id) AS n_peers FROM peers GROUP BY trial_id, study_id),
medians AS (
    SELECT peers.trial_id, check_no, median(val_mse) AS median_mse
    FROM peers JOIN finite ON finite.trial_id = peer_id GROUP BY peers.trial_id, check_no),
pruned AS (
    SELECT trial_id, check_no AS prune_check, best_mse, median_mse
    FROM finite JOIN medians USING (trial_id, check_no) JOIN counted USING (trial_id)
    WHERE n_peers >= 5 AND best_mse - median_mse > 1e-9
    QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY check_no) = 1)
SELECT * FROM counted LEFT JOIN pruned USING (trial_id)"""

BEST_TRIALS = f"""
WITH {_STEPS},
eligible AS (
    SELECT study_id, trial_id, arg_max(val_mse, check_no) AS last_mse,
        min(val_mse) FILTER (isfinite(val_mse)) AS lowest_mse, layer_units, dropout
    FROM tuning_trials JOIN steps USING (trial_id) WHERE trial_state = 'complete'
    GROUP BY ALL HAVING isfinite(last_mse)),
best AS (
    SELECT *, count(*) OVER (PARTITION BY study_id) AS n FROM eligible
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY last_mse, trial_id) = 1)
SELECT study_id, n_trials, coalesce(n, 0) AS n_eligible, trial_id AS best_trial_id, last_mse, lowest_mse, layer_units,
    dropout
FROM (SELECT study_id, count(*) AS n_trials FROM tuning_trials GROUP BY study_id) LEFT JOIN best USING (study_id)"""
