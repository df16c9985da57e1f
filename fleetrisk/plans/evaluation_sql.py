"""DuckDB reference queries for testing the evaluation jobs. AUC is computed from mean ranks."""

from fleetrisk.plans.inputs_sql import FLEET_CTES, round_ratio_half_even

_LABEL_CTES = f"""{FLEET_CTES},
task_labels (task, driver, label) AS (
    SELECT 'Accident Risk', driver, has_accident FROM summary
    UNION ALL SELECT 'Fatigue Risk', driver, fatigue_risk FROM fatigue
    UNION ALL SELECT 'Speeding Risk', driver, speeding_risk FROM speeding)"""


def _pair_counts(table: str, group_by: str, score_expr: str, label_column: str) -> str:
    return f"""
    SELECT {group_by}, count(*) AS drivers, sum({label_column})::BIGINT AS positives,
        sum({label_column} * twice_rank) - positives * (positives + 1) AS points,
        nullif(2 * positives * (drivers - positives), 0) AS possible_points,
        avg((({score_expr} > 0.5)::INT = {label_column})::INT) AS accuracy
    FROM (SELECT *, rank() OVER by_score + count(*) OVER by_score AS twice_rank FROM {table}
          WINDOW by_score AS (PARTITION BY {group_by} ORDER BY {score_expr}))
    GROUP BY {group_by}"""


_RESULT_CTES = f"""
predictions AS (SELECT DISTINCT * FROM prior_predictions),
pairs AS ({_pair_counts("predictions", "run_month, task, model", "probability", "actual")}),
rounded AS (SELECT run_month, task, model, {round_ratio_half_even("points", "possible_points", 3)} AS auc FROM pairs),
results AS (
    SELECT *, coalesce(auc = max(auc) OVER (PARTITION BY run_month, task), false) AS is_best,
        auc IS NOT NULL AND 1 = row_number() OVER (PARTITION BY run_month, task ORDER BY auc DESC NULLS LAST,
            list_position(['Logistic Regression', 'Random Forest', 'Gradient Boosting', 'Neural Network'], model)
        ) AS is_chosen
    FROM rounded)"""

CHECK_TRAINING_READINESS = f"""
WITH {_LABEL_CTES},
gates (task, labels_of, features, least_drivers) AS (
    SELECT 'Baseline', 'Accident Risk', least(4 + count(DISTINCT alarm_type), 14), 101 FROM clean
    UNION ALL SELECT name, name, 3, 0 FROM (VALUES ('Accident Risk'), ('Fatigue Risk'), ('Speeding Risk')) t (name))
SELECT gates.task, count(driver) AS drivers, count(*) FILTER (label = 1) AS positives, features::INT AS features,
    least(positives, drivers - positives) >= 2 AND drivers >= least_drivers AS trainable
FROM gates LEFT JOIN task_labels ON task_labels.task = labels_of GROUP BY gates.task, features, least_drivers"""

BALANCED_WEIGHTS = f"""
WITH {_LABEL_CTES}
SELECT *, count(*) OVER whole_task / count(DISTINCT label) OVER whole_task / count(*) OVER own_class AS weight
FROM task_labels WINDOW whole_task AS (PARTITION BY task), own_class AS (PARTITION BY task, label)"""

FEATURE_AUC = f"""
WITH {FLEET_CTES},
feature_values (task, label, feature, v) AS (
    SELECT 'Accident Risk', has_accident, unnest(['total_alarms', 'avg_speed', 'num_routes']),
        unnest([total_alarms, speed_mean, len(string_split(routes, ','))])
    FROM summary
    UNION ALL
    SELECT 'Fatigue Risk', fatigue_risk, unnest(['mean_speed', 'mean_duration', 'night_share']),
        unnest([mean_speed, mean_duration, night_share])
    FROM fatigue
    UNION ALL
    SELECT 'Speeding Risk', speeding_risk, unnest(['avg_speed', 'speed_std', 'max_speed']),
        unnest([avg_speed, speed_std, max_speed])
    FROM speeding)
SELECT task, feature, points / possible_points AS auc
FROM ({_pair_counts("feature_values", "task, feature", "round(v, 9)", "label")})"""

HOLDOUT_METRICS = f"""
WITH {_RESULT_CTES}
SELECT run_month, task, model, drivers, positives, points / possible_points AS auc, accuracy FROM pairs"""

MODEL_REPORT = f"WITH {_RESULT_CTES} SELECT * FROM results"

PICK_BEST_MODEL = f"WITH {_RESULT_CTES} SELECT run_month, task, model, auc FROM results WHERE is_chosen"

AUC_BY_TASK_MODEL = f"""
WITH {_RESULT_CTES}
SELECT task, avg(auc) FILTER (model = 'Logistic Regression') AS logistic_regression,
    avg(auc) FILTER (model = 'Random Forest') AS random_forest,
    avg(auc) FILTER (model = 'Gradient Boosting') AS gradient_boosting,
    avg(auc) FILTER (model = 'Neural Network') AS neural_network
FROM results GROUP BY task"""
