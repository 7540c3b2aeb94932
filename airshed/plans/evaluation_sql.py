"""DuckDB reference SQL for the queries in :mod:`airshed.plans.evaluation`."""

from airshed.plans.features_sql import SERVING_FEATURES
from airshed.plans.statistics_sql import histogram_sql
from airshed.plans.views_sql import format_per_column, unpivot_sql
from airshed.schema import MODEL_FEATURES

_SCORES = """
    SELECT DISTINCT run_id, model, city, timestamp, actual, predicted, actual - predicted AS residual
    FROM holdout_scores WHERE NOT isnan(actual) AND NOT isnan(predicted)
"""

REGRESSION_METRICS = f"""
    SELECT run_id, model, count(*) AS n, round_even(sqrt(avg(residual ** 2)), 4) AS rmse,
           round_even(avg(abs(residual)), 4) AS mae,
           round_even(CASE WHEN min(actual) = max(actual) THEN bool_and(residual = 0)::DOUBLE
                           ELSE 1 - avg(residual ** 2) / var_pop(actual) END, 4) AS r2,
           round_even(100 * avg(abs(residual / if(actual = 0, 1, actual))), 4) AS mape
    FROM ({_SCORES}) GROUP BY ALL
"""

MODEL_LEADERBOARD = f"""
    SELECT run_id, model, rmse, (row_number() OVER (PARTITION BY run_id ORDER BY rmse, model))::INT AS rank,
           rank = 1 AS is_best
    FROM ({REGRESSION_METRICS})
"""

_BEST_MODELS = f"""
    SELECT * FROM training_runs JOIN ({REGRESSION_METRICS}) USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY rmse, model) = 1
"""
_RUN_ORDER = "PARTITION BY name ORDER BY trained_at, run_id"

MODEL_REGISTRY = f"""
    SELECT name, row_number() OVER ({_RUN_ORDER}) AS version, run_id, model, rmse, mae, r2 AS r2_score, mape,
           duration_days AS training_days, version = count(*) OVER (PARTITION BY name) AS is_latest,
           concat(model, ', trained on ', duration_days, ' days', ' of ' || data_source) AS description
    FROM ({_BEST_MODELS})
"""

PROMOTE_IF_BETTER = f"""
    SELECT run_id, name, model, rmse, previous_best_rmse, promoted,
           last_value(if(promoted, run_id, NULL) IGNORE NULLS) OVER ({_RUN_ORDER}) AS serving_run_id
    FROM (
        SELECT *, min(rmse) OVER ({_RUN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best_rmse,
               coalesce(rmse < previous_best_rmse, true) AS promoted
        FROM ({_BEST_MODELS})
    )
"""

RESIDUALS = f"""
    SELECT *, min(actual) OVER w AS actual_min, max(actual) OVER w AS actual_max
    FROM ({_SCORES}) WINDOW w AS (PARTITION BY run_id, model)
"""

RESIDUAL_HISTOGRAM = histogram_sql(
    f"SELECT *, residual AS value FROM ({_SCORES})", "run_id, model"
)

TREE_IMPORTANCE = """
    WITH nodes AS (SELECT model, unnest(split_feature) + 1 AS slot, unnest(gain) AS gain FROM model_trees),
    features AS (
        SELECT model, generate_subscripts(feature_names, 1) AS slot, unnest(feature_names) AS feature
        FROM model_bundles SEMI JOIN model_trees USING (model)
    ),
    shares AS (
        SELECT model, feature, count(gain) AS n_splits,
               coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model), 0), 0) AS importance
        FROM features LEFT JOIN nodes USING (model, slot) GROUP BY model, feature
    )
    SELECT *, (row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature))::INT AS rank
    FROM shares QUALIFY rank <= 20
"""

LINEAR_SHAP = f"""
    WITH terms AS (
        SELECT model, base_value, unnest(feature_names) AS measure, unnest(coefficients) AS coefficient,
               unnest(scaler_mean) AS centre, unnest(scaler_scale) AS divisor
        FROM model_bundles WHERE kind = 'linear'
    ),
    effects AS (
        SELECT *, coefficient * (value - centre) / divisor AS effect,
               avg(effect) OVER (PARTITION BY model, measure) AS typical
        FROM ({unpivot_sql(SERVING_FEATURES, MODEL_FEATURES)}) JOIN terms USING (measure)
    )
    SELECT model, city, timestamp, base_value + sum(typical) AS expected_value,
           {format_per_column("sum(if(measure = '{c}', effect - typical, 0)) AS shap_{c}", MODEL_FEATURES)}
    FROM effects GROUP BY model, city, timestamp, base_value
"""
