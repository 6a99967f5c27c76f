"""DuckDB SQL equivalents of the `search_log` queries."""

from pulsegrid.plans.common_sql import group_metrics_sql


def _grid_axis_sql(array_col: str, param_name: str) -> str:
    values_expr = f"CASE WHEN len({array_col}) > 0 THEN {array_col} ELSE [NULL] END"
    return f"""(SELECT search_id, unnest({values_expr}) AS {param_name},
                       generate_subscripts({values_expr}, 1) AS {param_name}_no FROM tuning_searches)"""


_GRID_CTE = f"""
grid AS (
    SELECT search_id, run_id, family, method, ended_at, reg_param, elastic_net, step_size, max_iter,
           (row_number() OVER (PARTITION BY search_id
                ORDER BY reg_param_no, elastic_net_no, step_size_no, max_iter_no) - 1)::INT
               AS grid_idx
    FROM tuning_searches
    JOIN {_grid_axis_sql("reg_params", "reg_param")} USING (search_id)
    JOIN {_grid_axis_sql("elastic_nets", "elastic_net")} USING (search_id)
    JOIN {_grid_axis_sql("step_sizes", "step_size")} USING (search_id)
    JOIN {_grid_axis_sql("max_iters", "max_iter")} USING (search_id))
"""

_POINTS_CTE = f"""
points AS (
    SELECT search_id, grid_idx, count(*)::INT AS n_folds, avg(f1) AS mean_f1,
           min(f1) AS min_f1, max(f1) AS max_f1
    FROM ({group_metrics_sql("validation_predictions", "search_id, grid_idx, fold")}) GROUP BY ALL)
"""

_TESTED_CTE = f"""
tested AS (
    SELECT search_id, run_id, family, method, f1,
           list_position(['network', 'svm', 'logistic'], family) AS family_order,
           (method = 'kfold') = (family = 'logistic') AS method_order
    FROM tuning_searches JOIN ({group_metrics_sql("test_predictions", "search_id")}) USING (search_id))
"""


def _is_best_point_sql(score_col: str) -> str:
    return f"""grid_idx = (
        SELECT min(grid_idx) FROM points tied
        WHERE tied.search_id = points.search_id AND tied.{score_col} >= (
            SELECT max({score_col}) FROM points rival WHERE rival.search_id = tied.search_id) - 1e-9)"""


def _best_searches_sql(group_keys: str, count_expr: str) -> str:
    return f"""
    WITH {_TESTED_CTE},
    field AS (SELECT {group_keys}, max(f1) AS best_f1, {count_expr} FROM tested GROUP BY ALL)
    SELECT * EXCLUDE (family_order, method_order, best_f1)
    FROM tested JOIN field USING ({group_keys}) WHERE f1 >= best_f1 - 1e-9
    QUALIFY row_number() OVER (
        PARTITION BY {group_keys} ORDER BY family_order, method_order, search_id DESC) = 1
    """


GRID_POINTS = f"""
WITH {_GRID_CTE}
SELECT search_id, grid_idx, family, reg_param, elastic_net, step_size, max_iter FROM grid
"""

REDUNDANT_POINTS = f"""
WITH {_GRID_CTE}
SELECT point.search_id, point.grid_idx, min(earlier.grid_idx) AS same_as,
       CASE point.method WHEN 'kfold' THEN 5 ELSE 1 END AS fits_saved
FROM grid point JOIN grid earlier
  ON earlier.search_id = point.search_id AND earlier.grid_idx < point.grid_idx
 AND earlier.reg_param IS NOT DISTINCT FROM point.reg_param
 AND earlier.max_iter IS NOT DISTINCT FROM point.max_iter
 AND (earlier.elastic_net IS NOT DISTINCT FROM point.elastic_net OR point.reg_param = 0)
GROUP BY ALL
"""

PENDING_FITS = f"""
WITH {_GRID_CTE},
needed AS (
    SELECT *, unnest(range(CASE method WHEN 'kfold' THEN 5 ELSE 1 END))::INT AS fold FROM grid)
SELECT search_id, grid_idx, fold, run_id, family, ended_at IS NULL AS stopped
FROM needed ANTI JOIN validation_predictions USING (search_id, grid_idx, fold)
"""

TUNING_TIMES = """
WITH timed AS (
    SELECT *, epoch_us(started_at) AS start_us,
           CASE WHEN ended_at >= started_at THEN epoch_us(ended_at) END AS end_us
    FROM tuning_searches)
SELECT search_id, run_id, family, method, (end_us - start_us) / 1e6 AS elapsed_s,
       (max(end_us) OVER run - min(start_us) OVER run) / 1e6 AS run_total_s,
       elapsed_s / nullif(run_total_s, 0) AS share_of_run
FROM timed WINDOW run AS (PARTITION BY run_id)
"""

MISSING_CLASSES = """
WITH labelled AS (
    SELECT * FROM validation_predictions
    WHERE NOT isnan(label)
      AND search_id IN (SELECT search_id FROM tuning_searches WHERE method = 'kfold')),
classes AS (
    SELECT search_id, label, count(DISTINCT beat_id) AS n_class_beats,
           count(DISTINCT fold) AS n_folds
    FROM labelled GROUP BY ALL)
SELECT search_id, fold, label,
       CASE WHEN present THEN 'training' ELSE 'validation' END AS missing_from, n_class_beats
FROM classes JOIN (SELECT DISTINCT search_id, fold FROM labelled) USING (search_id)
LEFT JOIN (SELECT DISTINCT search_id, fold, label, true AS present FROM labelled)
    USING (search_id, fold, label)
WHERE present IS NULL OR n_folds = 1
"""

HOLDOUT_CHOICES = f"""
WITH points AS ({group_metrics_sql("validation_predictions", "search_id, grid_idx")})
SELECT search_id, grid_idx, n, f1, {_is_best_point_sql("f1")} AS chosen FROM points
WHERE search_id IN (SELECT search_id FROM tuning_searches WHERE method = 'holdout')
"""

KFOLD_CHOICES = f"""
WITH {_POINTS_CTE}
SELECT *, {_is_best_point_sql("mean_f1")} AS chosen FROM points
WHERE search_id IN (SELECT search_id FROM tuning_searches WHERE method = 'kfold')
"""

BEST_PARAMETERS = f"""
WITH {_POINTS_CTE}, {_GRID_CTE}, best AS (SELECT * FROM points WHERE {_is_best_point_sql("mean_f1")})
SELECT search_id, search.family, search.method, grid_idx, mean_f1 AS validation_f1,
       reg_param, elastic_net, step_size, max_iter
FROM best JOIN tuning_searches search USING (search_id) LEFT JOIN grid USING (search_id, grid_idx)
"""

BEST_SEARCH_PER_FAMILY = f"""
SELECT run_id, family, search_id, method, f1, n_searches
FROM ({_best_searches_sql("run_id, family", "count(*) AS n_searches")})
"""

BEST_SEARCH_PER_RUN = f"""
SELECT run_id, search_id, family, method, f1, n_families
FROM ({_best_searches_sql("run_id", "count(DISTINCT family)::INT AS n_families")})
"""

VALIDATION_GAPS = f"""
WITH {_POINTS_CTE}, {_TESTED_CTE}
SELECT family, method, count(*) AS n_searches, avg(promised) AS mean_validation_f1,
       avg(f1) AS mean_test_f1, count(*) FILTER (promised > f1 + 1e-9) AS n_overrated
FROM tested JOIN (SELECT search_id, max(mean_f1) AS promised FROM points GROUP BY ALL)
    USING (search_id)
GROUP BY ALL
"""
