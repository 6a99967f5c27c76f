"""DuckDB reference queries for the exact final results of `live`."""

from pulsegrid.plans.common_sql import (
    FEED_LINES_CTE,
    LATEST_MODEL_SUBQUERY,
    group_metrics_sql,
    predicted_class_sql,
)

_CLASSIFIED_CTE = f"""
{FEED_LINES_CTE},
classified AS (
    SELECT line_id, monitor_id, sent_at, received_at, model_id,
           {predicted_class_sql("features")} AS prediction
    FROM valid_lines, {LATEST_MODEL_SUBQUERY} model),
attributed AS (SELECT * FROM classified WHERE monitor_id IS NOT NULL AND sent_at IS NOT NULL)
"""

LINE_PREDICTIONS = (
    f"WITH {_CLASSIFIED_CTE} SELECT line_id, model_id, prediction FROM classified"
)

PARSED_LINES = (
    f"WITH {FEED_LINES_CTE} SELECT line_id, monitor_id, features FROM valid_lines"
)

REJECTED_LINES = f"""
WITH {FEED_LINES_CTE}
SELECT line_id, monitor_id, received_at, line, reason,
       CASE reason WHEN 'blank' THEN 0 ELSE len(features) END::INT AS n_cells
FROM feed_lines WHERE reason IS NOT NULL
"""

ARRIVAL_LOG = f"""
WITH {FEED_LINES_CTE}
SELECT date_trunc('second', received_at) AS batch_time, count(*) AS n_lines,
       count(*) FILTER (reason IS NULL) AS n_valid, count(reason) AS n_rejected,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM feed_lines GROUP BY ALL
"""

ARRIVAL_PREVIEW = f"""
WITH {_CLASSIFIED_CTE}
SELECT date_trunc('second', received_at) AS batch_time,
       (row_number() OVER (PARTITION BY batch_time ORDER BY received_at, line_id))::INT AS row_no,
       line_id, prediction, count(*) OVER (PARTITION BY batch_time) > 20 AS truncated
FROM classified QUALIFY row_no <= 20
"""

CLASS_COUNTS = f"""
WITH {_CLASSIFIED_CTE}
SELECT monitor_id, date_trunc('minute', sent_at) AS minute_start, prediction, count(*) AS n
FROM attributed GROUP BY ALL
"""

DEDUPLICATED_BEATS = f"""
WITH {_CLASSIFIED_CTE}
SELECT monitor_id, sent_at, line_id, prediction, count(*) OVER beat AS n_lines
FROM attributed WINDOW beat AS (PARTITION BY monitor_id, sent_at)
QUALIFY row_number() OVER (beat ORDER BY received_at DESC, line_id DESC) = 1
"""

LATEST_BEATS = f"""
WITH {_CLASSIFIED_CTE}
SELECT monitor_id, line_id, sent_at, prediction, count(*) OVER monitor AS n_lines
FROM attributed WINDOW monitor AS (PARTITION BY monitor_id)
QUALIFY row_number() OVER (monitor ORDER BY sent_at DESC, line_id DESC) = 1
"""

PREDICTIONS_BY_FAMILY = f"""
WITH {FEED_LINES_CTE},
model AS (SELECT * FROM saved_models QUALIFY model_id = max(model_id) OVER (PARTITION BY family)),
votes AS (SELECT line_id, family, {predicted_class_sql("features")} AS vote FROM valid_lines, model)
SELECT line_id, max(vote) FILTER (family = 'logistic') AS logistic_prediction,
       max(vote) FILTER (family = 'svm') AS svm_prediction,
       max(vote) FILTER (family = 'network') AS network_prediction,
       count(vote) = 3 AND count(DISTINCT vote) = 1 AS unanimous
FROM valid_lines LEFT JOIN votes USING (line_id) GROUP BY line_id
"""

PREDICTIONS_BY_RELEASE = f"""
WITH {FEED_LINES_CTE},
in_force AS MATERIALIZED (
    SELECT line_id, model_id FROM valid_lines JOIN saved_models ON saved_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY saved_at DESC, model_id DESC) = 1),
predicted AS (
    SELECT line_id, model_id, family, {predicted_class_sql("features")} AS prediction
    FROM valid_lines JOIN in_force USING (line_id) JOIN saved_models model USING (model_id))
SELECT line_id, model_id, family, prediction FROM valid_lines LEFT JOIN predicted USING (line_id)
"""

ABNORMAL_EPISODES = f"""
WITH beats AS (
    SELECT *,
           count(*) FILTER (prediction = 0) OVER (PARTITION BY monitor_id ORDER BY sent_at) AS run
    FROM ({DEDUPLICATED_BEATS}))
SELECT monitor_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_beats,
       [{", ".join(f"count(*) FILTER (prediction = {k})" for k in range(5))}] AS class_counts
FROM beats WHERE prediction != 0 GROUP BY monitor_id, run HAVING n_beats >= 3
"""

RUNNING_METRICS = group_metrics_sql("test_predictions", "search_id")
