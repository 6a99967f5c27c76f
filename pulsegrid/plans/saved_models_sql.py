"""DuckDB reference queries for the exact results of `saved_models`."""

from pulsegrid.plans.common_sql import (
    LATEST_MODEL_SUBQUERY,
    SCREENED_BEATS_CTE,
    TRAINING_LINES_CTE,
    class_scores_sql,
    group_metrics_sql,
    predicted_class_sql,
)

_PROBABILITY_EXPR = "list_transform(odds, lambda o: o / list_sum(odds)) AS probability"


def _scored_archive_sql(family: str, output: str) -> str:
    return f"""
    WITH {SCREENED_BEATS_CTE},
    model AS (SELECT * FROM saved_models WHERE family = '{family}' ORDER BY model_id DESC LIMIT 1),
    scored AS (SELECT beat_id, model_id, {class_scores_sql("features")} AS scores
               FROM scorable_beats, model)
    SELECT beat_id, model_id, {output},
           (list_position(scores, list_max(scores)) - 1)::DOUBLE AS prediction
    FROM (SELECT *, list_transform(scores, lambda s: exp(s - list_max(scores))) AS odds FROM scored)
    """


LOGISTIC_PROBABILITIES = _scored_archive_sql("logistic", _PROBABILITY_EXPR)
SVM_MARGINS = _scored_archive_sql("svm", "scores AS margins")
NETWORK_PROBABILITIES = _scored_archive_sql("network", _PROBABILITY_EXPR)

CALIBRATION = f"""
WITH {SCREENED_BEATS_CTE},
scored AS (SELECT *, list_max(probability) AS top
           FROM (({LOGISTIC_PROBABILITIES}) UNION ALL ({NETWORK_PROBABILITIES})))
SELECT model_id, least(floor(top * 10), 9)::INT AS bin_no, count(*) AS n, avg(top) AS confidence,
       avg((prediction = label)::INT) AS accuracy
FROM scored JOIN usable_beats USING (beat_id) GROUP BY ALL
"""

LEADERBOARD = f"""
WITH {SCREENED_BEATS_CTE},
predicted AS MATERIALIZED (
    SELECT model_id, family, label, {predicted_class_sql("features")} AS prediction
    FROM usable_beats, saved_models model)
SELECT *, (row_number() OVER (ORDER BY round(f1, 9) DESC,
               list_position(['network', 'svm', 'logistic'], family), model_id DESC))::INT AS place
FROM ({group_metrics_sql("predicted", "model_id, family")})
"""

CHANGED_PREDICTIONS = f"""
WITH {SCREENED_BEATS_CTE},
predicted AS (
    SELECT label, {predicted_class_sql("features", "previous")} AS old_prediction,
           {predicted_class_sql("features", "newest")} AS new_prediction
    FROM scorable_beats, {LATEST_MODEL_SUBQUERY} newest,
         (SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1 OFFSET 1) previous)
SELECT old_prediction, new_prediction, count(*) AS n,
       count(*) FILTER (label = old_prediction) AS n_old_right,
       count(*) FILTER (label = new_prediction) AS n_new_right
FROM predicted GROUP BY old_prediction, new_prediction
"""

DELIVERY_CONFUSION = f"""
WITH {TRAINING_LINES_CTE},
valid AS MATERIALIZED (SELECT * FROM training_lines WHERE reason IS NULL),
predicted AS (
    SELECT line_id, label, {predicted_class_sql("features")} AS prediction
    FROM valid, {LATEST_MODEL_SUBQUERY} model),
pairs AS (SELECT (i // 5)::DOUBLE AS label, (i % 5)::DOUBLE AS prediction FROM range(25) cell(i))
SELECT label, prediction, count(line_id) AS n
FROM pairs LEFT JOIN predicted USING (label, prediction) GROUP BY ALL
"""
