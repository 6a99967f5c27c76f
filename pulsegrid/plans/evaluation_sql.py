"""DuckDB reference queries for the exact results of `evaluation`."""

from pulsegrid.plans.common_sql import (
    HAS_LABEL_AND_PREDICTION,
    class_counts_sql,
    group_metrics_sql,
)

SEARCH_METRICS = group_metrics_sql("test_predictions", "search_id")

SEARCH_REPORTS = f"""
WITH counted AS (SELECT * FROM test_predictions WHERE {HAS_LABEL_AND_PREDICTION}),
labels AS (SELECT search_id, label, count(*) AS size FROM counted GROUP BY ALL),
cells AS (SELECT search_id, label, prediction, count(*) AS n FROM counted GROUP BY ALL),
matrix_rows AS (
    SELECT search_id, down.label, down.size,
           list(coalesce(n, 0) ORDER BY across.size DESC, across.prediction) AS counts
    FROM labels down
    JOIN (SELECT search_id, label AS prediction, size FROM labels) across USING (search_id)
    LEFT JOIN cells USING (search_id, label, prediction)
    GROUP BY ALL),
matrices AS (
    SELECT search_id, list(label ORDER BY size DESC, label) AS classes,
           list(counts ORDER BY size DESC, label) AS confusion
    FROM matrix_rows GROUP BY search_id)
SELECT search_id, run_id, family, method, n, accuracy, f1, classes, confusion
FROM ({SEARCH_METRICS}) JOIN matrices USING (search_id) LEFT JOIN tuning_searches USING (search_id)
"""

CLASS_FREQUENCIES = """
SELECT search_id, label, count(*) AS n, n / sum(n) OVER (PARTITION BY search_id) AS share,
       (row_number() OVER (PARTITION BY search_id ORDER BY n DESC, label))::INT AS class_rank
FROM test_predictions WHERE NOT isnan(label) GROUP BY search_id, label
"""

CLASS_METRICS = f"""
SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_correct / nullif(n_labelled, 0), 0) AS class_recall,
       2 * n_correct / (n_labelled + n_predicted) AS class_f1
FROM ({class_counts_sql("test_predictions", "search_id")})
"""

WIDE_CONFUSION = f"""
SELECT search_id, label,
       (row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, label))::INT AS row_no,
       {", ".join(f"count(*) FILTER (prediction = {k}) AS as_{k}" for k in range(5))},
       count(*) FILTER (prediction NOT IN (0, 1, 2, 3, 4)) AS as_other
FROM test_predictions WHERE {HAS_LABEL_AND_PREDICTION} GROUP BY search_id, label
"""

FAMILY_CONFUSION = f"""
SELECT family, label, prediction, count(*) AS n, count(DISTINCT search_id) AS n_searches,
       n / sum(n) OVER (PARTITION BY family, label) AS share_of_label
FROM test_predictions JOIN tuning_searches USING (search_id) WHERE {HAS_LABEL_AND_PREDICTION}
GROUP BY family, label, prediction
"""

RECORDING_METRICS = f"""
WITH located AS (
    SELECT * FROM test_predictions JOIN (SELECT beat_id, record_id FROM beats) USING (beat_id)
    WHERE record_id IS NOT NULL AND {HAS_LABEL_AND_PREDICTION})
SELECT record_id, n, n_beats, accuracy, f1
FROM ({group_metrics_sql("located", "record_id")})
JOIN (SELECT record_id, count(DISTINCT beat_id) AS n_beats FROM located GROUP BY ALL)
    USING (record_id)
"""
