"""DuckDB reference queries for the exact results in `archive`."""

from pulsegrid.plans.common_sql import FEED_LINES_CTE, SCREENED_BEATS_CTE

_SAMPLES_CTE = f"""
{SCREENED_BEATS_CTE},
samples AS (
    SELECT label, unnest(range(187))::INT AS sample_no, unnest(features) AS value FROM usable_beats)
"""

BEAT_STATES = """
SELECT CASE WHEN features IS NULL THEN 'missing'
            WHEN len(features) != 187 THEN 'width'
            WHEN len(list_filter(features, lambda v: isfinite(v))) < 187 THEN 'not_finite'
            ELSE 'ok' END AS features_state,
       CASE WHEN label IS NULL OR isnan(label) THEN 'missing'
            WHEN label < 0 OR label > 4 THEN 'out_of_range'
            WHEN label != floor(label) THEN 'fractional'
            ELSE 'ok' END AS label_state,
       count(*) AS n_beats, min(beat_id) AS first_beat_id
FROM beats GROUP BY ALL
"""

SAMPLE_STATISTICS = f"""
WITH {_SAMPLES_CTE}
SELECT sample_no, count(*) AS n, count(*) FILTER (value != 0) AS n_nonzero,
       avg(value) AS mean_value, coalesce(stddev_samp(value), 0) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM samples GROUP BY sample_no
"""

CLASS_PROFILES = f"""
WITH {_SAMPLES_CTE},
means AS (SELECT label, sample_no, count(*) AS n, avg(value) AS mean FROM samples GROUP BY ALL)
SELECT label, n, n / sum(n) OVER () AS share,
       (row_number() OVER (ORDER BY n DESC, label))::INT AS class_rank,
       list(mean ORDER BY sample_no) AS mean_features
FROM means GROUP BY label, n
"""

OUT_OF_RANGE_COUNTS = f"""
WITH {_SAMPLES_CTE}, {FEED_LINES_CTE},
ranges AS (
    SELECT sample_no, min(value) AS min_value, max(value) AS max_value FROM samples GROUP BY ALL),
live AS (SELECT unnest(range(187))::INT AS sample_no, unnest(features) AS value FROM valid_lines)
SELECT sample_no, min_value, max_value, count(*) AS n,
       count(*) FILTER (value < min_value) AS n_below,
       count(*) FILTER (value > max_value) AS n_above
FROM ranges JOIN live USING (sample_no) GROUP BY sample_no, min_value, max_value
"""
