"""DuckDB reference queries for `deliveries`."""

from pulsegrid.plans.common_sql import IS_BLANK, TRAINING_LINES_CTE, parse_number_sql

_CELLS_ARRAY = f"[{', '.join(f'c{position}' for position in range(188))}]"

POSITIONAL_CELLS = f"""
SELECT line_id, len(parts)::INT AS n_cells,
       list_transform(range(1, 189), lambda i: nullif(parts[i], '')) AS cells
FROM (SELECT line_id, string_split(line, ',') AS parts FROM csv_lines WHERE NOT {IS_BLANK})
"""

REJECTED_LINES = f"""
WITH {TRAINING_LINES_CTE}
SELECT line_id, file_name, line_no, line, reason,
       CASE reason WHEN 'sample' THEN list_filter(range(187), lambda i: numbers[i + 1] IS NULL)[1]
                   WHEN 'label' THEN 187 END::INT AS bad_cell
FROM training_lines WHERE reason IS NOT NULL
"""

FILE_AUDIT = f"""
WITH {TRAINING_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (reason IS NULL) AS n_valid,
       count(*) FILTER (reason = 'blank') AS n_blank,
       count(*) FILTER (reason = 'width') AS n_wrong_width,
       count(*) FILTER (reason IN ('sample', 'label')) AS n_bad_value,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
       [{", ".join(f"count(*) FILTER (reason IS NULL AND label = {k})" for k in range(5))}]
           AS class_counts
FROM training_lines GROUP BY file_name
"""

CAST_FAILURES = f"""
SELECT column_no::INT AS column_no, count(*) FILTER (cell IS NULL) AS n_null,
       count(value) AS n_number, count(*) FILTER (cell IS NOT NULL AND value IS NULL) AS n_bad,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, {parse_number_sql("cell", "FLOAT")} AS value
      FROM (SELECT unnest(range(188)) AS column_no, unnest({_CELLS_ARRAY}) AS cell FROM csv_cells))
GROUP BY ALL
"""

ASSEMBLED_ROWS = f"""
SELECT row_id, numbers[1:187]::DOUBLE[] AS features, numbers[188]::DOUBLE AS label
FROM (SELECT row_id, list_transform({_CELLS_ARRAY}, lambda c: {parse_number_sql("c", "FLOAT")}) AS numbers
      FROM csv_cells)
WHERE list_count(numbers) = 188 AND numbers[188] IN (0, 1, 2, 3, 4)
"""

CLASS_TOTALS = f"""
WITH {TRAINING_LINES_CTE}
SELECT label, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM training_lines WHERE reason IS NULL GROUP BY label
"""
