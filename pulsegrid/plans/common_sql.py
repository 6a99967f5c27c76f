"""Shared SQL fragments for the DuckDB reference queries used to verify the Spark results.

The `*_sql` modules compute each exact result as simply as possible, ignoring scalability and
sharing no code with Spark. They expect the warehouse tables to be views with the same names.
"""

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]*"
_NUMBER_PATTERN = rf"{_WHITESPACE_PATTERN}([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}"

IS_BLANK = f"(line IS NULL OR regexp_full_match(line, '{_WHITESPACE_PATTERN}'))"
HAS_LABEL_AND_PREDICTION = "NOT isnan(label) AND NOT isnan(prediction)"


def parse_number_sql(cell: str, number_type: str) -> str:
    """Build an expression that parses text as a finite number, or returns null if invalid."""
    value = (
        f"TRY_CAST(regexp_extract({cell}, '^{_NUMBER_PATTERN}$', 1) AS {number_type})"
    )
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def class_scores_sql(features: str, model: str = "model") -> str:
    """Build an expression that computes a saved model's class scores from a list of doubles."""
    hidden_activations = (
        f"list_transform({model}.hidden_weights, lambda u, j: "
        f"1 / (1 + exp(least(700, -(list_dot_product(u, {features}) + {model}.hidden_bias[j])))))"
    )
    inputs = f"CASE WHEN {model}.family = 'network' THEN {hidden_activations} ELSE {features} END"
    return (
        f"list_transform([{inputs}], lambda z: list_transform({model}.weights, "
        f"lambda w, k: list_dot_product(w, z) + {model}.bias[k]))[1]"
    )


def predicted_class_sql(features: str, model: str = "model") -> str:
    """Build an expression for the argmax of `class_scores_sql`; ties go to the lowest class."""
    scores = class_scores_sql(features, model)
    return f"list_transform([{scores}], lambda s: list_position(s, list_max(s)) - 1)[1]::DOUBLE"


def class_counts_sql(source: str, keys: str) -> str:
    """Build a query that counts labelled, predicted and correct rows per group and class."""
    return f"""
    SELECT {keys}, class_value, sum(labelled)::BIGINT AS n_labelled,
           sum(1 - labelled)::BIGINT AS n_predicted, sum(correct)::BIGINT AS n_correct
    FROM (SELECT {keys}, label AS class_value, 1 AS labelled, (label = prediction)::INT AS correct
          FROM {source} WHERE {HAS_LABEL_AND_PREDICTION}
          UNION ALL
          SELECT {keys}, prediction, 0, 0 FROM {source} WHERE {HAS_LABEL_AND_PREDICTION})
    GROUP BY ALL
    """


def group_metrics_sql(source: str, keys: str) -> str:
    """Build a query for the row count, accuracy and weighted F1 of each group."""
    return f"""
    SELECT {keys}, sum(n_labelled)::BIGINT AS n, sum(n_correct) / sum(n_labelled) AS accuracy,
           sum(n_labelled * 2 * n_correct / (n_labelled + n_predicted)) / sum(n_labelled) AS f1
    FROM ({class_counts_sql(source, keys)}) GROUP BY ALL
    """


TRAINING_LINES_CTE = f"""
training_lines AS (
    SELECT *, numbers[1:187]::DOUBLE[] AS features, numbers[188]::DOUBLE + 0 AS label,
           CASE WHEN {IS_BLANK} THEN 'blank'
                WHEN len(numbers) != 188 THEN 'width'
                WHEN list_count(numbers[1:187]) < 187 THEN 'sample'
                WHEN NOT coalesce(numbers[188] IN (0, 1, 2, 3, 4), false) THEN 'label' END AS reason
    FROM (SELECT *, list_transform(string_split(line, ','), lambda c: {parse_number_sql("c", "FLOAT")})
                    AS numbers
          FROM csv_lines))
"""

FEED_LINES_CTE = f"""
feed_lines AS (
    SELECT *, CASE WHEN {IS_BLANK} THEN 'blank'
                   WHEN len(features) != 187 THEN 'width'
                   WHEN list_count(features) < 187 THEN 'sample' END AS reason
    FROM (SELECT *, list_transform(string_split(line, ','), lambda c: {parse_number_sql("c", "DOUBLE")})
                    AS features
          FROM live_lines)),
valid_lines AS MATERIALIZED (SELECT * FROM feed_lines WHERE reason IS NULL)
"""

SCREENED_BEATS_CTE = """
scorable_beats AS MATERIALIZED (
    SELECT beat_id, features::DOUBLE[] AS features, label FROM beats
    WHERE len(features) = 187 AND len(list_filter(features, lambda v: isfinite(v))) = 187),
usable_beats AS (SELECT * FROM scorable_beats WHERE label IN (0, 1, 2, 3, 4))
"""

LATEST_MODEL_SUBQUERY = "(SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)"
