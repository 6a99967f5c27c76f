"""Compare approximate queries (sketches and sampling) with brute-force results on the same rows."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pulsegrid.plans import archive, evaluation, live, saved_models, saved_models_sql
from pulsegrid.plans.common_sql import HAS_LABEL_AND_PREDICTION
from tests.compare import reference_f1, run_sql, load_usable_arrays


def assert_is_quantile(estimate: float, values: np.ndarray, q: float) -> None:
    """Assert that the estimate of quantile q has a rank error of at most 1%, plus one row."""
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (q + 0.01) * len(values) + 1
    assert (values <= estimate).sum() >= (q - 0.01) * len(values) - 1


def collect_groups(sql: str, data_dir: str) -> dict[int, np.ndarray]:
    groups = defaultdict(list)
    for key, *values in map(dict.values, run_sql(sql, data_dir).to_pylist()):
        groups[key].append(values)
    return {key: np.array(rows) for key, rows in groups.items()}


def test_waveform_quantiles_are_within_rank_tolerance(spark, warehouse):
    _, features, labels = load_usable_arrays(warehouse)
    quantile_rows = archive.class_waveform_quantiles(spark, warehouse).collect()
    assert (
        len({row[:2] for row in quantile_rows})
        == len(quantile_rows)
        == 187 * len(set(labels))
    )
    for label, sample_no, n, *estimates in quantile_rows:
        values = features[labels == label, sample_no]
        assert n == len(values)
        for estimate, q in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_is_quantile(estimate, values, q)


def test_delay_quantiles_are_within_rank_tolerance(spark, warehouse):
    delays = collect_groups(
        """SELECT monitor_id, epoch_us(received_at) - epoch_us(sent_at) FROM live_lines
           WHERE monitor_id IS NOT NULL AND sent_at IS NOT NULL""",
        warehouse,
    )
    quantile_rows = live.live_delay_quantiles(spark, warehouse).collect()
    assert sorted(row.monitor_id for row in quantile_rows) == sorted(delays)
    for monitor_id, n, max_delay, median, p95 in quantile_rows:
        assert (n, max_delay) == (len(delays[monitor_id]), delays[monitor_id].max())
        assert_is_quantile(median, delays[monitor_id], 0.5)
        assert_is_quantile(p95, delays[monitor_id], 0.95)


def test_f1_std_matches_reference_bootstrap(spark, hostile_warehouse):
    sql = f"SELECT search_id, label, prediction FROM test_predictions WHERE {HAS_LABEL_AND_PREDICTION}"
    rows_by_search = collect_groups(sql, hostile_warehouse)
    rng = np.random.default_rng(5)
    f1_stats = sorted(
        evaluation.f1_bootstrap_spread(spark, hostile_warehouse).collect()
    )
    assert [row.search_id for row in f1_stats] == sorted(rows_by_search)
    for search_id, n, f1, f1_std in f1_stats:
        rows = rows_by_search[search_id]
        expected = np.std(
            [reference_f1(*rng.choice(rows, len(rows)).T) for _ in range(1000)]
        )
        assert (n, f1) == (len(rows), pytest.approx(reference_f1(*rows.T)))
        assert f1_std == pytest.approx(expected, rel=0.2, abs=1e-9)
    assert f1_stats == sorted(
        evaluation.f1_bootstrap_spread(spark, hostile_warehouse).collect()
    )


def test_sampled_accuracy_approximates_exact_accuracy(spark, warehouse):
    exact = {
        r["model_id"]: r
        for r in run_sql(saved_models_sql.LEADERBOARD, warehouse).to_pylist()
    }
    estimates = saved_models.sampled_model_accuracy(spark, warehouse).collect()
    assert sorted(row.model_id for row in estimates) == sorted(exact)
    assert len({row.n_sample for row in estimates}) == 1
    for model_id, n_usable, n_sample, n_correct, accuracy in estimates:
        exact_acc = exact[model_id]["accuracy"]
        assert n_usable == exact[model_id]["n"]
        assert abs(n_sample - n_usable / 10) <= 5 * math.sqrt(0.09 * n_usable) + 1
        assert accuracy == n_correct / n_sample
        assert (
            abs(accuracy - exact_acc)
            <= 5 * math.sqrt(exact_acc * (1 - exact_acc) / n_sample) + 3 / n_sample
        )


@pytest.mark.parametrize(
    "query",
    [
        archive.class_waveform_quantiles,
        archive.holdout_split,
        evaluation.f1_bootstrap_spread,
        live.live_delay_quantiles,
        saved_models.sampled_model_accuracy,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_warehouse, query):
    assert query(spark, empty_warehouse).collect() == []
