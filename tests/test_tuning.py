"""Tests for the full grid searches on realistic beats."""

import numpy as np
import pytest

from pulsegrid.families import KFOLD, LOGISTIC, NETWORK, SVM
from pulsegrid.plans import search_log
from tests.compare import columns, run_sql, load_usable_arrays

GRIDS = {
    LOGISTIC: {"reg_param": (1, 0), "elastic_net": (1, 0), "max_iter": (100, 1000)},
    SVM: {"reg_param": (1, 0), "max_iter": (100, 1000)},
    NETWORK: {"step_size": (1, 0.01), "max_iter": (100, 1000)},
}


@pytest.fixture(scope="module")
def labels(spark, sample_warehouse) -> np.ndarray:
    return load_usable_arrays(sample_warehouse)[2]


def test_param_doc_report_covers_every_search(spark, sample_warehouse):
    searches = run_sql("FROM tuning_searches", sample_warehouse).to_pylist()
    rows = search_log.param_doc_report(spark, sample_warehouse).collect()
    param_docs = {(row.search_id, row.component, row.param): row for row in rows}
    assert len(param_docs) == len(rows) and all(row.description for row in rows)
    for search in searches:
        max_iter_doc = param_docs[search["search_id"], "classifier", "maxIter"]
        assert (max_iter_doc.default_value, max_iter_doc.value) == (
            "100",
            str(search["max_iters"] or 100),
        )
        split_param = "n_folds" if search["method"] == KFOLD else "train_ratio"
        assert (search["search_id"], "tuner", split_param) in param_docs
