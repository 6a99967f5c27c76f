"""Tests for loading CSV directories. All lines, including the malformed ones, are synthetic."""

import gzip

import numpy as np
import pytest

from pulsegrid.plans import deliveries
from tests.made_up import TINY_SHAPE

FILES = {
    "ward [1] é+%.csv": "1e-1,+.5,0.,25E-2,2e0\r\n1e-1,+.5,0.,25E-2,2\r\n",
    "2026/march/no extension": "a,b,c,d,class\n1,2,3,4,0\n\n1,2,3\n1,2,3,4,1,9\n1,NaN,3,4,0\n",
    "labels.csv": '1,2,3,4,3\n1,2,3,4,0.5\n1,2,3,"4",0',
    "stray return.csv": "1,2\r1,2,3,4,0\n",
    "empty.csv": "",
}
DUPLICATE_BEAT = ("ward [1] é+%.csv", [float(np.float32(0.1)), 0.5, 0.0, 0.25], 2.0)
EXPECTED_BEATS = [
    ("no extension", [1.0, 2.0, 3.0, 4.0], 0.0),
    DUPLICATE_BEAT,
    DUPLICATE_BEAT,
]


@pytest.fixture
def csv_folder(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "csv"


def test_scan_parses_or_rejects_every_line(spark, csv_folder):
    scanned_df = deliveries.scan_csv_folder(spark, str(csv_folder), TINY_SHAPE)
    valid_df = scanned_df.filter("is_valid").select("file_name", "features", "label")
    assert sorted(valid_df.collect()) == EXPECTED_BEATS
    rejection_reasons = dict(
        scanned_df.filter("NOT is_valid").select("line", "reason").collect()
    )
    assert len(rejection_reasons) == 9 and rejection_reasons["1,2,3,4,1,9"] == "width"
