"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import features, prices
from tests.conftest import data_root
from tests.oracle import compare


def test_csv_round_trip_is_exact(spark):
    data_dir = os.path.join(data_root(), "odd")
    compare(prices.bars_csv_roundtrip(spark, data_dir), "ingest_prices", data_dir)
