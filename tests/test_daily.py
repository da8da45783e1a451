"""The daily run: any split of the raw rows over runs gives the tables that one load of all rows gives."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelcast.plans import daily
from tests.conftest import data_root
from tests.oracle import compare

DATA = os.path.join(data_root(), "sf0.001")
ODD = os.path.join(data_root(), "odd")
TABLES = ("bars", "dividends", "news", "news-parsed", "signals", "rejected", "features")


def test_a_stopped_run_is_started_again(spark, tmp_path, monkeypatch):
    store, cut = str(tmp_path), dt.datetime(2024, 6, 5)
    daily.run_daily_update(spark, DATA, store, until=cut)

    def stopped(*args):
        raise KeyboardInterrupt

    for step in ("update_signals", "update_features"):
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(daily, step, stopped)
            daily.run_daily_update(spark, DATA, store, since=cut)
    compare(daily.run_daily_update(spark, DATA, store, since=cut), "build_features", DATA)
