"""Recorded downloads and daily loads against plain loops, and their restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from panelcast.operators import news as news_operators
from panelcast.plans import downloads, loads, news
from panelcast.sources.tables import read_raw
from tests.conftest import data_root

FOLDERS = [os.path.join(data_root(), name) for name in ("sf0.001", "odd")]


def rows_of(df):
    """A frame's rows as a sorted list of tuples of texts, nulls alike."""
    return sorted(tuple("" if pd.isna(v) else str(v) for v in row) for row in df.toPandas().itertuples(index=False))


def table(data, name):
    return pd.read_parquet(f"{data}/{name}.parquet")


def plain_downloads(replies):
    """Bars and dividends of recorded replies, one reply after another."""
    bars, dividends = {}, {}
    replies = replies.assign(symbol=replies.symbol.str.strip().str.upper()).sort_values(["symbol", "download_id", "attempt"])
    for (symbol, _, kind), calls in replies.groupby(["symbol", "download_id", "kind"]):
        for call in calls[calls.attempt <= 5].itertuples():
            try:
                body = json.loads(call.body)
            except (TypeError, ValueError):
                continue
            if not body["index"]:
                continue
            for day, cells in zip(body["index"], body["data"]):
                key = symbol, dt.date.fromisoformat(day[:10])
                if kind == "dividends":
                    if cells is not None:
                        dividends.setdefault(key, float(cells))
                elif key[1] < call.replied_at.date():
                    row = dict(zip([name for name, _ in body["columns"]], cells))
                    bars.setdefault(key, [row.get(c) for c in ("Open", "High", "Low", "Close", "Volume")])
            break
    return bars, dividends


@pytest.mark.parametrize("data", FOLDERS)
def test_recorded_downloads(spark, data):
    bars, dividends = plain_downloads(table(data, "price_replies"))
    expected = {key: [*map(str, row[:4]), row[4] if row[4] is None else int(row[4]), dividends.get(key)]
                for key, row in bars.items()}
    found = {(r.symbol, r.date): r for r in downloads.download_prices(spark, data).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for key, (*prices, volume, dividend) in expected.items():
        row = found[key]
        assert [str(None if x is None else x) for x in (row.open, row.high, row.low, row.close)] == \
            [str(None if x == "None" else float(x)) for x in prices]
        assert (row.volume, row.dividends) == (volume, dividend)


def test_a_late_dividend_and_a_corrected_price(spark, tmp_path):
    # Made-up symbol and calls: the second download corrects a price and brings a dividend.
    def call(number, kind, attempt, body):
        return number, " ab ", kind, attempt, dt.datetime(2024, 1, 5 + number), body

    def bars(close, *extra):
        return json.dumps({"columns": [["Close", "AB"], ["Other", "AB"]], "index": ["2024-01-04T00:00:00+09:00", *extra],
                           "data": [[close, 1]] * (1 + len(extra))})

    calls = [call(1, "prices", 1, None), call(1, "prices", 2, "<html>"), call(1, "prices", 3, bars(1.5, "2024-01-06")),
             call(1, "prices", 4, bars(9.0)), call(1, "dividends", 1, '{"index": [], "data": []}'),
             call(2, "prices", 1, bars(2.5, "2024-01-06")),
             call(2, "dividends", 1, '{"index": ["2024-01-04", "2024-01-06"], "data": [0.25, null]}')]
    replies = spark.createDataFrame(calls, "download_id long, symbol string, kind string, attempt int, replied_at timestamp, "
                                           "body string")
    requests = downloads.recorded_requests(replies)
    found = downloads.run_download(spark, requests, downloads.recorded_answer, str(tmp_path), sleep=lambda s: None)
    assert sorted((str(r.date), r.open, r.close, r.dividends) for r in found.collect()) == \
        [("2024-01-04", None, 1.5, 0.25), ("2024-01-06", None, 2.5, None)]


def plain_loads(bars):
    """The report of all loads, one load after another."""
    bars = bars.assign(symbol=bars.symbol.str.strip().str.upper(), load=bars.fetched_at.dt.date, day=bars.Date.dt.date)
    stored, report = set(), []
    for load, rows in sorted(bars.groupby("load"), key=lambda x: x[0]):
        new = set(zip(rows.symbol[rows.day < load], rows.day[rows.day < load])) - stored
        symbols = {s for s, _ in new} - {s for s, _ in stored}
        stored |= new
        days = [day for _, day in new]
        report.append((load, len(rows), len(new), len(symbols), min(days, default=""), max(days, default=""), len(stored)))
    return sorted(tuple(map(str, row)) for row in report)


def test_a_stopped_load_runs_again(spark, tmp_path, monkeypatch):
    store, add = str(tmp_path), loads.append_rows

    def stopped(rows, path):
        if path.endswith("loads"):
            raise KeyboardInterrupt
        return add(rows, path)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(loads, "append_rows", stopped)
        loads.run_price_loads(spark, FOLDERS[0], store)
    loads.run_price_loads(spark, FOLDERS[0], store)
    assert rows_of(loads.load_report(spark, store)) == plain_loads(table(FOLDERS[0], "daily_bars"))


@pytest.mark.parametrize("data", FOLDERS)
def test_news_of_two_providers(spark, data):
    def least(*values):
        return tuple((v is not None, v) for v in values)

    stories = {}
    for r in news.news_table(spark, data).filter("scope = 'company'").collect():
        key = r.symbol, r.link.split("?")[0].split("#")[0]
        stories.setdefault(key, []).append(((0, r.ingest_seq, r.position), r.date, r.title, r.source))
    feed = {}
    for r in read_raw(spark, data, "headlines").collect():
        if r.headline is not None and r.datetime is not None:
            feed.setdefault((r.related.strip().upper(), r.id), []).append(r)
    for (symbol, number), records in feed.items():
        r = min(records, key=lambda r: least(r.datetime, r.headline, r.url, r.source))
        story = r.url.split("?")[0].split("#")[0] if r.url else f"id:{number}"
        day = dt.datetime.fromtimestamp(r.datetime, dt.timezone.utc).date()
        stories.setdefault((symbol, story), []).append(((1, r.datetime, number), day, r.headline, r.source))
    expected = []
    for key, rows in stories.items():
        first, kinds = min(rows, key=lambda row: row[0]), {row[0][0] for row in rows}
        date = min((row[1] for row in rows if row[1]), default="")
        expected.append((*key, str(date), first[2] or "", first[3] or "",
                         "both" if len(kinds) == 2 else "feed" if 1 in kinds else "search"))
    found = rows_of(news.combine_news(spark, data))
    assert found == sorted(expected) and {row[-1] for row in found} == {"search", "feed", "both"}


def test_records_without_links(spark):
    # Made-up records.
    searched = spark.createDataFrame([], "symbol string, scope string, link string, date date, ingest_seq long, position int, "
                                         "title string, source string")
    records = spark.createDataFrame([(1, " a ", 86_400, "new", "", "s"), (1, "A", 86_399, "old", None, "s"),
                                     (2, "A", None, "no time", "x", "s"), (1, "b", 0, "other", "u#1", None)],
                                    "id long, related string, datetime long, headline string, url string, source string")
    assert rows_of(news_operators.combine_providers(searched, records)) == [
        ("A", "id:1", "1970-01-01", "old", "s", "feed"), ("B", "u", "1970-01-01", "other", "", "feed")]
