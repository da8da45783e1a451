"""Explicit schemas of the raw inputs and of the tables the jobs produce.

Raw inputs are read with these schemas, never inferred, so a vendor that
changes a type fails loudly at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw vendor, news, language-model and tracking-store tables.
RAW_TABLES = {
    "daily_bars": (
        "symbol STRING, Date TIMESTAMP_NTZ, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, "
        "Volume BIGINT, pull_id BIGINT, fetched_at TIMESTAMP"
    ),
    "dividend_events": "symbol STRING, Date TIMESTAMP, Dividends DOUBLE, pull_id BIGINT, fetched_at TIMESTAMP",
    "tickers": (
        "symbol STRING, name STRING, exchange STRING, exchange_tz STRING, currency STRING, industry STRING, "
        "history_start DATE, listed_on DATE, delisted_on DATE"
    ),
    "search_terms": "symbol STRING, scope STRING, keywords ARRAY<STRING>",
    "news_responses": (
        "request_id BIGINT, symbol STRING, scope STRING, query STRING, slice_start DATE, slice_end DATE, "
        "attempt INT, status INT, fetched_at TIMESTAMP, body STRING"
    ),
    "signal_replies": (
        "request_id BIGINT, symbol STRING, target_date DATE, attempt INT, status INT, "
        "requested_at TIMESTAMP, reply STRING"
    ),
    "model_runs": (
        "run_id STRING, experiment STRING, run_name STRING, status STRING, start_time TIMESTAMP, "
        "end_time TIMESTAMP, params MAP<STRING, STRING>, tags MAP<STRING, STRING>"
    ),
    "run_metrics": "run_id STRING, key STRING, value DOUBLE, step BIGINT, logged_at TIMESTAMP",
    "model_versions": "name STRING, version INT, run_id STRING, stage STRING, created_at TIMESTAMP",
    "price_replies": (
        "download_id BIGINT, symbol STRING, kind STRING, start_date DATE, attempt INT, replied_at TIMESTAMP, body STRING"
    ),
    "headlines": (
        "id BIGINT, related STRING, category STRING, datetime BIGINT, headline STRING, source STRING, summary STRING, "
        "url STRING, image STRING"
    ),
    "alias_events": "event_seq BIGINT, name STRING, alias STRING, version INT, set_at TIMESTAMP",
    "forecasts": (
        "run_id STRING, name STRING, version INT, symbol STRING, date DATE, target STRING, "
        "predicted DOUBLE, scored_at TIMESTAMP"
    ),
    "model_weights": "run_id STRING, tensor STRING, shape ARRAY<INT>, values ARRAY<DOUBLE>",
    "price_replies": (
        "download_id BIGINT, symbol STRING, kind STRING, start_date DATE, attempt INT, replied_at TIMESTAMP, body STRING"
    ),
    "headlines": (
        "id BIGINT, related STRING, category STRING, datetime BIGINT, headline STRING, source STRING, summary STRING, "
        "url STRING, image STRING"
    ),
}

PRICES = (
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, dividends DOUBLE"
)

# Column groups of the feature table.
BASE_FEATURES = ["open", "high", "low", "close", "volume", "year", "month", "day"]
EXTRA_FEATURES = ["dividends", "ma20", "rsi14", "ATR"]
SIGNAL_COLUMNS = ["return_2_signal", "return_5_signal", "return_14_signal", "confidence"]
TARGETS = ["return_2", "return_5", "return_14"]
HORIZONS = [2, 5, 14]

FEATURE_COLUMNS = (
    ["symbol", "date", "open", "high", "low", "close", "volume", "dividends", "year", "month", "day",
     "ma20", "rsi14", "ATR"] + TARGETS + SIGNAL_COLUMNS
)

# The widest feature set: every model input column, in the order models use.
ALL_MODEL_FEATURES = BASE_FEATURES + EXTRA_FEATURES + SIGNAL_COLUMNS

EXTENDED_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume", "MA5", "MA10", "MA20", "price_change",
    "volume_change", "RSI", "ATR", "MACD", "MACD_signal", "MACD_histogram", "volatility", "price_position",
]

NEWS = (
    "symbol STRING, scope STRING, title STRING, link STRING, snippet STRING, date DATE, source STRING, "
    "imageUrl STRING, ingest_seq BIGINT, position INT"
)

SIGNALS = (
    "symbol STRING, date DATE, return_2_signal DOUBLE, return_5_signal DOUBLE, return_14_signal DOUBLE, "
    "confidence DOUBLE, ingest_seq BIGINT"
)


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
