"""CSV export and import of the price history, as the single-horizon experiment reads its input.

Writing uses a header row, ``yyyy-MM-dd`` dates and empty fields for nulls;
reading uses an explicit schema (no inference) and fails fast on a malformed
row, so a header never turns into data and doubles round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.schemas import PRICES, struct

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": ""}


def write_prices_csv(prices: DataFrame, path: str) -> None:
    prices.select(*[f.name for f in struct(PRICES).fields]).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(struct(PRICES)).options(mode="FAILFAST", **CSV_OPTIONS).csv(path)
