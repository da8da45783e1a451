"""Small string expressions: symbol normalisation and search queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.dates import col_


def norm_symbol(c: str | Column = "symbol") -> Column:
    """Symbols compare upper-cased with surrounding spaces removed."""
    return F.upper(F.trim(col_(c)))


def keyword_query(keywords: str | Column = "keywords") -> Column:
    """Join a keyword list into a search query: each keyword, as given, in double quotes, joined by OR."""
    quoted = F.transform(col_(keywords), lambda k: F.concat(F.lit('"'), k, F.lit('"')))
    return F.array_join(quoted, " OR ")


def model_name(symbol: str | Column) -> Column:
    """Registry name of a symbol's model: the lower-cased symbol followed by ``_lstm``."""
    return F.concat(F.lower(col_(symbol)), F.lit("_lstm"))
