"""Parsing and validation of language-model sentiment replies, as column expressions.

A reply is accepted only when the text from its first ``{`` to its last ``}``
is exactly one JSON object with the five required fields, each value a JSON
number or a numeric string within bounds.

The text is wrapped in ``[...]`` and parsed once with ``from_json`` into an
array of structs whose fields are all strings: wrapping makes the parser
reject trailing content such as a second object, and string fields keep JSON
numbers and numeric strings alike as text, while booleans, objects and arrays
fail the numeric cast.  Everything runs in the JVM; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_FIELDS = ["return_2_signal", "return_5_signal", "return_14_signal", "confidence"]
REQUIRED_FIELDS = ["stock"] + VALUE_FIELDS

# Spark's parser is lenient by default; replies must be JSON as its standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DECIMAL = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"

REPLY_SCHEMA = "array<struct<" + ",".join(f"{name}:string" for name in REQUIRED_FIELDS) + ">>"


def extracted_json(reply: Column) -> Column:
    """Text from the first '{' to the last '}' inclusive, or the whole reply if either is missing."""
    first = F.instr(reply, "{")
    last = F.length(reply) - F.instr(F.reverse(reply), "}") + 1
    has_both = (first > 0) & (F.instr(reply, "}") > 0)
    return F.when(has_both, reply.substr(first, last - first + 1)).otherwise(reply)


def parsed_object(text: Column) -> Column:
    """The object's fields as a struct of strings, or null unless the text is exactly one JSON object."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), REPLY_SCHEMA, STRICT_JSON)
    return F.when(F.size(parsed) == 1, parsed[0])


def numeric_value(text: Column) -> Column:
    """The field's text as a double: a JSON number or a numeric string; null for anything else.

    A JSON number too large for a double reaches us as the text ``"Infinity"``
    and is read as infinite, so the range check rejects it.
    """
    overflow = (F.when(text == F.lit('"Infinity"'), F.lit(float("inf")))
                .when(text == F.lit('"-Infinity"'), F.lit(float("-inf"))))
    return F.coalesce(overflow, decimal_value(text))


def decimal_value(text: Column) -> Column:
    """A number written in decimal digits, with or without an exponent, or a word for one that is not finite."""
    return F.when(text.rlike(DECIMAL), F.regexp_replace(text, r"\s", "").try_cast("double"))


def in_bounds(x: Column, low: float, high: float = 1.0) -> Column:
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return finite & (x >= F.lit(low)) & (x <= F.lit(high))
