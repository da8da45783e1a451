"""Rows for the corpus operators.  All texts here are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, words string"


@pytest.fixture(scope="session")
def corpus():
    """Texts with nulls, blanks, odd characters, copies, near copies, shared lines and one very long text."""
    pick = random.Random(7)
    vocabulary = ["".join(pick.choice("aeinorstlu") for _ in range(pick.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choice(vocabulary) for _ in range(n)).capitalize() + "."

    out = [None, "", "   ", "\n\n", "One", "a b c", "a b c", "Ünïcode ▁ 日本語 😀 mixed\ttabs\r\n",
           "<|endoftext|> is text  <|endoftext|> here", "x" * 5000, "\x00 nul \x1f unit"]
    base = prose(300)
    out += [base] * 4 + [base.replace(vocabulary[3], "changed", 1) + " tail" * n for n in range(3)]
    out += ["\n".join(prose(pick.randint(3, 60)) for _ in range(pick.randint(1, 6))) for _ in range(60)]
    out.append(prose(30000))
    return out


@pytest.fixture(scope="session")
def docs(spark, corpus):
    rows = [(i, t, "en", None, None if t is None else len(t), 1, "clash") for i, t in enumerate(corpus)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
