"""Documents made up for the tests: odd texts, repeated rows and clashing columns."""

from __future__ import annotations

import pytest

from made_up import prose

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, score string, row string, "
          "label string, digest string")


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "other"
    return [(1, base), (2, base), (2, base), (3, " ".join(changed)), (4, None), (5, ""), (6, " \n\t"), (None, "lone words"),
            (None, None), (7, prose(2, 30_000)), (8, "one"), (9, "ONE"), (10, base.replace(" ", "\n  ")),
            (11, "Ünïcode “signs” 日本 x y"), (12, prose(3, 200)), (12, prose(4, 200))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(key, text, "en" if i % 3 else None, "web" if i % 2 else None, i, "k", "s", "r", "l", "d")
            for i, (key, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    rows = [(1, 1, 0), (3, 0, 1), (3, 0, 1), (8, 1, 0), (9, None, None), (None, 1, 1), (12, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    from mercata.llm.packing import default_tokenizer

    return default_tokenizer()
