"""Small documents made up for the tests: odd texts, copies and shared lines."""

from __future__ import annotations

import pytest

SHARED = "  This line is shared by Many documents \t"
ROWS = [
    (1, f"{SHARED}\nsomething of its own that stays\n\n", "en"),
    (2, "this line is shared by many documents\nshort\nshort\nshort", "en"),
    (3, f"first\n{SHARED}\nmiddle\n{SHARED}", None),
    (4, None, None),
    (5, "", "en"),
    (6, " \n\t \r\n", "en"),
    (7, "ÉCOLE line of more than twenty characters\nx", "fr"),
    (8, "école line of more than twenty characters\nx", "fr"),
    (9, "École line of more than twenty characters", "fr"),
    (10, "# $ % repeated words here repeated words here repeated words here & < > |", "en"),
    (11, "one", "en"),
    (12, "one two three", "en"),
    (13, "one two three", "en"),
    (13, "one two three", "en"),
    (14, "\n".join(f"Line{i} of{i} a{i} very{i} long{i} text{i}" for i in range(3000)), "en"),
    (None, "this line is shared by many documents\nand a null id", "en"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, blank and long texts, repeated rows and clashing extra columns."""
    rows = [(*row, "extra", 7, True) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, n_lines long, kept boolean")


@pytest.fixture(scope="session")
def sample_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
