import os

import pytest

# Python workers import the library from the same place as the tests.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

# Made up for the tests: nulls, empty and blank texts, repeats, odd white space and characters, one long text.
TEXTS = [
    None, "", "   ", "\n\n", "a", "Hello world", "hello  WORLD", "Hello world", "one two three", "one two three four",
    "a\tb\x0bc\x0cd\re\nf", "x\x1cy\x85z q　r", "<|endoftext|>", "cut<|endoftext|> here \n<|endoftext|>", "<|startoftext|>x",
    "İstanbul ß ﬁ é Σίσυφος", "日本語 123 45", "\U0001f600\U0001f44d\U0001f3fd don't I'LL we've", "z" * 5000,
    "same line here\nsame line here\nother\nsame line here", "one two three four five six seven eight nine ten " * 40, "# $ % & | < > *",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a null id, a repeated row, a repeated id with another text, and a column whose name operators use too."""
    rows = [(i * 7 % 50, t, "kept") for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", "kept"), (None, None, None), rows[5], (rows[5][0], "another text", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
