import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Rows for every operator: made-up texts with nulls, repeats, ties, long texts and a clashing extra column."""
    base = " ".join(f"word{i}" for i in range(300))
    texts = ["", None, " \t\n", "one", "one", " o n e ", "Two words", "naïve café ☃ 你好", base, base, base + " tail", base.replace("word7 ", "other "),
             "x" * 5000, "spaces" + " " * 20000 + "end", "'re 're don't 12345 !?! \n\n\t z", base[:900] + " different end", "a<|endoftext|>b",
             " ".join(f"long{i % 977}" for i in range(30000))]
    rows = [(i, text, i % 2, 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, block int")
