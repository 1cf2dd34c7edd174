import os

import pytest

from folio.llm.jobs import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file()


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, repeated and very long ones, with columns named like results."""
    long_text = " ".join(f"word{n % 977} and{n % 31}" for n in range(40_000))
    passage = "This passage of well over fifty bytes stands in several of the texts. "
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one two"), (5, "One TWO"), (6, long_text), (7, long_text + " end"),
            (8, passage + "First."), (9, "Second. " + passage), (9, "Second. " + passage), (10, "née ☃ 数字 <|endoftext|> x"),
            (11, passage * 3), (12, "aaaa" * 30), (13, "aaaa" * 30)]
    return spark.createDataFrame(
        [(i, t, "a", 0, "b", 1) for i, t in rows],
        "doc_id long, text string, n_bytes string, shard int, unit string, kept int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
