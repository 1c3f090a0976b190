import os

import pytest

from pricetide.llm.corpus import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file():
    """A function that resolves a tokenizer file name to its path."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")
