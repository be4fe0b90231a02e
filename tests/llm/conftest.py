import os

import pytest
from tokenizers import Tokenizer

from reelrank.llm.bpe_model import DEFAULT_FILE, BpeModel


@pytest.fixture(scope="session")
def model():
    return BpeModel.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
