import os

import pytest
import tokenizers

from tailback.llm.tokenizer import DEFAULT_FILE, ByteTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return ByteTokenizer(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that calls the ``tokenizers`` library directly."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(text or "", add_special_tokens=False)
