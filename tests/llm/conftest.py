import pytest
import tiktoken

from heedwise.llm.bpe import Tokenizer
from tests.llm.support import to_tiktoken_encoding


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def library(tokenizer: Tokenizer) -> tiktoken.Encoding:
    return to_tiktoken_encoding(tokenizer)
