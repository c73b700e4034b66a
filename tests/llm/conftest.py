import pytest

from reviewlake.llm.bpe import Vocabulary


@pytest.fixture
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
