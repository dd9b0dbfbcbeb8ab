"""Shared tokenizer and configuration fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tillbook.llm import id_sets
from tillbook.llm.tokens import Vocabulary


@pytest.fixture
def without_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcasting of id sets to exercise the large-corpus code path."""
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_IDS", 0)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.named("byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """A reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
