"""Tests that word caching never changes the token IDs of a text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import prose
from tillbook.llm import tokens

TEXT_FRAGMENTS = [
    *" \n\tab'1é.<😀中\x00\x1c\x85\u00a0\u2003\u3000",
    "  ",
    "'s",
    " a",
    "<|endoftext|>",
]


def encode_texts(vocabulary, texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    chunks = vocabulary.encode(batch)
    return [
        doc_tokens.tolist()
        for _, ids, offsets in chunks
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=8
    )
)
def test_token_ids_match_whole_text_encoding(vocabulary, plain_ids, texts):
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_token_ids_are_correct_when_word_cache_overflows(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 500)
    texts = [prose(seed % 7) for seed in range(30)]
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]


def test_non_byte_level_vocabulary_encodes_whole_texts():
    vocabulary = tokens.Vocabulary.named("word_bpe_49k.json", end_id=7)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    texts = ["Some  Words\nhere", "", prose(1)]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_texts(vocabulary, texts) == expected
