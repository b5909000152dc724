"""All texts in these tests, including the control tokens, are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sessionmill.llm import encoders, queries
from sessionmill.llm.chat import ChatTemplate
from sessionmill.llm.tokens import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *ChatTemplate().control_tokens(),
    "<|endoftext|>",
    *" \n\t\x85\xa0<|'stel1.é漢🙂",
]


def read_tokenizer_json(name: str) -> str:
    return resolve_tokenizer_path(name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def both_encoders():
    tokenizer = ChatTemplate().tokenizer(read_tokenizer_json(queries.TOKENIZER_FILE))
    return encoders.word_offset_encoder(tokenizer), encoders.text_offset_encoder(
        tokenizer
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)
)
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
def test_word_and_text_encoders_return_same_ids_and_offsets(both_encoders, texts):
    word_encoding, text_encoding = (
        [array.tolist() for array in encode(texts)] for encode in both_encoders
    )
    assert word_encoding == text_encoding


def test_tokenizer_that_alters_text_is_not_plain_byte_level():
    assert encoders.is_plain_byte_level(read_tokenizer_json(queries.TOKENIZER_FILE))
    assert not encoders.is_plain_byte_level(read_tokenizer_json("word_bpe_49k.json"))
