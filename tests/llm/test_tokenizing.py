"""Test that per-word encoding produces the same token ids as full-text encoding."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import collect_tuples
from wellcast.llm import tokenizing
from wellcast.llm.jobs import TRAINING_TOKENIZER, WORD_TOKENIZER
from wellcast.llm.tokenizing import CachingTokenizer

FRAGMENTS = [
    *"  \n\n\t\r.,!?:'aZ9éΣ×\u0301\u00a0\u2003\x85\x1c日🙂",
    *["'s", "'ll", "word", "<|endoftext|>"],
]
EDGE_CASE_TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
)


def definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, WORD_TOKENIZER])
def memory(request):
    return CachingTokenizer(definition(request.param))


def assert_matches_reference_encoding(caching_tokenizer, texts):
    ids, offsets = caching_tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = caching_tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=600, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_arbitrary_texts_match_reference_encoding(memory, texts):
    assert memory.cuts_words
    assert_matches_reference_encoding(memory, texts)


def test_word_cache_size_is_bounded(memory, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 100)
    for seed in range(3):
        assert_matches_reference_encoding(memory, [make_prose(seed, 500)])
        assert len(memory.words) <= 100


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(definition(TRAINING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    caching_tokenizer = CachingTokenizer(tokenizer.to_str())
    assert not caching_tokenizer.cuts_words
    assert_matches_reference_encoding(caching_tokenizer, [make_prose(1, 80), ""])


def test_token_counts_include_eos_token(spark, encoder, plain_ids):
    counts_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", encoder.count_tokens("text")
    )
    assert collect_tuples(counts_df) == list(
        enumerate(map(len, plain_ids(EDGE_CASE_TEXTS)))
    )
