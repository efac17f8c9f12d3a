"""Shared tokenizer fixtures."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from wellcast.llm.jobs import TRAINING_TOKENIZER
from wellcast.llm.tokenizing import Encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder.load(spark, TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that runs ``tokenizers`` on unsplit texts and appends EOS id 2."""

    def encode(texts, name=TRAINING_TOKENIZER):
        tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
        encodings = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [[*encoding.ids, 2] for encoding in encodings]

    return encode
