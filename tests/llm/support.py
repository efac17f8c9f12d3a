"""Helpers for building small test corpora. All text is synthetic, including low-quality samples."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
SYLLABLES = "ka lo mi ran te su bel or in qua zé ño".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "two words",
    "no\u00a0break\u2003here \x1c\x85 nul\x00byte",
    "Ünï ΣΑΣ İ e\u0301 日本語のテキスト 🙂🙂",
]


def make_prose(seed, num_words):
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    text = "".join(word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words)
    return re.sub(
        r"(^|\.\s)(\w)", lambda match: match[1] + match[2].upper(), text
    ).strip()


def make_low_quality_text(seed, num_words):
    """Generate text with symbol noise, all caps or repeated words, depending on the seed."""
    words = make_prose(seed, num_words).split()
    noisy_variants = [
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        [word for word in words[::3] for _ in range(3)],
    ]
    return " ".join(noisy_variants[seed % 3])


def make_document_rows(texts, sources=("web",)):
    """Build rows from texts (keyed by id or numbered from 0), assigning sources round-robin."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return [
        {"doc_id": doc_id, "text": text, "source": sources[index % len(sources)]}
        for index, (doc_id, text) in enumerate(pairs)
    ]


def documents(spark, texts):
    """Create a documents DataFrame from texts."""
    return create_df(spark, make_document_rows(texts), DOCUMENTS_SCHEMA)


def make_dirty_documents(docs, *extra_columns):
    """Duplicate every row, append a row with a null id, and add the given extra columns."""
    null_id_df = create_df(
        docs.sparkSession, [{"text": make_prose(0, 30)}], DOCUMENTS_SCHEMA
    )
    extra_exprs = [f"'x' as {name}" for name in extra_columns]
    return docs.union(docs).union(null_id_df).selectExpr("*", *extra_exprs)


def create_labels_df(spark, labels):
    """Create a labels DataFrame from a mapping of document id to quality label."""
    rows = [{"doc_id": doc_id, "quality": label} for doc_id, label in labels.items()]
    return create_df(spark, rows, LABELS_SCHEMA)


def save_table(data_dir, name, rows, schema):
    """Write rows as a Parquet table in ``data_dir``."""
    pq.write_table(create_arrow_table(rows, schema), Path(data_dir, f"{name}.parquet"))


def split_on_whitespace(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
