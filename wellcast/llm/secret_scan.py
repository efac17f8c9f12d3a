"""Secret scanning with a random forest that filters out the patterns' false positives.

The forest is trained with MLlib in :mod:`secret_training`. Inference runs inside the scanning task,
so detection, classification and redaction take a single pass over the texts. The most common
dictionary words are broadcast. Any remaining words are joined to the candidates' substrings in an
earlier pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wellcast.llm.corpus import text_bytes
from wellcast.llm.secret_candidates import (
    CANDIDATE_PREFILTER,
    Describer,
    find_candidates,
)
from wellcast.llm.secret_words import RARE_WORDS_COLUMN, with_rare_words
from wellcast.llm.shipping import ship_library

THRESHOLD = 0.5
MASK = "[SECRET]"
CANDIDATES_PER_BATCH = 2_000

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "probability": pa.float64(),
        "is_secret": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"findings": pa.list_(_FINDING_TYPE), "redacted": pa.binary()}
)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest stored as node arrays. Both children of a leaf point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability as the mean fraction of secrets in the leaves it reaches."""
        row_indices = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while True:
            goes_right = (
                features[row_indices, self.feature[nodes]] > self.threshold[nodes]
            )
            nodes, previous_nodes = (
                self.children[goes_right.astype(np.intp), nodes],
                nodes,
            )
            if np.array_equal(nodes, previous_nodes):
                return self.share[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretModel:
    """A fitted forest and the dictionary of ordinary words it was trained with.

    The dictionary consists of the broadcast ``words`` and the materialized ``rare_words`` table.
    """

    words: list[str]
    forest: Forest
    rare_words: DataFrame | None = None


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``findings``, ``n_secrets`` and ``redacted_text`` to every row.

    Each finding has a ``kind``, a zero-based ``start`` and a ``length`` in characters, the predicted
    ``probability`` and ``is_secret``. It never includes the candidate string. Secrets are replaced
    with ``[SECRET]`` and all other text is unchanged. Texts are never truncated. A null text stays
    null and has no findings, and a null path is treated as empty. Duplicate rows get the same
    result, and existing output columns are overwritten.
    """
    scan_column = _build_scan_column(
        docs.sparkSession, model, text_column, path_column, threshold
    )
    result = F.col("findings")
    docs = with_rare_words(docs, text_column, _iter_candidates, model.rare_words)
    docs = docs.withColumn("findings", scan_column).drop(RARE_WORDS_COLUMN)
    return docs.withColumns(
        {
            "findings": result["findings"],
            "n_secrets": F.size(
                F.filter(result["findings"], lambda finding: finding["is_secret"])
            ),
            "redacted_text": F.coalesce(result["redacted"].cast("string"), text_column),
        }
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    path_column: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each secret in ``text_column`` with ``[SECRET]``, preserving rows and columns."""
    scan_column = _build_scan_column(
        docs.sparkSession, model, text_column, path_column, threshold
    )
    redacted = F.coalesce(scan_column["redacted"].cast("string"), text_column)
    docs = with_rare_words(docs, text_column, _iter_candidates, model.rare_words)
    return docs.withColumn(text_column, redacted).drop(RARE_WORDS_COLUMN)


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(row_index, text)`` for each text in the batch that may contain a candidate."""
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, CANDIDATE_PREFILTER)
    ):
        yield row_index, texts[row_index].as_py().decode(errors="surrogateescape")


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for row_index, text in _prefilter_texts(texts):
        for _, finding in find_candidates(text, ""):
            yield row_index, finding.candidate


def _build_scan_column(
    spark: SparkSession,
    model: SecretModel,
    text_column: str,
    path_column: str | None,
    threshold: float,
) -> Column:
    """Build a struct column of ``findings`` and ``redacted`` bytes (null if there is no secret)."""
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast((model.words, model.forest))

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        words, forest = broadcast_model.value
        base_extractor = Describer(words)
        for texts, paths, rare_words in batches:
            results = [([], None)] * len(texts)
            for row_index, text in _prefilter_texts(texts):
                path = paths[row_index].as_py().decode(errors="replace")
                extractor = base_extractor.knowing(rare_words[row_index].as_py())
                results[row_index] = _scan_text(
                    text, path, extractor, forest, threshold
                )
            yield pa.array(results, _SCAN_RESULT_TYPE)

    return scan(
        text_bytes(text_column), text_bytes(path_column or F.lit("")), RARE_WORDS_COLUMN
    )


def _scan_text(
    text: str, path: str, extractor: Describer, forest: Forest, threshold: float
) -> tuple[list[tuple], bytes | None]:
    findings, clean_parts, position = [], [], 0
    for candidates in batched(find_candidates(text, path), CANDIDATES_PER_BATCH):
        features = np.array(
            [extractor.features(finding) for _, finding in candidates], float
        )
        for (start, finding), prob in zip(
            candidates, forest.probabilities(features).tolist()
        ):
            findings.append(
                (finding.kind, start, len(finding.candidate), prob, prob >= threshold)
            )
            if prob >= threshold:
                clean_parts.append(text[position:start])
                position = start + len(finding.candidate)
    if not clean_parts:
        return findings, None
    return findings, MASK.join([*clean_parts, text[position:]]).encode(
        errors="surrogateescape"
    )
