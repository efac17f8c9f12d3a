"""Candidate detection and feature extraction for the secret classifier.

The patterns deliberately favour recall. They also match checksums, identifiers and placeholders,
and rely on the classifier to filter out these false positives.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from copy import copy
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

ALPHANUMERIC = string.ascii_letters + string.digits
URL_SAFE = ALPHANUMERIC + "_-"
CONTEXT_CHARS = 48
MIN_WORD_LENGTH = 4
MAX_WORD_LENGTH = 24
MIN_VALUE_LENGTH = 6

# Published key formats, as (prefixes, body alphabet, minimum body length).
KEY_FORMATS = {
    "aws_access_key": (("AKIA", "ASIA"), string.ascii_uppercase + string.digits, 16),
    "github_token": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), ALPHANUMERIC, 36),
    "github_scoped_token": (("github_pat_",), ALPHANUMERIC + "_", 82),
    "gitlab_token": (("glpat-",), URL_SAFE, 20),
    "google_api_key": (("AIza",), URL_SAFE, 35),
    "hugging_face_token": (("hf_",), string.ascii_letters, 34),
    "npm_token": (("npm_",), ALPHANUMERIC, 36),
    "pypi_token": (("pypi-AgE",), URL_SAFE, 64),
    "slack_token": (("xoxb-", "xoxp-", "xoxa-"), URL_SAFE, 24),
    "stripe_key": (("sk_live_", "rk_live_"), ALPHANUMERIC, 24),
    "service_key": (("sk-",), URL_SAFE, 32),
}

# Keywords in a candidate's context or file path that make a credential more or less likely.
CREDENTIAL_WORDS = (
    "key token secret password passwd pwd credential auth authorization bearer".split()
)
NON_SECRET_WORDS = (
    "sha md5 hash checksum digest commit uuid etag integrity base64 public id".split()
)
PLACEHOLDER_WORDS = (
    "example sample dummy fake your placeholder changeme redacted xxxx todo".split()
)
PATH_WORDS = [
    "test spec fixture example sample mock doc".split(),
    "env config settings secret credential deploy prod".split(),
    "lock sum vendor dist".split(),
]

_VALUE = rf"[^\s\"'`,;]{{{MIN_VALUE_LENGTH},}}"
_CREDENTIAL_NAME = rf"[\w-]{{0,32}}(?i:{'|'.join(CREDENTIAL_WORDS)})"
_PEM_LABEL = "[A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
_CANDIDATE = re.compile(
    "|".join(
        [
            rf"(?P<private_key>-----BEGIN {_PEM_LABEL}"
            r"(?:(?:\s|\\n)*(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]{0,120})*+"
            r"(?:(?:\s|\\n)*[A-Za-z0-9+/=]{16,}+)*+"
            rf"(?:[A-Za-z0-9+/=\s\\]{{0,32}}-----END {_PEM_LABEL})?)",
            r"://[^\s/:@]{0,64}:(?P<url_password>[^\s/@]{3,256})@",
            r"[?&][\w.-]{1,40}=(?![a-z+:]{2,24}://)(?P<parameter>[^\s\"'`,;&]+)",
            rf"<{_CREDENTIAL_NAME}>(?P<element>[^\s<]++)</",
            rf"--{_CREDENTIAL_NAME}[ \t][\"']?(?!-)(?P<option>{_VALUE})",
            r"(?:[ \t]?=>?+|:)[ \t]{0,32}+[\"']?(?!//|-----)(?![a-z+:]{2,24}://)"
            rf"(?P<assigned>{_VALUE})",
            r"(?<![\w+/-])(?P<web_token>eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)",
            r"(?<![\w+/-])(?P<opaque>[\w+/-]{16,}+(?:={1,2}(?![\w\"'$<{]))?)",
        ]
    ),
    re.ASCII,
)
# Every text containing a candidate matches this prefilter, which RE2 evaluates in linear time.
CANDIDATE_PREFILTER = r"[=:]|--\w|<[\w-]+>|eyJ|[\w+/-]{16}"

_KEY_FORMAT = re.compile(
    "|".join(
        f"(?P<{kind}>(?<![A-Za-z0-9])(?:{'|'.join(prefixes)})[{re.escape(alphabet)}]{{{length},}})"
        for kind, (prefixes, alphabet, length) in KEY_FORMATS.items()
    )
)
_PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+[0-9]*|[A-Z]+[0-9]*")
_ASSIGNMENT = re.compile(r"(?:[=:>]|--[\w-]+\s)\s*[\"']?\Z")
_NOTATIONS = ["parameter", "element", "option"]
_KINDS = ["private_key", "url_password", "web_token", "assigned", "opaque"]


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and document path."""

    kind: str
    candidate: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Finding]]:
    """Yield ``(start, finding)`` for each non-overlapping candidate in the text, in order."""
    for match in _CANDIDATE.finditer(text):
        kind = match.lastgroup
        candidate, (start, end) = match[kind], match.span(kind)
        if kind in _NOTATIONS:
            kind = "assigned"
        if kind in ("assigned", "opaque") and (
            key_match := _KEY_FORMAT.search(candidate)
        ):
            kind = key_match.lastgroup
        elif kind == "assigned" and len(candidate) < MIN_VALUE_LENGTH:
            continue
        elif kind == "opaque" and _PLAIN_WORD.fullmatch(candidate):
            continue
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, Finding(kind, candidate, before, after, path)


class Describer:
    """Extracts feature vectors from findings, using a dictionary of ordinary words."""

    def __init__(self, words: Iterable[str]):
        self.dictionaries = [
            _build_automaton((*words, *CREDENTIAL_WORDS, *PLACEHOLDER_WORDS))
        ]

    def knowing(self, words: list[str] | None) -> "Describer":
        """Return a copy with ``words`` added to its dictionary, or ``self`` if there are none."""
        if not words:
            return self
        extended = copy(self)
        extended.dictionaries = [*self.dictionaries, _build_automaton(words)]
        return extended

    def features(self, finding: Finding) -> list[float]:
        """Compute kind, length, character, dictionary coverage, path and context features."""
        candidate_lower = finding.candidate.lower()
        path = finding.path.lower()
        return [
            *[finding.kind == kind for kind in _KINDS],
            finding.kind in KEY_FORMATS,
            *_shape_features(finding.candidate),
            self._coverage(candidate_lower),
            any(word in candidate_lower for word in PLACEHOLDER_WORDS),
            *[any(word in path for word in words) for words in PATH_WORDS],
            *_context_features(finding.before, finding.after),
        ]

    def _coverage(self, candidate: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        matches = (
            match
            for automaton in self.dictionaries
            for match in automaton.iter(candidate)
        )
        covered = {pos for end, length in matches for pos in range(end - length, end)}
        return len(covered) / max(len(candidate), 1)


def _build_automaton(words: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in words:
        automaton.add_word(word)
    automaton.make_automaton()
    return automaton


def _shape_features(candidate: str) -> list[float]:
    length = max(len(candidate), 1)
    pair_count = max(len(candidate) - 1, 1)
    char_classes = [
        char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in candidate
    ]
    codepoint_deltas = [
        ord(second) - ord(first) for first, second in pairwise(candidate)
    ]
    return [
        len(candidate),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(candidate).values()
        ),
        *[char_classes.count(char_class) / length for char_class in range(4)],
        sum(char in string.hexdigits for char in candidate) / length,
        sum(char in "_-./" for char in candidate) / length,
        any(char in "<>{}()[]" for char in candidate),
        sum(first != second for first, second in pairwise(char_classes)) / pair_count,
        codepoint_deltas.count(0) / pair_count,
        codepoint_deltas.count(1) / pair_count,
    ]


def _context_features(before: str, after: str) -> list[float]:
    """Compute the word distance back to each keyword group, plus placeholder and syntax flags.

    Distances use only the nearest non-blank line, since the line above it names another setting.
    """
    line = before.rstrip().rpartition("\n")[2]
    nearest_words = [word.lower() for word in reversed(_NAME_PART.findall(line))][:3]

    def get_distance(keywords: list[str]) -> int:
        stems = [(word, word.rstrip(string.digits)) for word in nearest_words]
        is_keyword = [
            word in keywords or stem.removeprefix("api") in keywords
            for word, stem in stems
        ]
        return is_keyword.index(True) if any(is_keyword) else 3

    return [
        *map(get_distance, (CREDENTIAL_WORDS, NON_SECRET_WORDS, PLACEHOLDER_WORDS)),
        any(word in after.partition("\n")[0].lower() for word in PLACEHOLDER_WORDS),
        bool(_ASSIGNMENT.search(before)),
        before.endswith(('"', "'")),
    ]
