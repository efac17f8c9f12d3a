"""Synthetic labelled findings for bootstrapping the secret classifier.

Real credentials cannot be distributed as training data, so this module generates random strings in
the published key formats, along with common false positives. Examples are embedded in words from
the corpus and extracted with the scanner's own patterns, so that they resemble real findings.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from random import Random

from wellcast.functions.numbers import SEED
from wellcast.llm.secret_candidates import (
    ALPHANUMERIC,
    KEY_FORMATS,
    PLACEHOLDER_WORDS,
    URL_SAFE,
    Finding,
    find_candidates,
)

EXAMPLE_COUNT = 4_000

_HEX = "0123456789abcdef"
_BASE64 = ALPHANUMERIC + "+/"
_KEY_NAMES = "token api_key apiKey apikey secret client_secret ACCESS_TOKEN SECRET_KEY auth".split()
_PASSWORD_NAMES = "password passwd pwd DB_PASSWORD adminPassword".split()
_DIGEST_NAMES = (
    "sha256 sha1 md5 commit checksum etag digest request_id public_id integrity".split()
)
_ASSIGNMENTS = [
    '{0} = "{1}"',
    "{0} = '{1}'",
    "{0}={1}",
    "{0} = {1}",
    "{0}: {1}",
    '"{0}": "{1}"',
    "'{0}' => '{1}'",
    "<{0}>{1}</{0}>",
    "--{0} {1}",
    "https://example.org/?page=2&{0}={1}&lang=en",
]
_FILLER = (
    "the and with from value server client request report window number station".split()
)
_GENERIC_PATHS = ["", "web", "notes/2024.txt", "src/main.py"]
_SECRET_PATHS = [
    *_GENERIC_PATHS * 3,
    ".env",
    "config/prod.yaml",
    "deploy/run.sh",
    "tests/test_api.py",
]
_NON_SECRET_PATHS = [
    *_GENERIC_PATHS * 3,
    "docs/example.md",
    "tests/test_api.py",
    "yarn.lock",
    "config/a.ini",
]


def generate_synthetic_findings(
    words: Sequence[str], count: int = EXAMPLE_COUNT, seed: int = SEED
) -> Iterator[tuple[Finding, bool]]:
    """Yield about ``count`` ``(finding, is_secret)`` pairs with balanced classes."""
    generator = _ExampleGenerator(Random(seed), [*_FILLER, *words])
    for i in range(count):
        is_secret = i % 2 == 0
        prefix = generator.phrase(" ", 0, 6) + generator.pick([" ", ". ", "\n"])
        body = generator.secret() if is_secret else generator.look_alike()
        text = f"{prefix}{body} {generator.phrase(' ', 0, 6)}"
        candidates = find_candidates(
            text, generator.pick(_SECRET_PATHS if is_secret else _NON_SECRET_PATHS)
        )
        body_findings = [
            finding
            for start, finding in candidates
            if 0 <= start - len(prefix) < len(body)
        ]
        if body_findings:
            yield body_findings[-1], is_secret


class _ExampleGenerator:
    def __init__(self, rng: Random, words: Sequence[str]):
        self.random = rng
        self.words = words
        self.pick = rng.choice

    def secret(self) -> str:
        """Generate a synthetic credential as it would appear in prose, code or configuration."""
        prefixes, alphabet, length = self.pick(list(KEY_FORMATS.values()))
        # Oversample keys without digits: they are rare by chance but look most like identifiers.
        alphabet = self.pick([alphabet, alphabet.replace(string.digits, "")])
        prefixed_key = self.pick(prefixes) + self.chars(alphabet, length, length)
        key = self.chars(self.pick([_HEX, ALPHANUMERIC, _BASE64, URL_SAFE]), 20, 64)
        word_password = (
            self.phrase("", 1, 2).title()
            + self.chars(string.digits, 1, 4)
            + self.pick("!#$1")
        )
        password = self.pick([word_password, self.chars(ALPHANUMERIC + "!#%*", 8, 20)])
        web_token = "eyJ" + ".".join(self.chars(URL_SAFE, 20, 60) for _ in range(3))
        pem_body = "\n".join(
            self.chars(_BASE64, 64, 64) for _ in range(self.random.randint(1, 12))
        )
        pem_marker = "-----{} RSA PRIVATE KEY-----".format
        return self.pick(
            [
                prefixed_key,
                prefixed_key,
                self.assign([*_KEY_NAMES, "key_id", *_FILLER], prefixed_key),
                self.assign(_KEY_NAMES, key),
                self.assign(_KEY_NAMES, key),
                self.assign(_PASSWORD_NAMES, password),
                f"postgres://{self.pick(self.words)}:{password}@db",
                self.pick(
                    [
                        f"Bearer {key}",
                        f"Bearer {web_token}",
                        f"Authorization: Basic {key}",
                    ]
                ),
                self.pick(
                    [
                        web_token,
                        f"{pem_marker('BEGIN')}\n{pem_body}\n{pem_marker('END')}",
                    ]
                ),
            ]
        )

    def look_alike(self) -> str:
        """Generate a hard negative: text that matches the patterns but is not a credential."""
        digest = self.chars(_HEX, *[self.pick([32, 40, 64])] * 2)
        number = self.chars(string.digits, 16, 20)
        random_id = str(uuid.UUID(int=self.random.getrandbits(128)))
        name = self.phrase(self.pick("_-/"), 2, 5)
        camel_case = self.phrase(" ", 2, 5).title().replace(" ", "")
        compound = self.chars(string.ascii_uppercase, 0, 2) + self.phrase("", 2, 4)
        identifier = self.pick([name, name.upper(), camel_case, compound])
        keyword = self.pick(PLACEHOLDER_WORDS)
        placeholder = self.pick(
            [f"{keyword}_key_here", f"<{name}>", f"${{{name.upper()}}}", "[SECRET]"]
        )
        masked = self.pick("x*0") * self.random.randint(8, 40)
        placeholder = self.pick([placeholder, placeholder, masked, f"{name}()"])
        credential_names = _KEY_NAMES + _PASSWORD_NAMES
        base_url = "https://example.org"
        prefixes, _, length = self.pick(list(KEY_FORMATS.values()))
        filler = self.pick(["X", "0", "EXAMPLE"]) * length
        blob = self.chars(_BASE64, 24, 88)
        numbered_name = self.phrase("", 1, 2).title() + self.chars(string.digits, 1, 4)
        return self.pick(
            [
                self.pick([digest, random_id]),
                number,
                identifier,
                identifier + self.chars(string.digits, 0, 4),
                f"{self.pick(_DIGEST_NAMES)} {digest}",
                self.assign(
                    _DIGEST_NAMES, self.pick([digest, random_id, number, blob])
                ),
                self.assign(
                    credential_names, self.pick([placeholder, self.pick(self.words)])
                ),
                self.assign(
                    self.words,
                    self.pick([identifier, number[:8], self.pick(self.words)]),
                ),
                self.assign(
                    self.words,
                    self.pick([numbered_name, self.chars(ALPHANUMERIC, 6, 12)]),
                ),
                self.pick(prefixes) + filler[:length],
                self.pick(
                    [f"data:image/png;base64,{blob}", f"{base_url}/{name}/{number}"]
                ),
            ]
        )

    def assign(self, names: Sequence[str], value: str) -> str:
        """Format an assignment of ``value`` to one of ``names``, using a random template."""
        return self.pick(_ASSIGNMENTS).format(self.pick(names), value)

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        """Generate a random string from ``alphabet``."""
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def phrase(self, separator: str, min_words: int, max_words: int) -> str:
        """Join randomly chosen words with ``separator``."""
        return separator.join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )
