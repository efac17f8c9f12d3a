"""Test that credentials are redacted and similar-looking non-secrets are preserved.

All credentials in this module are synthetic test data generated from random characters.
"""

import random
import re
import string
from itertools import islice, product

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    make_dirty_documents,
)
from tests.support import create_df, read_table_rows, collect_tuples
from wellcast.llm import jobs
from wellcast.llm.secret_candidates import (
    CANDIDATE_PREFILTER,
    KEY_FORMATS,
    Describer,
    find_candidates,
)
from wellcast.llm.secret_examples import generate_synthetic_findings
from wellcast.llm.secret_scan import SecretModel, redact_secrets, scan_secrets
from wellcast.llm.secret_training import (
    find_common_words,
    export_forest,
    train_secret_model,
)
from wellcast.operators import skew

WORDS = "abstract factory manager service handler default message buffer reader stream".split()
MIXED = string.ascii_letters + string.digits
HEX = "0123456789abcdef"


def random_string(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(spark, WORDS)


def test_redacts_secrets_and_preserves_surrounding_text(spark, model):
    pem_boundary = "-----{} PRIVATE KEY-----".format
    secrets = {
        "é🙂 then {} follows": "AKIA" + random_string(string.ascii_uppercase, 16),
        'token = "{}" here': random_string(HEX, 40),
        "export API_KEY={}\n": random_string(MIXED, 32),
        "use {}.": "ghp_" + random_string(MIXED, 36),
        "url=mysql://admin:{}@db/x": random_string(MIXED, 12),
        "password: {}": "Reader42!",
        "key: {}\nand on": f"{pem_boundary('BEGIN')}\n{random_string(MIXED, 64)}\nAb==\n{pem_boundary('END')}",
        make_prose(1, 100_000) + " secret='{}'": random_string(MIXED, 40),
    }
    docs_df = documents(
        spark, [template.format(secret) for template, secret in secrets.items()]
    )
    rows = scan_secrets(docs_df, model).orderBy("doc_id").collect()
    assert [row.redacted_text for row in rows] == [
        template.format("[SECRET]") for template in secrets
    ]
    for row, secret in zip(rows, secrets.values()):
        [finding] = [finding for finding in row.findings if finding.is_secret]
        assert (row.n_secrets, row.text[finding.start :][: finding.length]) == (
            1,
            secret,
        )


def test_redacts_bare_keys_of_every_format_with_or_without_digits(spark, model):
    keys = [
        prefixes[0] + random_string(chars, length, seed)
        for prefixes, alphabet, length in KEY_FORMATS.values()
        for chars in (alphabet, alphabet.replace(string.digits, ""))
        for seed in range(20)
    ]
    redacted_df = redact_secrets(
        documents(spark, [f"then {key} follows" for key in keys]), model
    )
    assert {row.text for row in redacted_df.collect()} == {"then [SECRET] follows"}


def test_redacts_every_token_in_large_dump(spark, model):
    dump = "".join(f"token={random_string(MIXED, 32, seed)}\n" for seed in range(5_000))
    [redacted_row] = redact_secrets(documents(spark, [dump]), model).collect()
    assert redacted_row.text == "token=[SECRET]\n" * 5_000


def test_redacts_only_the_secret_in_each_credential_syntax(spark, model):
    templates = [
        "'password' => '{}',",
        "<db><adminPassword>{}</adminPassword></db>",
        "mysql --password {} --host db",
        "password:            {}",
        "redis://:{}@cache:6379",
        "url=jdbc:mysql://root:{}@db/x",
        "see https://example.com/v1?user=reader&password={}&lang=en now",
        "https://example.com/?next=ftp://reader:{}@files/a",
    ]
    secrets = [random_string(MIXED, length, seed=length) for length in (12, 14, 32)]
    docs_df = documents(
        spark, [template.format(secret) for secret in secrets for template in templates]
    )
    redacted_texts = [
        row.text for row in redact_secrets(docs_df, model).orderBy("doc_id").collect()
    ]
    assert redacted_texts == [
        template.format("[SECRET]") for template in templates
    ] * len(secrets)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n"])
def test_fully_redacts_private_keys_with_headers(spark, model, line_end):
    headers = {
        "RSA PRIVATE KEY": [
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES-128-CBC,{random_string(HEX, 32)}",
        ],
        "PGP PRIVATE KEY BLOCK": ["Version: 2", "Comment: for the test"],
    }
    body = ["", random_string(MIXED, 64), random_string(MIXED, 12), "=Ab12"]
    keys = [
        line_end.join(
            [f"-----BEGIN {name}-----", *lines, *body, f"-----END {name}-----"]
        )
        for name, lines in headers.items()
    ]
    docs_df = documents(spark, [f"before {key} after" for key in keys])
    assert (
        collect_tuples(redact_secrets(docs_df, model), "text")
        == [("before [SECRET] after",)] * 2
    )


def test_preserves_benign_urls_markup_and_cli_options(spark, model):
    texts = [
        "https://example.com/find?page=2&session=7&utm_source=newsletter&sort=Price9",
        f"https://example.com/file?v=3&sha256={random_string(HEX, 64)}",
        f"https://example.com/watch?v={random_string(MIXED, 11)}",
        "<password>changeme</password> and <key>DefaultMessageHandler</key>",
        "pass --token ${SERVICE_TOKEN} or --password <password>",
        "the --password option asks for one",
    ]
    docs_df = documents(spark, texts)
    assert collect_tuples(redact_secrets(docs_df, model)) == collect_tuples(docs_df)


def test_false_positive_candidates_are_detected_but_not_redacted(spark, model):
    texts = [
        f"fixed in commit {random_string(HEX, 40)} today",
        f"sha256: {random_string(HEX, 64)}",
        f"order {random_string(string.digits, 16)} shipped",
        'api_key = "your_api_key_here"',
        "password = ${DEFAULT_SERVICE}",
        'token = "[SECRET]"',
        "a DefaultMessageHandlerFactory instance",
        "id 123e4567-e89b-12d3-a456-426614174000",
        "like AKIA" + "X" * 16,
    ]
    rows = scan_secrets(documents(spark, texts), model).collect()
    assert all(row.findings for row in rows)
    assert [row.redacted_text for row in rows] == texts


def test_forest_generalises_to_held_out_findings(model):
    findings, labels = zip(*generate_synthetic_findings(WORDS, count=1500, seed=7))
    features = np.array(list(map(Describer(model.words).features, findings)), float)
    assert np.mean((model.forest.probabilities(features) >= 0.5) == labels) > 0.98
    assert all(
        re.search(CANDIDATE_PREFILTER, finding.before + finding.candidate)
        for finding in findings
    )


def test_exported_forest_matches_mllib_probabilities(spark):
    points = np.random.default_rng(0).integers(6, size=(300, 4)).astype(float)
    rows = [
        {"x": point.tolist(), "label": float(point.sum() % 3 == 0)} for point in points
    ]
    train_df = create_df(spark, rows, "x array<double>, label double")
    train_df = train_df.withColumn("features", array_to_vector("x"))
    mllib_model = RandomForestClassifier(numTrees=5, maxDepth=6, seed=1).fit(train_df)
    expected = [row.probability[1] for row in mllib_model.transform(train_df).collect()]
    assert export_forest(spark, mllib_model).probabilities(points) == pytest.approx(
        expected
    )


def test_model_learns_file_path_signal_from_reviewed_findings(spark):
    def make_token_assignment(seed):
        return f'token = "{random_string(HEX, 40, seed)}"'

    reviews = [
        {**finding._asdict(), "after": None, "is_secret": False if seed else None}
        for seed in range(300)
        for _, finding in find_candidates(
            make_token_assignment(seed), "vendor/recorded.json"
        )
    ]
    schema = "path string, kind string, candidate string, before string, after string"
    model = train_secret_model(
        spark, WORDS, create_df(spark, reviews, f"{schema}, is_secret boolean")
    )
    files = [
        {"text": make_token_assignment(999), "file": path}
        for path in (None, ".env", "vendor/other.json")
    ]
    scanned_df = scan_secrets(
        create_df(spark, files, "text string, file string"), model, "text", "file"
    )
    counts = dict(collect_tuples(scanned_df, "file", "n_secrets"))
    assert counts == {None: 1, ".env": 1, "vendor/other.json": 0}


def test_edge_case_rows_are_unchanged(spark, model):
    docs_df = make_dirty_documents(
        documents(spark, [*EDGE_CASE_TEXTS, "a" * 300_000, ": " * 50_000]), "findings"
    )
    assert collect_tuples(
        redact_secrets(docs_df, model, path_column="lang")
    ) == collect_tuples(docs_df)
    assert (
        scan_secrets(docs_df, model).filter("n_secrets = 0").count() == docs_df.count()
    )


def test_common_words_are_ranked_by_document_frequency(spark):
    docs_df = documents(
        spark, ["Alpha beta beta beta", "alpha gamma, beta", "ALPHA gamma the", None]
    )
    assert find_common_words(docs_df, count=2) == ["alpha", "beta"]


def test_scan_uses_rare_words_in_large_vocabulary(spark, data_dir, monkeypatch):
    common = list(
        map("".join, islice(product(string.ascii_lowercase, repeat=5), 50_000))
    )
    rare = [
        random_string(string.ascii_lowercase, length, length) for length in range(4, 25)
    ]
    texts = [f"password = {word.title()}{rare[0]}, x_{word}_{rare[8]}" for word in rare]
    corpus_df = documents(spark, [" ".join(common)] * 3 + [" ".join(rare)] * 2)
    model = jobs.fit_secret_model(corpus_df, data_dir)
    docs_df = make_dirty_documents(documents(spark, [*texts, *EDGE_CASE_TEXTS]), "word")
    full_model, partial_model = (
        SecretModel(words, model.forest) for words in (common + rare, common)
    )
    expected = collect_tuples(scan_secrets(docs_df, full_model))
    assert (
        collect_tuples(scan_secrets(docs_df, model))
        == expected
        != collect_tuples(scan_secrets(docs_df, partial_model))
    )

    skew_overrides = {
        "BROADCAST_BYTES": 0,
        "HOT_KEY_ROWS": 1,
        "PIECE_ROWS": 1,
        "PROBE_FRACTION": 1.0,
    }
    for name, value in skew_overrides.items():
        monkeypatch.setattr(skew, name, value)
    assert collect_tuples(scan_secrets(docs_df, model)) == expected
    assert collect_tuples(redact_secrets(docs_df, model)) == collect_tuples(
        redact_secrets(docs_df, full_model)
    )


def test_job_redacts_only_sample_tokens(spark, sample_dir):
    token_pattern = re.compile(r'(?<=token = ")[0-9a-f]{40}|AKIA[A-Z0-9]{16}')
    texts = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    expected = [(doc_id, token_pattern.sub("[SECRET]", text)) for doc_id, text in texts]
    scanned_df = jobs.scan_for_secrets(spark, sample_dir)
    assert collect_tuples(scanned_df, "doc_id", "redacted_text") == expected != texts
