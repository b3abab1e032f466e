import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from reusetrace.llm import queries, secret_scan, secret_words
from reusetrace.llm.forest import Split, fit_forest, forest_sql
from reusetrace.llm.secret_scan import redact_secrets, scan_secrets, train_secret_model
from reusetrace.llm.starter_findings import generate_starter_findings
from reusetrace.sources.tables import read_table
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows
from tests.support import make_df, rows

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def make_random_string(length, alphabet=string.ascii_letters + string.digits, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


# All credentials below are fake and used only for testing.
HEX = make_random_string(40, "0123456789abcdef")
ENCRYPTED_KEY = (
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n"
    f"DEK-Info: AES-128-CBC,{HEX[:32].upper()}\n\n{make_random_string(64)}\n{make_random_string(22, seed=1)}=="
)
PGP = "PGP PRIVATE KEY BLOCK"
SECRETS = [
    ('\U0001f600 é token = "~" and more', HEX),
    ("AWS_SECRET_ACCESS_KEY=~\nREGION=north", make_random_string(40)),
    ("pasted ~ by mistake", "ghp_" + make_random_string(36)),
    ("the id ~ leaked", "AKIA" + make_random_string(16).upper()),
    ("curl -H 'Authorization: Bearer ~'", make_random_string(32)),
    ('{"password": "~"}', "Tr0ub4dor!93"),
    ("mysql://root:~@host.invalid/db", "x7Gq!p2Lw9"),
    (
        "~\n",
        f"-----BEGIN RSA PRIVATE KEY-----\n{make_random_string(64)}\n-----END RSA PRIVATE KEY-----",
    ),
    ("key file:\n~\nthanks", f"{ENCRYPTED_KEY}\n-----END RSA PRIVATE KEY-----"),
    ("cut off: ~", ENCRYPTED_KEY),
    (
        "~",
        f"-----BEGIN {PGP}-----\nVersion: 2-b\n\n{make_random_string(64)}\n=Ab3d\n-----END {PGP}-----",
    ),
    ('password = "~"', "Xk9@pL2&mQ7z"),
    ('password = "~" # rotate', "Xk9pL2mQ7z@Wt5Rb8"),
    ("password = '~'", 'a(B;7, "q"<z>9'),
    ("password:  ~\nuser: nobody", "gR4!vty82Lp"),
    ("db.password\t=\t~", "n0T&re@l-55x"),
    ("<user>nobody</user><password>~</password>", "Qp7#zzV1ke"),
    ("machine host.invalid login nobody password ~", "w8Kd2!fjQ"),
    ("PWD=~", "hunt3r7"),
    ('url = "https://nobody:~@host.invalid/repo.git"', "p@9Wq!x2Zr"),
    ('header = "Bearer ~"', make_random_string(32, seed=5)),
    ("GET /items?access_token=~&page=2", make_random_string(28, seed=6)),
]
NON_SECRETS = [
    f"fixed in commit {HEX} last week",
    f"sha256: {HEX}",
    'api_key = "YOUR_API_KEY_HERE"',
    "password: xxxxxxxxxxxx",
    "token = request.session.token",
    "see AbstractRequestHandlerFactory in src/main/java/handlers",
    "request_id: 123e4567-e89b-12d3-a456-426614174000",
    "Note: everything was paid with 4111111111111111 today",
    'password = os.environ["DB_PASSWORD"]',
    'password: "${DB_PASSWORD}"',
    "Your password must be changed by 12:30, key: value, retries = 3",
    'title = "A walk in the park"',
]


def reference_features(value, before, after):
    def tokenize(text):
        return [
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)
        ]

    before = before.split("\n")[-1]
    vocabulary = set(secret_words.DICTIONARY)
    preceding_words = tokenize(before)[::-1]
    following_words = tokenize(after.split("\n")[0])[:3]
    ratio_patterns = [
        "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+",
        "(?i)[aeiou][b-df-hj-np-tv-z]",
        r"(.)(?=\1)",
    ]
    ratio_patterns += ["[0-9]", "[A-Z]", "[./_-]", "[a-z]"]
    keyword_checks = [
        (preceding_words[:1], secret_words.PASSWORD_WORDS),
        (preceding_words[:1], secret_words.CREDENTIAL_WORDS),
        (preceding_words[:3], secret_words.CREDENTIAL_WORDS),
        (preceding_words[:2], secret_words.NON_SECRET_WORDS),
        (following_words, secret_words.CREDENTIAL_WORDS),
    ]
    return [
        len(value),
        *[len(re.findall(pattern, value)) / len(value) for pattern in ratio_patterns],
        " " in value,
        bool(re.match(secret_scan._CODE_PATTERN, value)),
        set(value) <= set(string.hexdigits),
        value.startswith(("-----BEGIN", *secret_words.ISSUER_PREFIXES)),
        sum(len(word) for word in tokenize(value) if word in vocabulary) / len(value),
        *[False, False],
        bool(re.search(r"""[=:>(][ \t]*["'`]?$""", before)),
        bool(re.search(r"://[^\s/]+$", before)) and after.startswith("@"),
        *[
            not set(context_words).isdisjoint(keywords)
            for context_words, keywords in keyword_checks
        ],
    ]


def reference_scan(text, forest):
    """Return the candidate count and secret spans by evaluating the forest in Python."""

    def predict_tree(node, features):
        while isinstance(node, Split):
            node = node.low if features[node.feature] <= node.threshold else node.high
        return node

    candidates = {}
    for kind, (prefix_pattern, value_pattern) in secret_scan.CANDIDATE_PATTERNS.items():
        for match in re.finditer(
            f"({prefix_pattern})({value_pattern})", text, re.ASCII
        ):
            before = text[: match.start()][-48:] + re.sub(r"\s+", " ", match[1])
            if kind != "bare" or not re.search(r"://[^\s/:@]*:$", before):
                after = text[match.end() :][:48]
                candidate = len(match[1]), reference_features(match[2], before, after)
                candidates[match.span(2)] = max(
                    candidates.get(match.span(2), candidate), candidate
                )
    votes_by_span = {
        span: [predict_tree(tree, features) for tree in forest]
        for span, (_, features) in candidates.items()
    }
    secret_spans = {
        span for span, votes in votes_by_span.items() if np.mean(votes) >= 0.5
    }
    nested_spans = {
        (a, b)
        for a, b in secret_spans
        for c, d in secret_spans - {(a, b)}
        if c <= a and b <= d
    }
    return len(candidates), sorted(secret_spans - nested_spans)


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_starter_findings(spark))


def test_forest_learns_feature_interaction_and_runs_as_sql(spark):
    features = np.random.default_rng(0).normal(size=(1500, 3))
    labels = (features[:, 0] > 0) ^ (features[:, 1] > -0.3)
    forest = fit_forest(features[:1000], labels[:1000], trees=10, max_depth=6, seed=0)
    held_out_df = make_df(
        spark, enumerate(features[1000:].tolist()), "n long, x array<double>"
    )
    votes = np.array(
        rows(held_out_df.selectExpr("n", f"{forest_sql(forest, 'x')} AS vote"))
    )[:, 1]
    assert ((votes >= 0.5) == labels[1000:]).mean() > 0.95


def test_detects_secret_spans_without_false_positives(spark, model):
    texts = [template.replace("~", value) for template, value in SECRETS] + NON_SECRETS
    scanned_rows = (
        scan_secrets(make_corpus_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.n_candidates > 0 for row in scanned_rows)
    expected_spans = [
        [(template.index("~"), template.index("~") + len(value))]
        for template, value in SECRETS
    ]
    actual_spans = {
        text: [secret[:2] for secret in row.secrets]
        for text, row in zip(texts, scanned_rows)
    }
    assert actual_spans == dict(zip(texts, expected_spans + [[]] * len(NON_SECRETS)))


def test_recall_on_handwritten_passwords_and_templates(spark, model):
    passwords = "Xk9@pL2&mQ7z hunter2 P@ssw0rd! Summer2031 aB3$ 9f8e7d6c5b4a zq7-Lm2_xx91 83920174"
    templates = [
        'password  =  "~"',
        f'password{" " * 60}= "~"',
        "password:\t~",
        "password\t~",
        '"passwd": "~",',
        "<Password>\n  ~\n</Password>",
        '<add key="DbPassword" value="~" />',
        "Server=x;User Id=a;Password=~;",
        "mysql --password=~ db",
        'setPassword("~")',
    ]
    texts = [
        template.replace("~", password)
        for template in templates
        for password in passwords.split()
    ]
    redacted_rows = rows(
        redact_secrets(make_corpus_df(spark, enumerate(texts)), model, marker="~"),
        "text",
    )
    assert {text for text, in redacted_rows} == set(templates)


def test_scan_matches_reference(spark, model):
    rng = random.Random(0)
    lines = [template.replace("~", value) for template, value in SECRETS] + NON_SECRETS
    texts = [rng.choice(" \n").join(rng.sample(lines, 4)) for _ in range(150)]
    scanned_rows = (
        scan_secrets(make_corpus_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, scanned_rows):
        actual = row.n_candidates, [secret[:2] for secret in row.secrets]
        assert actual == reference_scan(text, model.forest), text


def test_redaction_preserves_schema_and_non_secret_text(spark, model):
    template = '\ufeff\U0001f600 token = "~"\n' * 2000
    docs_df = make_corpus_df(
        spark, [*make_edge_case_rows(), (1, template.replace("~", HEX))], "url string"
    )
    redacted_df = redact_secrets(docs_df, model, path="url", marker="~")
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows(redacted_df, "doc_id", "text") == in_order(
        [*make_edge_case_rows(), (1, template)]
    )
    assert scan_secrets(make_corpus_df(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, model):
    held_out_df = generate_starter_findings(spark, 1000, seed=1).select(
        F.col("is_secret").alias("doc_id"),
        F.concat("before", "value", "after").alias("text"),
        "path",
    )
    scanned_df = scan_secrets(held_out_df, model, path="path")
    assert scanned_df.filter("doc_id = (size(secrets) > 0)").count() >= 960


def test_custom_model_learns_to_classify_by_path(spark):
    findings = [
        (
            make_random_string(30, seed=n),
            "token = ",
            None,
            "tests/a.py" if n % 2 else "app.py",
            n % 2 == 0,
        )
        for n in range(200)
    ]
    invalid_findings = [(None, "", "", "", True), (HEX, "", "", "", None)]
    model = train_secret_model(
        make_df(spark, findings + invalid_findings, FINDINGS_SCHEMA), max_examples=150
    )
    text = f"token = {make_random_string(30, seed=-1)}"
    docs = [(0, text, "b.py"), (1, text, "test/b.py")]
    scanned_df = scan_secrets(
        make_corpus_df(spark, docs, "url string"), model, path="url"
    )
    assert rows(scanned_df.selectExpr("doc_id", "size(secrets)")) == [(0, 1), (1, 0)]
    with pytest.raises(ValueError, match="both secrets and false positives"):
        train_secret_model(make_df(spark, [], FINDINGS_SCHEMA))


def test_query_detects_all_token_assignments_without_false_positives(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs = rows(read_table(spark, input_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, text.lower().count('token = "')) for doc_id, text in docs]
    assert (
        rows(queries.secret_findings(spark, input_dir), "doc_id", "n_secrets")
        == expected
    )
