"""Tests for detecting, pairing and redacting credentials. All keys, passwords and hosts here are fake."""

import random
import re

from pyspark.sql.functions import length

from adtally.llm import credentials
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP01" * 2
FAKE_SECRET_KEY = "madeUp/Key" * 4
HEX_DIGITS = "0123456789abcdef"

# Rules that need no supporting match, as kind -> (pattern, reported capture group, minimum group length).
HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def plain_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_secrets(spark, texts):
    rows = sorted(
        collect_dicts(credentials.with_secrets(make_documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    return [row["secrets"] for row in rows]


def test_high_confidence_spans_match_reference_regex_scan(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "passwd",
        " = ",
        ":",
        "=",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        HEX_DIGITS,
        "0f",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f'token=secret = "{HEX_DIGITS}"',
        f"{FAKE_ACCESS_KEY_ID} token={HEX_DIGITS} " * 3000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["sure"]]
        for spans in detect_secrets(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_low_confidence_matches_require_a_nearby_complementary_match_in_scope(spark):
    near_gap = " " * credentials.MAX_PARTNER_DISTANCE
    far_gap = " " * (credentials.MAX_PARTNER_DISTANCE + 1)
    cases = {
        FAKE_SECRET_KEY: [],
        "password: hunter2": [],
        "user=ann host=db.example.com": [],
        f"password: hunter2 {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}{near_gap}{FAKE_ACCESS_KEY_ID}": [
            ("key", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY_ID),
        ],
        f"{FAKE_ACCESS_KEY_ID}{near_gap}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}{far_gap}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}\r\n \r\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        "[a]\nuser = ann\n[b]\npassword = hunter2": [],
        "😀 user = ann\npassword = hunter2": [
            ("user", "ann"),
            ("weak_assign", "hunter2"),
        ],
        "Server=db.example.com:1433;Pwd=p@ss!": [
            ("host", "db.example.com:1433"),
            ("phrase", "p@ss!"),
        ],
        "db://ann:s3cr3t@example.com:54/x": [
            ("url_user", "ann"),
            ("url_password", "s3cr3t"),
            ("url_host", "example.com:54"),
        ],
    }
    spans_by_text = dict(zip(cases, detect_secrets(spark, cases), strict=True))
    assert {
        text: [(s["kind"], text[s["start"] : s["end"]]) for s in spans]
        for text, spans in spans_by_text.items()
    } == cases
    assert [
        span["partner_start"]
        for span in spans_by_text[f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}"]
    ] == [len(FAKE_ACCESS_KEY_ID) + 1, 0]


def test_redaction_replaces_only_detected_secrets(spark, as_if_large):
    cases = [
        (
            1,
            f'é😀 token = "{HEX_DIGITS}{HEX_DIGITS}" and {FAKE_ACCESS_KEY_ID}',
            'é😀 token = "#" and #',
        ),
        (1, f"{HEX_DIGITS} {HEX_DIGITS}.", "# #."),
        (1, f"{HEX_DIGITS} {HEX_DIGITS}.", "# #."),
        (1, "clean", "clean"),
        (None, f"secret: xx{HEX_DIGITS}yy{HEX_DIGITS}zz!", "secret: #!"),
        (2, None, None),
        (3, "", ""),
    ]
    ids, texts, _ = zip(*cases, strict=True)
    docs = make_documents(spark, texts, ids).withColumn(
        "n_chars", length("text").cast("long")
    )
    redacted = credentials.redact_secrets(docs, "#")
    assert redacted.dtypes == docs.dtypes
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(redacted))
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, _, text in cases
    ]
    assert sorted(
        collect_sorted_tuples(redacted, "doc_id", "text", "n_chars"), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert credentials.redact_secrets(make_documents(spark, [])).count() == 0
