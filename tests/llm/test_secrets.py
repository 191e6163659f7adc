"""Secret spans. All credentials here are made up for the tests."""

import re

from claimsmith.llm import secrets
from tests.llm.conftest import ODD

KEY = "AKIA" + "Z9" * 8
TEXTS = {
    30: f'é {KEY} and password = "abcDEF123456" then token:short',
    31: "user=ann pw=abc1 at https://db.example/x",
    32: "pw=abc1 and nothing to open with it",
    33: "user=ann pw=abc1 " + "word " * 200 + "https://db.example/x",
    34: "0123456789abcdef0 API_KEY='0123456789abcdef'",
}


def _spans(docs) -> dict:
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
            for r in secrets.scan_secrets(docs).select("doc.doc_id", "spans").collect()}


def test_strong_patterns_equal_plain_matching(spark, documents):
    found = _spans(documents([*ODD, *TEXTS.items()]))
    for doc_id, text in TEXTS.items():
        expected = {(kind, m.start(), m.end()) for kind, (pattern, group, least) in secrets.STRONG.items()
                    for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least}
        assert {s for s in found[doc_id] if s[0] != secrets.LINKED} == expected
    assert found[1] == found[2] == []


def test_weak_secrets_need_their_complements_nearby(spark, documents):
    linked = {i: [s for s in spans if s[0] == secrets.LINKED] for i, spans in _spans(documents(TEXTS.items())).items()}
    assert linked[31] == [(secrets.LINKED, 9, 16)]
    assert linked[32] == linked[33] == []


def test_names_of_parts_may_have_prefixes(spark, documents):
    texts = {40: "DB_USER=ann\nDB_PASSWORD=hunter2\nDB_HOST=db.example",
             41: "client_id=ann7 client_secret=abc1 token-url=https://id.example",
             42: f"aws_access_key_id={KEY}\naws_secret_access_key={'aB3/' * 10}\nendpoint=s3.example",
             43: f"aws_secret_access_key={'aB3/' * 10} https://s3.example"}  # no identifier
    found = _spans(documents(texts.items()))
    linked = {i: [texts[i][a:b] for kind, a, b in spans if kind == secrets.LINKED] for i, spans in found.items()}
    assert linked == {40: ["PASSWORD=hunter2"], 41: ["secret=abc1"], 42: ["secret_access_key=" + "aB3/" * 10], 43: []}


def test_redaction_replaces_spans_only(spark, documents):
    docs = documents([*ODD, *TEXTS.items()])
    redacted = secrets.redact_secrets(docs)
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert redacted.columns == docs.columns
    assert texts[30] == 'é [secret] and [secret]" then token:short' and texts[32] == TEXTS[32]
    assert texts[1] is None and texts[5] == dict(ODD)[5]
    assert secrets.redact_secrets(documents([])).count() == 0
