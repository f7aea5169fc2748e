"""Secret scans. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string

from geohousing.llm import secrets as S

KEY = "q7ZtP2vX9wLm4RbK8sYd"


def test_known_forms_are_taken_from_the_left():
    text = 'Secret: token : abcdefghijk; PASSWORD="12345678" password=short api_key=apikey=ABCDEFG1 AKIA0123456789AB AKIA12'
    assert [(k, text[a:b]) for k, a, b in S.secret_spans(text) if k != "novel"] == [
        ("assign", 'PASSWORD="12345678'), ("assign", "api_key=apikey=ABCDEFG1"), ("access", "AKIA0123456789AB")]
    assert S.secret_spans("x" + "0a" * 16) == [("hex", 1, 33)]
    assert S.secret_spans("0a" * 15 + "0") == [] == S.secret_spans(None) == S.secret_spans("")
    assert S.secret_spans("ſecret=abcdefgh1") == []  # a long s is no s


def test_known_forms_against_plain_patterns():
    rng = random.Random(4)
    parts = ["token", "api_key", "Secret", " ", "=", ":", '"', "'", "AKIA", "ABCD1234", "0123456789abcdef", "é", "\n", "passwd", "-"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = [("assign", *m.span()) for m in S.ASSIGN.finditer(text) if len(m[2]) >= 8]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        got = [s for s in S.secret_spans(text) if s[0] != "novel"]
        assert got == sorted(want, key=lambda s: (s[1], S.KINDS.index(s[0])))


def test_novel_strings_need_a_sensitive_place_and_new_information():
    assert [s[0] for s in S.secret_spans(f"the bearer is {KEY} here")] == ["novel"]
    assert S.secret_spans(f"the parcel is {KEY} here") == []
    assert S.secret_spans("login via session_handler_config_version2 now") == []
    assert S.secret_spans("auth uses get_request_header_value_1 and auth_client_service_2") == []
    text = f"Parcel {KEY} again: key of parcel {KEY}"[:28] + " " * 70 + f"key {KEY}; parcel {KEY}"
    assert [text[a:b] for _, a, b in S.secret_spans(text)] == [KEY] * 3


def test_ids_in_ordinary_prose_stay():
    prose = "The author is certain that the capital had a monkey, a keyboard and turkeys; rapid, desalted, authored: "
    for made_up_id in ("https://video.example/playlist?list=PLq7ZtP2vX9wLm4RbK8sYdHc3NfJ6uTgE1a", "doi:10.1093/q7ztp2vx9wlm4rbk8syd-btz682"):
        assert S.secret_spans(f"{prose}{made_up_id}. {prose}") == []
    for name in ("apiKey", "API_KEY", "user_tokens", "myPassword", "x-auth", "Certificate", "PRIVATE"):
        assert [s[0] for s in S.secret_spans(f"{name} is {KEY}")] == ["novel"], name


def test_copies_of_a_key_are_all_found():
    text = f"curl -H 'Authorization: Bearer {KEY}' x.org\ncurl 'x.org/?key={KEY}'\ncurl 'x.org/?sig={KEY}&a=1'"
    assert [text[a:b][-len(KEY):] for _, a, b in S.secret_spans(text)] == [KEY] * 3
    assert KEY not in S.redact(text)


def test_every_line_of_a_key_block_is_found():
    for size, lead in ((1190, ""), (2400, "# "), (2405, "")):  # random bytes, not a real key
        key = base64.b64encode(random.Random(size).randbytes(size)).decode()
        lines = [key[i:i + 64] for i in range(0, len(key), 64)]
        block = "".join(f"{lead}{line}\n" for line in ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
        text = f"Some words before.\n{block}Some words after."
        assert [text[a:b] for _, a, b in S.secret_spans(text)] == lines
        assert S.secret_spans(f"{key} is private") == [("novel", 0, len(key))]


def test_most_random_keys_are_found():
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))) for _ in range(200)]
    assert sum(any(s[0] == "novel" for s in S.secret_spans(f"private key {k}")) for k in keys) >= 190


def test_keys_of_letters_alone_are_found():
    rng = random.Random(12)
    keys = ["".join(rng.choices(string.ascii_letters, k=rng.randint(16, 60))) for _ in range(100)]
    assert all(S.redact(f"bearer {k} here") == "bearer [novel] here" for k in keys)


def test_tables(spark):
    rows = [(1, f"a token={KEY} b", 3, "x"), (2, None, None, None), (None, "", 0, "y"), (1, f"a token={KEY} b", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = S.secret_digests(docs).collect()
    place = f"assign:2:{8 + len(KEY)}"
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, 1, 0, 0, hashlib.sha256(place.encode()).hexdigest(), place)] * 2 + [(2, 0, 0, 0, empty, ""), (None, 0, 0, 0, empty, "")],
        key=str)
    clean = S.without_secrets(docs)
    assert clean.schema == docs.schema
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [(1, "a [assign] b", 12, "x")] * 2 + rows[1:3], key=str)
    assert S.secret_digests(docs.limit(0)).count() == 0
