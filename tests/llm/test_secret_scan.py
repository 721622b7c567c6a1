from __future__ import annotations

import hashlib
import re
import time

from corpus_rows import odd_texts, table
from hypothesis import given, settings
from hypothesis import strategies as st

from kiln.llm import secret_scan

# All credentials in this module are made up.
LIVE = "ghp_q7Rz2LmX9vTb4KsW8nHd3YcF6jPa1GeU5oZi"
COPIED = "ghp_B3nK8sVw5Yt1Xq9Lr7Dm2Zf6Hc4Jg0PaTuEo"
PATTERNS = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plain_matches(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            size = len(m[2]) if kind == "assign" else len(m[0])
            if size >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), list(PATTERNS).index(kind), kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


piece = st.sampled_from(
    ["token", "API_KEY", "apikey", "Secret", "ſecret", "toKen", "passwd", "=", ": ", '"', "'", " ", "AKIA", "AKIA" + "Z9" * 8, "abc1", "0f" * 12, "f" * 23, "g", "x.y", "é", "\n"]
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(piece, max_size=14).map("".join))
def test_rules_equal_their_plain_patterns(text):
    assert [f[:3] for f in secret_scan.rule_spans(text)] == plain_matches(text)


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    for run in ("a", "1", "token", "token=", "token ", "AKIA", "://", "://a:", "ghp_", "eyJ", "=", "aB1", "f0"):
        secret_scan.candidates(run * 100_000)
        secret_scan.candidates("token:" + " " * 100_000 + run)
    assert time.perf_counter() - start < 30


def test_ordinary_strings_are_no_candidates():
    text = (
        "see https://example.org/blog/2024/11/05/some-long-title-with-words-2 and src/main/java/org/example/utils2/StringHelper, "
        "release 3-beta-build-20241105 of internationalisation-handbook2, order 4711-0815-4711-0815-4711, "
        "<img src='data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYAAACNbyblAAAAHElEQVQI12P4'>"
    )
    assert secret_scan.candidates(text) == []


def test_owners_tell_live_values_from_copied_ones(spark):
    docs = [(f"repo{i}", f"owner{i % 5}", f"export KEY {COPIED} here") for i in range(20)]
    docs += [(f"mine{i}", "one owner", f"é login {LIVE} there") for i in range(20)]
    docs += [("weak", "one owner", "password = hunter2"), ("sample", "one owner", "ghp_your_example_token_here_1234567890")]
    rows = spark.createDataFrame(docs, "repository string, owner string, text string").repartition(4)
    found = {r["repository"]: r["secrets"] for r in secret_scan.find_secrets(rows, "repository", "owner").collect()}
    assert len(found) == len(docs)
    assert all(found[f"repo{i}"] == [] for i in range(20)) and found["sample"] == []
    for i in range(20):
        (span,) = found[f"mine{i}"]
        assert tuple(span) == ("service", 8, 8 + len(LIVE), 20, 1, True)
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in found["weak"]] == [("assign", 0, 18, False)]


def test_odd_rows_keep_their_columns(spark):
    docs = table(spark, [*odd_texts(), (950, f"token = {'9f' * 20}")])
    found = secret_scan.find_secrets(docs, "doc_id", "source")
    assert found.columns == [*[c for c in docs.columns if c != "text"], "secrets"]
    rows = found.collect()
    assert len(rows) == len(odd_texts()) + 1 and all(r["row"] == "row" for r in rows)
    assert sum(len(r["secrets"]) for r in rows) == 3  # one is a long run of the letter a
    assert secret_scan.find_secrets(docs.limit(0), "doc_id", "source").count() == 0


def test_credentials_of_corpus_documents(spark, tmp_path):
    text = f'"api_key": "{"0a1b" * 8}" AKIA{"Q7" * 8} {LIVE}'
    table(spark, [(1, text), (2, None), (3, "")]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in secret_scan.leaked_credentials(spark, str(tmp_path)).collect()}
    base = ",".join(f"{k}:{s}:{e}" for k, s, e in plain_matches(text))
    assert base.count(",") == 2
    assert rows[1][1:5] == (1, 1, 1, hashlib.sha256(base.encode()).hexdigest())
    assert rows[1]["spans"] == f"{base},service:{len(text) - len(LIVE)}:{len(text)}"
    for i in (2, 3):
        assert rows[i][1:6] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
