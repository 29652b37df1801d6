"""Tests for secret detection and redaction. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from feedmetrics.llm.secret_scan import (
    RULES,
    _passes_prefilter,
    _find_candidate_parts,
    find_secrets,
    redact_secrets,
    secret_scan,
    summarize_secrets,
)
from feedmetrics.llm.tables import sanitize_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_dirty_data,
    make_documents,
)
from tests.support import physical_plan

ACCESS_KEY_ID = "AKIA" + "TEST" * 4
BARE_KEY = "MadeUp/1" * 5
HEX_SECRET = "0f" * 16

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

# Maps each input text to the expected (kind, matched text) of its spans.
LINKED_SECRET_CASES = {
    "user=alice": [],
    "pwd=hunter2": [],
    "see https://example.com/a and host: example.org, login: bob": [],
    f"id {BARE_KEY} at https://example.com": [],
    "user=alice pwd=hunter2": [("account", "alice"), ("password", "hunter2")],
    "DB_HOST=db.example.com:5432\nDB_PASS='p@ss!'": [
        ("endpoint", "db.example.com:5432"),
        ("password", "p@ss!"),
    ],
    f"🙂 {ACCESS_KEY_ID},{BARE_KEY}": [
        ("access", ACCESS_KEY_ID),
        ("bare_key", BARE_KEY),
    ],
    "mysql://root:s3cr@db.example/x": [
        ("url_password", "s3cr"),
        ("endpoint", "db.example"),
    ],
    "endpoint = https://api.example.com. token: abcdefgh": [
        ("endpoint", "api.example.com"),
        ("assign", "abcdefgh"),
    ],
    "user=alice\n \r\npwd=hunter2": [],
    "[one]\nuser=alice\n[two]\npwd=hunter2": [],
    f"user=alice{'pwd=':>200}hunter2": [("account", "alice"), ("password", "hunter2")],
    f"user=alice{'pwd=':>201}hunter2": [("account", "alice"), ("password", "hunter2")],
    "pwd=user=alice": [],
    f"{ACCESS_KEY_ID}\n\n{BARE_KEY}": [("access", ACCESS_KEY_ID)],
}


def expected_base_summary(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (*counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest())


def collect_summaries(result):
    return collect_by_id(result, "n_assign", "n_access", "n_hex", "base_sha256")


def test_base_spans_match_reference_regex_scan(spark, as_if_large):
    rng = Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "Key",
        *"=:=: \"'\né🙂",
        "abcd",
        "AKIA",
        "TEST" * 3,
    ]
    fragments += [HEX_SECRET, HEX_SECRET[1:], "user=me "]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        "x" * 10**6 + f" passwd={HEX_SECRET}",
        "a" * 10**5,
    ]
    result = summarize_secrets(with_dirty_data(make_documents(spark, texts)))
    assert collect_summaries(result) == {
        doc_id: expected_base_summary(text) for doc_id, text in enumerate(texts)
    }
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result))


def test_prefilter_drops_plain_prose_before_rules_run(spark, tmp_path):
    prose = [
        "Note: the user has a secret, and x = 3 at 10:30. " * 10**4,
        "é🙂" * 99,
        "",
        None,
    ]
    make_documents(spark, prose).write.parquet(f"{tmp_path}/prose")
    docs = spark.read.parquet(f"{tmp_path}/prose")
    assert docs.filter(_passes_prefilter(*RULES)).isEmpty()
    first_filter = physical_plan(_find_candidate_parts(docs)).rpartition("Filter (")[2]
    last_prefilter_index = max(
        first_filter.index(pattern) for rule in RULES for pattern in rule.clues
    )
    assert last_prefilter_index < min(
        first_filter.index(rule.pattern) for rule in RULES
    )


def test_prefilter_has_no_false_negatives(spark):
    # The credentials and corrupted bytes are synthetic test data.
    names = "Password passwd passphrase pass PWD secret token apikey private_key user user_name uid"
    names += " userid login account account_sid accountName client_id tenantid host server endpoint"
    separators = [
        q + " " * n + sep for q in ("", '"', "'") for n in (0, 1, 2, 50) for sep in ":="
    ]
    parts = [f"{name}{sep} made.up1" for name in names.split() for sep in separators]
    parts += [HEX_SECRET, BARE_KEY[:32], ACCESS_KEY_ID, "db://me:pw@example"] * 200
    noise = [b"a", b"word", b" ", b"\n", "é".encode(), "🙂".encode(), b"\xf0"]
    rng = Random(1)

    def make_padding():
        return b"".join(rng.choices(noise, k=rng.randrange(40)))

    rows = [(make_padding() + part.encode() + make_padding(),) for part in parts]
    texts_df = spark.createDataFrame(rows, "text binary")
    for rule in RULES:
        matched_df = texts_df.filter(sanitize_text().rlike(rule.pattern))
        assert matched_df.agg(F.bool_and(_passes_prefilter(rule))).first()[0], rule.kind


def test_summary_handles_null_texts_and_drops_null_or_duplicate_ids(spark):
    rows = [
        (1, HEX_SECRET),
        (1, HEX_SECRET),
        (None, HEX_SECRET),
        (2, None),
        (3, ""),
        (4, "token:"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert collect_by_id(summarize_secrets(docs), "spans") == {
        1: "hex:0:32",
        2: "",
        3: "",
        4: "",
    }


def test_weak_matches_require_complementary_match_in_scope(spark):
    texts = [*LINKED_SECRET_CASES]
    actual = {text: [] for text in texts}
    for span in find_secrets(make_documents(spark, texts)).orderBy("start").collect():
        actual[texts[span.doc_id]].append(
            (span.kind, texts[span.doc_id][span.start : span.end])
        )
    assert actual == LINKED_SECRET_CASES


def test_long_credentials_are_fully_redacted(spark):
    # The tokens, key and username are fake test data.
    redacted_url = "https://aws:[REDACTED]@[REDACTED]/x"
    cases = {
        f"https://aws:{'MadeUp+1' * 125}@db.example/x": redacted_url,
        f"https://aws:{'MadeUp+1' * 10**5}@db.example/x": redacted_url,
        f"https://{'u' * 300}:s3cr@db.example": f"https://{'u' * 300}:[REDACTED]@[REDACTED]",
        f"{ACCESS_KEY_ID} {BARE_KEY * 5}": "[REDACTED] [REDACTED]",
    }
    actual = collect_by_id(redact_secrets(make_documents(spark, [*cases])), "text")
    assert actual == dict(enumerate(cases.values()))


def test_links_distant_matches_only_within_same_scope(spark):
    # The account and password are fake test data.
    settings = "retries=3\n" * 1000
    separate_scopes = f"user=alice\n{settings}\npwd=hunter2"
    texts = [
        f"user=alice\n{settings}pwd=hunter2",
        f"pwd=hunter2\n{settings}{ACCESS_KEY_ID}",
        separate_scopes,
    ]
    assert collect_by_id(redact_secrets(make_documents(spark, texts)), "text") == {
        0: f"user=[REDACTED]\n{settings}pwd=[REDACTED]",
        1: f"pwd=[REDACTED]\n{settings}[REDACTED]",
        2: separate_scopes,
    }


def test_finds_all_linked_matches_in_credential_only_text(spark):
    spans = find_secrets(
        make_documents(spark, ["user=ab      pwd=wxyz         \n" * 3000])
    )
    assert dict(spans.groupBy("kind").count().collect()) == {
        "account": 3000,
        "password": 3000,
    }


def test_spans_are_sorted_by_start_then_kind(spark):
    spans = collect_by_id(
        summarize_secrets(make_documents(spark, [f"uid=me token={HEX_SECRET}", None])),
        "spans",
    )
    assert spans == {0: "account:4:6,assign:7:45,hex:13:45", 1: ""}


def test_spans_with_same_start_are_sorted_by_kind(spark):
    spans = collect_by_id(
        summarize_secrets(make_documents(spark, [f"{ACCESS_KEY_ID} {HEX_SECRET}Z"])),
        "spans",
    )
    assert spans == {0: "access:0:20,hex:21:53,bare_key:21:54"}


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    # The keys are fake. The second value is below the minimum length, though its full match is not.
    docs = make_documents(spark, ['🙂 "Api_Key" : "made.up1" password=made.up'])
    actual = collect_by_id(summarize_secrets(docs), "n_assign", "spans", "base_sha256")
    assert actual == {0: (1, "assign:3:23", sha256(b"assign:3:23").hexdigest())}
    assert collect_by_id(find_secrets(docs), "match_start", "start", "end") == {
        0: (3, 15, 23)
    }
    redacted = collect_by_id(redact_secrets(docs), "text")
    assert redacted == {0: '🙂 "Api_Key" : "[REDACTED]" password=made.up'}


def test_redaction_merges_overlapping_spans_and_leaves_no_secrets(spark):
    texts = [
        f'é token = "x.{HEX_SECRET}.y" 🙂 {ACCESS_KEY_ID}',
        HEX_SECRET,
        "clean",
        None,
        *LINKED_SECRET_CASES,
    ]
    docs = with_dirty_data(make_documents(spark, texts))
    redacted = redact_secrets(docs)
    actual = collect_by_id(redacted, "text", "n_chars", "start")
    assert redacted.columns == docs.columns
    assert [actual[doc_id] for doc_id in range(4)] == [
        ('é token = "[REDACTED]" 🙂 [REDACTED]', 35, "mine"),
        ("[REDACTED]", 10, "mine"),
        ("clean", 5, "mine"),
        (None, 0, "mine"),
    ]
    assert find_secrets(redacted).collect() == []


def test_long_text_with_many_secrets_is_fully_redacted(spark):
    (row,) = redact_secrets(
        make_documents(spark, [f"\ufeff🙂 {HEX_SECRET}" * 100_000])
    ).collect()
    assert row.text == "\ufeff🙂 [REDACTED]" * 100_000


def test_handles_empty_table(spark):
    assert summarize_secrets(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_regex_scan(spark, data_dir, sample_texts):
    expected = {
        doc_id: expected_base_summary(text) for doc_id, text in sample_texts.items()
    }
    assert collect_summaries(secret_scan(spark, data_dir)) == expected
