"""Tests for the secret scan, checked against Python regex matching. All credentials here are fake."""

import hashlib
import random
import re

from cashtide.llm.queries import secret_findings
from cashtide.llm.secret_scan import BASE_KINDS, mask_secrets, scan_secrets
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows

HEX = "9f3b7c21d8e64a05"
OTHER_HEX = "0c5e81b7a94d3f62"
FAKE_AWS_ACCESS_KEY = "AKIA" + "Q7M2X9TB4WZ6RN8K"
HIGH_ENTROPY_TOKEN = "q7Zr2Lw9Xc4Vb8Nm3Kd6Hs1Jf5Gt0PyU"
BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def make_corpus_df(spark, records: list[tuple]):
    doc_id, source, text = map(list, zip(*records))
    return with_conflicting_columns(
        make_df(spark, doc_id=doc_id, source=source, text=text, n_chars=[0] * len(text))
    )


def brute_force_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_chars) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_findings_match_brute_force(spark):
    rng = random.Random(12)
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "paſſwd",
        *" =:=\"'\n😀é.",
        HEX,
        HEX[:15],
        FAKE_AWS_ACCESS_KEY,
        "AKIA",
        FAKE_AWS_ACCESS_KEY[:17],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1000)]
    texts += [
        None,
        f"token=secret = {HIGH_ENTROPY_TOKEN}",
        f"😀 {HEX} " * 20_000,
        "a" * 200_000,
        f"token{' ' * 100_000}",
    ]
    records = [
        (doc_id, rng.choice(["a", "b", None]), text)
        for doc_id, text in enumerate(texts)
    ]
    records += [
        (None, "a", HEX),
        (5, "a", f"é {HEX} {HEX}"),
        (5, "b", f"é {HEX} {HEX}"),
        (5, "b", f"é {HEX} {HEX}"),
    ]
    actual = [
        (
            row.doc_id,
            [
                (finding.kind, finding.start, finding.end)
                for finding in row.findings
                if finding.kind in BASE_KINDS
            ],
        )
        for row in scan_secrets(make_corpus_df(spark, records)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force_secret_spans(text)) for doc_id, _, text in records
    )


def test_reported_base_spans_cover_full_matches(spark, tmp_path):
    # Each case is (text, base spans, spans of other kinds). Base spans come first in the output.
    cases = [
        (f'😀 Token = "{HEX}"', ["assign:2:27", "hex:11:27"], []),
        (f"api_key:{FAKE_AWS_ACCESS_KEY}", ["assign:0:28", "access:8:28"], []),
        ("passwd=quietmeadow secret=quietmeadows", ["assign:19:38"], []),
        (f"{HEX}apikey=quietmeadows", ["hex:0:17", "assign:16:35"], []),
        (
            f"{FAKE_AWS_ACCESS_KEY}TOKEN={HEX}",
            ["access:0:25", "assign:20:42", "hex:26:42"],
            [],
        ),
        (f"{HEX} db://admin:quietmeadow@host", ["hex:0:16"], ["url_password:28:39"]),
        (None, [], []),
    ]
    docs = make_corpus_df(
        spark, [(doc_id, "a", text) for doc_id, (text, _, _) in enumerate(cases)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = secret_findings(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df, "doc_id", "spans", "n_assign", "n_access", "n_hex", "base_sha256"
    ) == [
        (
            doc_id,
            ",".join(base_spans + other_spans),
            *[sum(span.startswith(kind) for span in base_spans) for kind in BASE_RULES],
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )
        for doc_id, (_, base_spans, other_spans) in enumerate(cases)
    ]


def test_verdict_depends_on_owner_and_repository_counts(spark):
    records = [
        (doc_id, owner, f"{HEX} {HIGH_ENTROPY_TOKEN[::-1]}")
        for doc_id, owner in enumerate(["a", "b", None])
    ]
    records += [
        (doc_id, "a", f"{FAKE_AWS_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}")
        for doc_id in range(10, 20)
    ]
    records += [(doc_id, "ab"[doc_id % 2], OTHER_HEX) for doc_id in range(20, 26)]
    records += [(30, "a", "password = your_password_here")] * 2
    findings = scan_secrets(
        make_corpus_df(spark, records), max_repositories=5
    ).selectExpr("inline(findings)")
    assert set(
        collect_sorted_rows(findings, "kind", "n_owners", "n_repositories", "verdict")
    ) == {
        ("hex", 3, 3, "example"),
        ("opaque", 3, 3, "example"),
        ("hex", 2, 6, "example"),
        ("access", 1, 10, "live"),
        ("opaque", 1, 10, "live"),
        ("assign", 1, 1, "weak"),
    }


def test_additional_formats_are_reported_once(spark):
    cases = {
        f"ghp_{HIGH_ENTROPY_TOKEN}": "prefixed",
        f"xoxb-17-{HIGH_ENTROPY_TOKEN}": "dashed",
        f"eyJ{HIGH_ENTROPY_TOKEN[:9]}.eyJ{HIGH_ENTROPY_TOKEN[9:20]}.{HIGH_ENTROPY_TOKEN}": "web_token",
        f"db://admin:{HIGH_ENTROPY_TOKEN[:10]}@host": "url_password",
        f"-----BEGIN EC PRIVATE KEY-----\n{HIGH_ENTROPY_TOKEN}\n-----END EC PRIVATE KEY-----": "private_key",
        f"token: {HIGH_ENTROPY_TOKEN}": "assign",
    }
    result_df = scan_secrets(
        make_corpus_df(
            spark, [(doc_id, "a", text) for doc_id, text in enumerate(cases)]
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "findings.kind") == [
        (doc_id, [kind]) for doc_id, kind in enumerate(cases.values())
    ]


def test_additional_formats_are_reported_and_masked_regardless_of_verdict(spark):
    duplicated_text = f"ghp_{HIGH_ENTROPY_TOKEN} and -----BEGIN EC PRIVATE KEY-----\n{HIGH_ENTROPY_TOKEN}\n-----END EC PRIVATE KEY-----"
    docs = make_corpus_df(
        spark,
        [
            *[(1, owner, duplicated_text) for owner in "abc"],
            (2, "a", "db://admin:quietmeadow@host"),
        ],
    )
    assert collect_sorted_rows(
        scan_secrets(docs), "doc_id", "findings.kind", "findings.verdict"
    ) == [
        *[(1, ["prefixed", "private_key"], ["example", "example"])] * 3,
        (2, ["url_password"], ["weak"]),
    ]
    assert set(collect_sorted_rows(mask_secrets(docs), "text")) == {
        ("[EXAMPLE] and [EXAMPLE]",),
        ("db://admin:[MASKED]@host",),
    }
    assert collect_sorted_rows(
        mask_secrets(docs, {"live": "*"})
    ) == collect_sorted_rows(docs)


def test_masks_live_secret_nested_in_weak_secret(spark):
    docs = make_corpus_df(spark, [(1, "a", f"xoxb-sample-{HIGH_ENTROPY_TOKEN}")])
    assert collect_sorted_rows(mask_secrets(docs, {"live": "*"}), "text") == [
        ("xoxb-sample-*",)
    ]
    assert collect_sorted_rows(mask_secrets(docs), "text") == [("[MASKED]",)]


def test_masking_replaces_only_findings(spark):
    records = [
        (1, "a", f"é token={OTHER_HEX}.{FAKE_AWS_ACCESS_KEY} 😀 {HEX}"),
        *[(None, "b", HEX)] * 2,
        (1, "c", f"{HEX}!"),
    ]
    docs = make_corpus_df(spark, [*records, (3, None, None), (4, "a", "clean")])
    masked_df = mask_secrets(docs, length_column="n_chars")
    assert masked_df.dtypes == docs.dtypes
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == [
        (1, "[EXAMPLE]!", 10),
        (1, "é token=[SECRET] 😀 [EXAMPLE]", 28),
        (3, None, 0),
        (4, "clean", 0),
        *[(None, "[EXAMPLE]", 9)] * 2,
    ]
    assert (1, f"é token=* 😀 {HEX}") in collect_sorted_rows(
        mask_secrets(docs, {"live": "*"}), "doc_id", "text"
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            scan_secrets(make_corpus_df(spark, [(1, "a", HEX)]).limit(0))
        )
        == []
    )
