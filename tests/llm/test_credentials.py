import hashlib
import random
import re
from collections import namedtuple

import regex

from horma.llm.credentials import RULES, SCOPE_BREAK, find_credentials
from horma.llm.queries import credential_spans
from tests.llm.corpus import documents, stored, with_extra_columns

# All keys, passwords and hosts in this file are fake test data.
ACCESS_ID = "AKIA" + "TEST" * 4
BARE_KEY = "MadeUp0Key" * 4

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_credential_spans_match_reference_regexes(spark, medium_chain):
    rows = {row.doc_id: row for row in credential_spans(spark, medium_chain).collect()}
    for doc in stored(medium_chain, "documents"):
        row, spans = rows.pop(doc["doc_id"]), find_high_confidence_spans(doc["text"])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(serialized) <= set(row.spans.split(","))
    assert not rows


def test_span_offsets_in_random_and_long_texts(spark):
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "A1B2C3D",
        "0123abcd",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    texts += ['token=secret = "abcdefghijklmnop"', f"é {ACCESS_ID} {'0' * 16}" * 5000]
    for row in find_credentials(documents(spark, *enumerate(texts))).collect():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.findings
            if span.conclusive
        ]
        assert actual == find_high_confidence_spans(texts[row.doc_id])


def test_low_confidence_matches_require_nearby_partner_in_same_scope(spark):
    cases = {
        "user=ana password=abc": ["user", "password"],
        "host: db.example.test\npassword: abc": ["endpoint", "password"],
        f"{ACCESS_ID}\n{BARE_KEY}": ["access", "key"],
        f"user=ana{' ' * 256}password=abc": ["user", "password"],
        f"user=ana{' ' * 257}password=abc": [],
        "user=ana\n \npassword=abc": [],
        "user=ana\n[other]\npassword=abc": [],
        f"password=abc {BARE_KEY}": [],
        "user=ana https://example.test/": [],
        f"https://example.test/ {'0a' * 20}": ["hex"],
    }
    rows = sorted(find_credentials(documents(spark, *enumerate(cases))).collect())
    assert [[span.kind for span in row.findings] for row in rows] == list(
        cases.values()
    )
    assert [span.partners for span in rows[0].findings] == [[9], [0]]


def test_spans_fully_cover_common_credential_formats(spark):
    cases = {
        "postgres://admin:hunter2pw@db.example.test:5432/app": [
            "admin",
            "hunter2pw",
            "db.example.test:5432/app",
        ],
        "at redis://:p@ss@cache.example.test now": ["p@ss", "cache.example.test"],
        "user=ana password=$ecretValue9": ["user=ana", "password=$ecretValue9"],
        "password=p@ssw0rd!x login: ana": ["password=p@ssw0rd!x", "login: ana"],
        '"user": "ana", "password": "two words"': [
            'user": "ana',
            'password": "two words',
        ],
        "Pwd=a;b;User Id=ana": ["Pwd=a;b", "User Id=ana"],
        "user=ana token=abcdefghijkl": ["user=ana", "token=abcdefghijkl"],
        "user=ana token=abcdefghijkl!x": [
            "user=ana",
            "token=abcdefghijkl",
            "token=abcdefghijkl!x",
        ],
        "https://example.test:8080/a@b ssh://git@example.test password=$lonely": [
            "https://example.test:8080/a@b",
            "example.test",
            "password=$lonely",
        ],
    }
    rows = sorted(find_credentials(documents(spark, *enumerate(cases))).collect())
    for (text, expected), row in zip(cases.items(), rows):
        assert [text[span.start : span.end] for span in row.findings] == expected


def test_partner_linking_matches_brute_force(spark):
    Part = namedtuple("Part", "start order end rule scope")

    def reference_findings(text: str, max_gap: int) -> list[tuple]:
        breaks = [
            match.start()
            for match in regex.finditer(SCOPE_BREAK.pattern, text, regex.ASCII)
        ]
        parts = [
            Part(
                match.start(),
                order,
                match.end(),
                rule,
                sum(pos <= match.start() for pos in breaks),
            )
            for order, rule in enumerate(RULES)
            for match in regex.finditer(
                rule.pattern.replace(r"\z", r"\Z"), text, regex.ASCII
            )
            if regex.match(rule.conclusive or "", match[0])
        ]

        def are_linked(left: Part, right: Part) -> bool:
            a, b = left.rule, right.rule
            complementary = a.role in b.completed_by and b.role in a.completed_by
            gap = max(right.start - left.end, left.start - right.end)
            return complementary and left.scope == right.scope and 0 <= gap <= max_gap

        findings = []
        for part in sorted(parts):
            partners = sorted(
                {other.start for other in parts if are_linked(part, other)}
            )
            if (is_conclusive := part.rule.conclusive is not None) or partners:
                findings.append(
                    (part.start, part.end, part.rule.kind, is_conclusive, partners)
                )
        return findings

    fragments = [
        ACCESS_ID,
        BARE_KEY,
        "0a" * 9,
        "user=ana",
        "password=p!",
        "token=" + "x" * 12,
        "😀" * 30,
    ]
    fragments += [
        "db://u:p@h.test",
        "https://h.test/",
        "host: h.test",
        "\n\n",
        "\n[next]",
        "word " * 7,
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(fragments, k=25)) for _ in range(150)]
    for row in find_credentials(
        documents(spark, *enumerate(texts)), reach=40
    ).collect():
        assert [*map(tuple, row.findings)] == reference_findings(texts[row.doc_id], 40)


def test_handles_duplicates_nulls_and_empty_input(spark):
    rows = [
        (1, ACCESS_ID),
        (1, ACCESS_ID),
        (1, BARE_KEY),
        (None, ACCESS_ID),
        (2, None),
        (3, ""),
    ]
    result = find_credentials(
        with_extra_columns(documents(spark, *rows), "findings start rule text_hash")
    )
    counts = sorted((row.doc_id or 0, len(row.findings)) for row in result.collect())
    assert counts == [(0, 1), (1, 0), (1, 1), (1, 1), (2, 0), (3, 0)]
    assert find_credentials(documents(spark)).isEmpty()
