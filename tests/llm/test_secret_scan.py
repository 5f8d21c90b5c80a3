"""Test secret scanning against a reference built on Python's ``re`` module. All credentials here are fake."""

import random
import re

from tests.llm.texts import (
    make_documents,
    sort_rows,
    edge_case_rows,
    uses_python_worker,
)
from wardcast.llm.secret_scan import DETECTORS, SCOPE_BREAK, scan_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUpForTheTest/0123456789+notARealOne0"
PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_strong_spans(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_strong_spans_match_reference(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "A1B2C3",
        "0af9" * 4,
        "x",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(300)
    ] + edge_case_rows(f"é {FAKE_ACCESS_KEY}")
    rows += [
        (500, "".join(rng.choices(fragments, k=100_000))),
        (501, "token=token = abcdefgh"),
    ]
    result_df = scan_secrets(make_documents(spark, rows))
    actual = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if s.strong])
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_strong_spans(text)) for doc_id, text in rows
    )
    assert not uses_python_worker(result_df)


def test_weak_matches_require_nearby_complementary_match(spark, no_broadcast):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=ann host=db.invalid": [],
        f"{FAKE_SECRET_KEY} password=abc": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY}": [
            ("opaque", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
        "user=ann\npassword=abc": [
            ("account", "user=ann"),
            ("short_assign", "password=abc"),
        ],
        f"db://db.invalid token={FAKE_SECRET_KEY}": [
            ("endpoint", "db://db.invalid"),
            ("assign", f"token={FAKE_SECRET_KEY}"),
        ],
        "ann@mail.invalid on 192.0.2.7": [],
        "a@mail.invalid, 192.0.2.7:22, 1.2.3.4.5, passwd=x": [
            ("email", "a@mail.invalid"),
            ("address", "192.0.2.7:22"),
            ("short_assign", "passwd=x"),
        ],
        f"https://site.invalid/?page={FAKE_SECRET_KEY}": [],
    }
    texts = list(cases)
    for row in scan_secrets(make_documents(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [
            (span.kind, text[span.start : span.end]) for span in row.spans
        ] == cases[text]


def reference_spans(text, max_distance):
    """Yield all strong matches, plus weak matches that have a nearby complementary match in the same scope."""
    candidates = [
        (
            match.start(),
            order,
            match.end(),
            detector,
            len(match[detector.group]) >= detector.min_length,
        )
        for order, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
    ]
    strong_ranges = [
        range(start, end)
        for start, _, end, detector, meets_min_length in candidates
        if detector.strong and meets_min_length
    ]
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK.pattern, text)]
    spans = [
        (
            detector.kind if meets_min_length else f"short_{detector.kind}",
            start,
            end,
            is_strong,
            detector.role == "secret",
        )
        for start, _, end, detector, meets_min_length in sorted(candidates)
        if (is_strong := detector.strong and meets_min_length)
        or not any(start in strong_range for strong_range in strong_ranges)
    ]
    for kind, start, end, is_strong, is_secret in spans:
        if is_strong or any(
            other_is_secret != is_secret
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            and not any(
                min(start, other_start) < offset <= max(start, other_start)
                for offset in scope_breaks
            )
            for _, other_start, other_end, _, other_is_secret in spans
        ):
            yield start, kind, end, is_strong


def test_span_linking_matches_pairwise_reference(spark):
    rng = random.Random(6)
    credential_parts = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
        "user=ann",
        "password=abc",
        "token=abcdefgh",
        "db://b.invalid",
        "192.0.2.7",
        "a@b.invalid",
    ]
    fragments = (
        credential_parts + [" ", " ", ", ", "\n", "\n\n", "\n[s]\n", " filler " * 3] * 2
    )
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    actual = sorted(
        scan_secrets(make_documents(spark, enumerate(texts)), reach=25).collect()
    )
    assert [list(map(tuple, row.spans)) for row in actual] == [
        list(reference_spans(text, 25)) for text in texts
    ]


def test_every_match_passes_detector_prefilter():
    rng = random.Random(5)
    fragments = [
        "token",
        "=",
        ": ",
        " ",
        "\n",
        "ann",
        "@",
        "mail.invalid",
        "7",
        "MadeUpForTheTest",
        FAKE_SECRET_KEY,
    ]
    text = "".join(rng.choices(fragments, k=20_000))
    for detector in (detector for detector in DETECTORS if detector.cue):
        matches = [match[0] for match in re.finditer(detector.pattern, text)]
        assert matches and all(re.search(detector.cue, match) for match in matches)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents(spark, [])).count() == 0
