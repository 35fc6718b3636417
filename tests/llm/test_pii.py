from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from larder.llm import pii, queries
from tests.compare import collect_sorted_rows
from tests.frames import get_physical_plan
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df

# All addresses and numbers in this file are synthetic test data.
EDGE_CASE_TEXTS = [
    "🙂 a.b@example.com. c@d x@y.z_q@r.st@u.vw",
    "1.2.3.4.5 999.1.1.1.1 0000255.0.0.1 1.2.3.99999999999999 192.0.2.1.",
    "4111 1111-1111 1111; 4111111111111112; 4111  1111 1111 1111; 94111111111111111000",
    "+1 (555) 010-0199. +12345678 +4111111111111111 ++44 20 7946 0000)",
    "7" * 50_000 + " " + "1-" * 20_000 + " x@" + "a." * 20_000 + "org",
]


def passes_luhn(digits: str) -> bool:
    products = (int(digit) * (i % 2 + 1) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(product, 10)) for product in products) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if re.search("[0-9@]", text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_on_edge_cases_and_random_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "0",
        "4111",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "_",
        "(",
        ")",
        "🙂",
        "2.5.",
    ]
    random_texts = ["".join(rng.choices(fragments, k=150)) for _ in range(150)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS[:-1] + random_texts),
        (0, EDGE_CASE_TEXTS[0]),
        (None, EDGE_CASE_TEXTS[1]),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in rows:
        spans = reference_pii_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in pii.SEED_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    findings_df = queries.personal_data_findings(spark, str(tmp_path))
    assert Counter(collect_sorted_rows(findings_df)) == Counter(expected)


def test_find_mentions_scans_long_runs_without_python_udfs(spark):
    mentions_df = pii.find_mentions(
        make_documents_df(spark, [(1, EDGE_CASE_TEXTS[-1])])
    )
    seeds_df = mentions_df.filter(mentions_df["kind"].isin(*pii.SEED_KINDS))
    assert collect_sorted_rows(seeds_df, "kind", "start", "end") == [
        ("email", 90_002, len(EDGE_CASE_TEXTS[-1]))
    ]
    assert not re.search("Python|Arrow", get_physical_plan(mentions_df))


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"(555) 010-01{n:02d}" for n in range(14)]
    texts = [f"Please phone +1 555 010 {n:04d} today" for n in range(250)]
    texts += [f"Please phone {number} today" for number in local_numbers]
    texts += [f"My mobile {number}." for number in local_numbers]
    learned_context_text = "My mobile 555/0100."
    other_context_text = "She wrote 555/0100 down"
    # Most distinct values after "order" are not phone numbers, although the few that are repeat often.
    order_texts = [f"See order {n}00-AB-7 here" for n in range(12)]
    texts += [f"See order +1 555 010 000{n} here" for n in range(4)] * 20
    rows = list(
        enumerate([*texts, learned_context_text, other_context_text, *order_texts])
    )

    findings_by_text = {
        rows[doc_id][1]: [
            (span.kind, rows[doc_id][1][span.start : span.end]) for span in spans
        ]
        for doc_id, spans in pii.find_personal_data(
            make_documents_df(spark, rows)
        ).collect()
    }
    assert findings_by_text[texts[0]] == [("phone", "+1 555 010 0000")]
    assert findings_by_text[f"Please phone {local_numbers[0]} today"] == [
        ("phone_like", local_numbers[0])
    ]
    assert (
        findings_by_text[learned_context_text]
        == findings_by_text[other_context_text]
        == [("phone_like", "555/0100")]
    )
    assert not any(findings_by_text[text] for text in order_texts)


def test_find_personal_data_handles_empty_input(spark):
    assert pii.find_personal_data(make_documents_df(spark, [])).count() == 0
