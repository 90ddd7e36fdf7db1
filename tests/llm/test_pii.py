"""All addresses and numbers in these tests are synthetic or published examples."""

import random
import re

from railgauge.llm import pii, queries
from tests.llm.support import (
    collect_by_doc_id,
    column,
    documents,
    uses_python_worker,
    sha256,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found(spark, *texts: str) -> list[list[tuple]]:
    spans = column(pii.find_pii(documents(spark, texts)), "pii")
    return [
        [(span.kind, text[span.start : span.end], span.score) for span in row]
        for text, row in zip(texts, spans)
    ]


def test_base_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(2)
    fragments = [
        *"0123456789.. -+()@@_a😀é\n",
        "4111 1111 1111 1111",
        "a@b.c",
        "10.0.0.",
    ]
    fragments += ["255", "256", "+1 555 010 ", "000"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1_500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "999.1.1.1.1",
        "4111111111111111@1.2.3.4",
    ]
    for text, spans in zip(texts, column(pii.find_pii(documents(spark, texts)), "pii")):
        assert [
            span[:3] for span in spans if span.kind in pii.BASE_KINDS
        ] == reference_spans(text), text


def test_checksums_accept_or_reject_candidates(spark):
    assert found(
        spark,
        "GB82 WEST 1234 5698 7654 32 and DE89370400440532013000.",
        "GB83 WEST 1234 5698 7654 32",
        "4111-1111-1111-1111",
        "4111-1111-1111-1112",
        "at 2001:db8::8a2e:370:7334, 12:30:45",
    ) == [
        [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8),
            ("iban", "DE89370400440532013000", 0.8),
        ],
        [],
        [("card", "4111-1111-1111-1111", 0.7)],
        [],
        [("ipv6", "2001:db8::8a2e:370:7334", 0.6)],
    ]


def test_iban_match_ends_at_country_length_regardless_of_trailing_text(spark):
    def make_iban(country: str, length: int) -> str:
        account = "1234567890123456789012345678901"[: length - 4]
        check_digits = (
            98
            - int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
        )
        return " ".join(re.findall(".{1,4}", f"{country}{check_digits:02}{account}"))

    ibans = [make_iban(codes[:2], length) for length, codes in pii.IBAN_LENGTHS.items()]
    suffixes = [" BIC GKCCBEBB", " BIC: X", " EUR", " BANK", " thanks", ""]
    texts = [f"IBAN {iban}{suffix}" for iban in ibans for suffix in suffixes]
    result = pii.redact_pii(documents(spark, texts))
    assert column(result, "text") == [
        f"IBAN <IBAN>{suffix}" for suffix in suffixes
    ] * len(ibans)
    assert not uses_python_worker(result)


def test_context_words_adjust_score_but_never_drop_base_spans(spark):
    assert found(
        spark,
        "SSN: 123-45-6789",
        "part 123-45-6789",
        "SSN 000-45-6789",
        "ssn" + " x" * 30 + " 123-45-6789",
        "(555) 010-4477 is my phone",
        "version 1.2.3.4",
        "server 1.2.3.4",
    ) == [
        [("ssn", "123-45-6789", 0.75)],
        [],
        [],
        [],
        [("local_phone", "(555) 010-4477", 0.6)],
        [("ip", "1.2.3.4", 0.35)],
        [("ip", "1.2.3.4", 0.95)],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "clean",
        "\ufeff😀 a@b.cd é 1.2.3.4\ufeff!",
        "x 1.2.3.4@5.6.7.8.org y",
        "a@b.c_d@e.f",
    ]
    expected = [
        None,
        "",
        "clean",
        "\ufeff😀 <EMAIL> é <IP>\ufeff!",
        "x <EMAIL> y",
        "<EMAIL><EMAIL>",
    ]
    assert column(pii.redact_pii(documents(spark, texts)), "text") == expected


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "a@b" + ".c" * 150_000,
        "é a@b.cd " * 30_000,
    ]
    expected = [*texts[:3], "<EMAIL>", "é <EMAIL> " * 30_000]
    assert column(pii.redact_pii(documents(spark, texts)), "text") == expected


def test_query_reports_base_spans_without_python_workers(spark, data_dir, sample_texts):
    query = queries.personal_data(spark, data_dir)
    result = collect_by_doc_id(query)
    assert not uses_python_worker(query) and result.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert result[doc_id][1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(result[doc_id].spans.split(","))
