import re

from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns
from tests.llm.spans import assert_report_matches_rules, generate_fuzz_texts
from viewtally.llm.personal_data import find_personal_data
from viewtally.llm.queries import personal_data_spans

# All addresses and numbers in this file are synthetic or are published test values.
CARD = "4111 1111 1111 1111"
PIECES = [
    *[
        "a@b.co",
        "x.y+z@mail.example.org",
        "10.0.0.255",
        "1.2.3.256",
        "000000000001.2.3.4",
        CARD,
    ],
    *["4111111111111112", "3782-822463-10005", "DE89370400440532013000"],
    *["+1 (555) 010-9999", "+49 30 1234"],
    *[
        "@",
        ".",
        "-",
        "_",
        "+",
        " ",
        "  ",
        "\n",
        "7",
        "0",
        "é",
        "😀",
        " version ",
        " card ",
    ],
]


def digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    reversed_digits = digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def assert_masked_as(spark, cases: dict[str, str | None]) -> None:
    """Assert that each text is masked as expected; ``None`` means the text is unchanged."""
    results = collect_by_id(find_personal_data(documents(spark, cases)))
    assert [results[n].masked_text for n in sorted(results)] == [
        v or k for k, v in cases.items()
    ]


def test_spans_match_brute_force_on_sample_and_fuzzed_texts(spark, small_dir, tmp_path):
    sample = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    texts = [
        None,
        "",
        *generate_fuzz_texts(PIECES, 3000),
        *[row.text for row in sample],
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
    assert_report_matches_rules(RULES, collect_by_id(report), texts)


def test_masking_depends_on_checksums_and_context(spark):
    cases = {
        "😀 pay DE89 3704 0044 0532 0130 00 NOW": "😀 pay <IBAN> NOW",
        "GB82 WEST 1234 5698 7654 32, GB82WEST12345698765432": "<IBAN>, <IBAN>",
        "pay DE89 3704 0044 0532 0130 01": None,
        f"{CARD} 12 25 and {CARD}": "<PAN> 12 25 and <CARD>",
        "4111 1111 1111 1112": None,
        "call (555) 010-9999": "call <TEL>",
        "rows (555) 010-9999": None,
        "routing number 011000015": "routing number <ROUTING>",
        "routing number 011000016": None,
        "SIN 046 454 286": "SIN <SIN>",
        "about 046 454 286": None,
        "219-09-9999 but not 000-12-3456": "<SSN> but not 000-12-3456",
        "order 219-09-9999": None,
        "to 10.0.0.1@example.org!": "to <EMAIL>!",
    }
    assert_masked_as(spark, cases)


def test_iban_span_uses_country_specific_length(spark):
    cases = {
        "BE68 5390 0754 7034 2023": "<IBAN> 2023",
        "ES91 2100 0418 4502 0005 1332 50 EUR": "<IBAN> 50 EUR",
        "AT61 1904 3002 3457 3201 BE68 5390 0754 7034": "<IBAN> <IBAN>",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "<IBAN>",
        "NL91-ABNA-0417-1643-00": "<IBAN>",
        "MN12 1234 1234 5678 9123": "<IBAN>",
        "NL91-ABNA-0417-1643-01": None,
    }
    assert_masked_as(spark, cases)


def test_distinguishes_ipv6_addresses_from_timestamps_and_code(spark):
    cases = {
        "from 2001:db8::1: refused": "from <IPV6>: refused",
        "[2001:0DB8:0:0:8:800:200C:417A]:443": "[<IPV6>]:443",
        "addr:fe80::1ff:fe23:4567:890a.": "addr:<IPV6>.",
        "on 01/Aug/2023:12:30:45": None,
        "2001:db8::1::2 or 2001:1:2:3:4:5:6:7:8": None,
        "face::add(2001::value)": None,
    }
    assert_masked_as(spark, cases)


def test_context_words_adjust_score(spark):
    texts = [
        "version 10.1.2.3",
        "see 10.1.2.3",
        "10.1.2.3 is my IP",
        f"my IP{' .' * 40} 10.1.2.3",
    ]
    results = collect_by_id(find_personal_data(documents(spark, texts)))
    assert [results[n].personal_data[0].score for n in range(4)] == [0.5, 0.7, 1.0, 0.7]


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 200_000 + "c",
    ]
    results = collect_by_id(
        find_personal_data(documents(spark, [*texts, "é a@b.co " * 40_000]))
    )
    assert [len(results[n].personal_data) for n in range(5)] == [0, 0, 0, 1, 40_000]
    assert results[4].masked_text == "é <EMAIL> " * 40_000
    assert_masked_as(spark, {"2001:" * 100_000: None})


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    rows = [(None, "a@b.co", None, None)] * 2 + [(1, None), (2, "")]
    results = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert [row.masked_text for row in results] == ["<EMAIL>", "<EMAIL>", None, ""]
    assert find_personal_data(documents(spark, [])).collect() == []
