import re

import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from viewtally.llm.license_notices import NOTICES, LicenseNotice
from viewtally.llm.licenses import scan_licenses
from viewtally.llm.queries import license_labels

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def expected_license_mentions(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return doc_id, len(words), len(matches), first_start, last_start, labels


def test_mentions_match_brute_force_on_sample_and_edge_case_texts(
    spark, small_dir, tmp_path
):
    edge_cases = [
        None,
        "",
        "by",
        "cc",
        "by cc",
        "CC-BY cc_by cc cc by by",
        "public license",
    ]
    edge_cases += ["ÉCC BY cc\xa0by"]
    edge_cases += [
        "ALL RİGHTS RESERVED",
        "All\nrights...reserved",
        "cc by " * 30_000 + generate_text(1, 100_000),
    ]
    sample_rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    texts = edge_cases + [row.text for row in sample_rows]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = license_labels(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange|from_json", get_physical_plan(result_df)
    )
    assert_same_rows(
        result_df.drop("labels", "score"),
        [expected_license_mentions(*doc) for doc in enumerate(texts)],
    )


def test_detects_every_notice_at_correct_word_offset(spark):
    texts = [
        f"one two three {notice.wording} {generate_text(n)}"
        for n, notice in enumerate(NOTICES)
    ]
    for doc_id, row in collect_by_id(scan_licenses(documents(spark, texts))).items():
        notice_matches = [
            (match.start, match.score)
            for match in row.licenses
            if match.notice == doc_id
        ]
        assert notice_matches == [(3, 1.0)], NOTICES[doc_id]


def test_tolerates_edits_but_requires_key_phrases(spark):
    # Deliberately altered notices.
    cases = {
        "Licensed to you under the terms of the Apache License (Version 2.0).": [
            "apache-2.0"
        ],
        "Apache License, Version 2.0": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the Apache helicopter License, Version 2.0": [],
        f"Licensed under the Apache License {generate_text(1, 30)} Version 2.0": [],
        "under the GNU General Public License, version 2": ["gpl-2.0", "gpl"],
        "reserved rights all, license public general": [],
    }
    rows_by_id = collect_by_id(scan_licenses(documents(spark, cases)))
    labels = [
        [match.label for match in rows_by_id[doc_id].licenses]
        for doc_id in sorted(rows_by_id)
    ]
    assert labels == [*cases.values()]
    assert 0.6 <= rows_by_id[1].licenses[0].score < 1


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [(None, "CC BY", None, None)] * 2))
    actual = [(row.n_words, len(row.licenses)) for row in scan_licenses(docs).collect()]
    assert actual == [(2, 1)] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [LicenseNotice("vague", "do as you [like]")]
        )
