"""Pure-Python reference checks and fuzz inputs for span reports."""

import hashlib
import random
import re
from collections.abc import Callable, Mapping, Sequence

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def assert_report_matches_rules(
    rules: Rules, report: Mapping, texts: Sequence[str | None]
) -> None:
    """Check counts, digests and spans against the leftmost regex matches that pass validation."""
    assert len(report) == len(texts)
    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "", re.ASCII)
            if is_valid(match)
        )
        expected_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in matches]
        expected_counts = [sum(span[2] == kind for span in matches) for kind in rules]
        row = report[doc_id]
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in rules
        ] == expected_spans, text
        assert [row[f"n_{kind}"] for kind in rules] == expected_counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )


def generate_fuzz_texts(fragments: Sequence[str], count: int) -> list[str]:
    """Concatenate random fragments to produce adjacent, overlapping and truncated matches."""
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]
