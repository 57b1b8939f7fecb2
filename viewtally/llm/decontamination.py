"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Documents and items are converted to templates and joined on sliding-window (n-gram) hashes.
Matching windows with the same offset form an alignment, which maps each placeholder in the item to
a value in the document. A perturbed question substitutes values consistently, while a coincidental
match does not.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.rows import (
    CONTENT_HASH_COL,
    ID_COL,
    TEXT_COL,
    as_text,
    content_hash,
    drop_matching_rows,
)
from viewtally.llm.templates import WORD, Templates
from viewtally.llm.words import iter_chunk_slices
from viewtally.operators.joins import materialize_for_join

_ITEM_ID = "item_id"

# Template alignments with fewer fixed words than this are just lists of names or numbers.
_MIN_FIXED_WORDS = 4

# A bitmap of benchmark window hashes (at most 32 MB) prefilters document windows before the join.
_BITS_PER_WINDOW = 1024
_MAX_BITMAP_BITS = 1 << 28

_WINDOW_COLUMNS = (
    "n_words long, width int, place long, window long, values array<long>, kinds array<byte>,"
    " edges array<int>, is_template boolean"
)

_WindowFilter = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class ContaminationRules:
    """Leak thresholds: a match must reach either ``min_words`` or ``min_coverage`` of the item.

    Text is matched in n-grams of ``window`` words. Shorter items are matched as a single n-gram,
    and items with fewer than ``min_item_words`` words are ignored as too common. N-grams with
    substituted values count only if at least ``min_consistency`` of their alignment's substitutions
    are one-to-one, and the alignment matches at least four words other than names, numbers or units.
    """

    window: int = 8
    min_words: int = 13
    min_coverage: float = 0.7
    min_item_words: int = 5
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (item_id, text) found in it.

    The columns are ``doc_id``, ``content_hash``, ``item_id``, ``first_word`` (zero-based),
    ``matched_words``, ``coverage`` (fraction of the item matched) and ``changed_slots`` (number of
    substituted values). Matching ignores case, punctuation and whitespace, except that the words of
    a multi-word name or number must be separated by a space or a hyphen. They fill a single slot,
    so "Mary Ann" can replace "Bob".

    Null or empty text on either side matches nothing, and long texts are never truncated. A null id
    is treated as a regular key, and duplicate rows count once. Empty input produces no rows. Other
    columns are ignored.
    """
    window_size = rules.window
    item_windows = materialize_for_join(
        _extract_windows(
            benchmark,
            _ITEM_ID,
            range(min(rules.min_item_words, window_size), window_size + 1),
            lambda _, n_terms, width: np.minimum(n_terms, window_size) == width,
        ).selectExpr(
            f"struct({_ITEM_ID}, {CONTENT_HASH_COL}, n_words) AS item",
            "width",
            "window",
            "place AS item_place",
            "edges AS item_edges",
            "values AS originals",
            "kinds",
        )
    )
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    bitmap_filter = _build_bitmap_filter(item_windows, sum(counts_by_width.values()))
    doc_windows = _extract_windows(
        docs, ID_COL, sorted(counts_by_width), bitmap_filter
    ).drop("kinds", "width")
    matched_terms = doc_windows.join(item_windows, "window").select(
        ID_COL,
        CONTENT_HASH_COL,
        "item",
        "edges",
        "item_edges",
        "is_template",
        (F.col("place") - F.col("item_place")).alias("offset"),
        (F.col("originals") == F.col("values")).alias("is_verbatim"),
        F.posexplode(F.arrays_zip("kinds", "originals", "values")).alias(
            "step", "pair"
        ),
    )
    matches = _count_consistent_matches(matched_terms, rules.min_consistency)
    meets_min_words = F.col("matched_words") >= rules.min_words
    return matches.filter(meets_min_words | (F.col("coverage") >= rules.min_coverage))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the longest leak for each input row.

    Leak metrics are defined in ``find_leaks``, and ties are broken by the smallest ``item_id``.
    Clean rows have a null ``item_id`` and zero for every metric. Duplicate rows are preserved.
    """
    metric_cols = ("matched_words", "coverage", "changed_slots")
    longest_first = F.struct(
        (-F.col("matched_words")).alias("rank"), _ITEM_ID, *metric_cols
    )
    leak_summary = materialize_for_join(
        find_leaks(docs, benchmark, rules)
        .groupBy(F.struct(ID_COL, CONTENT_HASH_COL).alias("row"))
        .agg(F.count("*").alias("n_items"), F.min(longest_first).alias("leak"))
    )
    doc_keys = docs.select(
        F.struct(ID_COL, content_hash(TEXT_COL).alias(CONTENT_HASH_COL)).alias("row")
    )
    return doc_keys.join(leak_summary, "row", "left").select(
        f"row.{ID_COL}",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        f"leak.{_ITEM_ID}",
        *[F.zeroifnull(f"leak.{name}").alias(name) for name in metric_cols],
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows reported by ``find_leaks``, preserving all columns."""
    return drop_matching_rows(docs, find_leaks(docs, benchmark, rules), [TEXT_COL])


def _extract_windows(
    df: DataFrame, id_column: str, widths: Sequence[int], window_filter: _WindowFilter
) -> DataFrame:
    """Extract the windows that pass ``window_filter(hashes, text term counts, width)``."""
    texts = df.select(
        id_column,
        content_hash(TEXT_COL).alias(CONTENT_HASH_COL),
        as_text(TEXT_COL).alias(TEXT_COL),
    )

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Templates.of(chunk[TEXT_COL])
        keys = chunk.select([id_column, CONTENT_HASH_COL])
        merged_terms = words.joined()
        for width in widths:
            for terms, (starts, hashes) in (
                (words, words.written_windows(width)),
                (merged_terms, merged_terms.canonical_windows(width)),
            ):
                mask = window_filter(
                    hashes, np.diff(terms.bounds)[terms.owners[starts]], width
                )
                if mask.any():
                    windows = _build_window_batch(
                        keys, terms, starts[mask], hashes[mask], width
                    )
                    yield windows.append_column(
                        "is_template", pa.repeat(terms is merged_terms, len(windows))
                    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch[TEXT_COL]):
                yield from process_chunk(batch[chunk_slice])

    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        process_batches,
        f"{id_column} {id_type}, {CONTENT_HASH_COL} long, {_WINDOW_COLUMNS}",
    )


def _build_window_batch(
    keys: pa.RecordBatch,
    terms: Templates,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build one row per window with its source row's keys, its terms and their word offsets."""
    row_indices = terms.owners[starts]
    term_indices = starts[:, None] + np.arange(width + 1)
    word_bounds = terms.edges[terms.bounds]
    return pa.record_batch(
        {
            **{name: keys[name].take(row_indices) for name in keys.column_names},
            "n_words": np.diff(word_bounds)[row_indices],
            "width": np.full(len(starts), width, np.int32),
            "place": starts - terms.bounds[row_indices],
            "window": hashes.view(np.int64),
            "values": list(terms.values.view(np.int64)[term_indices[:, :-1]]),
            "kinds": list(terms.kinds[term_indices[:, :-1]]),
            "edges": list(
                (terms.edges[term_indices] - word_bounds[row_indices, None]).astype(
                    np.int32
                )
            ),
        }
    )


def _build_bitmap_filter(item_windows: DataFrame, n_windows: int) -> _WindowFilter:
    """Build a bitmap prefilter of item windows. Saturation slows the join but loses no matches."""
    n_bits = min(max(n_windows, 1) * _BITS_PER_WINDOW, _MAX_BITMAP_BITS)
    bit_index = F.shiftrightunsigned("window", 1) % n_bits
    cells = (
        item_windows.select(bit_index.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS flags"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["flags"].to_numpy()
    broadcast_bitmap = item_windows.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(
        hashes: np.ndarray, _n_terms: np.ndarray, _width: int
    ) -> np.ndarray:
        bit_indices = (hashes >> np.uint64(1)).view(np.int64) % n_bits
        return (broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1

    return might_contain


def _count_consistent_matches(
    matched_terms: DataFrame, min_consistency: float
) -> DataFrame:
    """Count verbatim or consistently substituted item words. Item length bounds each array."""
    term_index = F.col("step")
    value_fields = ("originals", "values")
    position = F.struct(
        F.col("item_edges")[term_index].alias("first"),
        (F.col("item_edges")[term_index + 1] - 1).alias("last"),
        F.col("edges")[term_index].alias("in_document"),
    )
    slot = F.when(F.col("pair.kinds") != WORD, F.col("pair").dropFields("kinds"))
    alignments = matched_terms.groupBy(
        ID_COL, CONTENT_HASH_COL, "item", "is_template", "offset"
    ).agg(
        F.collect_set(position).alias("places"),
        F.collect_set(F.when(F.col("is_verbatim"), position)).alias("verbatim"),
        F.collect_set(slot).alias("slots"),
        F.size(F.collect_set(F.when(slot.isNull(), position["first"]))).alias(
            "n_fixed"
        ),
    )
    alignments = alignments.filter(
        ~F.col("is_template") | (F.col("n_fixed") >= _MIN_FIXED_WORDS)
    )
    n_one_to_one = F.least(
        *[F.size(F.array_distinct(f"slots.{field}")) for field in value_fields]
    )
    is_consistent = n_one_to_one >= min_consistency * F.size("slots")
    valid_positions = F.when(is_consistent, F.col("places")).otherwise(
        F.col("verbatim")
    )
    n_changed = F.size(
        F.filter("slots", lambda pair: pair["originals"] != pair["values"])
    )
    n_matched = F.size(F.collect_set("item_word"))
    # If an item repeats its own pattern, an exact copy of it also aligns at shifted offsets.
    is_exact_copy = (
        F.size(F.collect_set(F.when(F.col("changed") == 0, F.col("item_word"))))
        == n_matched
    )
    matches = (
        alignments.withColumn("changed", n_changed)
        .withColumn("place", F.explode(valid_positions))
        .withColumn("item_word", F.explode(F.sequence("place.first", "place.last")))
        .groupBy(ID_COL, CONTENT_HASH_COL, "item")
        .agg(
            F.min("place.in_document").cast("long").alias("first_word"),
            n_matched.cast("long").alias("matched_words"),
            F.when(is_exact_copy, 0)
            .otherwise(F.max("changed"))
            .cast("long")
            .alias("changed_slots"),
        )
    )
    coverage = (F.col("matched_words") / F.col("item.n_words")).alias("coverage")
    return matches.select(
        ID_COL,
        CONTENT_HASH_COL,
        f"item.{_ITEM_ID}",
        "first_word",
        "matched_words",
        coverage,
        "changed_slots",
    )
