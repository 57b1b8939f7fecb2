"""Task-level shingle operations: building sets, counting frequencies and comparing bounded tiles."""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewtally.llm.rows import ID_COL, TEXT_COL
from viewtally.llm.words import Words, iter_chunk_slices, distinct, hash_windows

_COUNTERS_PER_STRIPE = 1 << 12
_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct shingle hashes. A text under ``width`` words is one shingle."""
    for chunk in iter_chunk_slices(texts):
        words = Words.of(pc.ascii_lower(texts[chunk]))
        for hashes in np.split(words.hashes(), words.bounds[1:])[:-1]:
            yield distinct(hash_windows(hashes, max(1, min(width, len(hashes)))))


def build_frequency_sketch(texts: DataFrame, width: int, n_buckets: int) -> np.ndarray:
    """Count the shingles of all texts, bucketed by hash modulo ``n_buckets``.

    Each task computes partial counts, which are then summed per stripe on the executors.
    """
    schema = "stripe long, counts array<long>"

    def to_batches(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if stripes:
            yield pa.record_batch(
                {"stripe": list(stripes), "counts": list(stripes.values())}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch[TEXT_COL], width):
                np.add.at(counts, (shingles % np.uint64(n_buckets)).view(np.int64), 1)
        stripes = {
            offset: counts[offset : offset + _COUNTERS_PER_STRIPE]
            for offset in range(0, n_buckets, _COUNTERS_PER_STRIPE)
        }
        return to_batches(
            {offset: stripe for offset, stripe in stripes.items() if stripe.any()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for offset, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                totals[offset] += counts.values.to_numpy()
        return to_batches(totals)

    partial_counts = texts.select(TEXT_COL).mapInArrow(count_partition, schema)
    totals = partial_counts.repartition("stripe").mapInArrow(merge_counts, schema)
    stripes = totals.select("stripe", totals["counts"].cast("array<float>")).toArrow()
    sketch = np.zeros(n_buckets, np.float32)
    for offset, counts in zip(stripes["stripe"].to_pylist(), stripes["counts"]):
        sketch[offset : offset + _COUNTERS_PER_STRIPE] = counts.values.to_numpy()
    return sketch


def compare_tile(
    tile: pa.Table, width: int, threshold: Fraction, ignore_order: bool
) -> pa.Table:
    """Link the tile's probes to members with a Jaccard similarity of at least ``threshold``.

    A probe links only to members that precede it by size and id, unless ``ignore_order`` is set.
    Returns one row per linked set, not per link, with the minimum id of its connected component
    within the tile and the number of documents in the sets directly linked to it.
    """
    tile = tile.sort_by(ID_COL)
    ids = tile[ID_COL].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = list(shingle_sets(tile[TEXT_COL].combine_chunks(), width))
    sizes = np.array([len(shingles) for shingles in sets])
    probes, members = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("probes", "member")
    )

    intersection = _count_common_shingles(sets, probes, members)
    union = sizes[probes, None] + sizes[members] - intersection
    sort_keys = sizes * len(sets) + np.arange(len(sets))
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    row, column = np.nonzero(
        is_similar & (ignore_order | (sort_keys[probes, None] > sort_keys[members]))
    )
    src = np.concatenate([probes[row], members[column]])
    dst = np.concatenate([members[column], probes[row]])

    link_counts = np.zeros(len(sets), np.int64)
    np.add.at(link_counts, src, copies[dst])
    root_ids = ids[_find_component_roots(len(sets), src, dst)]
    return pa.table({ID_COL: ids, "lowest": root_ids, "links": link_counts}).filter(
        link_counts > 0
    )


def contract_links(links: DataFrame) -> DataFrame:
    """Apply path compression to ``doc_id`` -> ``lowest`` edges within bounded-size partitions."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = [np.column_stack(batch.columns) for batch in batches]
        if pairs:
            ids, endpoints = np.unique(
                np.concatenate(pairs).ravel(), return_inverse=True
            )
            roots = _find_component_roots(
                len(ids), endpoints, endpoints.reshape(-1, 2)[:, ::-1].ravel()
            )
            yield pa.record_batch({ID_COL: ids, "lowest": ids[roots]})

    edges = (
        links.select(ID_COL, "lowest")
        .filter(f"{ID_COL} != lowest")
        .hint("rebalance", "lowest")
    )
    return edges.mapInArrow(contract_partition, edges.schema)


def _count_common_shingles(
    sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count common shingles by multiplying incidence matrices, in blocks to bound memory use."""
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared
    ]
    shingle_ids = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    n_shared = int(np.sum(frequencies > 1))
    block_size = max(1, _MAX_MATRIX_CELLS // len(sets))

    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for offset in range(0, n_shared, block_size):
        in_block = (shingle_ids >= offset) & (shingle_ids < offset + block_size)
        incidence = np.zeros(
            (len(sets), min(block_size, n_shared - offset)), np.float32
        )
        incidence[set_ids[in_block], shingle_ids[in_block] - offset] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, roots[src], roots[dst])
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots
