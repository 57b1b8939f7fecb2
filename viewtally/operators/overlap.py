"""Exact pairwise audience overlap counts."""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_Batches = Iterator[pa.RecordBatch]


def count_shared_members(
    memberships: DataFrame, member_col: str, item_col: str, items_per_tile: int = 1024
) -> DataFrame:
    """Count the members shared by each pair of items, omitting pairs with no overlap.

    Returns ``item_a``, ``item_b`` (in code point order), ``size_a``, ``size_b`` and ``shared``.

    Exploding item pairs would be quadratic in the number of items per member. Instead, each batch
    of thousands of members is encoded as a binary matrix X, and ``X.T @ X`` gives the co-occurrence
    counts. ``items_per_tile`` bounds the memory of that product and does not affect the result.
    """
    item_sets = (
        memberships.dropna(subset=[member_col, item_col])
        .select(member_col, item_col)
        .distinct()
        .groupBy(member_col)
        .agg(F.collect_list(item_col).alias("items"))
        .select("items")
    )
    pair_counts = (
        item_sets.mapInArrow(
            _make_overlap_counter(items_per_tile),
            "item_a string, item_b string, n long",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("shared"))
    )
    # An item's size is its diagonal entry, which is always the maximum of its row and column.
    return pair_counts.select(
        "item_a",
        "item_b",
        F.max("shared").over(Window.partitionBy("item_a")).alias("size_a"),
        F.max("shared").over(Window.partitionBy("item_b")).alias("size_b"),
        "shared",
    ).filter(F.col("item_a") != F.col("item_b"))


def _make_overlap_counter(tile_size: int) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors need not import this package."""

    def count_overlaps(batches: _Batches) -> _Batches:
        for batch in batches:
            items = batch["items"].flatten()
            unique_items = items.unique().sort()
            row_idx = pc.list_parent_indices(batch["items"]).to_numpy()
            col_idx = pc.index_in(items, unique_items).to_numpy()

            for offsets in combinations_with_replacement(
                range(0, len(unique_items), tile_size), 2
            ):
                tiles = []
                for offset in offsets:
                    in_tile = (col_idx >= offset) & (col_idx < offset + tile_size)
                    tile = np.zeros(
                        (len(batch), min(tile_size, len(unique_items) - offset))
                    )
                    tile[row_idx[in_tile], col_idx[in_tile] - offset] = 1
                    tiles.append(tile)
                overlaps = np.triu(tiles[0].T @ tiles[1], offsets[0] - offsets[1])
                idx_a, idx_b = overlaps.nonzero()
                yield pa.record_batch(
                    {
                        "item_a": unique_items.take(idx_a + offsets[0]),
                        "item_b": unique_items.take(idx_b + offsets[1]),
                        "n": overlaps[idx_a, idx_b].astype(np.int64),
                    }
                )

    return count_overlaps
