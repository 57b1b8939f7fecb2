"""Connected components of a graph of any size and depth."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.joins import fits_broadcast, join_dimension
from viewtally.sources import materialize

_JoinFn = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration roughly halves every path length, never adds
    edges, and needs only min aggregates, so no task collects a high-degree node's neighbours.
    """
    links = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    # The edge count never grows, so if the edges can be broadcast now, later size checks can be
    # skipped.
    join_fn = _broadcast_join if fits_broadcast(links) else join_dimension
    while True:
        has_multiple_roots, has_chains = _check_star_violations(links)
        if not (has_multiple_roots or has_chains):
            return links
        if has_chains:
            links = materialize(_large_star(links, join_fn))
        if has_multiple_roots:
            links = materialize(_small_star(links, join_fn))


def _broadcast_join(
    links: DataFrame, lowest: DataFrame, on: list[str], how: str
) -> DataFrame:
    return links.join(F.broadcast(lowest), on, how)


def _check_star_violations(links: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple roots, and whether any root has a root of its own."""
    sources = links.select("node", F.lit(True).alias("points"))
    endpoints = sources.union(links.select("root", F.lit(False)))
    degrees = endpoints.groupBy("node").agg(
        F.count_if("points").alias("roots"),
        F.count_if(~F.col("points")).alias("followers"),
    )
    multi_root_count, chain_count = degrees.select(
        F.count_if(F.col("roots") > 1),
        F.count_if((F.col("roots") > 0) & (F.col("followers") > 0)),
    ).first()
    return multi_root_count > 0, chain_count > 0


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame, join_fn: _JoinFn) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _get_min_roots(links).withColumnRenamed("node", "root")
    joined = join_fn(links, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(links: DataFrame, join_fn: _JoinFn) -> DataFrame:
    """Connect each node, and all its other roots, to its minimum root."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_fn(links, _get_min_roots(links), ["node"], "inner")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
