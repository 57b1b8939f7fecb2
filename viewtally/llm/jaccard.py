"""Exact, size-aware Jaccard similarity self-join on word shingles.

Uses prefix filtering: with shingles in a global order, rarest first, two similar sets share several
shingles in their prefixes. The overlap search follows Deng, Tao and Li, "Overlap Set Similarity
Joins with Theoretical Guarantees" (2018): *small* sets enumerate the two-element subsets of their
prefix and join on them, while *large* sets scan the inverted index and count hits. The size boundary
between the two is chosen to minimize total cost.

Duplicates would make either search quadratic, so identical sets are searched once, and sets that
share their longest posting lists are grouped into a block (the ``family`` column). The index stores
blocks rather than sets, and each set is verified against a block on its full text, in tiles of
bounded size. Pairs are never materialized as rows. Comparisons are skipped within the *core* of a
large block, whose members are already known to be connected through one center set.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import let
from viewtally.llm.rows import (
    CONTENT_HASH_COL,
    ID_COL,
    TEXT_COL,
    as_text,
    content_hash,
    drop_matching_rows,
)
from viewtally.llm.shingles import (
    compare_tile,
    contract_links,
    build_frequency_sketch,
    shingle_sets,
)
from viewtally.llm.words import to_list_array, apply_text_kernel
from viewtally.operators.components import connected_components
from viewtally.operators.joins import prefilter_by_keys, materialize_for_join
from viewtally.sources import materialize

_SUBSET_SIZE = 2

# Large sets need one extra hit per this many shingles, which filters out coincidental overlap.
_SHINGLES_PER_HIT = 50

# Fixed per-set overhead, added to the shingle count to bound the number of sets in a tile.
_SET_WEIGHT = 256

_SIZE_CLASSES_PER_DOUBLING = 4

_SET_COLUMNS = (ID_COL, CONTENT_HASH_COL, "size", "copies")
_FAMILY_KEYS = ("family", "in_core")
_TILE_KEYS = (*_FAMILY_KEYS, "row", "column")


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= ``threshold``.

    Each shingle has ``shingle_words`` words. Text is split on ASCII whitespace, A-Z are lowercased,
    and shingles are compared by 64-bit hash. The other fields only affect performance:
    ``sketch_cells`` is the number of counters used to rank shingles by frequency, ``tile_shingles``
    is the approximate size of each side of a tile, and ``boundary`` overrides the maximum size of a
    small set. Larger corpora benefit from a wider sketch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_cells: int = 1 << 21
    tile_shingles: int = 1 << 16
    boundary: int | None = None

    def __post_init__(self) -> None:
        if not 0.5 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0.5, 1], and a shingle needs a word"
            )

    @property
    def share(self) -> Fraction:
        """Minimum fraction of a set that overlaps with any similar set."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def share_in_larger(self) -> Fraction:
        """Minimum fraction of a set that overlaps with a similar set of equal or greater size."""
        return 2 * self.share / (1 + self.share)


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``n_links`` is
    the number of other documents directly linked to it. Text shorter than a shingle forms a single
    shingle. Null or blank text is never linked, and long texts are never truncated.

    Rows with the same id are treated as one document and produce one row. If their texts differ,
    the one with the most shingles is used. Rows with a null id are excluded from the search and get
    a null ``component_id``. Empty input produces no rows. Other columns are ignored.
    """
    sets = _compute_set_signatures(docs, config)
    # By the triangle inequality, sets within half the maximum distance of a center are all linked.
    clusters = _cluster_sets(docs, sets, config, core_similarity=(1 + config.share) / 2)
    clustered_docs = clusters.select(ID_COL, "size", "component_id", "n_links")
    null_id_docs = sets.filter(F.isnull(ID_COL)).select(
        ID_COL, "size", F.lit(None), F.lit(0)
    )
    return clustered_docs.union(null_id_docs).withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster, preserving all columns.

    The row with the smallest id is kept. Ties between duplicates are broken by their other columns
    cast to string. All rows with a null id are kept, as is one row per document with no words.
    """
    sets = _compute_set_signatures(docs, config)
    clusters = _cluster_sets(docs, sets, config, core_similarity=config.share)
    canonical_docs = clusters.filter(F.col(ID_COL) == F.col("component_id")).withColumn(
        "stays", F.lit(True)
    )
    key_counts = (
        sets.filter(F.isnotnull(ID_COL))
        .groupBy(ID_COL, CONTENT_HASH_COL)
        .agg(F.count("*").alias("rows"))
    )
    flagged_keys = key_counts.join(
        canonical_docs.select(ID_COL, CONTENT_HASH_COL, "stays"),
        [ID_COL, CONTENT_HASH_COL],
        "left",
    )
    duplicate_keys = materialize(
        flagged_keys.filter(F.isnull("stays") | (F.col("rows") > 1))
    )
    unique_docs = drop_matching_rows(docs, duplicate_keys, [TEXT_COL])
    keys_to_restore = duplicate_keys.filter("stays")
    if keys_to_restore.isEmpty():
        return unique_docs
    rows = docs.select(
        ID_COL,
        content_hash(TEXT_COL).alias(CONTENT_HASH_COL),
        F.struct("*").alias("row"),
    )
    rows = rows.join(
        materialize_for_join(keys_to_restore), [ID_COL, CONTENT_HASH_COL], "left_semi"
    )
    deduplicated = rows.groupBy(ID_COL).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def choose_size_boundary(costs: list[tuple[int, int, int]]) -> int:
    """Return the cheapest small-set size limit, given (size, subset cost, scan cost) per bucket."""
    costs = sorted(costs)
    extra_costs = accumulate(
        (subset_cost - scan_cost for _, subset_cost, scan_cost in costs), initial=0
    )
    return min(zip(extra_costs, [0, *(size for size, _, _ in costs)]))[1]


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col(ID_COL).cast("long"),
        content_hash(TEXT_COL).alias(CONTENT_HASH_COL),
        as_text(TEXT_COL).alias(TEXT_COL),
    )


def _compute_set_signatures(docs: DataFrame, config: JaccardJoin) -> DataFrame:
    """Materialize the size, fingerprint and prefix (rarest shingles) of each row's shingle set."""
    texts = _select_texts(docs)
    width = config.shingle_words
    share = config.share
    sketch = docs.sparkSession.sparkContext.broadcast(
        build_frequency_sketch(texts, width, config.sketch_cells)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        size, counts = len(shingles), sketch.value
        max_missing = size * (share.denominator - share.numerator) // share.denominator
        order = np.argsort(counts[shingles % np.uint64(len(counts))], kind="stable")
        return shingles[order[: max_missing + _SUBSET_SIZE + size // _SHINGLES_PER_HIT]]

    def compute_signatures(chunk: pa.Array) -> pa.Array:
        sets = list(shingle_sets(chunk, width))
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(
                [hashlib.sha256(s).digest()[:16] for s in sets], pa.binary()
            ),
            "rarest": to_list_array([select_prefix(shingles) for shingles in sets]),
        }
        return pa.record_batch(columns).to_struct_array()

    signature = apply_text_kernel(
        compute_signatures,
        "size long, fingerprint binary, rarest array<long>",
        TEXT_COL,
    )
    return materialize(
        texts.withColumn("set", signature).select(ID_COL, CONTENT_HASH_COL, "set.*")
    )


def _cluster_sets(
    docs: DataFrame, sets: DataFrame, config: JaccardJoin, core_similarity: Fraction
) -> DataFrame:
    """Cluster one representative per distinct set and propagate the result to its documents.

    ``n_links`` assumes that all sets in a core are pairwise linked.
    """
    doc_sets = materialize(
        sets.filter(F.isnotnull(ID_COL))
        .groupBy(ID_COL)
        .agg(F.max(F.struct("size", "fingerprint", CONTENT_HASH_COL)).alias("set"))
        .select(ID_COL, "set.*")
    )
    representatives = materialize(
        doc_sets.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(
            F.min(ID_COL).alias(ID_COL),
            F.min_by(CONTENT_HASH_COL, ID_COL).alias(CONTENT_HASH_COL),
            F.count("*").alias("copies"),
        )
    )
    overlapping_sets = _filter_shared_shingles(sets, representatives)
    candidate_sets = materialize(
        overlapping_sets.filter(
            F.size("shared") >= _required_hits(_min_overlap(config.share))
        )
    )
    boundary = (
        choose_size_boundary(_estimate_search_costs(candidate_sets, config))
        if config.boundary is None
        else config.boundary
    )
    blocked_sets, core_links = _with_cores(
        _select_texts(docs), candidate_sets, config, core_similarity
    )
    tile_assignments = _assign_tiles(
        _generate_candidates(blocked_sets, config, boundary), blocked_sets, config
    )
    links = _verified(
        _select_texts(docs), tile_assignments, config.shingle_words, config.share
    ).union(core_links)

    components = connected_components(
        contract_links(links), ID_COL, "lowest"
    ).withColumnRenamed("node", ID_COL)
    link_counts = links.groupBy(ID_COL).agg(F.sum("links").alias("links"))
    cluster_assignments = (
        representatives.join(link_counts, ID_COL, "left")
        .join(components, ID_COL, "left")
        .select(
            "fingerprint",
            F.coalesce("root", ID_COL).alias("root"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("links"),
        )
        .filter(F.col("links") > 0)
    )
    return doc_sets.join(cluster_assignments, "fingerprint", "left").withColumns(
        {"component_id": F.coalesce("root", ID_COL), "n_links": F.zeroifnull("links")}
    )


def _filter_shared_shingles(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Keep only the prefix shingles that also appear in another set's prefix.

    The blocking key ``family`` is the smallest id in the set's longest posting lists, so
    near-duplicates usually end up in the same block.
    """
    join_keys = [ID_COL, CONTENT_HASH_COL]
    valid_sets = sets.filter(F.isnotnull(ID_COL) & (F.col("size") > 0))
    duplicate_keys = materialize_for_join(
        valid_sets.select(*join_keys).join(representatives, join_keys, "anti")
    )
    representative_sets = valid_sets.join(duplicate_keys, join_keys, "anti")
    postings = representative_sets.select(
        ID_COL, F.posexplode("rarest").alias("place", "shingle")
    )
    # Materialize so that adaptive query execution can split a join skewed by a very common shingle.
    posting_stats = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("length"), F.min(ID_COL).alias("head"))
        .filter(F.col("length") > 1)
    )
    entry = F.struct("place", "shingle", "length", "head")
    longest_first = F.struct(-F.floor(F.log(4.0, "length")), "head")
    shared_shingles = (
        postings.join(posting_stats, "shingle")
        .groupBy(ID_COL)
        .agg(
            F.sort_array(F.collect_set(entry)).alias("shared"),
            F.min(longest_first)["head"].alias("family"),
        )
        .filter(F.size("shared") >= _SUBSET_SIZE)
    )
    return shared_shingles.join(representatives.drop("fingerprint"), ID_COL)


def _with_cores(
    texts: DataFrame, sets: DataFrame, config: JaccardJoin, core_similarity: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Split off each large block's core: the sets similar to its most representative member.

    Returns all sets with an ``in_core`` flag, and the links within each core.
    """
    sets = sets.withColumn("in_core", F.lit(False))
    center = F.max_by(
        F.struct(*_SET_COLUMNS), F.struct(F.size("shared") / F.col("size"), ID_COL)
    )
    centers = materialize_for_join(
        sets.groupBy(*_FAMILY_KEYS)
        .agg(center.alias("centre"), _pieces(F.lit(True), config).alias("pieces"))
        .filter(F.col("pieces") > 1)
    )
    if centers.isEmpty():
        return sets, sets.select(ID_COL, ID_COL, "copies").limit(0)

    large_block_sets = sets.join(centers, "family", "left_semi")
    tile_assignments = _assign_tiles(
        large_block_sets, centers.select("centre.*", *_FAMILY_KEYS), config
    )
    center_matches = _verified(
        texts,
        tile_assignments,
        config.shingle_words,
        core_similarity,
        either_order=True,
    )
    core_flags = center_matches.select(ID_COL, F.lit(True).alias("in_core")).distinct()
    sets = materialize(
        sets.drop("in_core").join(core_flags, ID_COL, "left").fillna({"in_core": False})
    )

    core_sets = sets.filter("in_core")
    core_stats = core_sets.groupBy("family").agg(
        F.min(ID_COL).alias("lowest"), F.sum("copies").alias("all")
    )
    links = core_sets.join(materialize_for_join(core_stats), "family")
    return sets, links.select(ID_COL, "lowest", F.col("all") - F.col("copies"))


def _estimate_search_costs(
    sets: DataFrame, config: JaccardJoin
) -> list[tuple[int, int, int]]:
    """Estimate the row count of both search strategies for each of a few dozen size buckets."""
    size = F.col("size")
    prefix_lengths = [
        F.size(_prefix_shingles(share, F.lit(_SUBSET_SIZE))).cast("long")
        for share in (config.share, config.share_in_larger)
    ]
    subset_cost = sum(F.floor(n * (n - 1) / 2) for n in prefix_lengths)

    def add_scan_cost(acc: Column, entry: Column) -> Column:
        # A posting list whose smallest id is this set's blocking key contains few other blocks.
        return acc + F.when(entry["head"] == F.col("family"), 2).otherwise(
            1 + entry["length"]
        )

    scan_cost = F.aggregate("shared", F.lit(0).cast("long"), add_scan_cost)
    size_bucket = F.floor(_SIZE_CLASSES_PER_DOUBLING * F.log2(size)).alias("size_class")
    costs = sets.groupBy(size_bucket).agg(
        F.max(size), F.sum(subset_cost), F.sum(scan_cost)
    )
    return costs.drop("size_class").collect()


def _generate_candidates(
    sets: DataFrame, config: JaccardJoin, boundary: int
) -> DataFrame:
    """Pair each set with the blocks that may contain a similar set earlier in (size, id) order.

    A small set must share one subset with the block. A large set must share enough individual
    shingles, so small sets big enough to match a large one are also indexed by shingle.
    """
    size = F.col("size")
    empty_array = F.array().cast("array<long>")
    is_small = size <= boundary
    can_match_large = (
        size * config.share.denominator > boundary * config.share.numerator
    )
    index_keys = F.concat(
        F.when(is_small, _prefix_subsets(config.share_in_larger)).otherwise(
            empty_array
        ),
        F.when(
            can_match_large,
            _prefix_shingles(config.share_in_larger, _required_hits(size)),
        ).otherwise(empty_array),
    )
    index = (
        sets.select(ID_COL, size, *_FAMILY_KEYS, F.explode(index_keys).alias("key"))
        .groupBy("key", *_FAMILY_KEYS)
        .agg(
            F.min(size).alias("least"),
            F.max(size).alias("most"),
            F.min(ID_COL).alias("first"),
        )
    )
    probe_keys = F.when(is_small, _prefix_subsets(config.share)).otherwise(
        _prefix_shingles(config.share, _required_hits(size))
    )
    own_core = F.when(F.col("in_core"), F.col("family")).alias("own_core")
    probes = sets.select(*_SET_COLUMNS, own_core, F.explode(probe_keys).alias("key"))

    min_match_size = _min_overlap(config.share)
    precedes_probe = (F.col("least") < size) | (
        (F.col("least") == size) & (F.col("first") < F.col(ID_COL))
    )
    is_same_core = F.col("in_core") & F.col("family").eqNullSafe(F.col("own_core"))
    return materialize(
        probes.join(index, "key")
        .filter(precedes_probe & (F.col("most") >= min_match_size) & ~is_same_core)
        .groupBy(*_SET_COLUMNS, *_FAMILY_KEYS)
        .count()
        .filter(
            F.col("count")
            >= F.when(is_small, 1).otherwise(_required_hits(min_match_size))
        )
    )


def _assign_tiles(
    probes: DataFrame, members: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Hash each block's probes and members into buckets and assign each bucket pair to a tile."""
    tagged_sets = probes.select(
        *_SET_COLUMNS, *_FAMILY_KEYS, F.lit(True).alias("probes")
    ).union(members.select(*_SET_COLUMNS, *_FAMILY_KEYS, F.lit(False)))
    axes = {"row": F.col("probes"), "column": ~F.col("probes")}
    grid_sizes = materialize_for_join(
        tagged_sets.groupBy(*_FAMILY_KEYS)
        .agg(
            *[
                _pieces(is_on_axis, config).alias(axis)
                for axis, is_on_axis in axes.items()
            ]
        )
        .filter(F.col("row") > 0)
    )
    tile_assignments = tagged_sets.join(grid_sizes, list(_FAMILY_KEYS))
    for axis, is_on_axis in axes.items():
        hash_bucket = F.array(F.pmod(F.xxhash64(ID_COL), F.col(axis)))
        buckets = F.when(is_on_axis, hash_bucket).otherwise(
            F.sequence(F.lit(0), F.col(axis) - 1)
        )
        tile_assignments = tile_assignments.withColumn(axis, F.explode(buckets))
    return materialize(
        tile_assignments.groupBy(*_SET_COLUMNS, *_TILE_KEYS).agg(
            F.bool_or(axes["row"]).alias("probes"),
            F.bool_or(axes["column"]).alias("member"),
        )
    )


def _verified(
    texts: DataFrame,
    seats: DataFrame,
    width: int,
    threshold: Fraction,
    either_order: bool = False,
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return compare_tile(tile, width, threshold, either_order)

    join_keys = [ID_COL, CONTENT_HASH_COL]
    tiled_texts = (
        prefilter_by_keys(texts, seats, join_keys)
        .dropDuplicates(join_keys)
        .join(seats, join_keys)
    )
    # Range partitioning balances sets across tasks; hashing would overload some with full tiles.
    tiles = tiled_texts.repartitionByRange(*_TILE_KEYS).groupBy(*_TILE_KEYS)
    return materialize(
        tiles.applyInArrow(verify_tile, f"{ID_COL} long, lowest long, links long")
    )


def _min_overlap(share: Fraction) -> Column:
    ceil_numerator = F.col("size") * share.numerator + (share.denominator - 1)
    return F.call_function("div", ceil_numerator, F.lit(share.denominator))


def _required_hits(size: Column) -> Column:
    return _SUBSET_SIZE + F.floor(size / _SHINGLES_PER_HIT)


def _prefix_shingles(share: Fraction, min_hits: Column) -> Column:
    """Return the prefix that guarantees ``min_hits`` hits for any set with ``share`` of this one."""
    prefix_length = F.col("size") - _min_overlap(share) + min_hits
    return F.filter("shared", lambda entry: entry["place"] < prefix_length)["shingle"]


def _prefix_subsets(share: Fraction) -> Column:
    def hash_pairs(shingles: Column) -> Column:
        def hash_with_preceding(right: Column, i: Column) -> Column:
            return F.transform(
                F.slice(shingles, 1, i), lambda left: F.xxhash64(left, right)
            )

        return F.flatten(F.transform(shingles, hash_with_preceding))

    return let(_prefix_shingles(share, F.lit(_SUBSET_SIZE)), hash_pairs)


def _pieces(condition: Column, config: JaccardJoin) -> Column:
    total_weight = F.sum(F.when(condition, F.col("size") + _SET_WEIGHT))
    return F.least(F.ceil(total_weight / config.tile_shingles), F.count_if(condition))
