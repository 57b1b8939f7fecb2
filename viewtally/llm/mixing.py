"""Corpus sampling that matches target token proportions across several dimensions.

Spark aggregates token counts per cell: a combination of levels of dimensions such as source,
language and topic. Iterative proportional fitting (raking) fits that table to the targets, on the
driver if it is small and in Spark otherwise. Each document is then sampled with its cell's
probability.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.arrays import typed_literal
from viewtally.llm.rows import ID_COL, TEXT_COL, content_hash
from viewtally.llm.terms import with_tokens_and_topic
from viewtally.llm.tokens import with_token_counts
from viewtally.operators.joins import fits_broadcast, materialize_for_join
from viewtally.sources import materialize

_MAX_ITERATIONS = 2000
_CONVERGENCE_TOLERANCE = 1e-9
_TARGET_TOLERANCE = 0.001


@dataclass(frozen=True)
class TemperedTarget:
    """Temperature sampling target, with shares proportional to ``tokens ** exponent``.

    An exponent of 1 preserves the distribution and 0 makes it uniform. Every distinct value,
    including null, gets its own share regardless of cardinality.
    """

    exponent: float = 0.5


# Per-value weights, where the ``None`` key covers null and unlisted values, or a tempered target.
Target = Mapping[str | None, float] | TemperedTarget


class Marginal(NamedTuple):
    """Available, target and expected token counts for one level of a dimension."""

    dimension: str
    level: str | None
    available: float
    target: float
    expected: float


@dataclass(frozen=True)
class SamplingPlan:
    """Sampling probabilities per cell (combination of levels) and the resulting marginals.

    ``cells`` has ``cell`` and ``probability``; ``levels`` has ``level`` and its token counts.
    """

    targets: Mapping[str, Target]
    cells: DataFrame
    levels: DataFrame

    @property
    def marginals(self) -> list[Marginal]:
        """Collect ``levels`` by dimension: null first, then in listed order or largest first."""
        dimension_names = list(self.targets)
        sorted_levels = self.levels.orderBy(
            "level.dimension", "rank", F.desc("available"), "level.value"
        )
        return [
            Marginal(dimension_names[dimension], *rest)
            for dimension, *rest in sorted_levels.select(
                "level.*", *Marginal._fields[2:]
            ).collect()
        ]


def calibrate(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_count_col: str,
    token_share: float = 0.5,
) -> SamplingPlan:
    """Fit sampling probabilities that retain ``token_share`` of tokens and meet all ``targets``.

    ``targets`` is keyed by column name. Documents are never upsampled, so a level below its target
    is kept in full and the shortfall is redistributed to the others. If the targets conflict, as
    when a source has only one language, the last dimension is met and a warning is issued.

    Null or negative values in ``token_count_col`` count as 0, and a cell with no tokens still gets
    its levels' scaling factors. Duplicate rows each count. Empty input gives a plan with no cells.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must lie in (0, 1]")
    is_eligible = F.lit(True)
    for dimension, target in enumerate(targets.values()):
        if not isinstance(target, TemperedTarget):
            is_eligible &= _lookup_weight(target, F.col("cell")[dimension]) > 0
    cells = materialize(
        docs.groupBy(_cell_key(docs, targets).alias("cell"))
        .agg(
            F.sum(F.greatest(F.col(token_count_col).cast("double"), F.lit(0.0))).alias(
                "tokens"
            )
        )
        .withColumn("factor", is_eligible.cast("double") * token_share)
    )
    level_targets, budget = _allocate_token_budget(
        materialize(_levels(cells, targets)), token_share
    )

    rake_fn = _rake_in_memory if fits_broadcast(cells) else _rake_in_spark
    raked = rake_fn(cells, level_targets, len(targets))
    expected = _explode_levels(raked, len(targets)).groupBy("level")
    expected = expected.agg(
        F.sum(F.col("tokens") * F.col("probability")).alias("expected")
    )
    levels = level_targets.join(expected, "level", "left").fillna(0.0, "expected")
    abs_error = F.abs(F.col("expected") - F.col("target"))
    if levels.filter(abs_error > _TARGET_TOLERANCE * budget).count():
        warnings.warn("the targets cannot all be met; see Mix.marginals", stacklevel=2)
    return SamplingPlan(
        dict(targets), materialize_for_join(raked.select("cell", "probability")), levels
    )


def sample_documents(docs: DataFrame, plan: SamplingPlan, seed: int = 0) -> DataFrame:
    """Add each row's sampling ``probability`` from ``plan`` and a boolean ``sampled`` flag.

    Sampling hashes the seed, ``doc_id`` and ``text``, so it is deterministic across runs and task
    retries, even for nulls, and duplicate rows get the same result. Cells missing from the plan
    have probability 0. Existing columns with the output names are overwritten.
    """
    docs = docs.drop("probability", "sampled")
    cells = plan.cells.toDF("cell", "probability")
    uniform = (
        F.shiftrightunsigned(
            content_hash(F.lit(seed), docs[ID_COL], docs[TEXT_COL]), 11
        )
        / 2**53
    )
    return docs.join(
        cells, _cell_key(docs, plan.targets) == cells["cell"], "left"
    ).select(
        docs["*"],
        F.zeroifnull(cells["probability"]).alias("probability"),
        (uniform < F.zeroifnull(cells["probability"])).alias("sampled"),
    )


def balanced_sample(
    docs: DataFrame,
    token_share: float = 0.5,
    seed: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Run ``sample_documents`` with square-root size weighting by source, language and topic.

    Size is measured in tokens if ``tokenizer_file`` is given, otherwise in words. The resulting
    mixtures differ because the number of tokens per word varies by language.
    """
    annotated_docs = with_tokens_and_topic(docs)
    if tokenizer_file:
        annotated_docs = with_token_counts(annotated_docs, tokenizer_file)
    targets = dict.fromkeys(("topic", "lang", "source"), TemperedTarget())
    return sample_documents(
        annotated_docs,
        calibrate(annotated_docs, targets, "n_tokens", token_share),
        seed,
    )


def rake(
    cell_sizes: np.ndarray,
    level_codes: tuple[np.ndarray, ...],
    goals: list[np.ndarray],
    initial_factors: np.ndarray,
) -> np.ndarray:
    """Fit cell probabilities, capped at 1, to ``goals`` by iterative proportional fitting."""
    factors = initial_factors.astype(float)
    for _ in range(_MAX_ITERATIONS):
        prev_probabilities = np.minimum(factors, 1)
        for codes, target in zip(level_codes, goals):
            expected = _sum_by_code(
                codes, cell_sizes * np.minimum(factors, 1), len(target)
            )
            ratios = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            factors = np.minimum(factors * ratios[codes], 1 / _CONVERGENCE_TOLERANCE)
        if np.allclose(
            np.minimum(factors, 1),
            prev_probabilities,
            rtol=0,
            atol=_CONVERGENCE_TOLERANCE,
        ):
            break
    return np.minimum(factors, 1)


def _sum_by_code(codes: np.ndarray, values: np.ndarray, n_levels: int) -> np.ndarray:
    return np.bincount(codes, values, n_levels).astype(float)


def _rake_in_memory(cells: DataFrame, goals: DataFrame, n_dimensions: int) -> DataFrame:
    col_names = [f"value_{dimension}" for dimension in range(n_dimensions)]
    value_cols = [
        F.col("cell")[dimension].alias(name) for dimension, name in enumerate(col_names)
    ]
    table = cells.select(*value_cols, "tokens", "factor").toArrow()
    table = table.sort_by([(name, "ascending") for name in col_names])
    levels = goals.select("level.*", "target").toArrow()
    levels_by_dim = [
        levels.filter(pc.field("dimension") == n) for n in range(n_dimensions)
    ]
    level_codes = [
        pc.index_in(table[name], dim_levels["value"])
        for name, dim_levels in zip(col_names, levels_by_dim)
    ]
    probabilities = rake(
        table["tokens"].to_numpy(),
        tuple(codes.to_numpy() for codes in level_codes),
        [dim_levels["target"].to_numpy() for dim_levels in levels_by_dim],
        table["factor"].to_numpy(),
    )
    table = table.append_column("probability", pa.array(probabilities))
    raked = cells.sparkSession.createDataFrame(table)
    return raked.select(F.array(*col_names).alias("cell"), "tokens", "probability")


def _rake_in_spark(cells: DataFrame, goals: DataFrame, n_dimensions: int) -> DataFrame:
    """Run the distributed equivalent of ``rake`` on a table of any size."""
    probability = F.least("factor", F.lit(1.0))
    expected = F.col("reached")
    ratio = (
        F.when(expected > 0, F.col("target") / expected).otherwise(1.0).alias("ratio")
    )
    scaled_factor = F.least(
        F.col("factor") * F.col("ratio"), F.lit(1 / _CONVERGENCE_TOLERANCE)
    ).alias("factor")
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", probability)
        for dimension in range(n_dimensions):
            cells = cells.withColumn("level", _level_key(dimension))
            level_totals = cells.groupBy("level").agg(
                F.sum(F.col("tokens") * probability).alias("reached")
            )
            ratios = materialize_for_join(
                level_totals.join(goals, "level").select("level", ratio)
            )
            cells = cells.join(ratios, "level").select(
                "cell", "tokens", "before", scaled_factor
            )
            cells = materialize(cells)
        if cells.filter(
            F.abs(probability - F.col("before")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    return cells.select("cell", "tokens", probability.alias("probability"))


def _cell_key(docs: DataFrame, targets: Mapping[str, Target]) -> Column:
    """Build an array of a row's level per dimension. Values not in a weight mapping become null."""
    values = [(docs[name].cast("string"), target) for name, target in targets.items()]
    return F.array(
        *[F.when(_level_index(target, value) > 0, value) for value, target in values]
    )


def _level_index(target: Target, value: Column) -> Column:
    """Return the one-based index of a listed value, or 0 for null and unlisted values.

    For a ``TemperedTarget``, every non-null value maps to 1.
    """
    if isinstance(target, TemperedTarget):
        return value.isNotNull().cast("long")
    listed_levels = typed_literal(
        [level for level in target if level is not None], "array<string>"
    )
    return F.zeroifnull(F.array_position(listed_levels, value))


def _lookup_weight(target: Mapping[str | None, float], value: Column) -> Column:
    listed_levels = [level for level in target if level is not None]
    weights = [float(target.get(level, 0)) for level in [None, *listed_levels]]
    if min(weights) < 0 or not any(weights):
        raise ValueError("target weights must not be negative, nor all 0")
    return typed_literal(weights, "array<double>")[_level_index(target, value)]


def _level_key(dimension: int) -> Column:
    return F.struct(
        F.lit(dimension).alias("dimension"), F.col("cell")[dimension].alias("value")
    )


def _explode_levels(cells: DataFrame, n_dimensions: int) -> DataFrame:
    return cells.withColumn(
        "level", F.explode(F.array(*map(_level_key, range(n_dimensions))))
    )


def _levels(cells: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Compute total tokens, eligible tokens, rank and weight for each observed or listed level."""
    value = F.col("level.value")
    listed_levels = []
    ranks = []
    weights = []
    for dimension, target in enumerate(targets.values()):
        ranks.append(_level_index(target, value))
        if isinstance(target, TemperedTarget):
            weights.append(F.greatest("available", F.lit(1.0)) ** target.exponent)
        else:
            weights.append(_lookup_weight(target, value))
            listed_levels += [
                {"dimension": dimension, "value": level} for level in [None, *target]
            ]
    declared = F.explode(
        typed_literal(listed_levels, "array<struct<dimension: int, value: string>>")
    )
    declared = cells.sparkSession.range(1, numPartitions=1).select(
        declared.alias("level")
    )
    return (
        _explode_levels(cells, len(targets))
        .unionByName(declared, allowMissingColumns=True)
        .groupBy("level")
        .agg(
            F.zeroifnull(F.sum("tokens")).alias("available"),
            F.zeroifnull(F.sum(F.when(F.col("factor") > 0, F.col("tokens")))).alias(
                "usable"
            ),
        )
        .withColumn("rank", F.array(*ranks)[F.col("level.dimension")])
        .withColumn("weight", F.array(*weights)[F.col("level.dimension")])
    )


def _allocate_token_budget(
    levels: DataFrame, token_share: float
) -> tuple[DataFrame, float]:
    """Allocate the token budget by weight. Return the levels with a ``target``, and the budget.

    Uses water-filling: each dimension's tokens per unit weight rise until no more levels saturate.
    """
    dimension = F.col("level.dimension")
    usable = F.col("usable")
    weight = F.col("weight")
    rates, budget, quota = {}, 0.0, F.lit(0.0)
    n_unsaturated = None
    while True:
        is_unsaturated = (usable > quota) & (weight > 0)
        dimension_totals = levels.groupBy(dimension).agg(
            F.least(token_share * F.sum("available"), F.sum(usable)).alias("budget"),
            F.sum(F.when(is_unsaturated, 0.0).otherwise(F.least(usable, quota))).alias(
                "given"
            ),
            F.sum(F.when(is_unsaturated, weight)).alias("weight"),
            F.count_if(is_unsaturated).alias("n_open"),
        )
        rows = sorted(dimension_totals.collect())
        prev_n_unsaturated = n_unsaturated
        n_unsaturated = sum(row.n_open for row in rows)
        if n_unsaturated == prev_n_unsaturated:
            return levels.withColumn("target", F.least(usable, quota)), budget
        for row in rows:
            budget = row.budget
            rate = (budget - row.given) / row.weight if row.n_open else 0.0
            rates[row.dimension] = max(rate, rates.get(row.dimension, 0.0))
        quota = typed_literal(list(rates.values()), "array<double>")[dimension] * weight
