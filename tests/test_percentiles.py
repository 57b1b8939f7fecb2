"""Test exact percentiles against NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from viewtally.operators import percentiles

QUANTILES = {"p0": 0.0, "p99": 0.99, "p50": 0.5, "nearly_p50": 0.5001, "p100": 1.0}


@pytest.mark.parametrize("bracketed_groups", [1, 100])
def test_percentiles_are_exact_in_groups_of_any_size(
    spark, monkeypatch, bracketed_groups
):
    monkeypatch.setattr(percentiles, "_BRACKETED_GROUPS", bracketed_groups)
    rng = np.random.default_rng(1)
    groups = {
        None: rng.lognormal(size=120_000) - 1,
        "narrow": 600 + rng.random(30_001) * 1e-3,
        "ties": rng.integers(0, 4, 40_000).astype(float),
        "two halves": np.repeat([-5.0, 5.0], 10_000),
        "just bracketed": rng.random(10_000),
        "pair": np.array([1.0, 4.0]),
        "": np.array([2.5]),
    }
    keys = [key for key, values in groups.items() for _ in values]
    values = np.concatenate(list(groups.values())).tolist()
    table = pa.table(
        {"key": [*keys, "pair", "no values"], "value": [*values, None, None]}
    )

    actual = percentiles.exact_percentiles(
        spark.createDataFrame(table), ["key"], "value", QUANTILES
    )
    probabilities = list(QUANTILES.values())
    expected = [
        (
            key,
            len(v),
            *map(float, [v.mean(), v.min(), v.max(), *np.quantile(v, probabilities)]),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(actual, expected)
