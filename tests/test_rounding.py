"""The rounding rules on many values at once, against Python and NumPy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cambio.functions.quotes import round_half_even_exact, spread


def values(n: int = 20000, seed: int = 7) -> list[float]:
    rng = random.Random(seed)
    out = []
    for _ in range(n // 4):
        k = rng.randint(0, 10**7)
        out.append((k + 0.5) / 1e4)                      # decimal ties, rarely exact in binary
        out.append(1.0 / rng.uniform(0.01, 50000.0))     # reciprocals of rates
        out.append(rng.uniform(-1000, 1000))
        out.append(rng.randint(0, 2**20) / 2**15)        # exact binary ties
    return out


def test_price_rounding_matches_python_round(spark):
    xs = values()
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even_exact("x")).collect()]
    assert got == [round(x, 4) for x in xs]


def test_spread_matches_scaled_half_even(spark):
    rng = random.Random(11)
    pairs = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(5000)]
    pairs += [(1.0, 1.0 + k / 32) for k in range(64)]
    df = spark.createDataFrame(pairs, "bid double, ask double")
    got = [r[0] for r in df.select(spread("ask", "bid")).collect()]
    want = [float(np.rint((a - b) * 1e4) / 1e4 + 0.0) for b, a in pairs]
    assert got == want
