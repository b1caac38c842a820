"""The index family of suffix arrays, for any number of batches and tasks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cambio.llm import repeated_text

PLACES = [(i, head, i, i + 3) for i, head in enumerate([5, 5, 5, 5, 5, 5, 5, 5, 1, 2, 2, 3, 9, 9, 9, -4])]


@pytest.mark.parametrize("batches", [2, 7])
def test_matches_are_found_within_and_between_batches(spark, batches):
    """Most of the places have one beginning, so it lies in several sorted ranges."""
    places = spark.createDataFrame(PLACES, repeated_text.PLACE_TYPES)
    index = repeated_text.SuffixLevels()
    for batch in range(batches):
        index.add(places.where(F.col("id") % batches == batch))
    sizes = [size for size, _ in index.levels]
    assert sum(sizes) == batches and sizes == sorted(set(sizes), reverse=True)
    heads = [place[1] for place in PLACES]
    assert sorted(map(tuple, index.matches().collect())) == [x for x in PLACES if heads.count(x[1]) > 1]


def test_a_beginning_that_goes_on_in_other_tasks_is_marked():
    """However sorted suffixes are cut into tasks and batches, no match goes unseen."""
    random = np.random.default_rng(3)
    for _ in range(200):
        heads = np.sort(random.integers(0, 6, random.integers(1, 12)))
        cuts = [0, *np.sort(random.integers(0, len(heads) + 1, 3)).tolist(), len(heads)]
        seen = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            middle = int(random.integers(start, end + 1))
            parts = [np.arange(start, middle), np.arange(middle, end)]
            task = [pa.record_batch({"id": x, "head": heads[x], "low": x, "high": x}) for x in parts]
            seen += [row for batch in repeated_text.flag_neighbours(iter(task)) for row in batch.to_pylist()]
        borders = [row["head"] for row in seen if row["border"]]
        found = {row["id"] for row in seen if row["again"] or (row["border"] and borders.count(row["head"]) > 1)}
        assert found == {i for i, head in enumerate(heads) if (heads == head).sum() > 1}
