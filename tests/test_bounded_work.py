"""Memory and task length that don't grow with the tables."""

import tracemalloc

import numpy as np
import pytest

from sparkfit.operators import  linalg


def test_vectors_are_made_of_few_rows_at_a_time(spark):
    most = linalg.ROWS_AT_ONCE

    def vectors(pdf):
        assert len(pdf) <= most
        return pdf[["id"]].to_numpy(float)

    assert linalg.sum_vectors(spark.range(5 * most + 1).coalesce(1), [], vectors, 1)[()] == [5 * most * (5 * most + 1) / 2]
