"""Tests for searches that transfer texts in tokenized form. All words and vectors are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from tests.test_search_work import assert_exact_in_one_task


@pytest.mark.parametrize("spread", [1e-5, 1e4])
def test_high_dimensional_ranking_is_exact_beyond_float32_precision(spread):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(30, 128))
    items = 1000 + spread * rng.normal(size=(3000, 128))
    assert_exact_in_one_task(queries * np.arange(30)[:, None], items, 3)
