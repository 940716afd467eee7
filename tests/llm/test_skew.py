"""Tests for bottom-k sampling."""

import pytest
from pyspark.sql import functions as F

from landloom.llm.skew import bottom_k_sample


@pytest.mark.parametrize(
    ("count", "most"), [(0, 5), (3, 5), (50_000, 0), (50_000, 300)]
)
def test_bottom_k_sample_matches_full_sort(spark, count, most):
    df = spark.range(count)
    sort_key = F.xxhash64("id")
    expected = df.orderBy(sort_key).limit(most).collect()
    assert bottom_k_sample(df, count, most, sort_key).collect() == expected
