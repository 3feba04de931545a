"""Heavy-key splitting gives exactly the rows of the plain join."""

import pytest

from encore.operators.joins import dimension_join, heavy_keys


@pytest.fixture(scope="module")
def tables(spark):
    # Key 1 holds most fact rows; key 9 has no dimension row; one key is null.
    fact = spark.createDataFrame(
        [(i, 1) for i in range(60)] + [(100 + i, i % 5) for i in range(20)] + [(200, 9), (201, None)],
        "fact_id bigint, k bigint",
    )
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k bigint, name string")
    return fact, dim


def test_heavy_keys(tables):
    fact, _ = tables
    assert heavy_keys(fact, "k", 0.5) == [1]
    assert sorted(heavy_keys(fact, "k", 0.03)) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("fraction", [0.5, 0.03, 0.99])
def test_same_rows_as_plain_join(tables, how, fraction):
    fact, dim = tables
    want = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
    got = sorted(map(tuple, dimension_join(fact, dim, "k", how, fraction).collect()), key=repr)
    assert got == want
