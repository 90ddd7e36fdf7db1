"""Test that each type of data quality assertion detects the violations in its test data."""

import pytest

from railgauge.operators.columns import create_small_dataframe
from railgauge.operators.quality import Assertion, count_failures

EDGE_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


@pytest.mark.parametrize(
    ("ids", "repeated"),
    [
        ([], 0),
        ([None, None], 0),
        (EDGE_IDS, 0),
        (EDGE_IDS * 2, 8),
        ([*range(200), 63, 63, 63, 64, None], 2),
    ],
)
def test_unique_check_counts_each_duplicated_id_once(spark, ids, repeated):
    unique = Assertion("id", "unique")
    not_null = Assertion("id", "not_null")
    df = create_small_dataframe(
        spark, [(value,) for value in ids], "id long"
    ).repartition(3)
    assert count_failures(df, [not_null, unique]) == {
        unique: repeated,
        not_null: ids.count(None),
    }


def test_nulls_fail_only_the_not_null_check(spark):
    rows = [
        ("a", "blue", 2_000_000),
        ("a", "teal", 2_000_001),
        ("a", "teal", -1),
        (None,) * 3,
        (None, "blue", 0),
    ]
    expected = {
        Assertion("daily", "range", (0, 2_000_000)): 2,
        Assertion("code", "not_null"): 2,
        Assertion("code", "unique"): 1,
        Assertion("line", "accepted_values", ("blue",)): 1,
        Assertion("line", "unique"): 2,
    }
    assert (
        count_failures(
            create_small_dataframe(spark, rows, "code string, line string, daily int"),
            list(expected),
        )
        == expected
    )
