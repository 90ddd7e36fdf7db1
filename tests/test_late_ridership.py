"""Tests that incremental line comparison updates match a full rebuild and copy unaffected months without recomputing them."""

import pytest

from railgauge.operators import corrections, ridership
from railgauge.plans import merges, publish
from railgauge.sources.tables import SnapshotTable
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    make_records,
    get_shuffled_columns,
    to_sorted_tuples,
)

# Line names and ridership figures are synthetic test data.
MONTHS = [
    f"{year}-{month:02}-01" for year in range(2020, 2025) for month in (1, 4, 7, 10)
]
HISTORY = [
    (line, month, 100 + i * step)
    for line, step in (("a", 1), ("b", 3))
    for i, month in enumerate(MONTHS)
]


def land_ridership(landing, extracted_at, *rows):
    columns = "line_name report_month daily_avg_passengers monthly_total_passengers revenue_thb extracted_at"
    landing.add(
        "monthly_ridership",
        make_records(columns, *((*row, 30, 600, extracted_at) for row in rows)),
    )


def assert_update_equals_rebuild(landing, warehouse):
    mart = warehouse.mart("line_comparison")
    combined_df = ridership.stack_ridership(
        *map(landing.inputs.read, ("monthly_ridership", "fiscal_ridership"))
    )
    sums_df = ridership.line_month_sums(combined_df)
    expected = to_sorted_tuples(
        corrections.with_change_type(
            ridership.compare_lines(sums_df), mart.read(), ridership.LINE_MONTH_KEY
        )
    )
    assert_same_rows(merges.update_line_comparison(landing.inputs, warehouse), expected)
    assert_same_rows(mart.read(), [row[:-1] for row in expected])
    assert_same_rows(warehouse.mart("line_month_sums").read(), sums_df)


def test_months_before_earliest_new_row_are_not_recomputed(
    landing, warehouse, monkeypatch
):
    land_ridership(landing, "2025-01-01", *HISTORY)
    merges.update_line_comparison(landing.inputs, warehouse)
    input_counts = {}

    def spy_on_input_counts(module, name, num_inputs):
        original_fn = getattr(module, name)

        def spy(*args):
            input_counts[name] = [df.count() for df in args[:num_inputs]]
            return original_fn(*args)

        monkeypatch.setattr(module, name, spy)

    spy_on_input_counts(ridership, "add_line_month_sums", 2)
    spy_on_input_counts(ridership, "rank_within", 1)
    spy_on_input_counts(corrections, "with_change_type", 2)
    land_ridership(landing, "2025-02-01", ("a", "2024-07-15", 900))
    assert merges.update_line_comparison(landing.inputs, warehouse).count() == len(
        HISTORY
    )
    assert input_counts == {
        "add_line_month_sums": [4, 1],
        "rank_within": [4],
        "with_change_type": [4, 4],
    }


def test_new_rows_are_merged_into_stored_sums_in_one_shuffle(
    landing, warehouse, monkeypatch
):
    land_ridership(landing, "2025-01-01", *HISTORY)
    merges.update_line_comparison(landing.inputs, warehouse)
    shuffles = []
    original_replace = SnapshotTable.replace

    def replace_spy(table, df, **options):
        if "daily_sum" in df.columns:
            shuffles.extend(get_shuffled_columns(df))
        return original_replace(table, df, **options)

    monkeypatch.setattr(SnapshotTable, "replace", replace_spy)
    land_ridership(landing, "2025-02-01", ("a", "2024-07-15", 900))
    merges.update_line_comparison(landing.inputs, warehouse)
    assert len(shuffles) == 1


def test_change_detection_excludes_key_derived_columns(landing, warehouse, monkeypatch):
    land_ridership(landing, "2025-01-01", *HISTORY)
    merges.update_line_comparison(landing.inputs, warehouse)
    compared_columns = set()
    original_with_change_type = corrections.with_change_type

    def with_change_type_spy(updated_df, previous_df, keys):
        compared_columns.update(updated_df.columns, previous_df.columns)
        return original_with_change_type(updated_df, previous_df, keys)

    monkeypatch.setattr(corrections, "with_change_type", with_change_type_spy)
    land_ridership(landing, "2025-02-01", ("MRT c", "2024-07-15", 900))
    merged_df = merges.update_line_comparison(landing.inputs, warehouse)
    assert set(merged_df.columns) - compared_columns == {
        "operator",
        "year",
        "month",
        "change_type",
    }
    assert to_sorted_tuples(
        merged_df.filter("change_type = 'inserted'"), "operator", "year", "month"
    ) == [("BEM", 2024, 7)]


def test_update_with_duplicate_ids_or_missing_metrics_matches_rebuild(
    landing, warehouse
):
    land_ridership(landing, "2025-01-01", *HISTORY, (None, None, 5))
    merges.update_line_comparison(landing.inputs, warehouse)
    late_rows = [
        (900, "a", "2024-07-15", 8),
        (901, "a", "2024-07-20", 0),
        (902, "c", "2024-07-01", 0),
        (903, None, None, 7),
    ]
    columns = "id line_name report_month daily_avg_passengers extracted_at"
    landing.add(
        "monthly_ridership",
        make_records(columns, *((*row, "2025-02-01") for row in late_rows * 2)),
    )
    assert_update_equals_rebuild(landing, warehouse)


@pytest.mark.parametrize(
    "late",
    [
        [("a", "2024-04-20", 900)] * 2,
        [("a", "2021-02-01", 7), ("c", "2025-01-01", None)],
        [("a", "2024-10-01", 7), ("b", None, 7)],
        [(None, "2023-01-01", 7)],
    ],
    ids=["restated twice", "fills a gap", "no month", "no line"],
)
def test_incremental_update_matches_rebuild(landing, warehouse, late):
    land_ridership(
        landing,
        "2025-01-01",
        *HISTORY,
        ("a", None, 5),
        (None, "2020-04-01", 5),
        (None, "2024-10-01", 5),
    )
    merges.update_line_comparison(landing.inputs, warehouse)
    land_ridership(landing, "2025-02-01", *late)
    assert_update_equals_rebuild(landing, warehouse)


def test_update_populates_empty_comparison(landing, warehouse):
    assert merges.update_line_comparison(landing.inputs, warehouse).count() == 0
    land_ridership(landing, "2025-01-01", *HISTORY)
    assert_update_equals_rebuild(landing, warehouse)


@pytest.mark.parametrize("is_rebuilt", [False, True])
def test_next_run_publishes_earlier_month_aggregated_by_failed_run(
    landing, warehouse, crash, is_rebuilt
):
    land_ridership(landing, "2025-01-01", *HISTORY)
    merges.update_line_comparison(landing.inputs, warehouse)
    if is_rebuilt:
        publish.publish_model(landing.inputs, warehouse, "line_comparison")
    land_ridership(landing, "2025-02-01", ("a", "2020-04-01", 900))
    crash("marts/line_comparison")
    with pytest.raises(InjectedFailure):
        merges.update_line_comparison(landing.inputs, warehouse)
    land_ridership(landing, "2025-03-01", ("b", "2024-10-01", 900))
    assert_update_equals_rebuild(landing, warehouse)
