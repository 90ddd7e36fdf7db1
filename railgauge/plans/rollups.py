"""Update the peak analysis incrementally, reading only new measurements instead of the full history.

Raw tables are append-only and gain whole loads, and the mart needs only additive aggregates. The aggregates are
committed atomically with a fingerprint of the loads they cover, so each load counts exactly once even if a run fails.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from railgauge.operators import routes
from railgauge.sources.tables import AppendTable, Load, SnapshotTable
from railgauge.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Rollup:
    """Incremental aggregate of ``raw``, persisted in ``stored``.

    Applying ``merge`` to the aggregates of two tables must equal applying ``summarize`` to their union.
    """

    raw: AppendTable
    stored: SnapshotTable
    summarize: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]

    def update(self) -> DataFrame:
        """Merge the loads appended since the last update, regardless of their row dates, and return the aggregates.

        Empty loads do not trigger a write. If a processed load has been deleted, the rollup is fully recomputed.
        """
        loads = self.raw.loads()
        stored_fingerprint = self.stored.notes()
        processed_count = stored_fingerprint.get("loads", 0)
        if stored_fingerprint != _fingerprint_loads(loads[:processed_count]):
            self.stored.replace(self._sums_of(loads), notes=_fingerprint_loads(loads))
        elif new_loads := [
            load for load in loads[processed_count:] if load.summary()["rows"]
        ]:
            self.stored.replace(
                self.merge(self.stored.read(), self._sums_of(new_loads)),
                notes=_fingerprint_loads(loads),
            )
        return self.stored.read()

    def _sums_of(self, loads: Sequence[Load]) -> DataFrame:
        return self.summarize(self.raw.read_exactly(loads))


def _fingerprint_loads(loads: Sequence[Load]) -> dict:
    load_keys = " ".join(f"{load.load_id}@{load.number}" for load in loads)
    return {
        "loads": len(loads),
        "loads_sha256": hashlib.sha256(load_keys.encode()).hexdigest(),
    }


def route_rollup(warehouse: Warehouse) -> Rollup:
    """Return the rollup of raw travel times by route, slot and weekend flag."""
    raw_table = warehouse.raw("travel_times")
    sums_table = warehouse.rollup("route_sums")
    return Rollup(raw_table, sums_table, routes.route_sums, routes.merge_route_sums)


def update_peak_analysis(warehouse: Warehouse) -> DataFrame:
    """Merge new travel-time loads into the route rollup and rebuild the peak analysis from it.

    Ranks, penalties and station names are recomputed, so the result matches a full rebuild from the raw tables.
    """
    mart = warehouse.mart("peak_analysis")
    mart.replace(
        routes.peak_analysis_from_sums(
            route_rollup(warehouse).update(), warehouse.read("stations")
        )
    )
    return mart.read()
