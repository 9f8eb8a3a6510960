"""Roll back the loads after a cut-off date, using only the stored tables."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame

from spokehouse import files
from spokehouse.operators.keyed import latest_per_key, union_all
from spokehouse.plans.journal import Journal
from spokehouse.plans.summaries import STATION_TOTALS, FactRetention, StationMeans
from spokehouse.schemas import (
    CITY_DIM,
    CITY_HISTORY,
    HISTORY_TABLES,
    STATION_DIM,
    STATION_HISTORY,
)
from spokehouse.scratch import materialize
from spokehouse.session import run_concurrently
from spokehouse.sources.tables import StoredTable
from spokehouse.sources.warehouse import Warehouse


def roll_back(warehouse: Warehouse, cut_off: dt.date) -> None:
    """Drop the facts and snapshots after ``cut_off`` and restore the dimension values that those loads overwrote.

    A dimension member that loses history rows reverts to its latest remaining row. If none remains, it is deleted
    unless a remaining daily or rolled-up fact references it. Files for earlier days are not modified. The history
    identifies the affected members and is dropped last, so an interrupted rollback is safe to rerun.

    Raises ``ValueError`` before making any change if days after ``cut_off`` are already rolled up into weekly totals.
    """
    retention = FactRetention(warehouse)
    if (
        last_rolled_up_day := retention.last_folded_day()
    ) and last_rolled_up_day > cut_off:
        raise ValueError(
            f"the facts up to {last_rolled_up_day} have been rolled up, so they cannot be rolled back to {cut_off}"
        )

    retention.facts.drop_days(_days_after(retention.facts, cut_off))
    city_ids, station_ids = (
        retention.read().select(column) for column in ("city_id", "station_id")
    )
    run_concurrently(
        warehouse.spark,
        partial(
            _restore_dimension,
            warehouse.table(CITY_DIM),
            warehouse.table(CITY_HISTORY),
            city_ids,
            cut_off,
        ),
        partial(
            _restore_dimension,
            warehouse.table(STATION_DIM),
            warehouse.table(STATION_HISTORY),
            station_ids,
            cut_off,
        ),
    )
    if files.exists(warehouse.spark, f"{warehouse.location}/{STATION_TOTALS.name}"):
        StationMeans(warehouse).rebuild()

    Journal(warehouse).forget_after(cut_off)
    for table in map(warehouse.table, HISTORY_TABLES):
        table.drop_days(_days_after(table, cut_off))


def _days_after(table: StoredTable, cut_off: dt.date) -> list[dt.date]:
    return [day for day in table.days() if day > cut_off]


def _restore_dimension(
    dimension: StoredTable,
    history: StoredTable,
    references: DataFrame,
    cut_off: dt.date,
) -> None:
    if not (rollback_days := _days_after(history, cut_off)):
        return
    affected_ids = materialize(history.read(rollback_days).select("id").distinct())
    members = dimension.read()
    retained_days = [day for day in history.days() if day <= cut_off]
    output_dfs = [members.join(affected_ids, "id", "left_anti")]
    unresolved_members = members.join(affected_ids, "id", "left_semi")
    # The latest retained snapshot resolves nearly all members. Older snapshots are searched only for the rest.
    for days in (retained_days[-1:], retained_days[:-1]):
        history_rows = history.read(days).join(unresolved_members, "id", "left_semi")
        output_dfs.append(
            materialize(
                latest_per_key(history_rows, ["id"], ["created_date"]).select(
                    *members.columns
                )
            )
        )
        unresolved_members = materialize(
            unresolved_members.join(output_dfs[-1], "id", "left_anti")
        )
    output_dfs.append(
        unresolved_members.join(references.toDF("id").distinct(), "id", "left_semi")
    )
    dimension.rewrite(union_all(output_dfs))
