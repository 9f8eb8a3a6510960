"""Load facts from other producers, validating both foreign keys so that an invalid batch does not block the rest."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    when,
)

from spokehouse.operators.constraints import flag_orphans
from spokehouse.operators.keyed import lookup_join, upsert_rows
from spokehouse.schemas import STATION_FACTS
from spokehouse.scratch import materialize
from spokehouse.sources.warehouse import Warehouse

QUARANTINED_FACTS = replace(
    STATION_FACTS,
    name="held_facts",
    columns={**STATION_FACTS.columns, "reason": "string"},
    foreign_keys={},
    alias=None,
)


class QuarantiningFactLoader:
    """Fact table loader that loads or quarantines each *batch* (one city's facts for one day) as a whole."""

    BATCH = ("city_id", "created_date")

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.facts = warehouse.table(STATION_FACTS)
        self.held = warehouse.table(QUARANTINED_FACTS)

    def offer(self, facts: DataFrame) -> DataFrame:
        """Upsert the batches whose stations and city all exist in the dimension tables, and quarantine the rest.

        Returns ``n_facts`` and ``n_orphans`` per batch. All batches are validated in one job. Facts are removed from
        quarantine only after they are written, so an interrupted or repeated call never loses or duplicates rows.
        """
        incoming = self.facts.checked(facts)
        validation_results = materialize(self._verdicts(incoming.rows))
        rejected_batches = validation_results.where(col("n_orphans") > 0).select(
            *self.BATCH, "reason"
        )
        accepted = lookup_join(incoming.rows, rejected_batches, self.BATCH, "left_anti")
        self.facts.merge(replace(incoming, rows=accepted))

        newly_quarantined = lookup_join(
            incoming.rows, rejected_batches, self.BATCH, "inner"
        )
        still_quarantined = self.held.read(incoming.days).join(
            accepted, list(QUARANTINED_FACTS.key), "left_anti"
        )
        self.held.rewrite(
            upsert_rows(still_quarantined, newly_quarantined, QUARANTINED_FACTS.key),
            incoming.days,
        )
        return validation_results.drop("reason")

    def retry(self) -> DataFrame:
        """Reprocess all quarantined batches, for example after a dimension refresh."""
        return self.offer(self.held.read().drop("reason"))

    def _verdicts(self, facts: DataFrame) -> DataFrame:
        flag_cols = []
        for column, parent in self.warehouse.parents_of(STATION_FACTS).items():
            flag_cols.append(f"unknown {column}")
            facts = flag_orphans(
                facts,
                column,
                parent,
                flag_cols[-1],
                may_be_hot=column != STATION_FACTS.bucket_column,
            )
        return facts.groupBy(*self.BATCH).agg(
            count("*").alias("n_facts"),
            count_if(greatest(*flag_cols)).alias("n_orphans"),
            concat_ws(
                " and ", *(when(bool_or(flag), flag) for flag in flag_cols)
            ).alias("reason"),
        )
