"""Every layer of the pipeline as one lazily composed plan over a set of source tables.

Nothing here runs a job: each property is a DataFrame that Catalyst plans
as a whole, so filters and column pruning reach the scans. Stage jobs that
store tables use the same operators over stored tables instead.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantline import schemas as S
from plantline.operators import gold, lineage, silver, star
from plantline.operators.validate import Validation
from plantline.sources.tables import Sources, load_sources

# Parameters used when a caller gives none: one ingestion time and one run.
DEFAULT_INGEST_TS = "2026-12-01 00:00:00"
DEFAULT_RUN_ID = "run-0001"
DEFAULT_RUN_TS = "2026-12-01 00:00:00"
SECOND_RUN_ID = "run-0002"
SECOND_RUN_TS = "2026-12-02 00:00:00"


class FactoryModel:
    """Bronze, silver, gold and star frames derived from one set of sources."""

    def __init__(self, sources: Sources, ingest_ts: str | datetime = DEFAULT_INGEST_TS) -> None:
        self.sources = sources
        self.ingest_ts = ingest_ts
        self._bronze: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, ingest_ts: str | datetime = DEFAULT_INGEST_TS
    ) -> "FactoryModel":
        return cls(load_sources(spark, folder), ingest_ts)

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = silver.stamp_ingestion(self.sources.table(name), self.ingest_ts)
        return self._bronze[name]

    # Silver -----------------------------------------------------------------
    @cached_property
    def workorders(self) -> Validation:
        return silver.validate_workorders(self.bronze(S.WORKORDERS))

    @cached_property
    def productionruns(self) -> Validation:
        return silver.validate_productionruns(self.bronze(S.PRODUCTIONRUNS), self.workorders.clean())

    @cached_property
    def qualityinspections(self) -> Validation:
        return silver.validate_qualityinspections(self.bronze(S.QUALITYINSPECTIONS), self.clean_runs)

    @cached_property
    def inventory(self) -> Validation:
        return silver.validate_inventory(self.bronze(S.INVENTORY), self.sources.plants, self.sources.products)

    def validations(self) -> list[Validation]:
        return [self.workorders, self.productionruns, self.qualityinspections, self.inventory]

    @cached_property
    def clean_workorders(self) -> DataFrame:
        return self.workorders.clean()

    @cached_property
    def clean_runs(self) -> DataFrame:
        return silver.clean_runs_from(self.bronze(S.PRODUCTIONRUNS), self.clean_workorders)

    @cached_property
    def clean_inspections(self) -> DataFrame:
        return silver.clean_inspections_from(self.bronze(S.QUALITYINSPECTIONS), self.clean_runs)

    @cached_property
    def clean_inventory(self) -> DataFrame:
        return self.inventory.clean()

    @cached_property
    def runs_passing(self) -> DataFrame:
        """Runs passing rules 4 and 5; the work-order join supplies rule 6."""
        return silver.runs_passing_row_rules(self.bronze(S.PRODUCTIONRUNS))

    @cached_property
    def inspections_passing(self) -> DataFrame:
        return silver.inspections_passing_row_rules(self.bronze(S.QUALITYINSPECTIONS))

    def reference(self, name: str) -> DataFrame:
        return silver.copy_reference(self.bronze(name), name)

    # Lineage and gold ---------------------------------------------------------
    @property
    def run_lineage(self) -> DataFrame:
        return lineage.run_work_order_lineage(self.runs_passing, self.clean_workorders)

    @property
    def inspection_lineage(self) -> DataFrame:
        return lineage.inspection_lineage(self.inspections_passing, self.runs_passing, self.clean_workorders)

    @cached_property
    def daily_output(self) -> DataFrame:
        return lineage.daily_work_order_output(self.runs_passing, self.clean_workorders)

    @cached_property
    def daily_defects(self) -> DataFrame:
        return lineage.daily_work_order_defects(
            self.inspections_passing, self.runs_passing, self.clean_workorders
        )

    @cached_property
    def gold_production(self) -> DataFrame:
        return gold.gold_production_daily(self.daily_output, self.sources.plants, self.sources.products)

    @cached_property
    def gold_quality(self) -> DataFrame:
        return gold.gold_quality_daily(self.daily_defects, self.sources.plants, self.sources.products)

    @cached_property
    def gold_inventory(self) -> DataFrame:
        return gold.gold_inventory_snapshot(self.clean_inventory, self.sources.plants, self.sources.products)

    # Star ---------------------------------------------------------------------
    @property
    def dim_plant(self) -> DataFrame:
        return star.dim_plant(self.reference(S.PLANTS))

    @property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.reference(S.PRODUCTS))

    @property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.gold_production, self.gold_quality, self.gold_inventory)

    @property
    def kpi(self) -> DataFrame:
        """The KPI view. Its fact rows only meet production dates, so the date
        dimension is built from production alone, which gives the same rows."""
        production = self.gold_production
        return star.vw_production_kpi_daily(
            star.fact_production_daily(production), star.dim_date(production), self.dim_plant, self.dim_product
        )
