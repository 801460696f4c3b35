"""Shared inputs of one job: each derived table is built once per job.

Jobs combine several measures over the same enriched fact; without a cut,
every measure would re-run cleaning and the spatial join. The enriched
sites, regions and population are therefore checkpointed (reliably, to the
shared folder named by `spark.checkpoint.dir`) the first time a job needs
them, and every later use reads the checkpoint.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import gold as G
from ..operators import measures as M
from ..operators import population as P
from ..operators import regions as R
from ..operators import spatial as S
from ..session import use_shared_checkpoints
from ..sources.tables import read_table
from .site_jobs import current_clean_sites


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        use_shared_checkpoints(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def regions(self) -> DataFrame:
        return R.build_regions(self.table("boundaries")).checkpoint()

    @cached_property
    def current_sites(self) -> DataFrame:
        return current_clean_sites(self.spark, self.data_dir).checkpoint()

    @cached_property
    def enriched(self) -> DataFrame:
        return S.assign_sites(self.current_sites, self.regions).checkpoint()

    def population(self, strict: bool = True) -> DataFrame:
        if strict:
            return self._population
        return P.build_population(self.table("population_cells"), self.table("crosswalk"),
                                  self.regions, strict=False)

    @cached_property
    def _population(self) -> DataFrame:
        # Region populations for rates and measures; the state-total check
        # belongs to the population job and to reconcile_population.
        return P.build_population(self.table("population_cells"), self.table("crosswalk"),
                                  self.regions, check_total=False).checkpoint()

    @cached_property
    def rates(self) -> DataFrame:
        return G.region_population_rates(self.enriched, self._population).checkpoint()

    @cached_property
    def fact(self) -> DataFrame:
        return M.report_fact(self.enriched)

    @cached_property
    def cells(self) -> DataFrame:
        return M.fact_cells(self.fact).checkpoint()

    @cached_property
    def selections(self) -> DataFrame:
        return self.table("selections").checkpoint()
