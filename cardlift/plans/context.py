"""Lazily built inputs shared by the jobs of one run over one raw data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.operators import cleaning, cohorts
from cardlift.session import ensure_checkpoint_dir, use_utc
from cardlift.sources.raw import read_raw_tables

# Name of the physical-card pilot campaign after category normalisation.
PILOT_CAMPAIGN = "piloto tarjeta fisica q2"
# Fixed time zero for the control group and default scoring date of the targeting job.
CONTROL_DATE = "2026-05-01 00:00:00"
SCORING_DATE = "2026-05-01 00:00:00"
# Asks for the control time zero to be the median physical issue time of the treated.
MEDIAN_TREATED_ISSUE = "median_treated_issue"


class Run:
    """Raw and silver tables plus the holder summary, built once per job call, all lazy."""

    def __init__(self, spark: SparkSession, data_dir: str, fresh: bool = False, shared: bool = False):
        """``fresh`` cleans the raw text within the query instead of reading the silver snapshot.

        ``shared`` marks a run whose intermediate tables feed several outputs of
        one job; such tables are then checkpointed once (see ``reuse``).
        """
        self.spark = use_utc(spark)
        self.data_dir = data_dir
        self.fresh = fresh
        self.shared = shared
        self._reused: dict[str, object] = {}

    @classmethod
    def over(cls, spark: SparkSession, silver: dict[str, DataFrame]) -> Run:
        """A run over silver tables that the caller has read, from a catalog for example."""
        run = cls(spark, "")
        run.silver = silver
        return run

    def reuse(self, name: str, build):
        """``build()`` once per run; in a shared run its DataFrames are checkpointed for every reader."""
        if name not in self._reused:
            value = build()
            if self.shared:
                ensure_checkpoint_dir(self.spark)
                if isinstance(value, DataFrame):
                    value = value.checkpoint(eager=True)
                else:
                    value = [tuple(v.checkpoint(eager=True) if isinstance(v, DataFrame) else v for v in item) for item in value]
            self._reused[name] = value
        return self._reused[name]

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_raw_tables(self.spark, self.data_dir)

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        if self.fresh:
            return cleaning.clean_tables(self.raw)
        from cardlift.plans.silver import silver_snapshot

        return silver_snapshot(self.spark, self.data_dir)

    @property
    def customers(self) -> DataFrame:
        return self.silver["customers"]

    @property
    def cards(self) -> DataFrame:
        return self.silver["cards"]

    @property
    def transactions(self) -> DataFrame:
        return self.silver["transactions"]

    @property
    def contacts(self) -> DataFrame:
        return self.silver["marketing_interactions"]

    @property
    def merchants(self) -> DataFrame:
        return self.silver["merchant_catalog"]

    @cached_property
    def holders(self) -> DataFrame:
        """Per-holder card summary: read from the snapshot when it has one, else aggregated here."""
        if "holders" in self.silver:
            return self.silver["holders"]
        return cohorts.holder_summary(self.cards)

    @cached_property
    def master(self) -> DataFrame:
        return cohorts.master_ids(self.customers)

    def physical_cards(self) -> DataFrame:
        return self.cards.where(F.col("tipo") == F.lit(cohorts.PHYSICAL))

    def pilot_contacts(self, campaign: str = PILOT_CAMPAIGN) -> DataFrame:
        return self.contacts.where(F.col("campana") == F.lit(campaign))

    def cohort(self, control_date: str = CONTROL_DATE, drop_null_anchors: bool = False) -> DataFrame:
        """Treated and control members; ``control_date`` may be MEDIAN_TREATED_ISSUE to derive it."""
        if control_date == MEDIAN_TREATED_ISSUE:
            from cardlift.plans.evaluation import median_issue_of

            control_date = median_issue_of(self)
        return cohorts.build_cohort(self.holders, self.master, control_date, drop_null_anchors)
