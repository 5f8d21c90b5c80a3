"""Datasets derived lazily from the source tables, without using stage tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardcast.errors import MissingTableError
from wardcast.models.predictors import RiskModel
from wardcast.models.store import read_linear_model, read_tree_models
from wardcast.operators import features, labels, readings
from wardcast.operators.cohort import build_first_stay_cohort, join_static_attributes
from wardcast.operators.features import CategoryLevels
from wardcast.operators.imputation import InputSpec, build_model_inputs
from wardcast.operators.joins import spread
from wardcast.operators.readings import Signal
from wardcast.session import run_concurrently
from wardcast.settings import OutcomePatterns, Windows
from wardcast.sources.scratch import materialize
from wardcast.sources.tables import SourceTables


@dataclass(frozen=True)
class Study:
    """A cohort and its derived datasets for one window configuration. Source tables are read on demand.

    If given, ``stays`` overrides the default cohort and must have the columns returned by ``build_first_stay_cohort``.
    """

    sources: SourceTables
    windows: Windows = Windows()
    patterns: OutcomePatterns = OutcomePatterns()
    stays: DataFrame | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str, windows: Windows = Windows()) -> Self:
        """Create a study from the Parquet tables in ``folder``."""
        return cls(SourceTables(spark, folder), windows)

    def narrowed_to(self, stay_ids_df: DataFrame) -> Self:
        """Return a study filtered to the ``stay_id`` values in ``stay_ids_df``. No features are built for other stays."""
        return replace(
            self, stays=self.cohort.join(stay_ids_df, "stay_id", "left_semi")
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The cohort stays, materialized once because nearly every other table joins to them."""
        if self.stays is not None:
            return materialize(self.stays)
        return materialize(
            build_first_stay_cohort(
                self.sources.read("icustays"), self.windows.min_stay_hours
            )
        )

    @cached_property
    def signals(self) -> tuple[Signal, ...]:
        """The signal definitions used to build features."""
        return readings.load_signals(self.sources.read("signal_specs"))

    @cached_property
    def admissions(self) -> DataFrame:
        """The hospital admissions."""
        return self.sources.read("admissions")

    @cached_property
    def demographics(self) -> DataFrame:
        """Gender, age, care unit and admission type for each stay."""
        return join_static_attributes(
            self.cohort, self.sources.read("patients"), self.admissions
        )

    def vitals(self, chartevents_df: DataFrame | None = None) -> DataFrame:
        """Return the observation-window vital signs in ``chartevents_df``, by default the full source table."""
        events_df = (
            self.sources.read("chartevents")
            if chartevents_df is None
            else chartevents_df
        )
        return readings.window_vitals(
            events_df, self.cohort, self.signals, self.windows.observation_hours
        )

    def labs(self, labevents_df: DataFrame | None = None) -> DataFrame:
        """Return the observation-window lab results in ``labevents_df``, by default the full source table."""
        events_df = (
            self.sources.read("labevents") if labevents_df is None else labevents_df
        )
        return readings.window_labs(
            events_df, self.cohort, self.signals, self.windows.observation_hours
        )

    @cached_property
    def early_readings(self) -> DataFrame:
        """The union of vital signs and lab results in the observation window."""
        chartevents_df, labevents_df = self._open(
            ("chartevents", "labevents"), lambda: self.signals
        )
        return readings.union_readings(
            self.vitals(chartevents_df), self.labs(labevents_df)
        )

    @cached_property
    def stats(self) -> DataFrame:
        """The five summary statistics per stay and signal."""
        return readings.signal_stats(self.early_readings, self.signals)

    def totals(self, chartevents_df: DataFrame, labevents_df: DataFrame) -> DataFrame:
        """Aggregate the plausible observation-window readings in the given events into mergeable totals."""
        return readings.signal_totals(
            readings.union_readings(
                self.vitals(chartevents_df), self.labs(labevents_df)
            ),
            self.signals,
        )

    def timed_readings(self, *extra_columns: str) -> DataFrame:
        """Return plausible observation-window readings with ``intime``, ``offset_hours`` and source ``extra_columns``."""
        cohort_df = self.cohort
        observation_hours = self.windows.observation_hours
        vitals_df, labs_df = (
            readings.early_readings(
                self.sources.read(table, *extra_columns),
                table,
                cohort_df,
                self.signals,
                observation_hours,
            )
            for table in ("chartevents", "labevents")
        )
        return readings.drop_implausible(
            readings.union_readings(
                vitals_df, labs_df, "intime", "offset_hours", *extra_columns
            ),
            self.signals,
        )

    @cached_property
    def levels(self) -> CategoryLevels:
        """The distinct care units and admission types in the cohort."""
        return features.collect_category_levels(self.demographics)

    def matrix(self, levels: CategoryLevels | None = None) -> DataFrame:
        """Build the packed feature matrix, with one-hot indicators for ``levels`` if given."""
        stats_df = self.stats
        stays_df = spread(self.cohort, "stay_id")
        return features.build_feature_matrix(
            stays_df, stats_df, self.demographics, self.signals, levels or {}
        )

    @cached_property
    def treatments(self) -> DataFrame:
        """All vasopressor and ventilation start events."""
        source_dfs = self._open(
            ("inputevents", "procedureevents", "d_items"), lambda: self.admissions
        )
        return labels.extract_treatment_events(*source_dfs, self.patterns)

    @cached_property
    def outcome_events(self) -> DataFrame:
        """The cohort's deaths and treatment starts, with no time filter."""
        return labels.outcome_events(self.cohort, self.admissions, self.treatments)

    @cached_property
    def label_table(self) -> DataFrame:
        """The labels for every stay and horizon."""
        return labels.build_horizon_labels(
            self.cohort, self.admissions, self.treatments, self.windows
        )

    @cached_property
    def eligible(self) -> DataFrame:
        """Both target columns for stays with a known label at the primary horizon."""
        return labels.select_eligible_labels(
            self.label_table, self.windows.primary_horizon
        )

    @cached_property
    def linear_model(self) -> RiskModel:
        """The stored linear model."""
        return read_linear_model(self.sources)

    @cached_property
    def tree_models(self) -> dict[str, RiskModel]:
        """The stored tree models, keyed by name."""
        return read_tree_models(self.sources, self.linear_model.inputs)

    @property
    def boosted_model(self) -> RiskModel:
        """The stored boosted model. Raises ``MissingTableError`` if there is none."""
        if "boosted" not in self.tree_models:
            raise MissingTableError(
                f"no boosted model is stored in {self.sources.location}"
            )
        return self.tree_models["boosted"]

    def inputs(self, spec: InputSpec) -> DataFrame:
        """Build model inputs for every cohort stay. A stay's inputs do not depend on other patients."""
        return build_model_inputs(self.matrix(spec.levels()), spec)

    def _open(
        self, table_names: Sequence[str], prefetch: Callable[[], object]
    ) -> list[DataFrame]:
        """Open source tables concurrently with computing the cohort and ``prefetch``; each is a small Spark job."""
        read_tasks = [partial(self.sources.read, table) for table in table_names]
        return run_concurrently(
            self.sources.spark, *read_tasks, lambda: self.cohort, prefetch
        )[: len(table_names)]
