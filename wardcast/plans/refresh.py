"""Incremental refresh of the persisted cohort, feature and label tables as new stays arrive."""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from wardcast.clinical import CATEGORICAL_COLUMNS, COMPOSITE_LABEL
from wardcast.errors import WindowMismatchError
from wardcast.operators.audits import require_label_window, require_one_to_one
from wardcast.operators.cohort import build_first_stay_cohort
from wardcast.operators.features import (
    PREDICTORS,
    pack_predictors,
    get_predictor_names,
    unpack_predictors,
    align_category_levels,
)
from wardcast.operators.imputation import COUNT
from wardcast.plans.extraction import COHORT
from wardcast.plans.featurization import MATRIX, stay_buckets
from wardcast.plans.labelling import LABELS
from wardcast.plans.study import Study
from wardcast.session import run_concurrently
from wardcast.sources.schemas import conform_to_schema, get_required_schema
from wardcast.sources.scratch import materialize
from wardcast.sources.stages import StageStore

FOLDER = "cohort_tables"
DELIVERED = "delivered_stays"


def _rules(study: Study) -> str:
    """Serialize all settings that the stored rows depend on."""
    return repr(
        (
            asdict(study.windows),
            asdict(study.patterns),
            [tuple(signal) for signal in study.signals],
        )
    )


@dataclass(frozen=True)
class CohortTables:
    """The cohort, its packed feature matrix and labels, and all stays ingested so far (``delivered``).

    ``delivered`` includes stays outside the cohort, because a patient's first stay excludes their later stays
    even if it never qualified itself.
    """

    delivered: DataFrame
    cohort: DataFrame
    matrix: DataFrame
    labels: DataFrame

    @classmethod
    def open(cls, store: StageStore, study: Study) -> Self:
        """Read the published tables. Raises if they are missing or their settings differ from the study's."""
        table_store = store.below(FOLDER)
        delivered_df, cohort_df, matrix_df, labels_df = map(
            table_store.read, (DELIVERED, COHORT, MATRIX, LABELS)
        )
        if table_store.stamp(DELIVERED)["rules"] != _rules(study):
            raise WindowMismatchError(
                f"the tables in {store.folder} were made with other windows, outcomes or signals"
            )
        return cls(delivered_df, cohort_df, pack_predictors(matrix_df), labels_df)

    def publish(self, store: StageStore, study: Study) -> Self:
        """Write and validate all four tables, then atomically replace the previous version with one commit record."""
        windows = study.windows
        buckets = stay_buckets(self.cohort)
        metadata = {
            "observation_window_hours": windows.observation_hours,
            "horizons": windows.horizons,
        }
        with store.replacing(FOLDER) as table_store:
            *_, matrix_df, labels_df = run_concurrently(
                store.spark,
                lambda: table_store.write(
                    DELIVERED, self.delivered, rules=_rules(study)
                ),
                lambda: table_store.write(
                    COHORT, self.cohort, buckets=buckets, **metadata
                ),
                lambda: table_store.write(
                    MATRIX, unpack_predictors(self.matrix), buckets=buckets, **metadata
                ),
                lambda: table_store.write(
                    LABELS, self.labels, ["horizon_hours"], buckets, **metadata
                ),
            )
            require_label_window(labels_df)
            require_one_to_one(matrix_df, labels_df, windows.horizons, complete=True)
        return self.open(store, study)


def load_cohort(store: StageStore, stays: DataFrame, study: Study) -> CohortTables:
    """Publish the tables for an initial load of ``stays``. ``study`` supplies the settings and all other sources."""
    delivered_df = conform_to_schema(stays, get_required_schema("icustays"), "the load")
    initial_study = replace(
        study, stays=build_first_stay_cohort(delivered_df, study.windows.min_stay_hours)
    )
    return CohortTables(
        delivered_df,
        initial_study.cohort,
        initial_study.matrix(initial_study.levels),
        initial_study.label_table,
    ).publish(store, study)


def refresh_cohort(store: StageStore, stays: DataFrame, study: Study) -> CohortTables:
    """Upsert a load of ``stays`` into the stored tables, giving the same result as a full rebuild from all loads.

    A redelivered stay replaces its previous row. First stays are recomputed only for affected patients, and
    readings and events are aggregated only for stays entering the cohort. All other rows are copied, with their
    indicators aligned to the current category levels. Nothing is written if the load has no new or changed rows.
    """
    stored_tables = CohortTables.open(store, study)
    incoming_df = conform_to_schema(stays, get_required_schema("icustays"), "the load")
    updates_df = materialize(incoming_df.subtract(stored_tables.delivered))
    if updates_df.isEmpty():
        return stored_tables
    delivered_df = stored_tables.delivered.join(
        updates_df, "stay_id", "left_anti"
    ).unionByName(updates_df)
    affected_patients_df = (
        stored_tables.delivered.join(updates_df, "stay_id", "left_semi")
        .unionByName(updates_df)
        .select("subject_id")
    )
    old_stays_df = stored_tables.cohort.join(
        affected_patients_df, "subject_id", "left_semi"
    )
    new_stays_df = build_first_stay_cohort(
        delivered_df.join(affected_patients_df, "subject_id", "left_semi"),
        study.windows.min_stay_hours,
    )
    removed_df = materialize(old_stays_df.subtract(new_stays_df))
    added_study = replace(study, stays=new_stays_df.subtract(old_stays_df))

    def apply_changes(existing_df: DataFrame, added_df: DataFrame) -> DataFrame:
        return added_df.unionByName(
            existing_df.join(removed_df, "stay_id", "left_anti")
        )

    refreshed_study = replace(
        study, stays=apply_changes(stored_tables.cohort, added_study.cohort)
    )
    added_matrix_df = added_study.matrix(refreshed_study.levels)
    matrix_df = apply_changes(
        align_category_levels(stored_tables.matrix, added_matrix_df), added_matrix_df
    )
    labels_df = apply_changes(stored_tables.labels, added_study.label_table)
    return CohortTables(
        delivered_df, refreshed_study.cohort, matrix_df, labels_df
    ).publish(store, study)


def diff_cohorts(before: CohortTables, after: CohortTables, horizon: int) -> DataFrame:
    """Mark each stay in either cohort as 'kept', 'added' or 'removed', with feature counts and labels from ``after``."""
    predictor_names = get_predictor_names(after.matrix)
    is_indicator = [
        name.startswith(tuple(f"{column}_" for column in CATEGORICAL_COLUMNS))
        for name in predictor_names
    ]
    count_indices = (
        i
        for i, name in enumerate(predictor_names)
        if name.endswith(COUNT) and not is_indicator[i]
    )
    feature_summary_df = after.matrix.selectExpr(
        "stay_id",
        f"bigint({' + '.join(f'coalesce({PREDICTORS}[{i}], 0)' for i in count_indices) or 0}) AS n_readings",
        f"bigint(size(filter({PREDICTORS}, _value -> _value IS NULL))) AS n_missing",
        f"{sum(is_indicator)}L AS n_levels",
    )
    labels_df = after.labels.where(f"horizon_hours = {horizon}").select(
        "stay_id", COMPOSITE_LABEL, "eligible"
    )
    join_keys = ["stay_id", "subject_id"]
    before_df = before.cohort.selectExpr(*join_keys, "true AS was_in")
    after_df = after.cohort.selectExpr(*join_keys, "true AS is_in")
    change_expr = "CASE WHEN was_in AND is_in THEN 'kept' WHEN is_in THEN 'added' ELSE 'removed' END AS change"
    changes_df = before_df.join(after_df, join_keys, "full").selectExpr(
        *join_keys, change_expr
    )
    return changes_df.join(
        feature_summary_df.join(labels_df, "stay_id"), "stay_id", "left"
    )
