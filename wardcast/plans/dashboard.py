"""Dashboard views computed from an export alone, without source tables or real identifiers."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wardcast.errors import WardcastError
from wardcast.functions.sql import literal
from wardcast.functions.text import format_percent
from wardcast.models.shapley import compute_attributions
from wardcast.operators.display import with_label
from wardcast.operators.explanations import (
    Attributions,
    compute_local_contributions,
    select_risk_drivers,
    build_waterfall_table,
)
from wardcast.operators.features import pack_predictors
from wardcast.operators.imputation import build_model_inputs
from wardcast.operators.monitor import (
    summarize_risk_bands,
    with_risk_category,
    with_risk_rank,
)
from wardcast.plans.export import Export
from wardcast.settings import RiskBands
from wardcast.sources.scratch import materialize

KEY_COLUMN = "display_id"


def build_monitor_list(export: Export, bands: RiskBands = RiskBands()) -> DataFrame:
    """Return patients in descending order of risk, with their category under ``bands`` and formatted risk."""
    categorized_df = with_risk_category(export.risk_list, bands)
    return categorized_df.selectExpr(
        "*", f"{format_percent('probability')} AS risk_text"
    ).orderBy(desc("probability"), KEY_COLUMN)


def build_overview(
    export: Export, bands: RiskBands = RiskBands(), selected_id: str | None = None
) -> DataFrame:
    """Return the ranked risk list, with the dashboard header's band counts and alert repeated on every row.

    ``is_selected`` flags the patient whose display id is ``selected_id``, by default the highest-risk patient.
    """
    risk_df = materialize(
        export.risk_list.selectExpr(
            "*", f"bigint(substring_index({KEY_COLUMN}, '-', -1)) AS number"
        )
    )
    is_selected_expr = (
        "risk_rank = 1"
        if selected_id is None
        else f"{KEY_COLUMN} = {literal(selected_id)}"
    )
    if selected_id is not None and risk_df.where(is_selected_expr).isEmpty():
        raise WardcastError(f"the export has no patient {selected_id}")
    summary = (
        summarize_risk_bands(risk_df, (), bands).drop("n_unusable").first().asDict()
    )
    return with_risk_category(with_risk_rank(risk_df, (), "number"), bands).selectExpr(
        "risk_rank",
        KEY_COLUMN,
        "probability",
        "risk_category",
        f"{format_percent('probability')} AS risk_text",
        f"{is_selected_expr} AS is_selected",
        *(f"{literal(value)} AS {name}" for name, value in summary.items()),
    )


@dataclass(frozen=True)
class PatientViews:
    """Explanation tables for selected patients, computed with the exported model."""

    attributions: Attributions
    glossary: DataFrame

    @classmethod
    def of(cls, export: Export, display_ids_df: DataFrame | None = None) -> Self:
        """Build views for each ``display_id`` in ``display_ids_df``, by default for the highest-risk patient."""
        model = export.model()
        inputs_df = build_model_inputs(
            pack_predictors(export.raw), model.inputs, [KEY_COLUMN]
        )
        selected_df = inputs_df.join(
            (
                build_monitor_list(export).limit(1)
                if display_ids_df is None
                else display_ids_df
            ),
            KEY_COLUMN,
            "left_semi",
        )
        return cls(
            replace(
                compute_attributions(selected_df, model, inputs_df), key=KEY_COLUMN
            ),
            export.glossary,
        )

    def contributions(self) -> DataFrame:
        """Return each patient's top twelve feature contributions."""
        return compute_local_contributions(self.attributions, self.glossary)

    def factors(self) -> DataFrame:
        """Return up to five risk-increasing and five risk-decreasing factors from each patient's top contributions."""
        return select_risk_drivers(self.contributions(), key=KEY_COLUMN)

    def waterfalls(self) -> DataFrame:
        """Return each patient's waterfall chart data: ten labelled bars from the base value to the model output."""
        return with_label(build_waterfall_table(self.attributions), self.glossary)
