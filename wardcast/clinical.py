"""Clinical constants: outcome definitions, column roles and display labels for explanations."""

OUTCOMES = ("death", "vasopressor", "ventilation")

# Regexes matched case-insensitively against item dictionary labels to identify treatment codes.
VASOPRESSOR_PATTERN = (
    "norepinephrine|epinephrine|dopamine|dobutamine|vasopressin|phenylephrine"
)
VENTILATION_PATTERN = r"invasive[^\n]*vent|ventilation[^\n]*invasive"

# Supported prediction targets.
COMPOSITE_LABEL = "deteriorated_composite"
MORTALITY_LABEL = "died_in_icu"

# Columns that are never used as features.
ID_COLUMNS = ("stay_id", "subject_id", "hadm_id")
LABEL_COLUMNS = (MORTALITY_LABEL, COMPOSITE_LABEL, "death_event")

# Aggregates computed per signal, and the columns to one-hot encode.
STATISTICS = ("mean", "min", "max", "count", "last")
CATEGORICAL_COLUMNS = ("first_careunit", "admission_type")

# Placeholder shown in reports when a stay has no care unit.
UNKNOWN_UNIT = "(unknown)"

# Diagnoses are coded after discharge and have no timestamp, so their count is fixed at zero.
PLACEHOLDER_FEATURE = "n_diagnoses"

# Exact names, and substrings of lowercased names, that identify outcome columns.
OUTCOME_LIKE_NAMES = ("died_in_icu", "dischtime")
OUTCOME_LIKE_SUBSTRINGS = (
    "death",
    "mortality",
    "deteriorat",
    "vasopressor",
    "ventilat",
    "discharge",
    "outtime",
    "expire",
    "los_hours",
)

# Intercept used for a linear model stored only as a ``model_features`` table.
STORED_LINEAR_INTERCEPT = -0.2

# Candidate features for dependence plots: one tuple per clinical question, in order of preference.
DEPENDENCE_PREFERENCES = (
    ("sbp_min", "sbp_last", "sbp_mean", "dbp_min"),
    ("resp_rate_mean", "resp_rate_last", "resp_rate_max"),
    ("lactate_last", "lactate_mean", "lactate_max", "lactate_min"),
    ("gcs_verbal_last", "gcs_verbal_mean", "gcs_eye_last", "gcs_motor_last"),
)

# Display text for feature name suffixes and prefixes.
SUFFIX_DISPLAY_NAMES = {
    "_min": "minimum",
    "_max": "maximum",
    "_last": "latest",
    "_count": "measurement count",
    "_missing": "missingness indicator",
}
PREFIX_DISPLAY_NAMES = {
    "first_careunit_": "Care unit: ",
    "admission_type_": "Admission type: ",
}

# Overrides for the generated display labels in case reports.
REPORT_LABELS = {
    "sbp_min": "Minimum systolic blood pressure",
    "sbp_mean": "Mean systolic blood pressure",
    "dbp_min": "Minimum diastolic blood pressure",
    "resp_rate_mean": "Mean respiratory rate",
    "resp_rate_last": "Latest respiratory rate",
    "lactate_last": "Latest lactate",
    "lactate_mean": "Mean lactate",
    "gcs_verbal_last": "Latest GCS verbal score",
    "gcs_eye_last": "Latest GCS eye score",
    "gcs_motor_last": "Latest GCS motor score",
    "spo2_min": "Minimum oxygen saturation",
    "spo2_last": "Latest oxygen saturation",
}

# Units for features that are not derived from a signal.
STATIC_UNITS = {"age": "years"}
