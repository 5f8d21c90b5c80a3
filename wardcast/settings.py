"""Time windows, thresholds and other study settings."""

from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from wardcast.clinical import VASOPRESSOR_PATTERN, VENTILATION_PATTERN

SEED = 42
DECISION_THRESHOLD = 0.5
TEST_SHARE = Fraction(1, 5)
TUNING_FOLDS = 5
CALIBRATION_FOLDS = 3
EXPLANATION_SAMPLE = 2_000

# Default cutoff between the training period and the deployment period in the built-in queries.
GO_LIVE = datetime(2024, 1, 1)


@dataclass(frozen=True)
class Windows:
    """The observation window and prediction horizons, in hours.

    Features come from ``[intime, intime + observation_hours]``. Each horizon starts at the end of
    that window, so the 24-hour outcome covers hours 6 (exclusive) to 30 (inclusive).
    """

    observation_hours: int = 6
    horizons: tuple[int, ...] = (24, 36, 48)
    min_stay_hours: int = 12

    def __post_init__(self):
        if self.observation_hours <= 0 or not self.horizons or min(self.horizons) <= 0:
            raise ValueError(
                "the observation window and at least one horizon must be positive"
            )
        if len(set(self.horizons)) < len(self.horizons):
            raise ValueError(f"horizons repeat: {self.horizons}")

    @property
    def primary_horizon(self) -> int:
        """The first horizon listed, which is the one the published model predicts."""
        return self.horizons[0]

    def record(self) -> dict[str, int]:
        """Return the window metadata stored alongside the extracts."""
        return {
            "observation_window_hours": self.observation_hours,
            "prediction_window_hours": self.primary_horizon,
            "prediction_start_hour": self.observation_hours,
            "prediction_end_hour": self.observation_hours + self.primary_horizon,
        }


@dataclass(frozen=True)
class RiskBands:
    """Lower probability thresholds of the Moderate and High risk bands."""

    moderate: float = 0.3
    high: float = 0.5

    def __post_init__(self):
        if not self.moderate < self.high:
            raise ValueError(
                f"the moderate threshold ({self.moderate}) must be below the high one ({self.high})"
            )


@dataclass(frozen=True)
class OutcomePatterns:
    """Case-insensitive regular expressions that identify a treatment by matching anywhere in a dictionary label."""

    vasopressor: str = VASOPRESSOR_PATTERN
    ventilation: str = VENTILATION_PATTERN


@dataclass(frozen=True)
class Design:
    """Random sampling settings for the test split, the calibration folds and the explanation sample."""

    test_share: Fraction = TEST_SHARE
    calibration_folds: int = CALIBRATION_FOLDS
    explanation_sample: int = EXPLANATION_SAMPLE
    seed: int = SEED

    def __post_init__(self):
        if (
            not 0 < self.test_share < 1
            or self.calibration_folds < 2
            or self.explanation_sample < 1
        ):
            raise ValueError(
                "a design needs a test share between 0 and 1, two folds and a stay to explain"
            )
