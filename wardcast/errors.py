"""Exceptions raised by wardcast jobs."""


class WardcastError(Exception):
    """Base class for all wardcast exceptions."""


class MissingTableError(WardcastError):
    """A source table, stage table or stored model is missing or was not fully written."""


class SchemaMismatchError(WardcastError):
    """A table or file is missing a required column."""


class MissingWindowMetadataError(WardcastError):
    """An extract has no observation window metadata."""


class WindowMismatchError(WardcastError):
    """An extract was built with a different observation window than the one requested."""


class CheckpointMismatchError(WardcastError):
    """A stream's checkpoint differs from the one used to write its output tables."""


class LeakageError(WardcastError):
    """Data from outside the allowed window, or from held-out patients, would leak into a model."""


class CardinalityError(WardcastError):
    """Two tables violate an expected one-to-one relationship."""


class InsufficientDataError(WardcastError):
    """There are too few stays for the requested operation."""


class FitLimitReachedError(WardcastError):
    """A hyperparameter search reached its per-run fit limit. Completed fits are recorded, and the next run resumes."""


class SizeLimitExceededError(WardcastError):
    """A config table or model exceeds the size limit for loading into a single process."""


class StageFailedError(WardcastError):
    """A pipeline stage failed. ``stage`` is the stage name and ``__cause__`` is the underlying exception."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class StreamConfigChangedError(WardcastError):
    """A stream was restarted with different windows, signals or thresholds than those used to write its tables."""
