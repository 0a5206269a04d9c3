"""Exceptions for errors that a caller can act on."""


class OffblockError(Exception):
    """Base class for exceptions raised by this library."""


class ConfigurationError(OffblockError):
    """The Spark session is missing a required configuration setting."""


class InvalidInputError(OffblockError):
    """An input file failed validation."""

    def __init__(self, path: str, check: str, detail: str | None = None):
        super().__init__(f"{path}: {check}" + (f" ({detail})" if detail else ""))
        self.path = path
        self.check = check


class MissingOutputError(OffblockError):
    """A model or table from an upstream job is missing or incomplete."""


class NoTrainingRowsError(OffblockError):
    """The training set is empty."""


class TooFewRowsError(OffblockError):
    """There are too few rows to populate every cross-validation fold."""


class NotConvergedError(OffblockError):
    """A solver reached its iteration limit without converging."""
