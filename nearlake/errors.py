"""Exceptions and warnings raised by nearlake jobs."""


class NearlakeError(Exception):
    """Base class for all nearlake errors."""


class InvalidOptionError(NearlakeError, ValueError):
    """An option is out of range."""


class OutputExistsError(NearlakeError, FileExistsError):
    """The job would overwrite published output."""


class CheckFailed(NearlakeError):
    """The data violates a constraint that the job relies on."""


class ArtifactMismatchError(NearlakeError):
    """A stored index, codebook or model does not match the one the job expects."""


class BroadcastTooLargeError(NearlakeError):
    """A broadcast table exceeds its size limit."""


class ConvergenceWarning(UserWarning):
    """Training reached its iteration limit before the centroids converged."""


class IndexCapacityWarning(UserWarning):
    """A corpus needs more leaf clusters than one index supports, so searches scan more postings."""


def require_positive(**options: int) -> None:
    """Raise `InvalidOptionError` for the first option that is zero or negative."""
    for name, value in options.items():
        if value <= 0:
            raise InvalidOptionError(f"{name} must be positive, got {value}")
