"""Exceptions that abort a job before it can corrupt published data."""


class YearbookError(ValueError):
    """Base class for all exceptions defined by this library."""


class EmptyInputError(YearbookError):
    """Raised when there is no data to publish."""


class MissingColumnsError(YearbookError):
    """Raised when a DataFrame is missing columns required by its destination."""


class IntegrityError(YearbookError):
    """Raised when written data fails validation before it is published."""


class UnsafeLocationError(YearbookError):
    """Raised when using a folder would put other data or the job at risk."""


class ConvergenceError(YearbookError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
