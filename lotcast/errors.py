"""Exceptions raised by jobs."""


class LotcastError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(LotcastError):
    """Raised when a required table, landing directory or saved model does not exist."""


class NoTrainingRowsError(LotcastError):
    """Raised when the input contains no training rows for a model."""


class LoadRejectedError(LotcastError):
    """Raised when a load is not published because it contains far less data than the previous one."""
