"""Exceptions for actionable job failures."""


class AirshedError(Exception):
    """Base class for all airshed errors."""


class NotFound(AirshedError):
    """The requested table, output, model or version does not exist."""


class NoDataError(AirshedError):
    """A job received no input rows."""


class InvalidDataError(AirshedError):
    """The input contains values that a job cannot process."""


class WriteConflictError(AirshedError):
    """Another writer committed to the same table first."""


class ModelTooLargeError(AirshedError):
    """The requested models exceed the size limit for broadcasting to executors."""
