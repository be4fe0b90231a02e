"""Exceptions that let schedulers and callers distinguish package errors from Spark errors."""


class ReelrankError(Exception):
    """Base class of the errors raised by this package."""


class ConfigurationError(ReelrankError):
    """The Spark session is missing a setting that a job requires."""


class OutputNotReadyError(ReelrankError):
    """A working directory or result is not ready to be published."""
