"""Exceptions for expected job failures, with user-facing messages."""


class HeedwiseError(Exception):
    """Base class for this package's exceptions."""


class ConfigError(HeedwiseError):
    """A setting is missing, unknown or out of range."""


class InputError(HeedwiseError):
    """An input is missing, empty or malformed."""


class NoFilesError(InputError):
    """A source exists but contains no files to read."""


class ReplyError(HeedwiseError):
    """The text service returned an unusable reply and the job is configured to fail on errors."""


class ConvergenceError(HeedwiseError):
    """An iterative fit did not converge within its tolerance."""
