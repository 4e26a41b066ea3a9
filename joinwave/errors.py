"""Exceptions raised by joinwave."""


class JoinwaveError(Exception):
    """Base class for all joinwave errors."""


class ConfigurationError(JoinwaveError):
    """Required session or job configuration is missing or invalid."""


class WorkflowError(JoinwaveError):
    """A workflow is missing or does not describe valid joins."""


class MissingTableError(JoinwaveError):
    """The requested table was not found."""


class SchemaError(JoinwaveError):
    """A required column is missing or has an unsupported type."""


class MaxRoundsExceededError(JoinwaveError):
    """Key propagation did not converge within the maximum number of rounds."""


class ConcurrentWriteError(JoinwaveError):
    """Another writer published to the same result store first."""
