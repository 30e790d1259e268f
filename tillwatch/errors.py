"""Data and configuration errors that the CLI reports without a stack trace."""


class TillwatchError(Exception):
    """Base class of all expected failures."""


class MissingInputError(TillwatchError, FileNotFoundError):
    """An input file, folder or model doesn't exist."""


class SetupError(TillwatchError):
    """A job's settings or locations are invalid or incompatible."""


class DataError(TillwatchError, ValueError):
    """The data doesn't meet the job's requirements."""


class MaskingLeakError(DataError):
    """A name or an account number was left unmasked."""


class QualityError(DataError):
    """One or more quality checks failed."""
