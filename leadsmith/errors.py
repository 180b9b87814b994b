"""Non-retryable exceptions raised by leadsmith jobs."""


class LeadsmithError(Exception):
    """Base class for all leadsmith errors."""


class MissingInputError(LeadsmithError, FileNotFoundError):
    """A table, saved preprocessor or saved model was not found at the expected path."""


class InvalidDataError(LeadsmithError, ValueError):
    """The input data is empty, is missing a required column or contains only one class."""
