"""Exceptions for failures that an operator can act on."""


class CohortlineError(Exception):
    """Base class for all errors raised by this package."""


class MissingInputError(CohortlineError):
    """Raised when required files, columns or stored tables are missing."""


class MalformedInputError(CohortlineError):
    """Raised when strictly validated input contains lines that cannot be parsed."""
