"""Exceptions that jobs raise to their callers."""


class RainshedError(Exception):
    """Base class for all rainshed errors."""


class MissingInputError(RainshedError, FileNotFoundError):
    """A required file, folder, table or table version does not exist."""


class EmptyInputError(RainshedError, ValueError):
    """An input exists but has no data to process, which indicates an upstream failure."""


class UnreadableInputError(RainshedError, ValueError):
    """An input that must be read in full is partly unreadable."""


class InvalidStatementError(RainshedError, ValueError):
    """An analyst's SQL statement cannot be parsed or resolved against the tables."""


class WriteConflictError(RainshedError):
    """A write would overwrite data owned by another writer."""
