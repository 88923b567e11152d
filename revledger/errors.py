"""Exceptions raised when a job cannot safely write its result."""


class LedgerError(Exception):
    """Base class for the library's exceptions."""


class DuplicateKeyError(LedgerError):
    """A key that must be unique has duplicates."""


class OutOfOrderError(LedgerError):
    """A snapshot or batch is older than the stored data that it should be applied to."""


class PublishConflictError(LedgerError):
    """A concurrent run published first, so this result is based on stale data."""
