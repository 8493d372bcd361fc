"""Exceptions raised by tarnhouse jobs."""


class TarnhouseError(Exception):
    """Base class for all tarnhouse errors."""


class CheckFailed(TarnhouseError):
    """A data quality check failed. The message includes the expected and actual values."""


class SchemaMismatch(TarnhouseError):
    """Input rows or columns don't match the table's declared schema. Nothing was written."""


class UnsafeWrite(TarnhouseError):
    """A write was rejected because it could lose or duplicate data. Nothing was written."""


class UnknownVersion(TarnhouseError):
    """The requested version of a versioned table does not exist."""
