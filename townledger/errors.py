"""Exceptions raised when a job cannot publish or serve data."""


class WarehouseError(Exception):
    """Base class for this package's exceptions."""


class EmptySourceError(WarehouseError):
    """A source returned no rows. Prevents overwriting a valid table with an empty one."""


class RejectedRowsError(WarehouseError):
    """A strict run found values that a non-strict run would have quarantined.

    All rejected values are stored in the Parquet table at ``path``.
    """

    def __init__(self, message: str, path: str):
        super().__init__(message)
        self.path = path


class QualityError(WarehouseError):
    """A table failed a data quality check required for publication."""


class UnknownTableError(WarehouseError):
    """The requested table is not published or is not allowed for this operation."""
