"""Exceptions raised by the library."""


class SyncError(Exception):
    """A request could not be completed."""


class InvalidRequest(SyncError, ValueError):
    """A schema, name, value or option is invalid for the target table."""


class TableNotFound(SyncError):
    """The named table does not exist."""


class TableExists(SyncError):
    """A table with the requested name already exists."""


class KeyConflict(SyncError):
    """The proposed key has null or duplicate values."""


class SwitchFailed(SyncError):
    """The new data was fully written, but the table swap failed. No data is lost."""


def explain(error: Exception) -> str:
    """Format an error as one line, without the query plan or JVM stack trace that Spark appends."""
    return f"{type(error).__name__}: " + str(error).strip().partition("\n")[0]
