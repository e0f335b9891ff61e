"""Exceptions that callers may want to handle separately."""


class MissingInputError(FileNotFoundError):
    """A required export directory, file or table does not exist."""


class MissingModelError(FileNotFoundError):
    """A model required for scoring is missing from the model store."""


class ConstraintError(ValueError):
    """Tables violate a column type, primary key or foreign key constraint and were not published."""


class ConcurrentWriteError(RuntimeError):
    """Another job published to the same location first. Nothing was changed, so the job is safe to retry."""
