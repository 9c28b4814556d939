"""Exceptions with actionable messages for operators."""


class MissingInputError(FileNotFoundError):
    """Raised when an input does not exist yet. The message names the upstream job that produces it."""

    def __init__(self, input_name: str, made_by: str):
        super().__init__(f"{input_name} does not exist; it is made by {made_by}")


class SchemaError(ValueError):
    """Raised when a table does not match its definition: a missing column, a type mismatch or a different location."""


class UnfinishedMergeError(RuntimeError):
    """Raised when a table is read while a merge into it is in progress or after one was interrupted."""
