"""User-facing exceptions whose messages explain how to fix the problem."""


class AirlensError(Exception):
    """Base class for all airlens errors."""


class MissingDataError(AirlensError, FileNotFoundError):
    """A store, table or export was not found at the given path."""


class InvalidExportError(AirlensError, ValueError):
    """An export is invalid and cannot be loaded."""


class InvalidSearchError(AirlensError, ValueError):
    """A search specifies an unsupported pollutant or grain."""


class BrokenStoreError(AirlensError):
    """Stored rows violate a constraint that the reports rely on."""
