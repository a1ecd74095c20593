"""Exceptions raised when a job fails data quality or data model validation."""


class DataQualityError(RuntimeError):
    """Base class for validation failures that prevent a table from being published."""


class GrainError(DataQualityError):
    """Raised when a table has duplicate keys at its declared grain."""


class ParityError(DataQualityError):
    """Raised when a step that must preserve rows adds, drops or modifies them."""


class CertaintyError(DataQualityError):
    """Raised when a KPI view does not declare a certainty level for its metrics."""
