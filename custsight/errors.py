"""Typed failures raised by the jobs instead of returning partial results."""


class CustomerDataError(ValueError):
    """Base class for input problems that stop a job."""


class MissingColumnsError(CustomerDataError):
    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


class InvalidDatesError(CustomerDataError):
    """``path`` holds a parquet table with every offending row."""

    def __init__(self, column, count, path):
        self.column = column
        self.count = count
        self.path = path
        super().__init__(f"{count} rows have a missing or invalid {column}; all of them are in {path}")


class InsufficientDataError(CustomerDataError):
    """Too few rows, classes or months for the requested model."""
