"""Exceptions raised for invalid input data and invalid requests."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Python exceptions raised by a failed Spark job or file operation.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class MissingFeedError(FileNotFoundError):
    """Raised when the landing folder contains neither a table nor raw files for a feed."""


class ContractError(ValueError):
    """Raised when input data violates its data contract."""


class MissingColumnsError(ContractError):
    """Raised when input data is missing a required column."""


class UnknownKeyError(LookupError):
    """Raised when a requested crop or municipality is not in the dimension tables."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    missing = sorted(set(required) - {name.lower() for name in columns})
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the required column(s) {', '.join(missing)}"
        )


def summarise_error(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
