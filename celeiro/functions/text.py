"""Text normalisation: null tokens, whitespace, accents, quotes and markup."""

from __future__ import annotations

import functools
import operator
import re
import unicodedata
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str

# Strings that represent null in the feeds, in addition to the empty string.
NULL_TOKENS = ("NA", "N/A", "nan", "NaN", "NULL", "null")

# Text that sorts within these ranges cannot be empty or start with whitespace.
_PLAIN_RANGES = (("0", "N"), ("O", "n"))

# Spark has no Unicode normalisation function, but it ships ICU for its collations.
_NORMALISER_CLASS = "com.ibm.icu.text.Normalizer"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _cache_by_column_name(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache an expression builder's result when it is called with a column name.

    Every load applies these expressions to dozens of columns, and building each one takes dozens of JVM calls.
    """

    @functools.cache
    def build_cached(context: SparkContext, *args: object) -> Column:
        return build(*args)

    @functools.wraps(build)
    def wrapper(text: ColumnOrName, *args: object) -> Column:
        if isinstance(text, str):
            # A Column is bound to the JVM that created it, so the SparkContext is part of the cache key.
            return build_cached(get_active_spark_context(), text, *args)
        return build(text, *args)

    return wrapper


@_cache_by_column_name
def has_value(text: ColumnOrName, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Check that the trimmed text is neither empty nor one of ``tokens``."""
    text = as_column(text)
    is_null_token = text.rlike(
        rf"(?U)\A\s*+(?:{'|'.join(map(re.escape, tokens))})?\s*\z"
    )
    # Fast path: most values sort within a range containing no null token, so two comparisons avoid the regex.
    range_checks = [
        text.between(*bounds)
        for bounds in _PLAIN_RANGES
        if not any(bounds[0] <= token <= bounds[1] for token in tokens)
    ]
    return functools.reduce(operator.or_, [*range_checks, ~is_null_token])


@_cache_by_column_name
def value_of(text: ColumnOrName, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace blank strings and null tokens with null, leaving other values unchanged."""
    text = as_column(text)
    return F.when(has_value(text, tokens), text)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def trimmed_value(text: ColumnOrName) -> Column:
    return trimmed(value_of(text))


def folded(text: ColumnOrName) -> Column:
    """Normalise text by applying NFKD decomposition, removing combining marks, lowercasing and trimming.

    Catalyst cannot push predicates down past ``java_method``, so filter first and normalise only distinct
    values where possible.
    """
    text = as_column(text)
    decomposed = F.java_method(
        F.lit(_get_normaliser_class(get_active_spark_context())),
        F.lit("decompose"),
        text,
        F.lit(True),
    )
    return F.when(
        text.isNotNull(), trimmed(F.lower(F.regexp_replace(decomposed, r"\p{Mn}+", "")))
    )


@functools.cache
def _get_normaliser_class(context: SparkContext) -> str:
    try:
        getattr(context._jvm, _NORMALISER_CLASS).decompose("", True)
    except (Py4JError, TypeError) as error:
        raise RuntimeError(
            f"folding accents needs {_NORMALISER_CLASS}, which this build of Spark lacks"
        ) from error
    return _NORMALISER_CLASS


def normalise_literal(text: str) -> str:
    """Normalise a driver-side string, such as a header or configured crop name, in the same way as ``folded``."""
    decomposed = unicodedata.normalize("NFKD", text)
    return (
        "".join(char for char in decomposed if unicodedata.category(char) != "Mn")
        .lower()
        .strip()
    )


def strip_quotes(text: ColumnOrName) -> Column:
    """Remove one pair of enclosing quotes. The opening and closing quote characters need not match."""
    return F.regexp_replace(text, r"""(?s)\A['"](.*)['"]\z""", "$1")


def scrubbed(text: ColumnOrName) -> Column:
    """Clean up web form artefacts: strip enclosing quotes and short tags, and unescape apostrophes."""
    text = as_column(text)
    without_tags = F.regexp_replace(strip_quotes(trimmed(text)), r"<[^>]{0,30}>", "")
    unescaped = F.regexp_replace(without_tags, r"(?<!\\)\\++(?=')", "")
    is_clean = text.rlike(r"""(?U)\A(?![\s'"])[^<\\]++(?<!\s)\z""")
    return F.when(is_clean, text).otherwise(F.nullif(trimmed(unescaped), F.lit("")))


def apply_corrections(text: ColumnOrName, corrections: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``corrections`` (case-sensitive), leaving others unchanged."""
    correction_map = F.create_map(
        *(F.lit(value) for pair in corrections.items() for value in pair)
    )
    return F.coalesce(F.try_element_at(correction_map, as_column(text)), text)


def split_alternate_name(text: ColumnOrName) -> tuple[Column, Column]:
    """Split ``name / alternate`` into two columns; the second is null when absent or empty."""
    parts = F.transform(
        F.split(text, "/", 2), lambda part: trimmed(strip_quotes(trimmed(part)))
    )
    return F.get(parts, 0), F.nullif(F.get(parts, 1), F.lit(""))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    return F.upper(text).contains(substring.upper())
