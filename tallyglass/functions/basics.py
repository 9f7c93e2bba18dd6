"""Shared helpers for building column expressions."""

import functools
import json
from collections.abc import Callable
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    from_json,
    lit,
    nullif,
    transform,
)

P = ParamSpec("P")
R = TypeVar("R")


def built_once(builder: Callable[P, R]) -> Callable[P, R]:
    """Memoize an expression builder that takes plain, hashable arguments.

    Each expression node costs several JVM calls, so building a large expression can take longer
    than running a small job. Expressions are JVM objects, so they are cached per SparkContext.
    """

    @functools.lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args: P.args, **kwargs: P.kwargs) -> R:
        return builder(*args, **kwargs)

    @functools.wraps(builder)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        return build_cached(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal, sending all elements to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half up to one decimal, or null if `total` is 0.

    Rounding uses integer arithmetic because doubles cannot reliably detect exact ties.
    """
    tenths = call_function("div", part * 2000 + total, nullif(total * 2, lit(0)))
    return tenths / 10.0
