"""Helpers that reduce the cost of building and compiling large column expressions."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext. Its arguments must be hashable.

    Building an expression costs several JVM calls per node.
    """

    @cache
    def cached_build(_: SparkContext, *args: Hashable, **kwargs: Hashable) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def isolate_codegen(value: Column) -> Column:
    """Return the same value, generated in a separate method instead of inlined in the whole-stage codegen loop.

    Subexpression elimination extracts an expression that occurs twice in a projection and evaluates it only once.
    The JIT compiles several small methods much sooner than one large one.
    """
    return F.greatest(value, value)
