"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    split,
    transform,
    translate,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression inside a lambda for every array element, which would take
    quadratic time on long texts.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """Split text on the separator regex and drop empty strings. Null text gives an empty array."""
    return array_remove(split(or_empty(text), separators), "")
