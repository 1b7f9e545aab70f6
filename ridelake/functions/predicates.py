"""Declarative filters turned into Spark ``Column`` predicates.

Two forms are supported:

* Filter specifications (quality checks): a mapping of column to condition.
  A scalar means equality, ``None`` means ``= NULL`` (which matches nothing),
  and a mapping holds any of ``gte``, ``gt``, ``lt``, ``lte``. Entries are ANDed;
  an empty specification matches every row. Values are converted to the
  column's type; a date given for a timestamp column means midnight UTC.
* Load filters: a free SQL predicate ANDed with key equalities whose values are
  literals or SQL expressions.

Predicates are always built as ``Column`` trees, never by pasting text, so a
free predicate's ``OR`` stays inside its own parentheses and values can never
change the shape of a query.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.parsing import parse_utc_timestamp

# Comparison operators accepted inside a condition mapping.
COMPARISONS = {
    "gte": lambda c, v: c >= v,
    "gt": lambda c, v: c > v,
    "lt": lambda c, v: c < v,
    "lte": lambda c, v: c <= v,
}


class FilterSpecError(ValueError):
    """A filter specification names an unknown column or operator."""


def parse_spec(spec: str | Mapping[str, Any] | None) -> dict[str, Any]:
    """A specification given as JSON text, a mapping or nothing (= match all)."""
    if spec is None:
        return {}
    if isinstance(spec, str):
        spec = json.loads(spec) if spec.strip() else {}
    if not isinstance(spec, Mapping):
        raise FilterSpecError(f"a filter specification must be an object, got {type(spec).__name__}")
    return dict(spec)


def typed_literal(value: Any, data_type: T.DataType) -> Column:
    """A literal converted to ``data_type``; dates and times given as text are read as UTC."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.TimestampType) and isinstance(value, str):
        parsed = parse_utc_timestamp(F.lit(value))
        return F.when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.lit(f"not a UTC time: {value!r}")).cast(data_type))
    return F.lit(value).cast(data_type)


def spec_predicate(df: DataFrame, spec: str | Mapping[str, Any] | None) -> Column:
    """The predicate of a filter specification over the columns of ``df``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    terms: list[Column] = []
    for name, condition in parse_spec(spec).items():
        if name not in fields:
            raise FilterSpecError(f"unknown column {name!r}")
        column, data_type = F.col(name), fields[name]
        if isinstance(condition, Mapping):
            if not condition:
                raise FilterSpecError(f"empty condition for column {name!r}")
            for op, value in condition.items():
                if op not in COMPARISONS:
                    raise FilterSpecError(f"unknown operator {op!r} for column {name!r}")
                terms.append(COMPARISONS[op](column, typed_literal(value, data_type)))
        else:
            # A scalar is an equality; None compares as '= NULL' and so matches nothing.
            terms.append(column == typed_literal(condition, data_type))
    predicate = F.lit(True)
    for term in terms:
        predicate = predicate & term
    return predicate


def load_filter(free_predicate: str | None = None,
                key_values: Mapping[str, Any] | None = None) -> Column:
    """``(free_predicate) AND key1 = v1 AND ...``.

    A key value given as ``str`` is a SQL expression (``"cast('2025-03-10' as date)"``);
    any other value is a literal; a ``Column`` is used as is.
    """
    predicate = F.expr(free_predicate) if free_predicate and free_predicate.strip() else F.lit(True)
    for name, value in (key_values or {}).items():
        if isinstance(value, Column):
            rhs = value
        elif isinstance(value, str):
            rhs = F.expr(value)
        else:
            rhs = F.lit(value)
        predicate = predicate & (F.col(name) == rhs)
    return predicate
