"""Named validation rules, evaluated together in one projection."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, when

SEPARATOR = ";"


class Rule(NamedTuple):
    """A named validation rule, violated where ``fails`` is true; null counts as passing."""

    name: str
    fails: Column


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Concatenate the names of a row's failed rules in rule order; return null if all pass."""
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names) or any(
        not name or SEPARATOR in name for name in names
    ):
        raise ValueError(
            f"Rule names must be distinct, non-empty and without ';': {names}"
        )
    violations = concat_ws(SEPARATOR, *(when(rule.fails, rule.name) for rule in rules))
    return nullif(violations, lit(""))
