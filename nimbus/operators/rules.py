"""Row validation as SQL expressions.

A rule is a named predicate over one column. A NULL input fails every rule,
so each predicate is wrapped in ``coalesce(p, false)``: an unknown verdict
never counts as a pass. Spark's ordering puts NaN above every number, so NaN
passes not-null and lower-bound rules but fails a two-sided range, which is
the behaviour the rules are meant to have.

Predicates are rendered as SQL text and turned into one Column per use, so a
rule set of any size costs one call into the JVM rather than one per node.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(column: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


@dataclass(frozen=True)
class Rule:
    """A named check; ``template`` is SQL with ``{c}`` standing for the column."""

    name: str
    template: str
    column: str

    def raw_sql(self) -> str:
        """The predicate as SQL (NULL where the input is NULL)."""
        return "(" + self.template.replace("{c}", quote(self.column)) + ")"

    def predicate(self) -> Column:
        """True when the rule holds; NULL verdicts become False."""
        return F.expr(f"coalesce({self.raw_sql()}, false)")

    @staticmethod
    def not_null(column: str, name: str | None = None) -> "Rule":
        return Rule(name or column, "{c} IS NOT NULL", column)

    @staticmethod
    def between(column: str, low, high, name: str | None = None) -> "Rule":
        return Rule(name or column, f"{{c}} BETWEEN {low!r} AND {high!r}", column)

    @staticmethod
    def at_least(column: str, low, name: str | None = None) -> "Rule":
        return Rule(name or column, f"{{c}} >= {low!r}", column)

    @staticmethod
    def above(column: str, low, name: str | None = None) -> "Rule":
        return Rule(name or column, f"{{c}} > {low!r}", column)

    @staticmethod
    def one_of(column: str, values: Sequence, name: str | None = None) -> "Rule":
        vals = ", ".join(sql_literal(v) for v in values)
        return Rule(name or column, f"{{c}} IN ({vals})", column)

    @staticmethod
    def custom(name: str, column: str, template: str) -> "Rule":
        return Rule(name, template, column)


def failed_rules_sql(rules: Sequence[Rule]) -> str:
    """SQL for the array of failing rule names, in ascending name order."""
    ordered = sorted(rules, key=lambda r: r.name)
    parts = ", ".join(
        f"CASE WHEN NOT coalesce({r.raw_sql()}, false) THEN {sql_literal(r.name)} END" for r in ordered
    )
    return f"array_compact(array({parts}))"


def all_pass_sql(rules: Sequence[Rule]) -> str:
    """SQL conjunction of the raw predicates; NULL or false means invalid."""
    return " AND ".join(r.raw_sql() for r in rules) if rules else "true"


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of failing rules, in ascending name order."""
    return F.expr(failed_rules_sql(rules))


def all_pass(rules: Sequence[Rule]) -> Column:
    """Conjunction of the raw predicates.

    Filtering on it keeps exactly the rows every guarded predicate accepts,
    and its conjuncts are simple enough for Catalyst to push into the scan.
    """
    return F.expr(all_pass_sql(rules))


def with_failed_rules(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> DataFrame:
    """Append the failing rule names of each row."""
    return df.withColumn(column, failed_rules(rules))


def valid_only(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule. Equivalent to an empty failed-rules array."""
    return df.filter(all_pass(rules))
