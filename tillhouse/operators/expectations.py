"""Declarative data quality expectations: a violation drops the row, flags it with a warning, or fails the job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.gate import passes_all_rules, passes_rule

WARNING_COL = "aviso"


class Action(Enum):
    """The action to take when a row fails an expectation."""

    DROP = "drop"
    WARN = "warn"
    FAIL = "fail"


@dataclass(frozen=True)
class Expectation:
    """A named row-level SQL condition. A null result counts as a failure."""

    name: str
    condition: str
    action: Action

    def met(self) -> Column:
        return passes_rule(F.expr(self.condition))


def enforce(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Apply expectations to a batch or streaming DataFrame, setting ``aviso`` on rows that fail a WARN expectation."""
    keep_condition = _all_met(expectations, Action.DROP)
    for expectation in expectations:
        if expectation.action is Action.FAIL:
            keep_condition = F.when(expectation.met(), keep_condition).otherwise(
                F.raise_error(f"expectation {expectation.name} failed")
            )
    return df.filter(keep_condition).withColumn(
        WARNING_COL, ~_all_met(expectations, Action.WARN)
    )


def expectation_metrics(expectations: Sequence[Expectation]) -> Column:
    """Build an aggregate array with each expectation's passed and failed counts and the overall dropped count.

    Every expectation is evaluated on every row. Use it with ``observe`` to collect the counts without an extra scan.
    """
    dropped_count = F.count_if(~_all_met(expectations, Action.DROP))
    return F.array(
        *[
            F.struct(
                F.lit(expectation.name).alias("regra"),
                F.lit(expectation.action.value).alias("acao"),
                F.count_if(expectation.met()).alias("aprovadas"),
                F.count_if(~expectation.met()).alias("reprovadas"),
                dropped_count.alias("descartadas"),
            )
            for expectation in expectations
        ]
    )


def _all_met(expectations: Sequence[Expectation], action: Action) -> Column:
    return passes_all_rules(
        expectation.met()
        for expectation in expectations
        if expectation.action is action
    )
