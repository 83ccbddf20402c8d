"""Data quality validation that marks every row as valid or rejected without dropping any.

A rule is a boolean column, and a null result counts as a failure. Validation adds a single
rejection reason column, which is null if and only if the row is valid.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import case_when

REJECTION_REASON_COL = "motivo_reprovacao"


def passes_rule(rule: Column) -> Column:
    """Return the rule's result, treating null as false."""
    return F.coalesce(rule, F.lit(False))


def passes_all_rules(rules: Iterable[Column]) -> Column:
    """Return a non-null boolean column that is true where every rule passes."""
    return passes_rule(reduce(operator.and_, rules, F.lit(True)))


def validate_with_all_reasons(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Mark invalid rows with the names of all failed rules, in the given order, separated by '; '."""
    failed_rules = F.concat_ws(
        "; ", *[F.when(~passes_rule(rule), name) for name, rule in rules.items()]
    )
    return validate_rule(df, passes_all_rules(rules.values()), failed_rules)


def validate_with_first_reason(
    df: DataFrame, rule: Column, faults: Mapping[str, Column], otherwise: str
) -> DataFrame:
    """Mark rows that fail ``rule`` with the name of the first matching condition in ``faults``, or ``otherwise``."""
    return validate_rule(
        df,
        rule,
        case_when([(condition, name) for name, condition in faults.items()], otherwise),
    )


def validate_rule(df: DataFrame, rule: Column, reason: Column | str) -> DataFrame:
    """Mark rows that fail ``rule`` with the given rejection reason."""
    return df.withColumn(REJECTION_REASON_COL, F.when(~passes_rule(rule), reason))


def is_valid() -> Column:
    """Return a non-null flag for whether a row passed validation; cast it to int for 1 and 0."""
    return F.col(REJECTION_REASON_COL).isNull()


def approved(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the rejection reason column."""
    return validated_df.filter(is_valid()).drop(REJECTION_REASON_COL)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated_df.filter(~is_valid())
