"""Label predicates and canonical spellings.

The extract writes the same label in several ways ('Active', 'ACTIVE', 'Active  ').
Every comparison here is on the trimmed, lower-cased text, and grouping keys are
reported in one canonical spelling so that case variants form a single group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefitscope import config
from benefitscope.functions.parsing import col_, trimmed


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased text used for every label comparison."""
    return F.lower(trimmed(c))


def is_label(c: str | Column, label: str) -> Column:
    return norm(c) == F.lit(label.lower())


def starts_with(c: str | Column, prefix: str) -> Column:
    return F.startswith(norm(c), F.lit(prefix.lower()))


def canonical(c: str | Column, values: Sequence[str], blank_as_null: bool = False) -> Column:
    """Trimmed text; a value equal to one of `values` ignoring case takes that spelling."""
    n = norm(c)
    out = None
    for v in values:
        out = (F.when if out is None else out.when)(n == F.lit(v.lower()), F.lit(v))
    t = trimmed(c)
    if blank_as_null:
        t = F.when(t != "", t)
    return out.otherwise(t) if out is not None else t


def canonical_column(name: str, blank_as_null: bool = False) -> Column:
    """Canonical spelling of an extract column with a known vocabulary."""
    return canonical(name, config.USUAL_VALUES.get(name, []), blank_as_null)


# Business predicates over raw extract columns. Each is NULL-safe: a NULL label is false.

def is_active(c: str | Column = "application_status") -> Column:
    return F.coalesce(is_label(c, config.STATUS_ACTIVE), F.lit(False))


def is_suspended(c: str | Column = "application_status") -> Column:
    return F.coalesce(starts_with(c, "Suspended"), F.lit(False))


def is_status(label: str, c: str | Column = "application_status") -> Column:
    return F.coalesce(is_label(c, label), F.lit(False))


def is_fraud(c: str | Column = "fraud_type_detected") -> Column:
    """A detected fraud type: anything but None, blank or NULL."""
    return ~F.coalesce(norm(c), F.lit("")).isin("", config.FRAUD_NONE.lower())


def is_ekyc_completed(c: str | Column = "ekyc_status") -> Column:
    return F.coalesce(is_label(c, config.EKYC_COMPLETED), F.lit(False))


def is_dbt_success(c: str | Column = "dbt_transfer_status") -> Column:
    return F.coalesce(is_label(c, config.DBT_SUCCESS), F.lit(False))


def is_dbt_failed(c: str | Column = "dbt_transfer_status") -> Column:
    return F.coalesce(starts_with(c, "Failed"), F.lit(False))


def is_yes(c: str | Column) -> Column:
    return F.coalesce(is_label(c, "Yes"), F.lit(False))


def is_no(c: str | Column) -> Column:
    return F.coalesce(is_label(c, "No"), F.lit(False))


def count_if(pred: Column) -> Column:
    """Rows where the predicate holds, as a bigint (0 on empty input)."""
    return F.count_if(pred).cast("bigint")


def trimmed_key(c: str) -> Column:
    """A grouping key as written, trimmed; NULL stays NULL."""
    return trimmed(col_(c))
