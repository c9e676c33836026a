"""Column expressions shared by every job: parsing, labels, rates, calendar and bands."""

from benefitscope.functions.arithmetic import int_div, int_mean, pct, ratio, round_half_up, scaled, share, to_crore, to_lakh
from benefitscope.functions.labels import (
    canonical,
    canonical_column,
    count_if,
    is_active,
    is_dbt_failed,
    is_dbt_success,
    is_ekyc_completed,
    is_fraud,
    is_label,
    is_no,
    is_status,
    is_suspended,
    is_yes,
    norm,
    starts_with,
)
from benefitscope.functions.parsing import (
    blank_to_null,
    date_text,
    decimal_text,
    int_text,
    is_bad_number,
    iso_date_text,
    known_date,
    percent_text,
    trimmed,
    utc_date,
    whole_number_text,
)

__all__ = [
    "blank_to_null", "canonical", "canonical_column", "count_if", "date_text", "decimal_text",
     "int_div", "int_mean", "int_text", "is_active",
    "is_bad_number", "is_dbt_failed", "is_dbt_success", "is_ekyc_completed", "is_fraud", "is_label", "is_no",
    "is_status", "is_suspended", "is_yes", "iso_date_text", "known_date", "norm", "pct",
    "percent_text", "ratio", "round_half_up", "scaled", "share", "starts_with",
    "to_crore", "to_lakh", "trimmed", "utc_date", "whole_number_text",
]
