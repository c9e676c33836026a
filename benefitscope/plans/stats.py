"""Exploratory statistics: the numbers behind the programme's charts, as tables.

Rates here are unrounded doubles (100 x share). Crosstabs are conditional counts in
one grouped aggregate with fixed output columns, so an empty cell is 0 and the schema
does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitscope import config
from benefitscope.functions import (
    canonical_column,
    count_if,
    is_fraud,
    is_label,
    is_status,
    norm,
    share,
    trimmed,
)
from benefitscope.operators.distribution import box_stats, centred_rolling_mean, histogram, pairwise_correlation
from benefitscope.plans import common as c


def age_histogram(applicants: DataFrame, bins: int = 22) -> DataFrame:
    """Equal-width histogram of age with the mean age on every row."""
    h = histogram(applicants.select(c.age().alias("age")), "age", bins)
    return h.select("bin", "lower_edge", "upper_edge", "count", F.col("mean").alias("mean_age"))


def age_boxplot_by_status(applicants: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outliers of age per application status."""
    df = applicants.select(canonical_column("application_status").alias("application_status"), c.age().alias("age"))
    b = box_stats(df, "age", ["application_status"])
    return b.select(
        "application_status",
        F.col("n").cast("bigint").alias("n"),
        F.col("q1").cast("double").alias("q1"),
        F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"),
        F.col("lower_whisker").cast("int").alias("lower_whisker"),
        F.col("upper_whisker").cast("int").alias("upper_whisker"),
        "outliers",
    )


def income_histogram_by_area(applicants: DataFrame, bins: int = 30) -> DataFrame:
    """Income histogram per area, each area with its own bounds."""
    df = applicants.select(canonical_column("area_type").alias("area_type"), c.income().alias("income"))
    h = histogram(df, "income", bins, ["area_type"])
    return h.select("area_type", "bin", "lower_edge", "upper_edge", "count", F.col("n").cast("bigint").alias("group_size"))


def _status_counts() -> list[F.Column]:
    return [
        count_if(is_status(config.STATUS_ACTIVE)).alias("active"),
        count_if(is_status(config.STATUS_SUSP_INELIGIBLE)).alias("suspended_ineligible"),
        count_if(is_status(config.STATUS_SUSP_PENDING)).alias("suspended_pending"),
        count_if(is_status(config.STATUS_PENDING_APPROVAL)).alias("pending_approval"),
    ]


def ration_status_crosstab(applicants: DataFrame) -> DataFrame:
    """Counts by ration card (three fixed rows) and status, zero-filled."""
    cards = applicants.sparkSession.createDataFrame(
        [(name, i + 1) for i, name in enumerate(config.RATION_CARDS)], "ration_card_type string, row_order int"
    )
    known = applicants.where(norm("ration_card_type").isin(*[x.lower() for x in config.RATION_CARDS]))
    per = known.groupBy(canonical_column("ration_card_type").alias("ration_card_type")).agg(
        *_status_counts(), c.n().alias("total")
    )
    j = cards.join(per, "ration_card_type", "left")
    counts = ["active", "suspended_ineligible", "suspended_pending", "pending_approval", "total"]
    return j.select(
        "ration_card_type", "row_order", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in counts]
    ).orderBy("row_order")


def top_suspension_reasons(applicants: DataFrame, k: int = 8, label_chars: int = 40) -> DataFrame:
    """The k most frequent non-missing reasons among suspended applicants."""
    reason = norm("suspension_rejection_reason")
    per = (
        applicants.where(c.is_suspended_col() & (reason != ""))
        .groupBy(reason.alias("reason"))
        .agg(c.n().alias("count"))
        .orderBy(F.desc("count"), "reason")
        .limit(k)
    )
    pos = F.row_number().over(Window.orderBy(F.desc("count"), "reason")).cast("int")
    return per.select(
        pos.alias("position"),
        "reason",
        F.substring("reason", 1, label_chars).alias("label"),
        "count",
    ).withColumn("is_largest", F.col("position") == 1)


def division_rates(applicants: DataFrame) -> DataFrame:
    """Active, eKYC and DBT rates per division, lowest active rate first."""
    per = applicants.groupBy(trimmed("division").alias("division")).agg(
        c.n().alias("n"), c.active_n().alias("_a"), c.ekyc_n().alias("_e"), c.dbt_n().alias("_d")
    )
    return per.select(
        "division",
        "n",
        share("_a", "n").alias("active_rate"),
        share("_e", "n").alias("ekyc_rate"),
        share("_d", "n").alias("dbt_rate"),
    ).orderBy("active_rate", F.asc_nulls_first("division"))


def fraud_channel_crosstab(applicants: DataFrame) -> DataFrame:
    """Detected fraud counts by application channel and fraud type."""
    male = F.coalesce(is_label("fraud_type_detected", config.FRAUD_MALE), F.lit(False))
    govt = F.coalesce(is_label("fraud_type_detected", config.FRAUD_GOVT), F.lit(False))
    return (
        applicants.where(is_fraud())
        .groupBy(canonical_column("application_mode").alias("application_mode"))
        .agg(
            count_if(male).alias("male_registrant"),
            count_if(govt).alias("govt_employee_in_family"),
            count_if(~male & ~govt).alias("other_fraud"),
        )
    )


def channel_rates(applicants: DataFrame) -> DataFrame:
    """Totals, fraud and suspension counts and rates per channel, highest fraud rate first."""
    per = applicants.groupBy(canonical_column("application_mode").alias("application_mode")).agg(
        c.n().alias("total"), c.fraud_n().alias("fraud"), c.suspended_n().alias("suspended")
    )
    return per.select(
        "application_mode",
        "total",
        "fraud",
        "suspended",
        share("fraud", "total").alias("fraud_rate"),
        share("suspended", "total").alias("suspension_rate"),
    ).orderBy(F.desc("fraud_rate"), F.asc_nulls_first("application_mode"))


def caste_active_rates(applicants: DataFrame, threshold: float = 74) -> DataFrame:
    """Active rate per caste category, flagged below a benchmark."""
    per = applicants.groupBy(trimmed("caste_category").alias("caste_category")).agg(
        c.n().alias("total"), c.active_n().alias("active"), c.mean(c.income()).alias("mean_income")
    )
    rate = share("active", "total")
    return per.select("caste_category", "total", "active", "mean_income", rate.alias("active_rate")).withColumn(
        "below_threshold", F.col("active_rate") < F.lit(float(threshold))
    )


def marital_status_crosstab(applicants: DataFrame) -> DataFrame:
    """Counts by marital status and status, with short labels, by ascending row total."""
    per = applicants.groupBy(trimmed("marital_status").alias("marital_status")).agg(
        *_status_counts(), c.n().alias("row_total")
    )
    label = F.trim(F.substring_index("marital_status", "(", 1))
    return per.select(
        "marital_status",
        label.alias("label"),
        "active",
        "suspended_ineligible",
        "suspended_pending",
        "pending_approval",
        "row_total",
    ).orderBy("row_total", F.asc_nulls_first("marital_status"))


def bank_dbt_rates(applicants: DataFrame, min_n: int = 500, threshold: float = 85) -> DataFrame:
    """DBT success and link-gap rates per bank over active applicants, for banks above min_n."""
    per = (
        applicants.where(c.is_active_col())
        .groupBy(trimmed("bank_name").alias("bank_name"))
        .agg(c.n().alias("n"), c.dbt_n().alias("_ok"), c.not_linked_n().alias("_gap"))
        .where(F.col("n") > min_n)
    )
    return per.select(
        "bank_name",
        "n",
        share("_ok", "n").alias("dbt_rate"),
        share("_gap", "n").alias("link_gap_rate"),
    ).withColumn("below_threshold", F.col("dbt_rate") < F.lit(float(threshold)))


def ekyc_area_crosstab(applicants: DataFrame) -> DataFrame:
    """Counts by area and eKYC state; any other state (NULL included) in other_status."""
    states = [
        (config.EKYC_COMPLETED, "completed"),
        (config.EKYC_PENDING, "pending"),
        (config.EKYC_FAILED, "failed_expired"),
        (config.EKYC_NOT_STARTED, "not_started"),
    ]
    known = norm("ekyc_status").isin(*[s.lower() for s, _ in states])
    return applicants.groupBy(canonical_column("area_type").alias("area_type")).agg(
        *[count_if(F.coalesce(is_label("ekyc_status", s), F.lit(False))).alias(name) for s, name in states],
        count_if(~F.coalesce(known, F.lit(False))).alias("other_status"),
    )


def installment_series(installments: DataFrame) -> DataFrame:
    """Installment timeline: recipients in lakh, double-payment and milestone flags."""
    return installments.select(
        "installment_no",
        "credit_date",
        (F.col("beneficiaries_paid").cast("double") / config.LAKH).alias("recipients_lakh"),
        (F.col("amount_per_beneficiary_rs") == 3000).alias("is_double_payment"),
        "cumulative_disbursed_cr_rs",
        F.col("installment_no").isin(*config.MILESTONE_INSTALLMENTS).alias("is_milestone"),
    ).orderBy("installment_no")


def daily_applications(applicants: DataFrame, half_width: int = 3, phase_one_end: str = config.PHASE_ONE_END) -> DataFrame:
    """Daily application counts with a centred rolling mean (rows, not days) and the phase.

    The rolling window runs over one row per calendar day with applicants, a series
    bounded by the programme's date span, not by the number of applicants.
    """
    d = c.application_date()
    per = applicants.where(d.isNotNull()).groupBy(d.alias("application_date")).agg(c.n().alias("applications"))
    return per.select(
        "application_date",
        "applications",
        centred_rolling_mean(per, "application_date", "applications", half_width).alias("rolling_mean_7"),
        F.when(F.col("application_date") <= F.to_date(F.lit(phase_one_end)), F.lit(1)).otherwise(F.lit(2)).alias("phase"),
    ).orderBy("application_date")


def correlation_matrix(applicants: DataFrame) -> DataFrame:
    """Pearson correlation of the five numeric fields, the ten pairs below the diagonal."""
    variables = [
        ("age", c.age()),
        ("income", c.income()),
        ("benefit", c.benefit()),
        ("installments", c.installments()),
        ("amount", c.amount()),
    ]
    return pairwise_correlation(applicants, variables)


def headline_kpis(applicants: DataFrame) -> DataFrame:
    """One row of headline figures."""
    row = applicants.agg(
        c.n().alias("applicants"),
        c.active_n().alias("_a"),
        c.suspended_n().alias("_s"),
        c.ekyc_n().alias("_e"),
        c.dbt_n().alias("_d"),
        c.grievance_n().alias("grievances"),
        c.total_amount().alias("_amt"),
    )
    return row.select(
        "applicants",
        share("_a", "applicants").alias("active_rate"),
        share("_s", "applicants").alias("suspension_rate"),
        share("_e", "applicants").alias("ekyc_rate"),
        share("_d", "applicants").alias("dbt_rate"),
        "grievances",
        (F.col("_amt").cast("double") / config.CRORE).alias("crore_paid"),
    )
