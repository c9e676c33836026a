"""Large-scale monitoring: approximate counts and quantiles, identity clusters and the
reconciliation of reported district figures with observed applicants."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitscope import config
from benefitscope.functions import int_text, norm, pct, trimmed
from benefitscope.operators.components import connected_components
from benefitscope.plans import common as c

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_distinct_applicants_by_district(extract: DataFrame, lookup: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct applicants per district.

    At rsd 0.01 the standard error is 1%, so the 5% bound holds far out in the tail; the
    sketch is a fixed-size buffer per district merged map-side, so repeated lines and
    the hot district cost nothing extra.
    """
    keyed = c.known_district(extract.where(F.col("beneficiary_id").isNotNull()), lookup.select("district_key", "dim_district"), "left")
    return keyed.groupBy(F.coalesce(F.col("dim_district"), trimmed("district")).alias("district")).agg(
        F.approx_count_distinct("beneficiary_id", rsd).cast("bigint").alias("approx_applicants")
    )


def approx_income_quantiles_by_division(applicants: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate income deciles and quartiles per division (rank error about 1/accuracy)."""
    inc = c.income()
    per = (
        applicants.where(inc.isNotNull())
        .groupBy(trimmed("division").alias("division"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(inc, QUANTILES, accuracy).alias("_q"),
        )
    )
    return per.select(
        "division",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("_q").alias("approx_income"))),
        "n",
    ).select("division", F.col("p").cast("double").alias("p"), "n", F.col("approx_income").cast("int").alias("approx_income"))


def identity_links(applicants: DataFrame) -> DataFrame:
    """(beneficiary_id, group key) rows for the two ways applicants can share an identity."""

    def present(col: str) -> F.Column:
        t = trimmed(col)
        return t.isNotNull() & (t != "")

    def group(kind: str, given: list[str], *values: F.Column) -> F.Column:
        known = reduce(and_, map(present, given))
        return F.when(known, F.concat_ws("\u0001", F.lit(kind), *values))

    person = ["aadhaar_number_masked", "birth_year_approx", "bank_account_masked"]
    by_person = group("P", person, *map(trimmed, person))
    by_account = group("A", ["bank_account_masked", "ifsc_code", "district"], trimmed("bank_account_masked"), norm("ifsc_code"), norm("district"))
    return applicants.select("beneficiary_id", F.explode(F.array(by_person, by_account)).alias("grp")).where("grp IS NOT NULL")


def duplicate_identity_clusters(applicants: DataFrame) -> DataFrame:
    """Applicants in clusters of two or more linked applicants, with cluster id and size."""
    links = identity_links(applicants)
    shared = links.groupBy("grp").agg(F.count(F.lit(1)).alias("_m")).where("_m > 1").select("grp")
    # Few applicants share a group. Kept apart, they are found once and not for each step below.
    linked = links.join(shared, "grp", "left_semi").checkpoint()
    labels = connected_components(linked, node="beneficiary_id", group="grp")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("node").alias("beneficiary_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint"))
    )


def duplicate_identity_report(applicants: DataFrame, district_names: DataFrame) -> DataFrame:
    """One row per cluster of linked applicants, to size suspected duplicate registrations.

    Districts take the spelling of `district_names`; unknown ones are in upper case.
    """
    clusters = duplicate_identity_clusters(applicants).select("beneficiary_id", "cluster_id")
    spelling = district_names.select("district_key", F.col("dim_district").alias("_known"))
    members = applicants.withColumn("district_key", norm("district")).join(spelling, "district_key", "left").join(clusters, "beneficiary_id")
    district = F.when(F.col("district_key") != "", F.coalesce("_known", F.upper(trimmed("district"))))
    return members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.array_sort(F.collect_set(district)).alias("districts"),
        c.active_n().cast("bigint").alias("active"),
        c.suspended_n().cast("bigint").alias("suspended"),
        c.status_n(config.STATUS_PENDING_APPROVAL).cast("bigint").alias("pending_approval"),
        F.coalesce(F.sum(int_text("total_amount_received_rs", "bigint")), F.lit(0)).cast("bigint").alias("total_received_rs"),
    )


def district_reported_vs_observed(applicants: DataFrame, districts: DataFrame) -> DataFrame:
    """Each district's reported totals against the applicants observed in the extract."""
    observed = (
        applicants.groupBy(norm("district").alias("district_key"))
        .agg(c.n().alias("observed_applications"), c.active_n().alias("observed_active"))
    )
    dims = districts.select(
        trimmed("district").alias("district"),
        norm("district").alias("district_key"),
        int_text("total_applications").alias("reported_applications"),
        int_text("active").alias("reported_active"),
    )
    j = dims.join(observed, "district_key", "left")
    obs_n = F.coalesce(F.col("observed_applications"), F.lit(0)).cast("bigint")
    obs_a = F.coalesce(F.col("observed_active"), F.lit(0)).cast("bigint")
    return j.select(
        "district",
        "reported_applications",
        obs_n.alias("observed_applications"),
        (obs_n - F.col("reported_applications")).cast("bigint").alias("application_gap"),
        "reported_active",
        obs_a.alias("observed_active"),
        pct("reported_active", "reported_applications", 2).alias("reported_active_rate_pct"),
        pct(obs_a, obs_n, 2).alias("observed_active_rate_pct"),
    )
