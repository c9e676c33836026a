"""Programme figures for the public, without groups small enough to identify someone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitscope.functions import is_active, norm
from benefitscope.functions.bands import age_group

PROFILE = ["caste_category", "marital_status", "age_group"]
PLACES = ["division", "district"]
#: From the finest level to the coarsest, with the places that each still names.
LEVELS = [("district", PLACES), ("division", PLACES[:1]), ("programme", [])]
WITHHELD = "withheld"


def open_dataset(facts: DataFrame, districts: DataFrame, smallest: int = 10) -> DataFrame:
    """Applicants, active ones and money paid by place and profile, in groups of `smallest` or more.

    Applicants in smaller groups are counted again without their district, and those still in
    small groups without their division. The rest is one row that gives only its size. Every
    applicant counts in one row. All steps after the first work on groups, not on applicants.
    """
    places = districts.select("district_key", F.col("dim_division").alias("division"))
    placed = facts.drop("division").withColumn("district_key", norm("district")).join(places, "district_key", "left")
    groups = placed.withColumn("age_group", age_group("age_at_application")).groupBy(*PLACES, *PROFILE).agg(
        F.count("*").alias("applicants"), F.count_if(is_active()).alias("active"), F.sum(F.col("total_amount_received_rs").cast("bigint")).alias("total_received_rs")
    )
    groups = groups.withColumn("level", F.lit(None).cast("string"))
    for level, named in LEVELS:
        left = F.sum(F.when(F.col("level").isNull(), F.col("applicants"))).over(Window.partitionBy(*named, *PROFILE))
        groups = groups.withColumn("_left", left).withColumn("level", F.coalesce("level", F.when(F.col("_left") >= smallest, F.lit(level))))
    groups = groups.fillna(WITHHELD, "level")

    def shown(column: str) -> F.Column:
        levels = [level for level, named in LEVELS if column in [*named, *PROFILE]]
        return F.when(F.col("level").isin(levels), F.col(column)).alias(column)

    keys = ["level", *PLACES, *PROFILE]
    merged = groups.select("level", *map(shown, [*PLACES, *PROFILE]), "applicants", "active", "total_received_rs").groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["applicants", "active", "total_received_rs"]]
    )
    known = F.col("level") != WITHHELD
    return merged.withColumns({c: F.when(known, F.col(c)) for c in ["active", "total_received_rs"]})
