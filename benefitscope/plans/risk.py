"""Risk of suspension, estimated from what applicants declared."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitscope import config
from benefitscope.functions import blank_to_null, int_text, is_active, is_label, is_suspended, norm

#: Declared fields whose usual values become features.
DECLARED = [
    "application_mode", "area_type", "declared_gender", "marital_status", "caste_category", "ration_card_type", "family_member_govt_employee",
    "income_tax_payer_in_family", "also_on_farmer_scheme", "declaration_submitted", "aadhaar_bank_linked_npci",
]
FOLDS = 5


def declared_features() -> dict[str, Column]:
    """0 or 1 for each usual value of a declared field, and age and income in units near 1; missing ones are 0."""
    flags = {
        f"{field}_{i}": F.coalesce(is_label(field, value), F.lit(False)).cast("double")
        for field in DECLARED
        for i, value in enumerate(config.USUAL_VALUES[field])
    }
    scaled = lambda c, low, high: F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), int_text(c))) / F.lit(float(high)), F.lit(0.0))
    return flags | {
        "age": scaled("age_at_application", config.MIN_AGE, config.MAX_AGE),
        "income": scaled("annual_family_income_rs", config.MIN_INCOME, config.MAX_INCOME),
    }


def labelled_applicants(applicants: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Active and suspended applicants with their declared features, fold, and how others on the same account fare.

    The features are one vector, put together once for all regressions. `others` has, for each fold,
    the active and the suspended applicants of that fold on the account. Only accounts with several
    applicants are joined, from one row each.
    """
    features = declared_features()
    account = F.struct(norm(blank_to_null("bank_account_masked")).alias("number"), norm(blank_to_null("ifsc_code")).alias("branch"))
    rows = applicants.where(is_active() | is_suspended()).select(
        "beneficiary_id", is_suspended().cast("double").alias("label"), F.pmod(F.xxhash64("beneficiary_id"), F.lit(folds)).cast("int").alias("fold"),
        account.alias("account"), *[c.alias(name) for name, c in features.items()],
    )
    rows = VectorAssembler(inputCols=[*features], outputCol="declared").transform(rows).drop(*features)
    count = lambda k, label: F.count_if((F.col("fold") == k) & (F.col("label") == label)).cast("double")
    per_fold = F.array(*[F.struct(count(k, 0.0).alias("active"), count(k, 1.0).alias("suspended")) for k in range(folds)])
    shared = rows.where("account.number IS NOT NULL AND account.branch IS NOT NULL").groupBy("account").agg(per_fold.alias("others"), F.count("*").alias("n"))
    return rows.join(shared.where("n > 1").drop("n"), "account", "left").drop("account")


def _without(labelled: DataFrame, fold: int, folds: int) -> DataFrame:
    """Rows with a feature vector that draws on no status of `fold`, nor on any of the row's own fold."""

    def known(status: str) -> Column:
        usable = [F.when(F.col("fold") != k, F.get("others", F.lit(k))[status]) for k in range(folds) if k != fold]
        return F.log1p(sum((F.coalesce(n, F.lit(0.0)) for n in usable), F.lit(0.0)))

    counted = labelled.withColumns({"active_others": known("active"), "suspended_others": known("suspended")})
    return VectorAssembler(inputCols=["declared", "active_others", "suspended_others"], outputCol="features").transform(counted)


def suspension_risk(labelled: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(beneficiary_id, suspension_risk): each fold is scored by a logistic regression over the other folds.

    The penalty drops features that say little. `labelled` should be a written table, as each regression reads it several times. With no other
    fold to learn from, the risk is 0.5.
    """
    sizes = {r["fold"]: r["count"] for r in labelled.groupBy("fold").count().collect()}  # one row per fold
    scored = []
    for fold in sorted(sizes):
        own = labelled.where(F.col("fold") == fold)
        if len(sizes) == 1:
            scored.append(own.select("beneficiary_id", F.lit(0.5).alias("suspension_risk")))
            continue
        rows = _without(labelled, fold, folds)
        model = LogisticRegression(maxIter=30, regParam=0.002, elasticNetParam=1.0).fit(rows.where(F.col("fold") != fold).select("features", "label"))
        risk = F.get(vector_to_array("probability"), F.lit(1))
        scored.append(model.transform(rows.where(F.col("fold") == fold)).select("beneficiary_id", risk.alias("suspension_risk")))
    if not scored:
        return labelled.select("beneficiary_id", F.col("label").alias("suspension_risk"))
    result = scored[0]
    for part in scored[1:]:
        result = result.unionByName(part)
    return result
