"""The monthly payment run, and the check of what the banks report about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitscope import config
from benefitscope.functions import blank_to_null, int_text, is_active, is_dbt_success, is_ekyc_completed, is_fraud, is_yes, norm
from benefitscope.operators import releases
from benefitscope.operators.carry import last_before
from benefitscope.operators.latest import current_applicants, distinct_lines

ACCOUNT = ["bank_name", "bank_account_masked", "ifsc_code"]


def _names(checks: dict[str, Column]) -> Column:
    """The names of the checks that hold, ascending."""
    return F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(checks)]))


def payment_run(applicants: DataFrame) -> DataFrame:
    """One row per active applicant: the account and amount to pay, or why the payment is held (amount 0)."""
    benefit = int_text("monthly_benefit_rs")
    account = {c: blank_to_null(c) for c in ACCOUNT}
    held_for = _names({
        "account_not_linked": ~is_yes("aadhaar_bank_linked_npci"),
        "bad_benefit": ~F.coalesce(benefit.isin(config.BENEFIT_VALUES), F.lit(False)),
        "ekyc_not_completed": ~is_ekyc_completed(),
        "fraud_detected": is_fraud(),
        "no_account": F.concat(*account.values()).isNull(),
    })
    amount = F.when(F.size(held_for) == 0, benefit).otherwise(0)
    return applicants.where(is_active()).select("beneficiary_id", *[c.alias(name) for name, c in account.items()], amount.alias("amount_rs"), held_for.alias("held_for"))


def prepare_payments(spark: SparkSession, applicants: DataFrame, root: str) -> DataFrame:
    """Writes the next installment's payments below `root` and returns all rows of the run.

        tables/payment_run, tables/held_payments   every active applicant, and those not paid
        bank_files/load=<id>/bank=<NAME>/*.csv     what each bank is to pay

    A bank gets one file, or several if it is larger than a partition should be. A further run
    takes the place of the one before when all its files are complete; see `releases`.
    """
    load = releases.new_load()
    run = releases.write_table(payment_run(applicants), root, "payment_run", load)
    releases.write_table(run.where(F.size("held_for") > 0), root, "held_payments", load)
    payable = run.where(F.size("held_for") == 0).drop("held_for").withColumn("bank", F.upper("bank_name"))
    payable.hint("rebalance", "bank").write.partitionBy("bank").csv(f"{root}/bank_files/load={load}", header=True)
    releases.release(spark, root, load, [("payments", name, kind, None) for name, kind in [("payment_run", "table"), ("held_payments", "table"), ("bank_files", "files")]])
    return releases.read_current(spark, root, "payment_run")


def bank_files(spark: SparkSession, root: str) -> DataFrame:
    """The payments in the bank files of the newest run."""
    columns = "beneficiary_id string, bank_name string, bank_account_masked string, ifsc_code string, amount_rs int, load string, bank string"
    files = spark.read.schema(columns).csv(f"{root}/bank_files", header=True)
    return files.where(f"load = {releases.newest(root)}").drop("load")


def audit_bank_transfers(transfers: DataFrame, extract: DataFrame) -> DataFrame:
    """One row per finding: transfers that should not have gone out as they did, and active applicants without one.

    A transfer is held against the applicant's latest line when the money was credited. Lines and
    transfers are put in one order of time per applicant, and each transfer takes over the last line
    before it, so neither an applicant with very many lines nor one with very many transfers is
    gathered in one task.
    """
    paid = transfers.where(is_dbt_success("transfer_status")).select(
        "beneficiary_id", "transfer_id", F.col("credited_at").alias("at"), int_text("amount_rs").alias("amount_rs"),
        norm(blank_to_null("bank_account_masked")).alias("account"), norm(blank_to_null("ifsc_code")).alias("branch"),
    )
    lines = distinct_lines(extract).where("beneficiary_id IS NOT NULL")
    state = F.struct(
        is_active().alias("active"), int_text("monthly_benefit_rs").alias("benefit"),
        norm(blank_to_null("bank_account_masked")).alias("account"), norm(blank_to_null("ifsc_code")).alias("branch"),
    )
    # At one instant, lines come before transfers.
    held = lines.select("beneficiary_id", F.col("extracted_at").alias("at"), F.lit(0).alias("kind"), "extract_file", "line_no", state.alias("line"))
    known = paid.where("beneficiary_id IS NOT NULL").withColumn("kind", F.lit(1))
    events = last_before(
        held.unionByName(known, allowMissingColumns=True), ["beneficiary_id"], ["at", "kind", "extract_file", "line_no", "transfer_id"], ["line", "transfer_id"]
    ).where("kind = 1")

    same = lambda a, b: F.coalesce(F.col(a) == F.col(b), F.lit(False))
    wrong = _names({
        "not_active": ~F.col("last_line.active"),
        "wrong_amount": ~same("amount_rs", "last_line.benefit"),
        "other_account": ~(same("account", "last_line.account") & same("branch", "last_line.branch")),
        "paid_again": F.col("last_transfer_id").isNotNull(),
    })
    unknown = F.array(F.lit("unknown_applicant"))
    columns = ["beneficiary_id", "transfer_id", "amount_rs"]
    found = events.select(F.explode(F.when(F.col("last_line").isNull(), unknown).otherwise(wrong)).alias("finding"), *columns)
    nameless = paid.where("beneficiary_id IS NULL").select(F.lit("unknown_applicant").alias("finding"), *columns)

    first = paid.agg(F.min("at")).scalar()
    due = current_applicants(extract.where(F.col("extracted_at") <= first)).where(is_active())
    unpaid = due.join(paid.select("beneficiary_id").distinct(), "beneficiary_id", "left_anti").select(
        F.lit("not_paid").alias("finding"), "beneficiary_id", F.lit(None).cast("bigint").alias("transfer_id"), F.lit(None).cast("int").alias("amount_rs")
    )
    return found.unionByName(nameless).unionByName(unpaid).select("finding", *columns)
