"""Runnable jobs: each reads the landed tables under a folder and returns one DataFrame.

Every function takes (spark, base_dir), where base_dir holds the tables as
`<name>.parquet`, and returns the job's result as a lazy DataFrame. These are the
entry points a scheduler or notebook calls; the logic lives in `benefitscope.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefitscope.operators import releases
from benefitscope.operators.latest import current_applicants
from benefitscope.plans import analytics, constraints, dimensions, etl, loading, matching, monitoring, open_data, payments, periods, quality, reports, risk, stats, transfers, view_sql, views, warehouse
from benefitscope.session import bounded_tasks, checkpoint_root, new_work_dir
from benefitscope.sources import TABLES, csv_extract, read_budgets, read_districts, read_extract, read_installments, read_table
from benefitscope.sources.tables import EXTRACT_COLUMNS


def applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current applicants: the latest line of each beneficiary."""
    return current_applicants(read_extract(spark, base_dir))


def district_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join key (trimmed, lower-cased district) to the district dimension's attributes."""
    return dimensions.district_lookup(read_districts(spark, base_dir))


def typed_installments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The installment schedule, typed, with its fiscal year."""
    return dimensions.clean_installment_schedule(read_installments(spark, base_dir))


def typed_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly budget rows, typed."""
    return dimensions.clean_budget_allocation(read_budgets(spark, base_dir))


# Reporting views


def beneficiary_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level view: each current applicant in a known district with calendar, age and income bands and 0/1 flags.

    The rows are also published as the view `beneficiary_summary`.
    """
    summary = views.beneficiary_summary(applicants(spark, base_dir), district_lookup(spark, base_dir))
    views.register_views({"beneficiary_summary": summary})
    return summary


def district_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district and division: status counts and rates, fraud, payments, eKYC, transfers, grievances, dual enrolment."""
    return views.district_kpis(applicants(spark, base_dir), district_lookup(spark, base_dir))


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants, share of all applicants, money paid and mean installments per application status."""
    return views.status_breakdown(applicants(spark, base_dir))


def fraud_case_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants not active or with a detected fraud type, with the amount lost to fraud and a suspension category."""
    return views.fraud_case_register(applicants(spark, base_dir))


def installment_tracker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installment credits with their fiscal-year budget, budget used so far and month-on-month change."""
    return views.installment_tracker(typed_installments(spark, base_dir), typed_budgets(spark, base_dir))


def ekyc_dbt_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """eKYC and transfer health per district, area, bank, eKYC state, account link and transfer state."""
    return views.ekyc_dbt_health(applicants(spark, base_dir), district_lookup(spark, base_dir))


def caste_income_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, activity, income, payments and grievances per caste, family, area, age and income segment."""
    return views.caste_income_profile(applicants(spark, base_dir))


def budget_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly budget with spend per active beneficiary, change in allocation and recipients paid in the year."""
    return views.budget_utilisation(typed_budgets(spark, base_dir), typed_installments(spark, base_dir))


# Analytical queries


def suspension_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspended applicants per reason: count, share, money already paid and installments before suspension."""
    return analytics.suspension_reasons(applicants(spark, base_dir))


def division_suspension_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divisions ranked by suspension rate, with applications, active and suspended counts."""
    return analytics.division_suspension_rank(applicants(spark, base_dir))


def bottom_districts_by_active_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten district rows with the lowest active rate, with size, rates and fraud cases."""
    return analytics.bottom_districts_by_active_rate(applicants(spark, base_dir), district_lookup(spark, base_dir))


def division_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Division scorecard from district counts: applications, active, five rates, crore paid and a rank."""
    return analytics.division_scorecard(applicants(spark, base_dir), district_lookup(spark, base_dir))


def fraud_loss_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money lost to detected fraud per fraud type, district, division, area and channel, with shares."""
    return analytics.fraud_loss_breakdown(applicants(spark, base_dir), district_lookup(spark, base_dir))


def channel_fraud_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud and suspension risk per application channel, ranked by fraud rate."""
    return analytics.channel_fraud_risk(applicants(spark, base_dir))


def bank_dbt_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer performance of each bank over active applicants, with benefit at risk and a failure rank."""
    return analytics.bank_dbt_performance(applicants(spark, base_dir))


def ekyc_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """eKYC completion per division and area with division subtotals and a grand total."""
    return analytics.ekyc_rollup(applicants(spark, base_dir))


def installment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-on-month trend of installment credits with a class for double payments, drops and surges."""
    return analytics.installment_trend(installment_tracker(spark, base_dir))


def application_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly application cohorts: size, active rate, installments and money, and lag behind the first cohort."""
    return analytics.application_cohorts(applicants(spark, base_dir))


def caste_equity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, suspension and grievance rates per caste category, ranked by active rate."""
    return analytics.caste_equity(applicants(spark, base_dir))


def underserved_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marital-status and ration-card segments with low active rates, flagged by severity."""
    return analytics.underserved_segments(applicants(spark, base_dir))


# Audit, reconciliation and verification reports


def run_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the twelve checks and append them to the audit log below the checkpoint folder."""
    _, results = quality.run_audit(spark, read_extract(spark, base_dir), audit_log_path(spark))
    return results


def dq_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks per status of a fresh audit run, read back from the log by run id."""
    log = audit_log_path(spark)
    run_id, _ = quality.run_audit(spark, read_extract(spark, base_dir), log)
    return quality.status_summary(quality.read_run(spark, log, run_id))


def audit_log_path(spark: SparkSession) -> str:
    """Where audit runs are appended: below the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/audit_log"


def publish_reporting_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the typed tables, define the eight views over their current version, and report each view's size."""
    root, load = new_work_dir(spark, "reporting"), releases.new_load()
    tables = {
        "fact_beneficiaries": view_sql.typed_applicants(applicants(spark, base_dir)),
        "dim_district": dimensions.clean_district_summary(read_districts(spark, base_dir)),
        "dim_installment": typed_installments(spark, base_dir),
        "dim_budget": typed_budgets(spark, base_dir),
    }
    with bounded_tasks(read_extract(spark, base_dir)):
        for name, table in tables.items():
            releases.write_table(table, root, name, load)
    releases.release(spark, root, load, [("dbo", name, "table", None) for name in tables])
    return reports.view_sizes({name: spark.table(name) for name in view_sql.publish_views(spark, root)})


def reconcile_staging_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows landed per source table against the expected count."""
    return reports.staging_row_counts({name: read_table(spark, base_dir, name) for name in TABLES})


def load_status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants per status and their share of the expected total, largest first."""
    return reports.load_status_distribution(applicants(spark, base_dir))


def load_fraud_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants and money paid per detected fraud type."""
    return reports.load_fraud_breakdown(applicants(spark, base_dir))


def sample_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five applicants by record id, as a warehouse smoke test."""
    return reports.sample_records(applicants(spark, base_dir))


def top_districts_by_disbursement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five district rows that received the most money, in crore."""
    return reports.top_districts_by_disbursement(applicants(spark, base_dir), district_lookup(spark, base_dir))


def installment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installment credits in order with recipients in lakh and spend in crore."""
    return reports.installment_report(typed_installments(spark, base_dir), typed_budgets(spark, base_dir))


def top_fraud_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest payments to applicants with a detected fraud type, with district attributes."""
    return reports.top_fraud_cases(applicants(spark, base_dir), district_lookup(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile: table sizes, extract width, and ranges of date, age and income."""
    return reports.dataset_profile(
        applicants(spark, base_dir),
        read_installments(spark, base_dir),
        read_districts(spark, base_dir),
        read_budgets(spark, base_dir),
    )


def label_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and share of status and fraud-type labels, missing values kept."""
    return reports.label_frequencies(applicants(spark, base_dir))


# Exploratory statistics


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of applicant age with the mean age."""
    return stats.age_histogram(applicants(spark, base_dir))


def age_boxplot_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of age per application status."""
    return stats.age_boxplot_by_status(applicants(spark, base_dir))


def income_histogram_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income histogram per area, each area with its own bounds."""
    return stats.income_histogram_by_area(applicants(spark, base_dir))


def ration_status_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant counts by ration card and status, zero-filled, three fixed rows."""
    return stats.ration_status_crosstab(applicants(spark, base_dir))


def top_suspension_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight most frequent suspension reasons with short labels."""
    return stats.top_suspension_reasons(applicants(spark, base_dir))


def division_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, eKYC and transfer-success rates per division, lowest active rate first."""
    return stats.division_rates(applicants(spark, base_dir))


def fraud_channel_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detected fraud counts by application channel and fraud type."""
    return stats.fraud_channel_crosstab(applicants(spark, base_dir))


def channel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, fraud and suspension counts and rates per channel, highest fraud rate first."""
    return stats.channel_rates(applicants(spark, base_dir))


def caste_active_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active rate per caste category against a benchmark."""
    return stats.caste_active_rates(applicants(spark, base_dir))


def marital_status_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant counts by marital status and status, with short labels."""
    return stats.marital_status_crosstab(applicants(spark, base_dir))


def bank_dbt_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer success and account-link gap per bank above a minimum size, against a benchmark."""
    return stats.bank_dbt_rates(applicants(spark, base_dir))


def ekyc_area_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant counts by area and eKYC state."""
    return stats.ekyc_area_crosstab(applicants(spark, base_dir))


def installment_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installment timeline: recipients in lakh, double-payment and milestone flags, cumulative spend."""
    return stats.installment_series(typed_installments(spark, base_dir))


def daily_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily application counts with a centred 7-row rolling mean and the registration phase."""
    return stats.daily_applications(applicants(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of age, income, benefit, installments and amount, the ten lower pairs."""
    return stats.correlation_matrix(applicants(spark, base_dir))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline figures: applicants, rates, grievances and crore paid."""
    return stats.headline_kpis(applicants(spark, base_dir))


# Dimension cleaning


def clean_district_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the districts, refuse a repeated district, and write the typed table."""
    raw = read_districts(spark, base_dir)
    repeated = dimensions.repeated_districts(raw).limit(1).collect()
    if repeated:
        raise ValueError(f"district {repeated[0]['district']!r} appears more than once")
    out = new_work_dir(spark, "dim_district")
    dimensions.clean_district_summary(raw).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def clean_installment_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the installments and write the typed table; installments without a budget year are logged."""
    typed = typed_installments(spark, base_dir)
    out = new_work_dir(spark, "dim_installment")
    typed.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    orphans = dimensions.installments_without_budget(written, typed_budgets(spark, base_dir))
    orphans.write.mode("overwrite").parquet(f"{out}_without_budget")
    return written


def clean_budget_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the yearly budget rows and write the typed table."""
    out = new_work_dir(spark, "dim_budget")
    typed_budgets(spark, base_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Load jobs


def stage_extract_csv(spark: SparkSession, base_dir: str, max_errors: int = 100) -> DataFrame:
    """Land each extract batch as CSV, stage it with the fixed string schema, count per file."""
    root = new_work_dir(spark, "staging")
    csv_extract.write_extract_csv(read_extract(spark, base_dir), f"{root}/landing")
    # Write the full-width read first: malformed-line detection must see every column.
    csv_extract.read_extract_csv(spark, f"{root}/landing").write.mode("overwrite").parquet(f"{root}/staged")
    counts = etl.staging_counts(spark.read.parquet(f"{root}/staged"))
    etl.check_error_budget(counts, max_errors)
    return counts


def load_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four tables as CSV, load a new warehouse from these files, and list its objects with their sizes."""
    root = new_work_dir(spark, "warehouse")
    with bounded_tasks(read_extract(spark, base_dir)):
        loading.write_sources({name: read_table(spark, base_dir, name) for name in TABLES}, f"{root}/sources")
        return loading.load_warehouse(spark, f"{root}/sources", root)


def read_typed_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land each distinct line once as CSV, then read it back into typed columns."""
    root = new_work_dir(spark, "typed_read")
    columns = ["line_no", *EXTRACT_COLUMNS]
    csv_extract.write_extract_csv(read_extract(spark, base_dir), f"{root}/landing", columns, once=True)
    staged = csv_extract.read_extract_csv(spark, f"{root}/landing", columns)
    return etl.typed_extract(staged)


def quarantine_rejected_applications(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Check every landed line; write rejected and accepted lines; return the rejected ones."""
    checked = etl.rule_checks(etl.without_blanks(read_extract(spark, base_dir), keep=["beneficiary_id"]), district_lookup(spark, base_dir))
    if strict:
        etl.ensure_no_rejects(etl.quarantine(checked))
    # One pass writes both outcomes: rejected=true is the quarantine, rejected=false the
    # lines passed on to the typed load.
    with bounded_tasks(read_extract(spark, base_dir)):
        return etl.quarantine(_write_checked(spark, checked))


def _write_checked(spark: SparkSession, checked: DataFrame) -> DataFrame:
    """Writes checked lines, rejected and accepted ones apart, and reads both back."""
    outcome, root = etl.split_by_outcome(checked), new_work_dir(spark, "load")
    outcome.write.partitionBy("rejected").parquet(root)
    return spark.read.schema(outcome.schema).parquet(root)


def build_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every landed line, type the accepted ones and write one row per applicant."""
    districts = district_lookup(spark, base_dir)
    extract = etl.without_blanks(read_extract(spark, base_dir))
    path = new_work_dir(spark, "fact_beneficiaries")
    with bounded_tasks(extract):
        checked = _write_checked(spark, etl.verdicts(etl.rule_checks(extract, districts)))
        etl.fact_table(etl.accepted(checked), districts, extract).write.parquet(path)
    return spark.read.parquet(path)


def assign_record_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive record ids 1..N for the distinct beneficiary ids, in byte order."""
    checkpoint_root(spark)
    return etl.record_ids(read_extract(spark, base_dir))


def merge_extract_corrections(spark: SparkSession, base_dir: str, batches_per_commit: int | None = None, state: str | None = None) -> DataFrame:
    """Upsert all unseen lines into the warehouse table kept in the folder `state`.

    A stopped run goes on when called with the same folder; without one, the table is new.
    By default all lines go into one commit: each commit rewrites the table.
    """
    state = state or new_work_dir(spark, "applicants_warehouse")
    return warehouse.upsert_extract(spark, read_extract(spark, base_dir), state, batches_per_commit)


def unknown_district_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines whose district is not in the dimension, grouped by the spelling that arrived."""
    return etl.unknown_district_report(read_extract(spark, base_dir), district_lookup(spark, base_dir))


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of status changes between consecutive lines of each applicant."""
    checkpoint_root(spark)
    return etl.status_transitions(read_extract(spark, base_dir))


def applicant_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each applicant's status history with validity periods, to look up any past day's status."""
    checkpoint_root(spark)
    path = new_work_dir(spark, "status_history")
    etl.status_history(read_extract(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def check_table_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of each unique key, required dimension field and table reference, before a load."""
    return constraints.table_constraints(read_extract(spark, base_dir), read_districts(spark, base_dir), read_installments(spark, base_dir), read_budgets(spark, base_dir))


def extract_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract batch: lines, repeats, new applicants, late corrections and key conflicts."""
    return etl.extract_batch_summary(read_extract(spark, base_dir))


# Applicants through time


def caseload_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants and money paid per status at each month's end, as the extracts stood then."""
    return periods.caseload_by_month(read_extract(spark, base_dir))


def district_kpis_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district KPIs per month of application."""
    return views.district_kpis_by_month(applicants(spark, base_dir), district_lookup(spark, base_dir))


def credits_during_suspension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installment credits that went out while an applicant was suspended, per suspension."""
    checkpoint_root(spark)
    return periods.credits_during_suspension(read_extract(spark, base_dir), read_installments(spark, base_dir))


def peak_applicants_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bank accounts that several active applicants named at once: the most at one time, and when first."""
    checkpoint_root(spark)
    return periods.peak_applicants_per_account(read_extract(spark, base_dir))


def application_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of applications from one ward on consecutive days."""
    return periods.application_bursts(applicants(spark, base_dir))


def distinct_applicants_by_week_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise each week's applicants, then estimate the different ones in every range of weeks."""
    path = new_work_dir(spark, "applicants_by_week")
    periods.summarise_weeks(read_extract(spark, base_dir), path)
    return periods.distinct_applicants_by_week_range(spark, path)


def most_reused_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bank accounts that receive more than a thousandth of all transfers."""
    return matching.most_reused_accounts(read_table(spark, base_dir, "bank_transfers"))


def suggest_district_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The district probably meant by each unknown district name in the extracts."""
    return matching.suggest_district_spellings(read_extract(spark, base_dir), read_districts(spark, base_dir))


# Monitoring


def approx_distinct_applicants_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct applicants per district."""
    return monitoring.approx_distinct_applicants_by_district(read_extract(spark, base_dir), district_lookup(spark, base_dir))


def approx_income_quantiles_by_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate income deciles and quartiles per division."""
    return monitoring.approx_income_quantiles_by_division(applicants(spark, base_dir))


def duplicate_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants linked by shared identity or bank details, grouped into clusters."""
    checkpoint_root(spark)
    return monitoring.duplicate_identity_clusters(applicants(spark, base_dir))


def duplicate_identity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster of linked applicants: its districts, statuses and money paid."""
    checkpoint_root(spark)
    return monitoring.duplicate_identity_report(applicants(spark, base_dir), district_lookup(spark, base_dir))


def district_reported_vs_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's reported totals against the applicants observed in the extract."""
    return monitoring.district_reported_vs_observed(applicants(spark, base_dir), read_districts(spark, base_dir))


# Payment reconciliation


def payment_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district: applicants whose amount received differs from benefit times installments."""
    return payments.payment_mismatch_report(applicants(spark, base_dir), district_lookup(spark, base_dir))


def dual_scheme_overpayment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district: applicants on both schemes still paid the full benefit, and the excess paid."""
    return payments.dual_scheme_overpayment(applicants(spark, base_dir), district_lookup(spark, base_dir))


def grievance_type_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicants with a filed grievance per grievance type, with status and transfer state."""
    return payments.grievance_type_breakdown(applicants(spark, base_dir))


def payment_latency_by_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from application to first payment per division: count, mean, quartiles, longest."""
    return payments.payment_latency_by_division(applicants(spark, base_dir))


# The payment run and what is published


def installment_payment_run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write a payment file for each bank and the held payments with their reasons; return the whole run.

    Runs with the same folder `root` replace each other; without one, the folder is new.
    """
    with bounded_tasks(read_extract(spark, base_dir)):
        return transfers.prepare_payments(spark, applicants(spark, base_dir), root or new_work_dir(spark, "payments"))


def audit_bank_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the banks' transfer report: payments made wrongly, twice or elsewhere, and active applicants not paid."""
    checkpoint_root(spark)
    return transfers.audit_bank_transfers(read_table(spark, base_dir, "bank_transfers"), read_extract(spark, base_dir))


def publish_open_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write programme figures by place and profile for the public, with small groups merged or withheld."""
    path = new_work_dir(spark, "open_dataset")
    open_data.open_dataset(build_fact_table(spark, base_dir), district_lookup(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def suspension_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate each applicant's risk of suspension from its declarations and from how others fare."""
    path = new_work_dir(spark, "suspension_risk")
    labelled = risk.labelled_applicants(applicants(spark, base_dir))
    with bounded_tasks(read_extract(spark, base_dir)):
        labelled.write.partitionBy("fold").parquet(path)
    return risk.suspension_risk(spark.read.schema(labelled.schema).parquet(path))
