"""Thresholds, ties and arithmetic edges, on applicant rows made up for each test."""

import datetime as dt
from decimal import Decimal


from benefitscope.plans import  stats
from benefitscope.sources.tables import EXTRACT_COLUMNS

BASE = {
    "application_id": "A1", "application_date": "2024-07-10", "application_mode": "Mobile App", "district": "Navapur",
    "division": "Sagarmala", "area_type": "Urban", "taluka_ward_anganwadi": "Ward 1", "declared_gender": "Female",
    "age_at_application": "30", "birth_year_approx": "1994", "marital_status": "Married", "caste_category": "OBC",
    "annual_family_income_rs": "100000", "ration_card_type": "Orange (Priority Household)",
    "family_member_govt_employee": "No", "income_tax_payer_in_family": "No", "also_on_farmer_scheme": "No",
    "domicile_proof_type": "Ration Card", "income_proof_submitted": "Income Certificate", "declaration_submitted": "Yes",
    "aadhaar_number_masked": "XXXX-XXXX-0001", "bank_name": "Bank A", "bank_account_masked": "XXXX0001",
    "ifsc_code": "ABCD0000001", "aadhaar_bank_linked_npci": "Yes", "ekyc_status": "Completed", "application_status": "Active",
    "suspension_rejection_reason": None, "fraud_type_detected": "None", "monthly_benefit_rs": "1500",
    "installments_received": "10", "total_amount_received_rs": "15000", "dbt_transfer_status": "Credited Successfully",
    "first_payment_date": "2024-08-20", "grievance_filed": "No", "grievance_type": None,
}
SCHEMA = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS) + ", extract_file string, line_no long, extracted_at timestamp"
AT = dt.datetime(2024, 7, 15, 2, 0)


def applicants(spark, variants):
    """One made-up applicant per variant dict, each on its own line of one batch."""
    rows = []
    for i, v in enumerate(variants):
        r = dict(BASE, beneficiary_id=f"B{i:05d}", **v)
        rows.append(tuple(r[c] for c in EXTRACT_COLUMNS) + ("f.csv", i + 2, AT))
    return spark.createDataFrame(rows, SCHEMA)


def test_bank_with_exactly_min_n_is_left_out(spark):
    rows = [{"bank_name": "Edge Bank"}] * 500 + [{"bank_name": "Big Bank"}] * 501
    got = {r.bank_name for r in stats.bank_dbt_rates(applicants(spark, rows)).collect()}
    assert got == {"Big Bank"}


def test_rolling_mean_needs_full_window(spark):
    days = [f"2024-07-{d:02d}" for d in (1, 2, 3, 5, 6, 7, 8, 9)]
    rows = [{"application_date": d} for d in days]
    got = [r.rolling_mean_7 for r in stats.daily_applications(applicants(spark, rows)).collect()]
    assert got[:3] == [None, None, None] and got[-3:] == [None, None, None]
    assert got[3] == 1.0 and got[4] == 1.0


def test_latest_line_wins_and_copies_count_once(spark):
    from benefitscope.operators.latest import current_applicants

    early = dict(BASE, beneficiary_id="B1")
    rows = [
        tuple(dict(early, application_status="Active")[c] for c in EXTRACT_COLUMNS) + ("f1.csv", 2, AT),
        tuple(dict(early, application_status="Suspended due to Ineligibility")[c] for c in EXTRACT_COLUMNS)
        + ("f2.csv", 7, AT + dt.timedelta(days=30)),
        tuple(dict(early, application_status="Suspended due to Ineligibility")[c] for c in EXTRACT_COLUMNS)
        + ("f2.csv", 7, AT + dt.timedelta(days=30)),
        tuple(dict(early, application_status="Pending Approval")[c] for c in EXTRACT_COLUMNS) + ("f0.csv", 9, AT + dt.timedelta(days=30)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = current_applicants(df).select("application_status", "extract_file").collect()
    # Same timestamp: the greater file name wins; the landed copy does not add a row.
    assert [tuple(r) for r in got] == [("Suspended due to Ineligibility", "f2.csv")]


def test_empty_cells_are_zero_in_crosstabs(spark):
    rows = [{"ration_card_type": "White (Above Poverty Line)"}]
    got = {r.ration_card_type: (r.row_order, r.active, r.total) for r in stats.ration_status_crosstab(applicants(spark, rows)).collect()}
    assert got == {
        "Yellow (Below Poverty Line / Antyodaya)": (1, 0, 0),
        "Orange (Priority Household)": (2, 0, 0),
        "White (Above Poverty Line)": (3, 1, 1),
    }


def test_installment_budget_shares(spark, small):
    from benefitscope import jobs

    tracker = {r.installment_no: r for r in jobs.installment_tracker(spark, small).collect()}
    assert tracker[1].beneficiary_change_mom is None
    for r in tracker.values():
        assert r.cumulative_budget_used_pct == (r.cumulative_disbursed_cr_rs * 100 / r.budget_allocated_cr_rs).quantize(Decimal("0.1"), rounding="ROUND_HALF_UP")
    trend = {r.installment_no: r.month_classification for r in jobs.installment_trend(spark, small).collect()}
    amounts = {r.installment_no: r.amount_per_beneficiary_rs for r in tracker.values()}
    assert all(trend[k] == "Double Payment Month" for k, a in amounts.items() if a == 3000)


def test_fiscal_year_of_budget_rows(spark, small):
    from benefitscope import jobs

    util = {r.fiscal_year: r for r in jobs.budget_utilisation(spark, small).collect()}
    inst = jobs.typed_installments(spark, small).toPandas()
    for fy, r in util.items():
        start = dt.date(int(fy[:4]), 4, 1)
        end = dt.date(int(fy[:4]) + 1, 3, 31)
        in_year = inst[(inst.credit_date >= start) & (inst.credit_date <= end)]
        expected = int(in_year.beneficiaries_paid.sum()) if len(in_year) else None
        assert r.total_beneficiary_payments_in_fy == expected
    years = sorted(util)
    assert util[years[0]].budget_change_cr_yoy is None
