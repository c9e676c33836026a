"""Programme vocabulary and default thresholds.

Every label below is the canonical spelling of a value in the applicant extract. Raw
lines arrive with stray case and padding; the jobs compare labels trimmed and ignoring
case, and report them in these spellings.
"""

from __future__ import annotations

# Application status labels, in the order reports list them.
STATUS_ACTIVE = "Active"
STATUS_SUSP_INELIGIBLE = "Suspended due to Ineligibility"
STATUS_SUSP_PENDING = "Suspended due to Pending Verification"
STATUS_PENDING_APPROVAL = "Pending Approval"
STATUSES = [STATUS_ACTIVE, STATUS_SUSP_INELIGIBLE, STATUS_SUSP_PENDING, STATUS_PENDING_APPROVAL]

# Fraud types; "None" is the explicit no-fraud label.
FRAUD_NONE = "None"
FRAUD_MALE = "Male Registrant"
FRAUD_GOVT = "Govt Employee in Family"
FRAUD_TYPES = [FRAUD_NONE, FRAUD_MALE, FRAUD_GOVT]

# eKYC (identity verification) states.
EKYC_COMPLETED = "Completed"
EKYC_PENDING = "Pending"
EKYC_FAILED = "Failed / Expired"
EKYC_NOT_STARTED = "Not Started"
EKYC_STATES = [EKYC_COMPLETED, EKYC_PENDING, EKYC_FAILED, EKYC_NOT_STARTED]

# Direct-benefit-transfer states.
DBT_STATES = [
    "Credited Successfully",
    "Failed - Not Linked",
    "Failed - Account Closed",
    "Not Initiated",
    "Under Process",
]
DBT_SUCCESS = "Credited Successfully"

# Application channels.
CHANNELS = ["Village Office", "Mobile App", "Web Portal", "Childcare Centre", "Service Kiosk", "Ward Office"]

AREAS = ["Urban", "Rural"]
GENDERS = ["Female", "Male"]
YES_NO = ["Yes", "No"]
MARITAL_STATUSES = [
    "Married",
    "Widowed",
    "Divorced (Legal)",
    "Abandoned (Destitute)",
    "Unmarried (One per Family)",
]
CASTES = ["General", "OBC", "SC", "ST", "VJNT", "SBC"]
RATION_YELLOW = "Yellow (Below Poverty Line / Antyodaya)"
RATION_CARDS = [RATION_YELLOW, "Orange (Priority Household)", "White (Above Poverty Line)"]

# Usual values per extract column; a value equal to one of these, ignoring case and
# padding, is reported in this spelling.
USUAL_VALUES = {
    "application_status": STATUSES,
    "fraud_type_detected": FRAUD_TYPES,
    "ekyc_status": EKYC_STATES,
    "dbt_transfer_status": DBT_STATES,
    "application_mode": CHANNELS,
    "area_type": AREAS,
    "declared_gender": GENDERS,
    "marital_status": MARITAL_STATUSES,
    "caste_category": CASTES,
    "ration_card_type": RATION_CARDS,
    "family_member_govt_employee": YES_NO,
    "income_tax_payer_in_family": YES_NO,
    "also_on_farmer_scheme": YES_NO,
    "declaration_submitted": YES_NO,
    "aadhaar_bank_linked_npci": YES_NO,
    "grievance_filed": YES_NO,
}

# The programme's two benefit amounts (full, and reduced for dual enrolment).
BENEFIT_VALUES = [500, 1500]

# Eligibility bounds.
MIN_AGE, MAX_AGE = 21, 65
MIN_INCOME, MAX_INCOME = 0, 500_000

# Application window of the registration drive, and the end of its first phase.
WINDOW_START = "2024-07-01"
WINDOW_END = "2024-10-15"
PHASE_ONE_END = "2024-08-19"

# Accepted date spellings of the extract, tried in this order (never month first).
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
]

# Yes/No flag columns of the extract.
FLAG_COLUMNS = [
    "family_member_govt_employee",
    "income_tax_payer_in_family",
    "also_on_farmer_scheme",
    "declaration_submitted",
    "aadhaar_bank_linked_npci",
    "grievance_filed",
]

# Expected row counts of a full load: applicants, installments, districts, budget years.
EXPECTED_ROWS = {
    "applications_raw": 500_000,
    "installment_schedule": 17,
    "district_summary": 36,
    "budget_allocation": 3,
}
EXPECTED_DISTRICTS = 36

# Installments highlighted on the programme timeline.
MILESTONE_INSTALLMENTS = [1, 4, 7, 11, 17]

# Lakh and crore scaling.
LAKH = 100_000
CRORE = 10_000_000
