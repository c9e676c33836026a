"""Reports through time, frequent accounts and spellings against plain walks over all rows."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from benefitscope import jobs
from benefitscope.operators.intervals import most_at_once, points_in_periods
from benefitscope.sources.tables import read_districts, read_extract, read_installments
from tests.helpers import canon

STATUSES = {s.lower(): s for s in ("Active", "Suspended due to Ineligibility", "Suspended due to Pending Verification", "Pending Approval")}
FIELDS = ["beneficiary_id", "extracted_at", "extract_file", "line_no", "application_status", "total_amount_received_rs", "bank_account_masked", "ifsc_code", "district", "taluka_ward_anganwadi", "application_date"]


def number(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", (text or "").strip(" ")) else None


def day(text):
    for form, pattern in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%d-%m-%Y", r"\d\d-\d\d-\d{4}"), ("%d/%m/%Y", r"\d\d/\d\d/\d{4}")):
        if re.fullmatch(pattern, (text or "").strip(" ")):
            try:
                return dt.datetime.strptime(text.strip(" "), form).date()
            except ValueError:
                return None
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_root):
    """The folder, and each applicant's distinct lines in order."""
    folder = f"{data_root}/{request.param}"
    if not os.path.exists(f"{folder}/applications_raw.parquet"):
        pytest.skip("no such tables")
    rows = read_extract(spark, folder).select(*FIELDS).distinct().collect()
    lines = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.extracted_at, r.extract_file, r.line_no)):
        if r.beneficiary_id is not None:
            lines[r.beneficiary_id].append(r)
    return SimpleNamespace(folder=folder, lines=lines, spark=spark)


def test_caseload_by_month(landed):
    dates = [r.extracted_at.date().replace(day=1) for own in landed.lines.values() for r in own]
    month, last, want = min(dates), max(dates), []
    while month <= last:
        after = (month + dt.timedelta(days=32)).replace(day=1)
        counts, paid = Counter(), Counter()
        for own in landed.lines.values():
            held = [r for r in own if r.extracted_at.date() < after]
            if held:
                status = held[-1].application_status
                status = None if status is None else STATUSES.get(status.strip(" ").lower(), status.strip(" "))
                counts[status] += 1
                paid[status] += number(held[-1].total_amount_received_rs) or 0
        want += [(month, s, n, paid[s]) for s, n in counts.items()]
        month = after
    assert canon(map(tuple, jobs.caseload_by_month(landed.spark, landed.folder).collect())) == canon(want)


def is_suspended(r):
    return (r.application_status or "").strip(" ").lower().startswith("suspended")


def test_credits_during_suspension(landed):
    credits = [(number(r.installment_no), dt.datetime.fromisoformat(r.credit_date), number(r.amount_per_beneficiary_rs) or 0) for r in read_installments(landed.spark, landed.folder).collect() if re.fullmatch(r"\d{4}-\d\d-\d\d", r.credit_date or "") and number(r.installment_no)]
    want = []
    for key, own in landed.lines.items():
        for i, r in enumerate(own):
            if is_suspended(r) and (i == 0 or not is_suspended(own[i - 1])):
                until = next((x.extracted_at for x in own[i:] if not is_suspended(x)), None)
                inside = sorted(c for c in credits if r.extracted_at <= c[1] and (until is None or c[1] < until))
                if inside:
                    want.append((key, r.extracted_at, until, [c[0] for c in inside], sum(c[2] for c in inside)))
    assert canon(map(tuple, jobs.credits_during_suspension(landed.spark, landed.folder).collect())) == canon(map(tuple, want)) and want


def test_peak_applicants_per_account(landed):
    changes = defaultdict(Counter)
    for own in landed.lines.values():
        for r, after in zip(own, [*own[1:], None]):
            account = (r.bank_account_masked or "").strip(" "), (r.ifsc_code or "").strip(" ").upper()
            if all(account) and (r.application_status or "").strip(" ").lower() == "active":
                changes[account][r.extracted_at] += 1
                if after is not None:
                    changes[account][after.extracted_at] -= 1
    want = []
    for account, at in changes.items():
        now, peak, first = 0, 0, None
        for t in sorted(at):
            now += at[t]
            if now > peak:
                peak, first = now, t
        if peak >= 2:
            want.append((*account, peak, first))
    assert canon(map(tuple, jobs.peak_applicants_per_account(landed.spark, landed.folder).collect())) == canon(want)


def test_application_bursts(landed):
    wards = defaultdict(list)
    for own in landed.lines.values():
        r = own[-1]
        parts = [p.strip(" ").upper() for p in [r.district or "", *(r.taluka_ward_anganwadi or "").split("/")]][:3]
        if len(parts) == 3 and all(parts) and day(r.application_date):
            wards[tuple(parts)].append(day(r.application_date))
    want = []
    for ward, days in wards.items():
        burst = []
        for d in [*sorted(days), dt.date.max]:
            if burst and (d - burst[-1]).days > 1:
                want += [(*ward, burst[0], burst[-1], len(burst))] if len(burst) > 1 else []
                burst = []
            burst.append(d)
    assert canon(map(tuple, jobs.application_bursts(landed.spark, landed.folder).collect())) == canon(want) and want


def test_distinct_applicants_by_week_range(landed):
    weeks = defaultdict(set)
    for key, own in landed.lines.items():
        for r in own:
            date = r.extracted_at.date()
            weeks[date - dt.timedelta(days=date.weekday())].add(key)
    want = {(a, b): len(set().union(*(weeks[w] for w in weeks if a <= w <= b))) for a in weeks for b in weeks if a <= b}
    got = {(r.from_week, r.to_week): r.approx_applicants for r in jobs.distinct_applicants_by_week_range(landed.spark, landed.folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= max(0.05 if n >= 1000 else 0.1, 0.5 / n) * n for k, n in want.items())


def test_most_reused_accounts(landed):
    rows = landed.spark.read.parquet(f"{landed.folder}/bank_transfers.parquet").select("bank_account_masked", "ifsc_code").collect()
    accounts = [((a or "").strip(" "), (b or "").strip(" ").upper()) for a, b in rows]
    counts = Counter(a for a in accounts if all(a))
    n = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in jobs.most_reused_accounts(landed.spark, landed.folder).collect()}
    assert {a for a, k in counts.items() if k > n / 1000} <= got.keys() <= {a for a, k in counts.items() if k >= n / 2000}
    assert all(abs(k - counts[a]) <= n / 10_000 for a, k in got.items())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_spellings(landed):
    spark = landed.spark
    names = sorted({r.district.strip(" ") for r in read_districts(spark, landed.folder).collect()})
    # Misspellings made up for the test: one or two characters changed, anywhere.
    planted = [w for i, n in enumerate(names) for w in (n[1:], n[:-2], n[:3] + "x" + n[3:], n[: i % len(n)] + "QQ" + n[i % len(n) + 2 :], n.swapcase()[::-1])]
    raw = read_extract(spark, landed.folder)
    usual = raw.first().asDict()
    extra = spark.createDataFrame([tuple((usual | {"extract_file": "made-up.csv", "line_no": i, "district": w})[c] for c in raw.columns) for i, w in enumerate([*planted, "z" * 40_000, " ", None])], raw.schema)
    from benefitscope.plans.matching import suggest_district_spellings

    both = raw.unionByName(extra)
    texts = Counter(t for (t,) in ((r.district.strip(" "),) for r in both.select("extract_file", "line_no", "district").distinct().collect() if r.district) if t and t.lower() not in {n.lower() for n in names})
    want = []
    for text, lines in texts.items():
        near = sorted((edits(text.lower(), n.lower()) if len(text) < 60 else 99, n) for n in names)
        clear = near[0][0] <= 2 and near[0][0] < near[1][0]
        want.append((text, near[0][1] if clear else None, near[0][0] if clear else None, lines))
    assert canon(map(tuple, suggest_district_spellings(both, read_districts(spark, landed.folder)).collect())) == canon(want)


def test_a_hot_key_and_long_periods(spark):
    """One account with most of the periods, over many partitions and time buckets."""
    start = dt.datetime(2020, 1, 1)
    spans = [("hot", start + dt.timedelta(hours=i), None if i % 7 == 0 else start + dt.timedelta(hours=i + i % 50)) for i in range(900)] + [("b", start, start), ("c", start, None)]
    df = spark.createDataFrame(spans, "k string, a timestamp, b timestamp")
    got = {r.k: (r.most, r.first_at) for r in most_at_once(df, ["k"], "a", "b", partitions=16).collect()}
    times = sorted({s[1] for s in spans if s[0] == "hot"})
    held = [(sum(s[0] == "hot" and s[1] <= t and (s[2] is None or t < s[2]) for s in spans), t) for t in times]
    most = max(n for n, _ in held)
    assert got == {"hot": (most, min(t for n, t in held if n == most)), "c": (1, start)}
    points = spark.createDataFrame([(i, start + dt.timedelta(days=i)) for i in range(0, 900, 9)] + [(-1, None)], "p int, at timestamp")
    found = points_in_periods(df, points, "a", "b", "at", bucket_days=5)
    assert found.count() == sum(s[1] <= start + dt.timedelta(days=i) and (s[2] is None or start + dt.timedelta(days=i) < s[2]) for s in spans for i in range(0, 900, 9))
    assert points_in_periods(df, points.limit(0), "a", "b", "at").count() == 0
