"""Brute-force reference implementations of the nodule and patient jobs."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from itertools import combinations, pairwise, product
from statistics import fmean

from tests.brute import text as rules
from tests.brute.tables import Report, group_by, nulls_first_key


def _get_reports_with_nodules(tables):
    return [r for r in tables.current if r.nodules]


def _get_worst_class(reports):
    return max((r.score for r in reports if r.score.name), default=rules.NO_SCORE).name


def _get_max_nodule_size(reports):
    return max((r.size for r in reports if r.nodules), default=None)


def nodule_measurements(tables):
    for r, note, text in tables.notes:
        for s, values in rules.extract_measurements(text):
            yield *r.ids, note, s.begin, s.text, len(values), min(values), max(values)


def nodule_records(tables):
    return [(r.report_sid, *nodule) for r in tables.current for nodule in r.nodules]


def dominant_nodules(tables):
    for r in _get_reports_with_nodules(tables):
        n = r.dominant
        ids = r.report_sid, r.exam_sid, r.patient_sid, r.facility_id
        yield *ids, r.date, n.size, n.band, n.lobe, n.texture, n.spiculated, len(
            r.nodules
        )


def nodule_cancer_incidence(tables):
    def get_time_to_event(reports):
        index_report = min(reports, key=lambda r: (r.date, r.report_sid))
        sid = index_report.patient_sid
        event_dates = (
            tables.cancer_date.get(sid),
            tables.patient[sid].death_date,
            dt.date(2024, 12, 31),
        )
        end_date, event = min(
            (date, event) for event, date in enumerate(event_dates) if date
        )
        return index_report.dominant.band, (end_date - index_report.date).days, event

    dated = (
        r
        for r in _get_reports_with_nodules(tables)
        if r.patient_sid is not None and r.date
    )
    cohort = map(get_time_to_event, group_by(dated, lambda r: r.patient_sid).values())
    for band, patients in group_by(
        (p for p in cohort if p[1] >= 0), lambda p: p[0]
    ).items():
        event_free, incidence = 1.0, 0.0
        for days in sorted({days for _, days, _ in patients}):
            n_at_risk = sum(duration >= days for _, duration, _ in patients)
            n_cancers, n_deaths, n_censored = (
                patients.count((band, days, event)) for event in range(3)
            )
            incidence += event_free * n_cancers / n_at_risk
            event_free *= 1 - (n_cancers + n_deaths) / n_at_risk
            yield band, days, n_at_risk, n_cancers, n_deaths, n_censored, event_free, incidence


def nodule_distribution_cube(tables):
    def get_cube_keys(n):
        return product((n.lobe, "all"), (n.texture, "all"), (n.band, "all"))

    keyed_reports = [
        (key, r)
        for r in _get_reports_with_nodules(tables)
        for key in get_cube_keys(r.dominant)
    ]
    for key, group in group_by(keyed_reports, lambda pair: pair[0]).items():
        rows = [r for _, r in group]
        n_patients = len({r.patient_sid for r in rows} - {None})
        n_spiculated = sum(r.dominant.spiculated for r in rows)
        yield *key, len(rows), n_patients, n_spiculated, fmean(r.size for r in rows)


def nodule_growth(tables):
    dated = [r for r in tables.current if r.patient_sid is not None and r.exam_at]
    lobe_sizes = [
        (r, lobe, max(n.size for n in nodules))
        for r in sorted(dated, key=lambda r: (r.exam_at, r.report_sid))
        for lobe, nodules in group_by(r.nodules, lambda n: n.lobe).items()
        if lobe != "unknown"
    ]
    for (patient_sid, lobe), history in group_by(
        lobe_sizes, lambda s: (s[0].patient_sid, s[1])
    ).items():
        for (prev, _, prev_size), (r, _, size) in pairwise(history):
            days = (r.date - prev.date).days
            doubling_days = (
                days / (3 * math.log2(size / prev_size))
                if days > 0 and size > prev_size > 0
                else None
            )
            yield r.report_sid, lobe, patient_sid, size, prev.report_sid, prev_size, days, doubling_days


def nodules_left_out_of_impression(tables):
    def get_max_size_in_body(r):
        return max((n.size for n in r.nodules if n.note == "rep"), default=0)

    eligible = [
        r
        for r in tables.current
        if get_max_size_in_body(r) >= 6 and (r.impression_text or "").strip()
    ]
    for radiologist, rows in group_by(eligible, lambda r: r.radiologist_id).items():
        sizes = [
            get_max_size_in_body(r)
            for r in rows
            if not rules.mentions(r.impression_text)
        ]
        yield radiologist, len(rows), len(sizes), len(sizes) / len(rows), max(
            sizes, default=None
        )


def growth_since_baseline(tables):
    by_exam = group_by(tables.current, lambda r: r.exam_sid)
    for sid, exam in tables.exam.items():
        path = [sid]
        while (
            prior_sid := tables.exam[path[-1]].prior_exam_sid
        ) in tables.exam and prior_sid not in path:
            path.append(prior_sid)
        if prior_sid in path:
            yield sid, None, None, None, _get_max_nodule_size(by_exam[sid]), None
            continue
        baseline = tables.exam[path[-1]]
        days = (
            exam.exam_at
            and baseline.exam_at
            and (exam.exam_at.date() - baseline.exam_at.date()).days
        )
        sizes = _get_max_nodule_size(by_exam[sid]), _get_max_nodule_size(
            by_exam[baseline.exam_sid]
        )
        yield sid, baseline.exam_sid, len(path) - 1, days, *sizes


def patient_nodule_registry(tables):
    for sid, reports in group_by(tables.current, lambda r: r.patient_sid).items():
        rows = [r for r in reports if r.nodules]
        if sid is None or not rows:
            continue
        dates = sorted(r.date for r in rows if r.date) or [None]
        latest = max(rows, key=lambda r: (nulls_first_key(r.date), r.report_sid))
        p = tables.patient[sid]
        history = (
            len(rows),
            _get_max_nodule_size(rows),
            dates[0],
            dates[-1],
            latest.size,
        )
        yield sid, *history, _get_worst_class(
            reports
        ), p.birth_year, p.smoking_status, p.death_date


def linked_patient_findings(tables):
    patient_sids = {r.patient_sid for r in tables.rad_reports}.union(tables.persons) - {
        None
    }
    by_patient = group_by(tables.current, lambda r: r.patient_sid)
    for linked_sids in set(map(tables.registrations, patient_sids)):
        rows = [r for sid in linked_sids for r in by_patient[sid]]
        n_facilities = len({r.facility_id for r in rows} - {None})
        yield min(linked_sids), len(linked_sids), len(
            rows
        ), n_facilities, _get_worst_class(rows), _get_max_nodule_size(rows)


def report_feature_table(tables):
    for r in tables.current:
        p = tables.patient[r.patient_sid]
        age = (
            r.date.year - p.birth_year if r.date and p.birth_year is not None else None
        )
        pack_years = (
            p.pack_years
            if p.pack_years is not None and 0 <= p.pack_years < 999
            else None
        )
        yield r.report_sid, *r.counts, r.size, r.score.severity, age, pack_years


def frequent_finding_sets(tables):
    baskets = [
        sorted({re.sub("[^a-z]", "", s.text.lower()) for s in spans})
        for r in tables.current
        if (spans := r.spans("imp", "desc") + r.spans("imp", "prog"))
    ]
    itemset_counts = Counter(
        s for b in baskets for n in range(1, len(b) + 1) for s in combinations(b, n)
    )
    for items, count in itemset_counts.items():
        if count * 200 >= len(baskets):
            yield "+".join(items), len(items), count, count / len(baskets)


def amended_findings(tables):
    prior_finding_pattern = r"(?is)outside\s+images\s+(\w+\s+){0,2}show.*?(?=\.\s|\Z)"
    prior_finding_pattern += r"|\b(previously|from|was)\s+[\d.]+\s*[mc]m"

    def extract_findings(version):
        impression, body = (
            text and re.sub(prior_finding_pattern, "", text)
            for text in version.texts.values()
        )
        r = Report(impression_text=impression, report_text=body)
        return r.score.name, r.size, r.followup and r.followup[1]

    ordered = sorted(
        tables.rad_reports, key=lambda r: (r.version_no, nulls_first_key(r.exam_sid))
    )
    for sid, rows in group_by(ordered, lambda r: r.report_sid).items():
        for old, new in pairwise({r.version_no: r for r in rows}.values()):
            before, after = extract_findings(old), extract_findings(new)
            is_escalated = (
                (new.score.severity or 0) > max(old.score.severity or 0, 3)
                or (new.size or 0) > (old.size or 0)
                or (after[2] or math.inf) < (before[2] or math.inf)
            )
            if before != after:
                pairs = (value for pair in zip(before, after) for value in pair)
                yield sid, new.version_no, new.patient_sid, *pairs, is_escalated
