"""Brute-force reference implementations of the Lung-RADS jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import pairwise
from statistics import fmean

from tests.brute import text as rules
from tests.brute.tables import group_by, safe_divide


def _get_scored_reports(tables):
    return [
        r
        for r in tables.current
        if r.score.name in ("0", "1", "2", "3", "4A", "4B", "4X")
    ]


def rads_standard_labels(tables):
    for r, note, _ in tables.notes:
        for s in r.spans(note, "rad"):
            yield *r.ids, note, s.begin, s.text, *reversed(rules.score(s.text))


def rads_worst_category(tables):
    return [(*r.ids, r.score_note, *reversed(r.score)) for r in tables.rad_reports]


def diag_code_normalization(tables):
    for r in tables.rad_reports:
        yield *r.ids, r.codes, sum(
            old != new for old, new in zip(r.diag_codes or [], r.codes)
        )


def rads_code_concordance(tables):
    return [(*r.ids, r.score.label, r.agreement) for r in tables.rad_reports]


def rads_code_confusion(tables):
    for category, rows in group_by(
        tables.current, lambda r: r.score.name or "NONE"
    ).items():
        for coded_category, count in Counter(r.coded_class for r in rows).items():
            yield category, coded_category, count, count / len(rows)


def coding_agreement_by_facility(tables):
    facility_names = {f.facility_id: f.facility_name for f in tables.facilities}
    counts = {
        facility: [sum(r.agreement == flag for r in rows) for flag in range(5)]
        for facility, rows in group_by(tables.current, lambda r: r.facility_id).items()
    }
    rates = {facility: safe_divide(n[2], n[2] + n[3]) for facility, n in counts.items()}
    for facility, n in counts.items():
        rate = rates[facility]
        rank = (
            None
            if rate is None
            else 1 + sum((other or 0) > rate for other in rates.values())
        )
        yield facility, facility_names.get(facility), *n, rate, safe_divide(
            n[2] + n[3], sum(n[2:])
        ), rank


def rads_section_conflicts(tables):
    for r in tables.current:
        imp, rep = map(rules.worst_score, r.texts.values())
        if imp.name and rep.name and imp != rep:
            yield r.report_sid, r.facility_id, r.radiologist_id, imp.name, rep.name, rep > imp


def rads_volume_rollup(tables):
    networks = {f.facility_id: f.network_name for f in tables.facilities}
    for depth, grain in enumerate(["total", "network", "facility", "year"]):

        def get_rollup_key(r, depth=depth):
            dimensions = (
                networks.get(r.facility_id) or "unknown",
                r.facility_id,
                r.date and r.date.year,
            )
            return dimensions[:depth] + (None,) * (3 - depth)

        for key, rows in group_by(_get_scored_reports(tables), get_rollup_key).items():
            n_positive = sum(r.score.name[0] in "34" for r in rows)
            n_suspicious = sum(r.score.name[0] == "4" for r in rows)
            n_patients = len({r.patient_sid for r in rows} - {None})
            yield grain, *key, len(
                rows
            ), n_positive, n_suspicious, n_patients, n_positive / len(rows)


def rads_transitions(tables):
    dated = [
        r
        for r in _get_scored_reports(tables)
        if r.patient_sid is not None and r.exam_at
    ]
    dated.sort(key=lambda r: (r.exam_at, r.report_sid))
    transitions = [
        pair
        for rows in group_by(dated, lambda r: r.patient_sid).values()
        for pair in pairwise(rows)
    ]
    for from_category, outgoing in group_by(
        transitions, lambda pair: pair[0].score.name
    ).items():
        for to_category, pairs in group_by(
            outgoing, lambda pair: pair[1].score.name
        ).items():
            mean_days = fmean((curr.date - prev.date).days for prev, curr in pairs)
            yield from_category, to_category, len(pairs), len(pairs) / len(
                outgoing
            ), mean_days


def cancer_yield_by_category(tables):
    def get_days_to_diagnosis(r):
        return (tables.cancer_date.get(r.patient_sid, dt.date.max) - r.date).days

    eligible = [
        r
        for r in tables.current
        if r.patient_sid is not None and r.date and r.score.name
    ]
    at_risk = [
        r for r in eligible if r.date.year < 2024 and get_days_to_diagnosis(r) >= 0
    ]
    for category, rows in group_by(at_risk, lambda r: r.score.name).items():
        n_cancers = sum(get_days_to_diagnosis(r) <= 365 for r in rows)
        yield category, len(rows), n_cancers, n_cancers / len(rows)
