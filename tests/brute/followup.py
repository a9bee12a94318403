"""Brute-force reference implementations of the follow-up jobs."""

from __future__ import annotations

import datetime as dt
import re
from statistics import fmean, multimode

import numpy as np

from tests.brute import text as rules
from tests.brute.tables import (
    NOTE_TYPES,
    Report,
    group_by,
    nulls_first_key,
    safe_divide,
)

TODAY = dt.date(2025, 1, 1)
TASK_KIND_PATTERNS = [
    "^pet",
    "biopsy|bronchoscopy|visualization",
    "consultation|board",
    "^mr",
    "ct",
    "",
]


def followup_due_dates(tables):
    for r in tables.current:
        if r.followup:
            yield r.report_sid, r.patient_sid, r.facility_id, r.date, *r.followup, r.due


def followup_adherence(tables):
    for r in tables.current:
        if not r.due or r.patient_sid is None:
            continue
        exam_sid, wait_days = tables.next_exam(
            r, "LDCT_CHEST CT_CHEST PET_CT", (TODAY - r.date).days - 1
        )
        completed_on = wait_days and r.date + dt.timedelta(wait_days)
        deadline = r.due + dt.timedelta(30)
        if completed_on:
            outcome = "on_time" if completed_on <= deadline else "late"
        elif (tables.patient[r.patient_sid].death_date or TODAY) < TODAY:
            outcome = "deceased"
        else:
            outcome = "overdue" if deadline < TODAY else "pending"
        yield r.report_sid, r.patient_sid, r.facility_id, r.due, exam_sid, completed_on, outcome


def overdue_followup_worklist(tables):
    overdue_sids = {
        row[0] for row in followup_adherence(tables) if row[-1] == "overdue"
    }
    rows = sorted(
        (r for r in tables.current if r.report_sid in overdue_sids),
        key=lambda r: (r.due, r.ids[0]),
    )
    rows.sort(
        key=lambda r: (nulls_first_key(r.score.severity), nulls_first_key(r.size)),
        reverse=True,
    )
    for facility, facility_rows in group_by(rows, lambda r: r.facility_id).items():
        most_urgent = [
            group[0]
            for group in group_by(facility_rows, lambda r: r.patient_sid).values()
        ]
        for rank, r in enumerate(most_urgent[:25], start=1):
            yield facility, rank, r.patient_sid, r.report_sid, r.score.severity, r.size, r.due


def suspicious_without_advice(tables):
    reasons = {(True, False): "category", (False, True): "size", (True, True): "both"}
    for r in tables.current:
        reason = reasons.get((r.score.name in ("4A", "4B", "4X"), (r.size or 0) >= 8))
        if reason and not r.has("rec", "fu"):
            yield r.report_sid, r.patient_sid, r.facility_id, r.date, r.score.name, r.size, reason


def time_to_workup(tables):
    dated = [r for r in tables.current if r.patient_sid is not None and r.date]
    suspicious = [r for r in dated if r.score.name in ("4B", "4X")]
    for facility, rows in group_by(suspicious, lambda r: r.facility_id).items():
        wait_days = [
            days
            for r in rows
            if (days := tables.next_exam(r, "PET_CT LUNG_BIOPSY", 180)[1])
        ]
        quantiles = (
            np.quantile(wait_days, [0.5, 0.9]).tolist() if wait_days else [None, None]
        )
        yield facility, len(rows), len(wait_days), *quantiles


def advised_tasks_by_category(tables):
    def get_task_kinds(r):
        tasks = [
            task for note in NOTE_TYPES for task in r.beside(note, "rec_task", "rec")
        ]
        return {
            next(kind for kind in TASK_KIND_PATTERNS if rules.search(kind, task))
            for task in tasks
        }

    for category, rows in group_by(
        tables.current, lambda r: r.score.name or "NONE"
    ).items():
        task_kinds = [kind for r in rows for kind in get_task_kinds(r)]
        yield category, len(rows), *map(task_kinds.count, TASK_KIND_PATTERNS)


def advised_interval_by_nodule(tables):
    nodule_reports = [r for r in tables.current if r.nodules]
    for key, rows in group_by(
        nodule_reports, lambda r: (r.dominant.band, r.dominant.texture)
    ).items():
        if days := [r.followup[1] for r in rows if r.followup]:
            mode_days = min(multimode(days))
            yield *key, len(rows), len(days), fmean(days), mode_days, days.count(
                mode_days
            ) / len(days)
        else:
            yield *key, len(rows), 0, None, None, None


def score_ignoring_version(report):
    version_pattern = r"(?i)(?<=rads)\s*(\xae|v?(1\.[01]|20\d\d)\b)|(\blr\s*\d\w?:[a-z\s]+;\s*){2,9}lr"
    impression, body = (
        text and re.sub(version_pattern, "", text) for text in report.texts.values()
    )
    return Report(impression_text=impression, report_text=body).score


def _get_lung_nodules(report):
    exclusion_pattern = (
        r"adrenal|hepatic|kidney|spleen|thyroid|aorta|(?<!no[nt]\W)\bcalcified"
    )
    texture_patterns = {
        "subsolid": r"(sub|part(ly)?|semi)\W*solid",
        "ground_glass": r"ground\W*glass|non\W*solid|\bggo\b",
        "solid": "",
    }
    stability_pattern = (
        r"\b(stable|unchanged|similar|as\s+before"
        r"|(not?|without)\s+(interval\s+)?(enlarg|increas|bigger|progress|evolution))"
    )
    for n in report.nodules:
        sentence = rules.phrases(report.texts[n.note])[n.phrase_no - 1].text
        if not rules.search(exclusion_pattern, sentence):
            texture = next(
                name
                for name, cue in texture_patterns.items()
                if rules.search(cue, sentence)
            )
            is_stable = bool(rules.search(stability_pattern, sentence))
            yield {
                "note": n.note,
                "size_mm": n.size,
                "texture": texture,
                "stable": is_stable,
            }


def _matches_rule(rule, case):
    equality_fields = ("procedure_code", "rad_class", "risk", "texture", "stable")
    lower_bounds = {
        n: getattr(rule, f"least_{n}") for n in ("size_mm", "solid_mm", "nodule_count")
    }
    return all(
        getattr(rule, name) in (None, case.get(name)) for name in equality_fields
    ) and all(
        bound is None or case.get(name) is not None and case[name] >= bound
        for name, bound in lower_bounds.items()
    )


def guideline_prescriptions(tables):
    solid_parts = group_by(
        (p for p in tables.solid_parts if (p.solid_mm or 0) > 0), lambda p: p.report_sid
    )
    for r in tables.current:
        nodules, exam = list(_get_lung_nodules(r)), tables.exam.get(r.exam_sid)
        case = {
            "procedure_code": exam and exam.procedure_code,
            "rad_class": score_ignoring_version(r).name,
            "risk": (
                "low"
                if tables.patient[r.patient_sid].smoking_status == "never"
                else "high"
            ),
            "nodule_count": max(
                sum(n["note"] == note for n in nodules) for note in NOTE_TYPES
            ),
            "solid_mm": max(
                (p.solid_mm for p in solid_parts[r.report_sid]), default=None
            ),
        }
        matching_rules = [
            g
            for g in tables.guideline_rules
            if any(_matches_rule(g, case | n) for n in nodules or [{}])
        ]
        if g := min(matching_rules, key=lambda g: g.rule_id, default=None):
            recommendation = (
                g.guideline,
                g.exemption,
                g.min_step,
                g.max_step,
                g.min_days,
                g.max_days,
            )
            yield r.report_sid, r.patient_sid, r.facility_id, *case.values(), g.rule_id, *recommendation


def _get_screening_dates(tables, patient_sid):
    completed_exams = (
        exam
        for sid in tables.registrations(patient_sid)
        for exam in tables.completed[sid]
    )
    return [
        exam.exam_at.date()
        for exam in completed_exams
        if exam.procedure_code == "LDCT_CHEST"
    ]


def screening_return_rates(tables):
    def classify_outcome(r):
        if any(
            1 <= (date - r.date).days <= 456
            for date in _get_screening_dates(tables, r.patient_sid)
        ):
            return "returned"
        death_dates = {
            tables.patient[sid].death_date
            for sid in tables.registrations(r.patient_sid)
        } - {None}
        return (
            "died"
            if death_dates and 0 <= (max(death_dates) - r.date).days <= 456
            else "lost"
        )

    dated = [r for r in tables.current if r.patient_sid is not None and r.date]
    negatives = [
        r for r in dated if r.score.name in ("1", "2") and (TODAY - r.date).days > 456
    ]
    for key, rows in group_by(
        negatives, lambda r: (r.facility_id, r.date.year)
    ).items():
        n_returned, n_died = map(
            list(map(classify_outcome, rows)).count, ("returned", "died")
        )
        yield *key, len(rows), n_returned, n_died, safe_divide(
            n_returned, len(rows) - n_died
        )


def cancer_detection_routes(tables):
    by_patient = group_by(
        (r for r in tables.current if r.date), lambda r: r.patient_sid
    )
    first_report_date = min(
        (r.date for r in tables.rad_reports if r.date), default=dt.date.max
    )

    def classify_route(diagnosis):
        def is_in_lookback(date):
            return 0 <= (diagnosis.diagnosed_on - date).days <= 730

        patient_reports = (
            r
            for sid in tables.registrations(diagnosis.patient_sid)
            for r in by_patient[sid]
        )
        prior_reports = [r for r in patient_reports if is_in_lookback(r.date)]
        categories = {r.score.name for r in prior_reports}
        conditions = {
            "positive_screen": categories & {"3", "4A", "4B", "4X"},
            "negative_screen": categories & {"1", "2"},
            "unread_screen": any(
                map(is_in_lookback, _get_screening_dates(tables, diagnosis.patient_sid))
            ),
            "incidental_nodule": any(r.nodules for r in prior_reports),
            "no_finding": prior_reports,
            "short_history": (diagnosis.diagnosed_on - first_report_date).days < 730,
        }
        return next(
            (route for route, is_met in conditions.items() if is_met), "not_imaged"
        )

    lung_cancers = [
        d for d in tables.cancer_diagnoses if d.cancer_site == "LUNG" and d.diagnosed_on
    ]
    with_patient_sid = (d for d in lung_cancers if d.patient_sid is not None)
    by_person = group_by(
        with_patient_sid, lambda d: tables.registrations(d.patient_sid)
    )
    first_diagnoses = [
        min(ds, key=lambda d: (d.diagnosed_on, d.diagnosis_id))
        for ds in by_person.values()
    ]
    for route, diagnoses in group_by(first_diagnoses, classify_route).items():
        for stage, stage_diagnoses in group_by(
            diagnoses, lambda d: d.cancer_stage
        ).items():
            yield route, stage, len(stage_diagnoses), len(stage_diagnoses) / len(
                diagnoses
            )
