"""Brute-force reference implementations that compute the final output of the streaming jobs."""

from __future__ import annotations

from tests.brute.extraction import extract_findings_wide
from tests.brute.tables import group_by

stream_extract_findings = extract_findings_wide


def stream_upsert_findings(tables):
    for change in tables.deciding_changes.values():
        if change.change_type == "UPSERT" and change.is_kept:
            yield *change.key, change.change_id, change.version_no, *change.summary


def stream_daily_category_counts(tables):
    scored = [r for r in tables.without_copies if r.date and r.score.name]
    for key, rows in group_by(
        scored, lambda r: (r.date, r.facility_id, r.score.name)
    ).items():
        yield *key, len(rows), sum(r.agreement == 3 for r in rows)


def _get_known_patient_reports(tables, min_severity):
    dated = [
        r for r in tables.without_copies if r.patient_sid is not None and r.exam_at
    ]
    return [r for r in dated if (r.score.severity or 0) >= min_severity]


def stream_patient_status(tables):
    for sid, rows in group_by(
        _get_known_patient_reports(tables, 1), lambda r: r.patient_sid
    ).items():
        latest = max(
            rows, key=lambda r: (r.exam_at, r.report_sid, r.version_no, r.score)
        )
        worst_score = max(r.score for r in rows)
        first_date = min(r.date for r in rows)
        yield sid, first_date, latest.report_sid, latest.date, latest.score.name, worst_score.name


def stream_followup_closure(tables):
    for r in _get_known_patient_reports(tables, 4):
        followup_exam = tables.next_exam(
            r, "LDCT_CHEST CT_CHEST PET_CT LUNG_BIOPSY", 365
        )
        yield *r.ids, r.patient_sid, r.score.name, *followup_exam
