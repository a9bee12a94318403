"""Brute-force reference implementations of the jobs that validate input and load findings."""

from __future__ import annotations

import datetime as dt
import json

from tests.brute import text as rules
from tests.brute.tables import Report, group_by


def report_key_audit(tables):
    for (exam_sid, report_sid), rows in group_by(
        tables.rad_reports, lambda r: r.key
    ).items():
        versions = {r.version_no for r in rows}
        issue = (
            "null_key"
            if exam_sid is None
            else "versions" if len(versions) > 1 else "copies"
        )
        if len(rows) > 1 or exam_sid is None:
            yield exam_sid, report_sid, len(rows), len(versions), max(versions), issue


def input_quality_profile(tables):
    known_patient_sids = {p.patient_sid for p in tables.patients}
    for facility, rows in group_by(tables.rad_reports, lambda r: r.facility_id).items():
        yield (
            facility,
            len(rows),
            sum(not (r.impression_text or "").strip() for r in rows),
            sum(not (r.report_text or "").strip() for r in rows),
            sum(r.diag_codes is None for r in rows),
            sum(r.exam_sid not in tables.exam for r in rows),
            sum(r.patient_sid not in known_patient_sids for r in rows),
            sum(
                r.loaded_at - r.exam_at > dt.timedelta(hours=168)
                for r in rows
                if r.exam_at
            ),
            max(
                (len(r.report_text) for r in rows if r.report_text is not None),
                default=None,
            ),
        )


def parse_line(payload) -> tuple[str, Report | None]:
    try:
        record = json.loads(payload or "", parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None
    r = Report(
        exam_sid=record.get("RadiologyRegisteredExamSID"),
        report_sid=record.get("RadiologyNuclearMedicineReportSID"),
        impression_text=record.get("ImpressionText"),
        report_text=record.get("ReportText"),
        diag_codes=record.get("diagCode_code_lst"),
    )
    if not all(type(key) is int and -(2**63) <= key < 2**63 for key in r.key):
        return "bad_key", None
    if not isinstance(r.diag_codes, list | None):
        return "bad_field", None
    if not all(
        isinstance(v, str | None) for v in [*r.texts.values(), *(r.diag_codes or [])]
    ):
        return "bad_field", None
    return "ok", r


def inbox_validation(tables):
    for line in tables.report_inbox:
        status, r = parse_line(line.payload)
        yield line.line_id, line.file_name, status, *(r.key if r else (None, None))


def inbox_files_to_findings(tables):
    latest_by_key = {}
    for line in sorted(tables.report_inbox, key=lambda line: line.line_id):
        if r := parse_line(line.payload)[1]:
            latest_by_key[r.key] = line.line_id, r
    return [
        (*r.key, line_id, *r.wide(r.listed))
        for line_id, r in latest_by_key.values()
        if r.is_kept
    ]


def findings_long(tables):
    for r, note, _ in tables.notes:
        for category in rules.PATTERNS if r.is_kept else ():
            for span_no, s in enumerate(r.listed(note, category), start=1):
                yield *r.ids, note, category, span_no, s.text, s.begin, s.end


def findings_backfill_by_month(tables):
    by_month = group_by(
        tables.rad_reports, lambda r: f"{r.exam_at:%Y-%m}" if r.exam_at else "unknown"
    )
    for month, rows in by_month.items():
        output_rows = [r for r in rows if r.is_kept]
        n_lung_reports = sum(r.is_lung for r in rows)
        yield month, len(rows), n_lung_reports, len(output_rows), sum(
            sum(r.counts) for r in output_rows
        )


def findings_merge_changes(tables):
    for r in (tables.latest_by_key | tables.deciding_changes).values():
        if getattr(r, "change_type", None) != "DELETE" and r.is_kept:
            yield *r.key, r.version_no, *r.summary


def group_tables_assembly(tables):
    rows = tables.latest_by_key.values()
    return [(*r.key, r.version_no, *r.wide(r.listed)) for r in rows if r.is_kept]
