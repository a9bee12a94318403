"""Reference implementations of the extraction jobs."""

from __future__ import annotations

from functools import partial

from tests.brute import text as rules
from tests.brute.tables import NOTE_TYPES, format_flag, group_by


def extract_findings_wide(t):
    return [
        (*report.key, report.version_no, *report.wide(report.listed))
        for report in t.rad_reports
        if report.is_kept
    ]


def extract_findings_as_coded(t):
    return [
        (*report.key, report.version_no, *report.wide(report.as_coded))
        for report in t.rad_reports
        if report.is_lung
    ]


def lung_report_filter(t):
    return [
        (*report.ids, *report.lung_hits) for report in t.rad_reports if report.is_lung
    ]


def current_lung_reports(t):
    for report in t.current:
        metadata = (
            report.patient_sid,
            report.facility_id,
            report.radiologist_id,
            report.exam_at,
            report.date,
        )
        yield *report.ids, *metadata, *report.texts.values(), report.diag_codes


def phrase_split(t):
    for report, note_type, text in t.notes:
        for phrase in rules.phrases(text):
            yield *report.ids, note_type, phrase.no, phrase.begin, phrase.begin + len(
                phrase.text
            ), phrase.text


def section_presence_flags(t):
    return [(*report.ids, *report.flags(report.spans)) for report in t.rad_reports]


def _extract_spans(categories, t):
    for report, note_type, _ in t.notes:
        for category in categories:
            for span in report.spans(note_type, category):
                yield *report.ids, note_type, category, span.text, span.begin, span.end


size_term_spans = partial(_extract_spans, ["size", "term"])
location_spans = partial(_extract_spans, ["loc"])
descriptor_spans = partial(_extract_spans, ["desc"])
progression_spans = partial(_extract_spans, ["prog"])
recommendation_spans = partial(_extract_spans, ["rec"])
recommended_task_spans = partial(_extract_spans, ["rec_task"])
followup_spans = partial(_extract_spans, ["fu"])
followup_time_spans = partial(_extract_spans, ["fu_time"])
rads_spans = partial(_extract_spans, ["rad"])


def _group_site_patterns(t):
    return group_by(
        sorted(t.site_patterns, key=lambda p: p.pattern_id), lambda p: p.group_name
    )


def _find_site_matches(pattern, group, text):
    if pattern.search_scope == "note":
        return rules.find_in_text(pattern.regex_text, text)
    required_patterns = [p.regex_text for p in group if p.search_scope != "note"]
    return [
        span
        for span in rules.find_in_phrases(pattern.regex_text, text, required_patterns)
        if not rules.is_negated(span)
    ]


def custom_group_spans(t):
    for group_name, group in _group_site_patterns(t).items():
        for report, note_type, text in t.notes:
            for pattern in group:
                for span in _find_site_matches(pattern, group, text):
                    yield *report.ids, note_type, pattern.pattern_id, group_name, pattern.label_name, span.text, span.begin, span.end


def custom_group_flags(t):
    for group_name, group in _group_site_patterns(t).items():
        for report in t.rad_reports:
            matches = [
                [
                    _find_site_matches(pattern, group, report.texts[note_type])
                    for note_type in NOTE_TYPES
                ]
                for pattern in group
            ]
            if not any(map(any, matches)):
                continue
            for pattern, spans_by_note in zip(group, matches):
                match_columns = []
                for spans in spans_by_note:
                    match_columns += [
                        [span.text for span in spans],
                        [[span.begin, span.end] for span in spans],
                    ]
                group_flag = format_flag(group[0].flag_code, *matches[0])
                yield *report.ids, group_name, pattern.pattern_id, pattern.label_name, *match_columns, group_flag
