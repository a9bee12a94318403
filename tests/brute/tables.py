"""The input tables as Python objects, with derived fields for each report."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.brute import text as rules

NOTE_TYPES = ("imp", "rep")

# Each group's categories and flag code, in output order.
GROUPS = {
    "size_term": (("size", "term"), "S"),
    "rec": (("rec",), "R"),
    "rec_task": (("rec_task",), "RT"),
    "fu": (("fu",), "F"),
    "fu_time": (("fu_time",), "FT"),
    "desc": (("desc",), "D"),
    "prog": (("prog",), "P"),
    "loc": (("loc",), "L"),
    "rad": (("rad",), "LR"),
}
CATEGORY_DEPENDENCIES = {"rec_task": "rec", "fu_time": "fu"}


class Nodule(NamedTuple):
    note: str
    phrase_no: int
    size: float
    lobe: str
    texture: str
    spiculated: bool
    progressing: bool

    @property
    def band(self) -> str:
        bands = ["under_6", "6_to_8", "8_to_15", "from_15"]
        return bands[sum(self.size >= bound for bound in (6, 8, 15))]


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def safe_divide(numerator, denominator) -> float | None:
    return numerator / denominator if denominator else None


def nulls_first_key(value) -> tuple:
    return value is not None, value


def format_flag(code: str, in_imp, in_rep) -> str | None:
    return (
        "_".join(prefix + code for prefix, hit in (("I", in_imp), ("R", in_rep)) if hit)
        or None
    )


class Report(SimpleNamespace):
    @property
    def ids(self) -> tuple:
        return self.report_sid, self.exam_sid, self.version_no

    @property
    def key(self) -> tuple:
        return self.exam_sid, self.report_sid

    @property
    def texts(self) -> dict:
        return {"imp": self.impression_text, "rep": self.report_text}

    @property
    def date(self) -> dt.date | None:
        return self.exam_at and self.exam_at.date()

    @cached_property
    def lung_hits(self) -> list[bool]:
        lung_pattern = "(?ai)lung|pulmonary|pneumon|bronch|alveo|pleura|respir"
        return [
            bool(re.search(lung_pattern, text or "")) for text in self.texts.values()
        ]

    @property
    def is_lung(self) -> bool:
        return any(self.lung_hits)

    @property
    def codes(self) -> list:
        labels = {
            f"LUNGRADS {name}" for _, name, _ in rules.RADS_CLASSES if name[0] in "234"
        }
        variants = {
            re.sub("(BENIGN|SUSPICIOUS)", r"\1 NODULE", label): label
            for label in labels
        }
        return [variants.get(code, code) for code in self.diag_codes or []]

    @property
    def coded_class(self) -> str:
        for name in ("4X", "4B", "4A", "3", "2", "1", "0", "S"):
            if any(
                rules.search(rf"^LUNGRADS {name}\b", code or "") for code in self.codes
            ):
                return name
        return "NONE"

    def spans(self, note: str, category: str) -> list:
        return rules.spans(category, self.texts[note])

    def has(self, *categories: str) -> bool:
        return any(
            self.spans(note, category) for note in NOTE_TYPES for category in categories
        )

    def listed(self, note: str, category: str) -> list:
        """Return the spans that the main extraction job outputs for this note and category."""
        return (
            self.spans(note, category)
            if self.has(CATEGORY_DEPENDENCIES.get(category, category))
            else []
        )

    def as_coded(self, note: str, category: str) -> list:
        return rules.find_first_occurrence_spans(category, self.texts[note])

    @cached_property
    def counts(self) -> list[int]:
        return [
            sum(len(self.listed(note, c)) for note in NOTE_TYPES)
            for c in rules.PATTERNS
        ]

    @property
    def score_note(self) -> str | None:
        return next((note for note in NOTE_TYPES if self.spans(note, "rad")), None)

    @cached_property
    def score(self) -> rules.Score:
        return rules.worst_score(self.texts.get(self.score_note))

    @cached_property
    def agreement(self) -> int:
        codes = "\n".join(filter(None, self.codes)).lower()
        if self.score.label and self.score.label.lower() in codes:
            return 2
        outcomes = {
            (False, False): 0,
            (False, True): 1,
            (True, True): 3,
            (True, False): 4,
        }
        return outcomes[bool(self.score.label), "lungrad" in codes]

    @property
    def is_kept(self) -> bool:
        return self.is_lung and (any(self.flags(self.listed)) or self.agreement > 0)

    def flags(self, get_spans) -> list:
        return [
            format_flag(code, *(get_spans(n, cs[0]) for n in NOTE_TYPES))
            for cs, code in GROUPS.values()
        ]

    def wide(self, get_spans) -> list:
        values = [*self.texts.values(), self.codes]
        for (categories, _), group_flag in zip(GROUPS.values(), self.flags(get_spans)):
            for spans in (
                get_spans(note, category)
                for category in categories
                for note in NOTE_TYPES
            ):
                values += [[s.text for s in spans], [[s.begin, s.end] for s in spans]]
            if "rad" in categories:
                values += [self.score.label, self.agreement]
            values.append(group_flag)
        return values

    @property
    def summary(self) -> list:
        return [
            *self.flags(self.listed),
            self.score.label,
            self.agreement,
            sum(self.counts),
        ]

    def words(self, note: str, category: str, phrase) -> list[str]:
        return [
            s.text.lower()
            for s in self.spans(note, category)
            if s.phrase.no == phrase.no
        ]

    def beside(self, note: str, category: str, anchor_category: str) -> list[str]:
        return [
            s.text
            for s in self.spans(note, category)
            if self.words(note, anchor_category, s.phrase)
        ]

    @cached_property
    def nodules(self) -> list[Nodule]:
        return [
            self._nodule(note, phrase, max(max(values) for _, values in measurements))
            for note, text in self.texts.items()
            for phrase, measurements in group_by(
                rules.extract_measurements(text), lambda m: m[0].phrase
            ).items()
            if self.words(note, "term", phrase)
        ]

    def _nodule(self, note: str, phrase, size: float) -> Nodule:
        lobe_matches = (
            re.search(r"(right|left)\W*(upper|middle|lower)", location)
            for location in self.words(note, "loc", phrase)
        )
        lobe = next(
            (f"{m[1][0]}{m[2][0]}L".upper() for m in lobe_matches if m), "unknown"
        )
        descriptors = self.words(note, "desc", phrase)
        prefixes = {
            "subsolid": ("sub", "partly"),
            "ground_glass": "ground",
            "solid": "solid",
        }
        textures = (
            name
            for name, prefix in prefixes.items()
            if any(d.startswith(prefix) for d in descriptors)
        )
        spiculated = any(d.startswith("spicul") for d in descriptors)
        progressing = bool(self.words(note, "prog", phrase))
        return Nodule(
            note,
            phrase.no,
            size,
            lobe,
            next(textures, "unknown"),
            spiculated,
            progressing,
        )

    @property
    def dominant(self) -> Nodule | None:
        return min(
            self.nodules, key=lambda n: (-n.size, n.note, n.phrase_no), default=None
        )

    @property
    def size(self) -> float | None:
        return self.dominant and self.dominant.size

    @cached_property
    def followup(self) -> tuple[str, int] | None:
        for note in NOTE_TYPES:
            intervals = map(rules.interval_days, self.beside(note, "fu_time", "fu"))
            if valid_intervals := [days for days in intervals if days and days <= 1825]:
                return note, min(valid_intervals)
        return None

    @property
    def due(self) -> dt.date | None:
        return (
            self.followup and self.date and self.date + dt.timedelta(self.followup[1])
        )


class Tables:
    """The Parquet tables in a data directory, each lazily loaded as an attribute holding a list of rows."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __getattr__(self, name: str) -> list:
        if name.startswith("_"):
            raise AttributeError(name)
        row_cls = (
            Report if name in ("rad_reports", "report_changes") else SimpleNamespace
        )
        rows = [
            row_cls(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    @cached_property
    def notes(self) -> list[tuple[Report, str, str | None]]:
        return [
            (r, note, text) for r in self.rad_reports for note, text in r.texts.items()
        ]

    @cached_property
    def newest(self) -> list[Report]:
        """The latest version of each report, including non-lung reports."""
        return [
            max(rows, key=lambda r: (r.version_no, nulls_first_key(r.exam_sid)))
            for rows in group_by(self.rad_reports, lambda r: r.report_sid).values()
        ]

    @cached_property
    def current(self) -> list[Report]:
        return [r for r in self.newest if r.is_lung]

    @cached_property
    def without_copies(self) -> list[Report]:
        return list({r.ids: r for r in self.rad_reports}.values())

    @cached_property
    def latest_by_key(self) -> dict:
        return {r.key: r for r in sorted(self.rad_reports, key=lambda r: r.version_no)}

    @cached_property
    def deciding_changes(self) -> dict:
        sorted_changes = sorted(self.report_changes, key=lambda c: c.change_id)
        return {
            c.key: c for c in sorted_changes if c.change_type in ("UPSERT", "DELETE")
        }

    @cached_property
    def exam(self) -> dict:
        return {e.exam_sid: e for e in self.rad_exams}

    @cached_property
    def patient(self) -> dict:
        null_fields = dict.fromkeys(
            ["birth_year", "smoking_status", "pack_years", "death_date"]
        )
        patients_by_sid = {p.patient_sid: p for p in self.patients}
        return defaultdict(lambda: SimpleNamespace(**null_fields), patients_by_sid)

    @cached_property
    def cancer_date(self) -> dict:
        lung_cancers = [
            d
            for d in self.cancer_diagnoses
            if d.cancer_site == "LUNG" and d.diagnosed_on
        ]
        by_patient = group_by(lung_cancers, lambda d: d.patient_sid)
        return {
            sid: min(d.diagnosed_on for d in diagnoses)
            for sid, diagnoses in by_patient.items()
        }

    def truths(self, label: str) -> dict:
        reviews = sorted(self.chart_reviews, key=lambda r: (r.reviewed_at, r.review_id))
        return {
            r.report_sid: getattr(r, label)
            for r in reviews
            if getattr(r, label) is not None
        }

    @cached_property
    def persons(self) -> dict:
        components = {}
        for link in self.patient_links:
            linked_sids = {link.patient_sid, link.other_patient_sid} - {None}
            merged = frozenset(linked_sids).union(
                *(components.get(sid, ()) for sid in linked_sids)
            )
            components.update(dict.fromkeys(merged, merged))
        return components

    def registrations(self, patient_sid: int) -> frozenset:
        """Return all patient IDs that belong to the same person."""
        return self.persons.get(patient_sid, frozenset([patient_sid]))

    @cached_property
    def completed(self) -> dict:
        completed_exams = [
            e
            for e in self.rad_exams
            if e.exam_at and (e.exam_status or "").strip(" ").upper() == "COMPLETE"
        ]
        return group_by(
            sorted(completed_exams, key=lambda e: (e.exam_at, e.exam_sid)),
            lambda e: e.patient_sid,
        )

    def next_exam(
        self, report: Report, procedure_codes: str, within_days: int
    ) -> tuple:
        """Return (exam ID, days until exam) for the patient's next completed exam with a matching procedure code."""
        for exam in self.completed[report.patient_sid]:
            wait_days = (exam.exam_at.date() - report.date).days
            if (
                exam.procedure_code in procedure_codes.split()
                and 1 <= wait_days <= within_days
            ):
                return exam.exam_sid, wait_days
        return None, None
