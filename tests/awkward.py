"""Small test tables covering edge cases and invalid input. All data is synthetic."""

from __future__ import annotations

import json
import random

from tests.support import datetime_at_day

# Synthetic dictation fragments, some deliberately corrupted.
SENTENCES = [
    "There is a 6mm nodule",
    "No 7mm lesion",
    "7 mm lesion, axial image",
    "Caliper note axial-4mm for the lesion",
    "9 mm nodule\r\non axial images",
    "A 1.2 cm x 8 mm spiculated solid mass in the right upper lobe, enlarged",
    "Sub-3mm ground glass opacity, left-lower lobe",
    "4-5 mm partly solid pulmonary nodules in the RIGHT MIDDLE LOBE",
    "0.6 cm subsolid nodule in the left upper lobe, no progression",
    "15 mm part-solid nodule in the right upper lobe",
    "0 mm nodule in the right upper lobe",
    "8 mm solid nodule, right upper lobe",
    "Nodule volume 120 mm³ middle lobe",
    "Nodule of 3 cm2 area and ٣ mm depth",
    "Résumé: côté droit lobe, 📌 nodule de 4 mm",
    "field\x01break before a 5 mm nodule\x01 at the apex",
    "no\x1cnew mass\x0band énew \U0001d400no new ſmall leſion",
    "Renewed cough, no new mass",
    "No new or enlarging nodules",
    "No effusion, but a prominent calcified node",
    "(not spiculated), no/not bigger, no_new increased, n.o worrisome",
    "Denies\\r\\n suspicious symptoms without: ; , calcifications",
    "Prior left lower lobectomy and lobelobelobe",
    "x" * 60 + " é " + "9a" * 40 + " lobe",
    "Recommend repeat CT chest in 3-6 months",
    "Follow-up PET/CT in two weeks is recommended",
    "F/U in 1 year or 6 months to a year",
    "Annual follow up for this 64 year old",
    "Follow-up in 0 months, seventeen-weeks or 99999999999999999999 years",
    "No follow-up needed; biopsy not recommended",
    "We recommend tumor board, MRI and bronchoscopy",
    "Lung-RADS 4A",
    "Lung-RADS 4a",
    "LUNG-RADS[2022] 3",
    "Lung-RADS 2022 category 3",
    "Lung-RADS 1.1 category 3",
    "LR 4B: SUSPICIOUS",
    "LR 4B: VERY SUSPICIOUS",
    "LungRADS category 4X",
    "Lung RADS score of 2 benign",
    "Lung-RADS:2",
    "Lung-RADS® 0",
    "lung-rads 0",
    "LUNG-RADS MODIFIER: None",
    "LUNG-RADS MODIFIER: S",
    "The pleura shows an irregular nodule",
    "Lungs are clear",
    "Normal heart",
    "",
    "  ",
]
CODES = [
    None,
    "",
    "OTHER FINDING",
    "LUNGRADS 4A: SUSPICIOUS NODULE",
    "LUNGRADS 4A: SUSPICIOUS NODULE ",
    "lungrads 4b: suspicious",
    "LUNGRADS 3: PROBABLY BENIGN NODULE",
    "LUNGRADS 2: BENIGN NODULE APPEARANCE OR BEHAVIOR",
    "LUNGRADS 1",
    "LUNGRADS 12",
    "LUNG-RADS 1: NEGATIVE",
]
SITE_PATTERNS = [
    (5, "sided", "phrase", "XX", "side", r"\b(?:left|right)\b"),
    (2, "sided", "phrase", "SD", "lobe's", r"lobe$|lobe(?=,)"),
    (9, "sided", "note", "XX", "score", r"(?<!\[)[0-9]{4}"),
    (3, "odd ${name}", "sentence", "O'D", "maybe empty", r"x*"),
    (4, "doubled", "note", "DB", "letters", r"([a-z])\1"),
    (-1, "opening", "phrase", "OP", "first word", r"^\w+"),
    (7, "absent", "phrase", "AB", "nothing", "asbestos"),
]
_EXAM = "RadiologyRegisteredExamSID"
_REPORT = "RadiologyNuclearMedicineReportSID"
_JSON_KEY_FIELDS = f'"{_EXAM}": 1, "{_REPORT}": 2'

# Synthetic JSON lines, most deliberately corrupted, each with its expected validation status.
INBOX_LINE_CASES = [
    (None, "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ("[]", "malformed"),
    ("7", "malformed"),
    (f"[{{{_JSON_KEY_FIELDS}}}]", "malformed"),
    (f"{{{_JSON_KEY_FIELDS}", "malformed"),
    (f"{{{_JSON_KEY_FIELDS},}}", "malformed"),
    (f"{{{_JSON_KEY_FIELDS}}} junk", "malformed"),
    (f"{{{_JSON_KEY_FIELDS}}}]", "malformed"),
    (f"{{{_JSON_KEY_FIELDS}}},1", "malformed"),
    (f"{{{_JSON_KEY_FIELDS}}}{{}}", "malformed"),
    (f"{{{_JSON_KEY_FIELDS}}}".replace('"', "'"), "malformed"),
    (json.dumps(f"{{{_JSON_KEY_FIELDS}}}"), "malformed"),
    (f'{{{_JSON_KEY_FIELDS}, "x": NaN}}', "malformed"),
    (f'{{{_JSON_KEY_FIELDS}, "ReportText": "lung\nnodule"}}', "malformed"),
    (f'{{"{_EXAM}": 01, "{_REPORT}": 2}}', "malformed"),
    ("{}", "bad_key"),
    (f"{{{_JSON_KEY_FIELDS}}}".lower(), "bad_key"),
    *(
        (f'{{"{_EXAM}": {key}, "{_REPORT}": 2, "ReportText": 5}}', "bad_key")
        for key in (
            "null",
            '"1"',
            "1.0",
            "1e3",
            "true",
            "[1]",
            2**63,
            -(2**63) - 1,
            10**45,
        )
    ),
    *(
        (f'{{{_JSON_KEY_FIELDS}, "ImpressionText": {text}}}', "bad_field")
        for text in ("7", "false", "[]", '["lung"]', "{}")
    ),
    *(
        (f'{{{_JSON_KEY_FIELDS}, "diagCode_code_lst": {codes}}}', "bad_field")
        for codes in ('"A"', "[1]", '["A", 1]', '[["A"]]', "[null, {}]", "{}")
    ),
    (f"{{{_JSON_KEY_FIELDS}}}", "ok"),
    (
        f' {{{_JSON_KEY_FIELDS},\r\n "diagCode_code_lst": [null], "reporttext": 1e999}}\t',
        "ok",
    ),
    (
        f'{{"{_EXAM}": {2**63 - 1}, "{_REPORT}": {-(2**63)}, "ReportText": "Lung-RADS 2"}}',
        "ok",
    ),
    (
        f'{{"ReportText": "\\ud83d\\udccc\\tnew \\"lung\\" mass", "x": {{"y": []}}, {_JSON_KEY_FIELDS}}}',
        "ok",
    ),
]

GUIDELINE_CONDITIONS = [
    {"risk": "low", "least_nodule_count": 0},
    {"least_size_mm": 0.0},
    {"procedure_code": "PET_CT", "exemption": "in_workup"},
    {"rad_class": "3"},
    {"stable": False, "least_size_mm": 8.5, "least_nodule_count": 2},
    {"texture": "ground_glass", "least_size_mm": 4.0},
    {"texture": "subsolid", "least_solid_mm": 6},
]


def generate_edge_case_tables(
    seed: int = 7, num_reports: int = 260
) -> dict[str, list[dict]]:
    """Generate all input tables, with skew on patient 1 and facility 1 and many tied timestamps."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def random_text():
        separators = rng.choice(
            [[". "], [". ", ".\n", ". ", ".  ", " ", "\r\n", ".\\r\\n"]]
        )
        parts = (
            rng.choice(SENTENCES) + rng.choice(separators)
            for _ in range(rng.randrange(7))
        )
        return maybe_null(
            rng.choice([str, str, str.upper, lambda text: text + text])("".join(parts))
        )

    def random_patient_sid():
        return maybe_null(1 if rng.random() < 0.35 else rng.randrange(2, 40))

    def random_timestamp():
        return datetime_at_day(30 * rng.randrange(38) + rng.choice([0, 0, 0.5, 1, 5]))

    def make_report(report_sid, exam_sid, version_no):
        exam_at = random_timestamp()
        return {
            "report_sid": report_sid,
            "exam_sid": exam_sid,
            "version_no": version_no,
            "patient_sid": random_patient_sid(),
            "facility_id": maybe_null(rng.choice([1, 1, 1, 2, 3, 99])),
            "radiologist_id": maybe_null(rng.randrange(4)),
            "exam_at": maybe_null(exam_at),
            "loaded_at": exam_at
            + (datetime_at_day(rng.choice([0, 7, 7.00001, 90])) - datetime_at_day(0)),
            "urgent_flag": maybe_null("Y"),
            "impression_text": random_text(),
            "report_text": random_text(),
            "diag_codes": maybe_null(rng.choices(CODES, k=rng.randrange(4))),
        }

    def random_report_key():
        sid = rng.randrange(-5, num_reports)
        return sid, maybe_null(rng.choice([sid, sid, sid + 1, 3]))

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    versions = dict.fromkeys(
        (*random_report_key(), rng.choice([1, 1, 2, 3])) for _ in range(num_reports)
    )
    changes = [
        {
            "change_id": change_id,
            "change_type": rng.choice(
                ["UPSERT"] * 5 + ["DELETE", "DELETE", "upsert", None]
            ),
            "changed_at": random_timestamp(),
            **make_report(
                *rng.choice([random_report_key(), rng.choice(list(versions)[:20])[:2]]),
                1,
            ),
        }
        for change_id in range(90)
    ]
    exams = [
        {
            "exam_sid": sid,
            "patient_sid": random_patient_sid(),
            "facility_id": 1,
            "procedure_code": maybe_null(
                rng.choice(
                    ["LDCT_CHEST"] * 4
                    + ["CT_CHEST", "PET_CT", "LUNG_BIOPSY", "XR_KNEE"]
                )
            ),
            "exam_status": maybe_null(
                rng.choice(["COMPLETE", " complete ", "INCOMPLETE", "COMPLETE\n"])
            ),
            "exam_at": maybe_null(random_timestamp()),
            "prior_exam_sid": (
                sid - 1
                if sid < 70
                else maybe_null(rng.choice([3, 3, sid, sid + 1, sid - 1, 9999]))
            ),
        }
        for sid in range(num_reports - 20)
    ]
    payloads = (
        json.dumps(
            {
                _EXAM: sid % 9,
                _REPORT: 5,
                "ImpressionText": random_text(),
                "ReportText": random_text(),
            }
        )
        for sid in range(25)
    )
    patient_chain = rng.sample(range(100, 130), 30)
    links = [
        *zip(patient_chain, patient_chain[1:]),
        (2, patient_chain[9]),
        (200, 200),
        (201, None),
    ]
    links += [(random_patient_sid(), random_patient_sid()) for _ in range(14)]
    pattern_fields = (
        "pattern_id group_name search_scope flag_code label_name regex_text".split()
    )
    return {
        "rad_reports": with_duplicates([make_report(*version) for version in versions]),
        "report_changes": with_duplicates(changes),
        "rad_exams": with_duplicates(exams),
        "report_inbox": [
            {
                "line_id": n,
                "file_name": rng.choice(["a.jsonl", "_b/ç=%1", "007"]),
                "payload": line,
            }
            for n, line in enumerate(
                [*(line for line, _ in INBOX_LINE_CASES), *payloads], start=-3
            )
        ],
        "patients": [
            {
                "patient_sid": sid,
                "birth_year": maybe_null(rng.randrange(1940, 2000)),
                "sex": maybe_null(rng.choice("FM")),
                "smoking_status": maybe_null(
                    rng.choice(["current", "former", "never"])
                ),
                "pack_years": maybe_null(rng.choice([-1.0, 0.0, 30.5, 999.0])),
                "death_date": rng.choice(
                    [
                        None,
                        None,
                        random_timestamp().date(),
                        datetime_at_day(1096).date(),
                    ]
                ),
            }
            for sid in range(1, 34)
        ],
        "patient_links": [
            {
                "link_id": n,
                "patient_sid": sid,
                "other_patient_sid": other_sid,
                "linked_at": random_timestamp(),
            }
            for n, (sid, other_sid) in enumerate(with_duplicates(links))
        ],
        "cancer_diagnoses": [
            {
                "diagnosis_id": n,
                "patient_sid": maybe_null(rng.randrange(2, 40)),
                "cancer_site": rng.choice(["LUNG", "LUNG", "lung", "SKIN"]),
                "diagnosed_on": maybe_null(random_timestamp().date()),
            }
            for n in range(40)
        ],
        "chart_reviews": [
            {
                "review_id": n,
                "report_sid": rng.randrange(0, num_reports + 30, 3),
                "reviewer_id": 1,
                "reviewed_at": datetime_at_day(rng.randrange(3)),
                "nodule_present": rng.choice([True, False, None]),
                "action_advised": rng.choice([True, False, None]),
            }
            for n in range(120)
        ],
        "phrase_labels": [
            {
                "label_id": n,
                "reviewer_id": 1,
                "phrase_text": maybe_null(rng.choice(SENTENCES)),
                "assertion_label": maybe_null(
                    rng.choice(["present", "absent", "Present"])
                ),
            }
            for n in range(40)
        ],
        "facilities": [
            {
                "facility_id": sid,
                "facility_name": f"Site {sid}",
                "network_name": network,
            }
            for sid, network in enumerate(["North", "North", None, "South"], start=1)
        ],
        "solid_parts": [
            {
                "measurement_id": n,
                "report_sid": n // 2,
                "solid_mm": maybe_null(rng.choice([-1, 3, 9])),
            }
            for n in range(200)
        ],
        "guideline_rules": [
            {
                "rule_id": 50 - n,
                "guideline": "made up",
                "min_step": n % 3,
                "max_days": n,
                **rule,
            }
            for n, rule in enumerate(GUIDELINE_CONDITIONS)
        ],
        "site_patterns": [dict(zip(pattern_fields, row)) for row in SITE_PATTERNS],
    }
