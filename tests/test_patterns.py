"""Hand-written test cases for every vocabulary term and matching rule. All texts are synthetic."""

from __future__ import annotations

import pytest

from notespan import GROUPS, add_groups
from tests.support import create_df, report, collect_dicts

# Terms that each category's pattern matches in full.
WORDINGS = {
    "size": "small, subcentimeter, sub-centimeter, tiny, volume, diameter, 1 x 2.5 x 3 cm, "
    "1cm x 2mm x 3mm, 5.6mm x 8.9mm, 4x5MM, 6cm, 7.mm, sub-4mm, 1-2 mm, 6-mm, 3 range, 3-range, "
    "4 to 6 mm",
    "term": "pulmonary nodule, lung\nnodules, nodule, mass, masses, lesion, lesions, opacity, "
    "opacities, GGO, neoplasm, neoplasms",
    "rec": "recommended, Recommendation, RECOMMEND",
    "rec_task": "CT chest, chest CT, CT of the chest, PET/CT, PET CT, PET, CTs, CT, MRI, MR, "
    "biopsy, consultation, pulmonary consultation, tumor board, repeat, nodule board, "
    "bronchoscopy, direct visualization, examination",
    "fu": "FOLLOW-UP, followup, follow  up, F/U, f-u, fu",
    "fu_time": "3 or 6 months, 1 and 2 years, 6 months to a year, 3 to 6 weeks, 3-6 months, "
    "12-month, 1 year, one year, one-year, twelve months, seventeen weeks, twenty years, annual",
    "desc": "calcified, calcification, calcifications, subsolid, sub -solid, ground glass, "
    "ground-glass, partly solid, spiculated, spiculation, solid",
    "prog": "Enlarged, enlarging, increase, increased, new, enlargement, progression, evolution, "
    "suspicious, bigger, doubling time, doubling-time, prominent, conspicuous, metastatic, "
    "meta-static, worrisome",
    "loc": "right upper lobe, left-lower-lobe, The lobe, côté droit lobe",
    "rad": "Lung-RADS 4A, LungRAD 2 benign, LUNG-RADS[2019] 2, Lung RADS (v1.1): 3, "
    "Lung-RADS Assessment: 1, Lung-RADS score of 2, Lung-RADS category: 3, "
    "Lung-RADS recommendation: category 4B, LUNG-RADS MODIFIER: S, LR 3: PROBABLY, "
    "LR 4X: SUSPICIOUS WITH ADDITIONAL FEATURES",
}
_REQUIRED_CONTEXT = {
    "size": " (mass)",
    "term": " (tiny)",
    "rec_task": ". Recommend",
    "fu_time": ". F/U",
}

# Each case is (text, category, expected matches with their start offsets).
CASES = [
    (term + _REQUIRED_CONTEXT.get(category, ""), category, [(term, 0)])
    for category, terms in WORDINGS.items()
    for term in terms.split(", ")
] + [
    (
        "There is a 6mm nodule. There is also a 5.6mm x 8.9mm mass.",
        "term",
        [("nodule", 15), ("mass", 53)],
    ),
    ("A 6 mm cyst. A nodule", "size", []),
    ("A 6 mm cyst. A nodule", "term", []),
    ("A smaller nodule", "size", [("small", 2)]),
    ("1.5-2.0 mm nodule", "size", [("2.0 mm", 4)]),
    ("6 mm nodule on axial lung view.", "term", []),
    ("6 mm nodule\r\non axial view", "size", [("6 mm", 0)]),
    ("6 mm nodule\ron axial view", "size", []),
    ("axial-4mm lesion", "size", [("xial-4mm", 1)]),
    ("Nodule 5. mm", "size", []),
    ("No 6mm nodule in lung.", "size", []),
    ("No 6mm nodule in lung.", "term", [("nodule", 7)]),
    ("Lung nodule 4mm. Lung nodule 4mm.", "size", [("4mm", 12), ("4mm", 29)]),
    ("No suspicious calcification in the lung.", "prog", []),
    ("No suspicious calcification in the lung.", "desc", [("calcification", 14)]),
    ("Renewed lung air, no new mass.", "prog", []),
    ("(no new, no/not bigger, DENIES: increase, without\\n progression", "prog", []),
    ("non new, no_new bigger", "prog", [("new", 4), ("bigger", 16)]),
    ("Not. New", "prog", [("New", 5)]),
    ("not-calcified", "desc", []),
    ("increasing", "prog", []),
    ("part-solid, non-solid", "desc", []),
    ("nonsolid", "desc", [("solid", 3)]),
    ("Recommendations", "rec", [("Recommendation", 0)]),
    ("impact chest. Recommend", "rec_task", [("ct chest", 4)]),
    ("followed up", "fu", []),
    ("No follow-up needed, lung clear. F/U in 1 year", "fu", [("F/U", 33)]),
    ("F/U often weeks", "fu_time", [("ten weeks", 6)]),
    ("Prior left lower lobectomy", "loc", [("left lower lobe", 6)]),
    ("📌 new. \x01 new. new", "prog", [("new", 2), ("new", 9), ("new", 14)]),
    ("no Lung-RADS 3", "rad", [("Lung-RADS 3", 3)]),
    ("Lung-RADS 1.1 category 2", "rad", [("Lung-RADS 1", 0)]),
    ("Lung-RADS 2019 category 2", "rad", []),
    ("LUNG-RADS MODIFIER: None", "rad", []),
    ("LUNG-RADS MODIFIER: NONE", "rad", [("LUNG-RADS MODIFIER: NONE", 0)]),
    ("Lung-RADS modifier: N/A", "rad", []),
    ("Lung-RADS modifier: NOT applicable", "rad", []),
    (None, "prog", []),
    ("", "rad", []),
]


@pytest.fixture(scope="module")
def findings(spark):
    reports_df = create_df(
        spark, [report(n, text) for n, (text, _, _) in enumerate(CASES)]
    )
    return {
        row["impression_text"]: row
        for row in collect_dicts(add_groups(reports_df, GROUPS))
    }


@pytest.mark.parametrize(("text", "category", "expected"), CASES)
def test_matches_and_offsets(findings, text, category, expected):
    row = findings[text]
    assert row[f"imp_{category}_matches"] == [match for match, _ in expected]
    assert row[f"imp_{category}_indices"] == [
        [start, start + len(match)] for match, start in expected
    ]
