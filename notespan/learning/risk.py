"""Predict lung cancer risk after a patient's first measured nodule."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.analytics.cohorts import AGE_AT_EXAM, KNOWN_PACK_YEARS
from notespan.analytics.facts import SEVERITY, TASK_KINDS
from notespan.analytics.incidence import build_nodule_cohort
from notespan.functions import rads
from notespan.functions.sql import array
from notespan.learning.classifier import Classifier, is_held_out
from notespan.operators.current import Fact
from notespan.operators.spans import spans
from notespan.sources.scratch import materialize
from notespan.vocabulary import PROGRESSION, PROGRESSION_GROUP

# Established predictors of malignancy, each at roughly unit scale. Missing values are imputed
# as 0, which is the typical value for the centred predictors.
_PREDICTORS = (
    "2 * ln(least(greatest(size_mm, 1), 100) / 6)",
    "IF(lobe = 'unknown', 0, 2 * ln(least(greatest(size_mm, 1), 100) / 6))",
    "lobe = 'unknown'",
    "lobe IN ('RUL', 'LUL')",
    "texture = 'solid'",
    "texture = 'subsolid'",
    "texture = 'ground_glass'",
    "spiculated",
    "voices_concern",
    "ln(record_count)",
    rads.is_class("severity", rads.NEGATIVE),
    rads.is_class("severity", rads.SUSPICIOUS),
    rads.is_class("severity", rads.VERY_SUSPICIOUS),
    "arrays_overlap(task_kinds, array('pet', 'tissue', 'referral'))",
    f"({AGE_AT_EXAM} - 62) / 10",
    "sex = 'F'",
    "smoking_status = 'current'",
    "smoking_status = 'never'",
    f"({KNOWN_PACK_YEARS} - 25) / 20",
)

_CONCERN = Fact(
    "voices_concern", f"size({spans('imp', PROGRESSION)}) > 0", (PROGRESSION_GROUP,)
)


def predict_cancer_risk(
    reports: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    observed_until: dt.date,
    horizon_days: int = 730,
) -> DataFrame:
    """Predict each patient's risk of a lung cancer diagnosis within ``horizon_days``.

    The horizon starts at the first nodule report; patients diagnosed before it are excluded.
    Features come only from that report and the patient's age, sex and smoking history. Patients
    marked ``held_out`` are excluded from training.

    Args:
        observed_until: The last exam date whose full horizon is covered by the registry. Patients
            examined later are scored but have a null ``truth``.
    """
    is_diagnosed = (
        f"coalesce(datediff(cancer_date, exam_date) <= {horizon_days}, false)"
    )
    predictors = array(f"coalesce(double({predictor}), 0)" for predictor in _PREDICTORS)
    examples = materialize(
        build_nodule_cohort(
            reports, patients, diagnoses, SEVERITY, TASK_KINDS, _CONCERN
        ).select(
            "patient_sid",
            "report_sid",
            expr(
                f"IF(exam_date <= DATE '{observed_until}', {is_diagnosed}, NULL) AS truth"
            ),
            expr(f"{is_held_out('patient_sid')} AS held_out"),
            array_to_vector(expr(predictors)).alias("features"),
        )
    )
    classifier = Classifier(examples.where("NOT held_out"), width=len(_PREDICTORS))
    return classifier.estimate(examples).selectExpr(
        "patient_sid", "report_sid", "truth", "held_out", "probability AS risk"
    )
