"""Report outcomes derived from the exam, registry and review tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from notespan.functions.sql import is_in
from notespan.operators.joins import lookup

SCREENING = "LDCT_CHEST"
CHEST_SCANS = (SCREENING, "CT_CHEST", "PET_CT")
WORKUPS = ("PET_CT", "LUNG_BIOPSY")
REVIEW_LABELS = ("nodule_present", "action_advised")


def get_completed_exams(exams: DataFrame, procedure_codes: Iterable[str]) -> DataFrame:
    """Return completed exams with a non-null patient and timestamp as events for an as-of join."""
    return exams.where(rf"""regexp_like(exam_status, r'(?i)^ *complete *\z')
        AND {is_in("procedure_code", procedure_codes)}
        AND patient_sid IS NOT NULL AND exam_at IS NOT NULL""").selectExpr(
        "patient_sid",
        "to_date(exam_at) AS exam_date",
        "struct(exam_at, exam_sid) AS event",
    )


def with_procedure(df: DataFrame, exams: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the ``procedure_code`` of each row's exam; ``df`` must be derived from ``reports``."""
    procedures = exams.select("exam_sid", "procedure_code").distinct()
    return lookup(
        df, procedures, "exam_sid", spread_by="report_sid", key_source=reports
    )


def get_first_lung_cancer_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Return the date and stage of each patient's earliest dated lung cancer diagnosis."""
    return (
        diagnoses.where("cancer_site = 'LUNG'")
        .dropna(subset=["patient_sid", "diagnosed_on"])
        .groupBy("patient_sid")
        .agg(
            expr("min(diagnosed_on) AS cancer_date"),
            expr("min_by(cancer_stage, (diagnosed_on, diagnosis_id)) AS cancer_stage"),
        )
    )


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null value of each label for every reviewed report."""
    return reviews.groupBy("report_sid").agg(
        *(
            expr(f"""(max(struct(reviewed_at, review_id, {label}))
                FILTER (WHERE {label} IS NOT NULL)).{label} AS {label}""")
            for label in REVIEW_LABELS
        )
    )
