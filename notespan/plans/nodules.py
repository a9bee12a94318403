"""Jobs that analyze measured nodules and patient cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from notespan.analytics import cohorts, consistency, incidence, nodules, tracking
from notespan.sources.tables import read_reports, read_table

# Last date covered by the tumour registry.
REGISTRY_END = dt.date(2024, 12, 31)


def nodule_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse size matches into numeric values in millimetres."""
    return nodules.extract_measurements(read_reports(spark, data_dir))


def nodule_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract size, lobe, texture and progression from each sentence with a nodule measurement."""
    return nodules.extract_nodule_records(read_reports(spark, data_dir))


def dominant_nodules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest measured nodule in each report."""
    return nodules.dominant(read_reports(spark, data_dir))


def nodule_distribution_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dominant nodules by lobe, texture and size, with all subtotals."""
    return nodules.distribution_cube(read_reports(spark, data_dir))


def nodule_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the largest nodule per patient and lobe over time, with volume doubling time."""
    return nodules.growth(read_reports(spark, data_dir))


def nodules_left_out_of_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each radiologist omits a nodule of 6 mm or more from the impression."""
    return nodules.compute_impression_omission_rates(read_reports(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the measured sizes per facility."""
    return nodules.compute_size_quantiles(read_reports(spark, data_dir))


def nodule_identity_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mention to a physical nodule with a stable ID."""
    exams = read_table(spark, data_dir, "rad_exams")
    return tracking.assign_nodule_ids(read_reports(spark, data_dir), exams)


def growth_since_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow comparison links to each exam's baseline and return the nodule size at both."""
    exams = read_table(spark, data_dir, "rad_exams")
    return tracking.compute_growth_since_baseline(exams, read_reports(spark, data_dir))


def patient_nodule_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry of patients with measured nodules."""
    patients = read_table(spark, data_dir, "patients")
    return cohorts.build_nodule_registry(read_reports(spark, data_dir), patients)


def nodule_cancer_incidence(
    spark: SparkSession, data_dir: str, observed_until: dt.date = REGISTRY_END
) -> DataFrame:
    """Estimate the cumulative incidence of lung cancer after a first nodule, by nodule size."""
    tables = (
        read_table(spark, data_dir, name) for name in ("patients", "cancer_diagnoses")
    )
    return incidence.estimate_cancer_incidence(
        read_reports(spark, data_dir), *tables, observed_until
    )


def linked_patient_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each person's findings across their linked patient records."""
    links = read_table(spark, data_dir, "patient_links")
    return cohorts.aggregate_findings_by_person(read_reports(spark, data_dir), links)


def report_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of numeric features per report, for analysis and modelling."""
    patients = read_table(spark, data_dir, "patients")
    return cohorts.build_feature_table(read_reports(spark, data_dir), patients)


def frequent_finding_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptors and progression terms that frequently co-occur in an impression."""
    return cohorts.find_frequent_itemsets(read_reports(spark, data_dir))


def approx_patients_per_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each finding type, per year and overall."""
    return cohorts.estimate_patients_per_finding(read_reports(spark, data_dir))


def amended_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amendments that changed a report's category, nodule size or follow-up interval."""
    return consistency.find_amended_findings(read_table(spark, data_dir, "rad_reports"))


def nodule_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodules in the impression that the findings do not report in the same lobe."""
    return consistency.find_location_conflicts(read_reports(spark, data_dir))
