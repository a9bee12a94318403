"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_REPORT = """report_sid bigint, exam_sid bigint, version_no int, patient_sid bigint,
    facility_id bigint, radiologist_id bigint, exam_at timestamp_ntz, loaded_at timestamp_ntz,
    urgent_flag string, impression_text string, report_text string, diag_codes array<string>"""

SCHEMAS = {
    "rad_reports": _REPORT,
    "report_changes": f"change_id bigint, change_type string, changed_at timestamp_ntz, {_REPORT}",
    "report_inbox": "line_id bigint, file_name string, payload string",
    "rad_exams": """exam_sid bigint, patient_sid bigint, facility_id bigint, procedure_code string,
        exam_status string, exam_at timestamp_ntz, prior_exam_sid bigint""",
    "patients": """patient_sid bigint, facility_id bigint, birth_year int, sex string,
        smoking_status string, pack_years double, death_date date""",
    "patient_links": """link_id bigint, patient_sid bigint, other_patient_sid bigint,
        linked_at timestamp_ntz""",
    "cancer_diagnoses": """diagnosis_id bigint, patient_sid bigint, cancer_site string,
        diagnosed_on date, cancer_stage string""",
    "chart_reviews": """review_id bigint, report_sid bigint, reviewer_id bigint,
        reviewed_at timestamp_ntz, nodule_present boolean, action_advised boolean""",
    "phrase_labels": """label_id bigint, reviewer_id bigint, phrase_text string,
        assertion_label string""",
    "facilities": "facility_id bigint, facility_name string, network_name string",
    "site_patterns": """pattern_id bigint, group_name string, search_scope string, flag_code string,
        label_name string, regex_text string""",
    "solid_parts": "measurement_id bigint, report_sid bigint, lobe string, solid_mm int",
    "guideline_rules": """rule_id bigint, guideline string, procedure_code string, rad_class string,
        texture string, risk string, stable boolean, least_size_mm double, least_solid_mm int,
        least_nodule_count int, exemption string, min_step int, max_step int, min_days int,
        max_days int""",
}

# Minimum on-disk size of text that justifies a separate task.
_BYTES_PER_TASK = 128 << 10

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the report table, repartitioning it for text search if needed."""
    return repartition_if_needed(read_table(spark, data_dir, "rad_reports"))


def repartition_if_needed(table: DataFrame) -> DataFrame:
    """Repartition a Parquet table if it has too few input splits to use the available cores.

    Searching text costs far more than shuffling it. A large table already has enough splits and
    is returned unchanged, without a shuffle.
    """
    size_bytes = estimated_bytes(table)
    num_files = file_count(table)
    target_partitions = min(
        table.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_TASK,
    )
    if not num_files or num_files >= target_partitions:
        return table
    estimated_splits = min(
        size_bytes // _MIN_SPLIT_BYTES, num_files * _count_first_file_row_groups(table)
    )
    return (
        table
        if estimated_splits >= target_partitions
        else table.repartition(target_partitions)
    )


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_count(table: DataFrame) -> int:
    """Count a table's input files without fetching their names from the JVM."""
    return len(table._jdf.inputFiles())


def _count_first_file_row_groups(table: DataFrame) -> int:
    spark = table.sparkSession
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(table._jdf.inputFiles()[0]))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, path
    )
    return footer.getBlocks().size()
