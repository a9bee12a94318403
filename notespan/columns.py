"""Column name mappings for the extraction's input tables."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ReportColumns:
    """Names of the five input columns: two keys, two texts and the list of diagnosis codes."""

    exam_key: str = "exam_sid"
    report_key: str = "report_sid"
    impression: str = "impression_text"
    report: str = "report_text"
    codes: str = "diag_codes"

    @property
    def keys(self) -> list[str]:
        """The two columns that identify a report."""
        return [self.exam_key, self.report_key]

    @property
    def texts(self) -> dict[str, str]:
        """Mapping from note type to text column name."""
        return {"imp": self.impression, "rep": self.report}

    def missing_from(self, table: DataFrame) -> list[str]:
        """Return the required columns that are missing from the table."""
        existing_columns = table.columns
        return [name for name in astuple(self) if name not in existing_columns]


# Column names used in stored report tables.
TABLE_COLUMNS = ReportColumns()

# Column names used by the source radiology systems.
SOURCE_COLUMNS = ReportColumns(
    exam_key="RadiologyRegisteredExamSID",
    report_key="RadiologyNuclearMedicineReportSID",
    impression="ImpressionText",
    report="ReportText",
    codes="diagCode_code_lst",
)

NOTE_TYPES = ("imp", "rep")
TEXTS = TABLE_COLUMNS.texts
REPORT_KEY = tuple(TABLE_COLUMNS.keys)

# Composite key of an ingested report row; unique except for exact duplicates.
ROW_IDS = ("report_sid", "exam_sid", "version_no")

# Projection of a report table to the row key and the columns the extraction reads.
EXTRACTION_INPUT = (*ROW_IDS, *TEXTS.values(), TABLE_COLUMNS.codes)


def resolve_columns(
    table: DataFrame, columns: ReportColumns | None = None
) -> ReportColumns:
    """Return ``columns``, defaulting to the known mapping that best matches the table's schema.

    Raises:
        ValueError: If the table is missing a required column.
    """
    if columns is None:
        columns = min(
            TABLE_COLUMNS, SOURCE_COLUMNS, key=lambda c: len(c.missing_from(table))
        )
    if missing := columns.missing_from(table):
        raise ValueError(
            f"The report table is missing required columns: {', '.join(missing)}"
        )
    return columns
