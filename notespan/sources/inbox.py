"""Store and validate raw JSON lines from source systems, and parse the valid ones.

A *line* is a row of ``line_id`` (arrival order), ``file_name`` and ``payload``. A *spool* compacts
many small source files into a few large, splittable text files, with each payload prefixed by its
line ID and file name as tab-separated fields.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from notespan.columns import SOURCE_COLUMNS, TABLE_COLUMNS
from notespan.functions.sql import all_of, case_when, let, is_in, struct
from notespan.operators.spans import with_columns_evaluated_once

_FIELD_TYPES = ("bigint", "bigint", "string", "string", "array<string>")
LINE_SCHEMA = ", ".join(
    f"{n} {t}" for n, t in zip(astuple(SOURCE_COLUMNS), _FIELD_TYPES)
)


def read_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files in a folder as raw, unparsed lines.

    ``line_id`` is a struct that orders lines by file modification time and position in the file.
    """
    return spark.read.text(folder).selectExpr(
        """struct(_metadata.file_modification_time, _metadata.file_name,
            _metadata.file_block_start, monotonically_increasing_id() AS position) AS line_id""",
        "_metadata.file_name",
        "value AS payload",
    )


def spool_lines(lines: DataFrame, folder: str) -> None:
    """Append lines to a spool folder; a null payload is written as an empty string."""
    # Tabs can replace line breaks: in JSON both are whitespace between tokens, invalid in strings.
    single_line_payload = (
        r"replace(replace(coalesce(payload, ''), chr(10), chr(9)), chr(13), chr(9))"
    )
    spool_df = lines.selectExpr(
        f"concat_ws(chr(9), line_id, url_encode(file_name), {single_line_payload})"
    )
    spool_df.write.mode("append").text(folder)


def read_spool(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines from a spool folder."""
    fields_df = spark.read.text(folder).selectExpr("split(value, chr(9), 3) AS fields")
    return fields_df.selectExpr(
        "bigint(fields[0]) AS line_id",
        "url_decode(fields[1]) AS file_name",
        "fields[2] AS payload",
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each line, plus ``exam_sid`` and ``report_sid`` for valid lines.

    The verdict is the first that applies: ``malformed`` (not exactly one JSON object),
    ``bad_key`` (a key that is not a 64-bit JSON integer), ``bad_field`` (a text field that is not a
    string, or codes that are not an array of strings; missing and null are allowed), else ``ok``.

    Lines are parsed as variants, because parsing with a schema would silently coerce ``7`` to
    ``"7"`` and mask type errors.
    """
    # The parser ignores anything after the first value, so wrap the payload in an array with its
    # hash as a sentinel. The hash is the second element only if the payload is exactly one value.
    parse_expr = "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    is_single_value = "try_variant_get(parsed, '$[1]', 'bigint') = xxhash64(payload)"
    members_expr = "try_variant_get(parsed, '$[0]', 'map<string, variant>')"

    def has_type(field: str, *types: str) -> str:
        return is_in(f"coalesce(schema_of_variant(members['{field}']), 'VOID')", types)

    keys_valid = all_of(has_type(key, "BIGINT") for key in SOURCE_COLUMNS.keys)
    texts_valid = all_of(
        has_type(field, "STRING", "VOID") for field in SOURCE_COLUMNS.texts.values()
    )
    codes_valid = has_type(SOURCE_COLUMNS.codes, "ARRAY<STRING>", "ARRAY<VOID>", "VOID")
    verdict_expr = case_when(
        [
            ("members IS NULL", "'malformed'"),
            (f"NOT {keys_valid}", "'bad_key'"),
            (f"NOT ({texts_valid} AND {codes_valid})", "'bad_field'"),
        ],
        "'ok'",
    )
    key_exprs = {
        target: f"IF(verdict = 'ok', try_cast(members['{source}'] AS bigint), NULL)"
        for target, source in zip(TABLE_COLUMNS.keys, SOURCE_COLUMNS.keys)
    }
    result_expr = let("verdict", verdict_expr, struct(verdict="verdict", **key_exprs))
    validation_expr = let(
        "members",
        let("parsed", parse_expr, f"IF({is_single_value}, {members_expr}, NULL)"),
        result_expr,
    )
    return with_columns_evaluated_once(lines, {"checked": validation_expr}).select(
        *lines.columns, "checked.*"
    )


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse valid lines into line_id and the five report columns, renamed to the table schema."""
    column_pairs = zip(astuple(SOURCE_COLUMNS), astuple(TABLE_COLUMNS))
    parsed_df = with_columns_evaluated_once(
        lines, {"sent": f"from_json(payload, '{LINE_SCHEMA}')"}
    )
    return parsed_df.selectExpr(
        "line_id", *(f"sent.{source} AS {target}" for source, target in column_pairs)
    )
