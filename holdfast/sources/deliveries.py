"""Header validation, parsing and quarantine for CSV deliveries of the subscriber export.

Files are represented as ``(file_id, line_no, line)`` rows with the header on line 1, so a large file can be parsed in
parallel.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import csv_fields
from holdfast.schema import RECORD, RECORD_TYPES, to_ddl
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import broadcast_if_small

FIELD_KINDS = ("missing", "integer", "decimal", "text")
REJECTION_REASONS = ("bad_header", "too_many_fields", "bad_value")

# Numeric regex per column type, with the digit count limited to prevent overflow.
STRICT_NUMBER_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+\.?+[0-9]{0,18}+",
}


@dataclass(frozen=True)
class CsvLayout:
    """Column names, data types and missing-value tokens of an export. Header names are uppercase."""

    types: Mapping[str, str] = field(default_factory=RECORD_TYPES.copy)
    missing_tokens: Sequence[str] = csv_fields.MISSING_TOKENS

    @property
    def header(self) -> list[str]:
        return [name.upper() for name in self.types]

    @property
    def tidy_line(self) -> str:
        """Regex for a line that needs no normalization: all fields in schema order, each empty or a plain number."""
        sentinels = [
            token
            for token in self.missing_tokens
            if re.fullmatch(STRICT_NUMBER_PATTERNS["double"], token)
        ]
        not_missing = "".join(f"(?!{re.escape(token)}(?![^,]))" for token in sentinels)
        return (
            r"\A"
            + ",".join(
                f"{not_missing}(?:{STRICT_NUMBER_PATTERNS[dtype]})?+"
                for dtype in self.types.values()
            )
            + r"\z"
        )


def _string_array(values: Iterable[str]) -> Column:
    return F.split(F.lit(",".join(values)), ",")


def _parse_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1").select(
        "file_id", csv_fields.parse_header(F.col("line")).alias("names")
    )


def _valid_headers(lines: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    return _parse_headers(lines).filter(
        F.sort_array("names") == _string_array(sorted(layout.header))
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") != 1) & ~csv_fields.is_blank(F.col("line")))


def _count_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(F.expr("count_if(line_no != 1) AS n_lines"))


def check_headers(lines: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Return one row per file with its missing, extra and duplicate header columns and its non-header line count."""
    headers = _count_lines(lines).join(_parse_headers(lines), "file_id", "left")
    checks = headers.withColumn(
        "names", F.expr("sort_array(coalesce(names, array()))")
    ).select(
        "file_id",
        F.array_except(_string_array(sorted(layout.header)), "names").alias(
            "missing_columns"
        ),
        F.array_except("names", _string_array(layout.header)).alias("extra_columns"),
        F.expr(
            "array_distinct(filter(names, (name, at) -> name = get(names, at + 1))) AS repeated_columns"
        ),
        "n_lines",
    )
    error_cols = ("missing_columns", "extra_columns", "repeated_columns")
    return checks.select(
        "file_id",
        (F.size(F.concat(*error_cols)) == 0).alias("is_valid"),
        *error_cols,
        "n_lines",
    )


def _with_positions(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the data lines with ``in_order`` (null if the header is invalid) and the column ``positions``."""
    expected_header = _string_array(layout.header)
    in_order = F.col("names") == expected_header
    positions = F.transform(
        expected_header,
        lambda name: (F.array_position("names", name) - 1).cast("smallint"),
    )
    files = _valid_headers(lines, layout).select(
        "file_id", in_order.alias("in_order"), positions.alias("positions")
    )
    return _data_lines(lines).join(broadcast_if_small(files), "file_id", "left")


def _normalize_fields(df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the raw ``fields`` and their normalized values, ``repaired`` (in schema order, null where invalid).

    Lines already in canonical form take a fast path: they cost a single regex match and both columns are null.
    """
    line = F.col("line")
    is_canonical = F.col("in_order") & csv_fields.strip_line_ending(line).rlike(
        layout.tidy_line
    )
    fields = F.when(
        F.isnotnull("in_order") & ~is_canonical, csv_fields.split_fields(line)
    )
    ordered = F.expr(
        "IF(fields IS NULL, NULL, transform(positions, at -> coalesce(get(fields, at), '')))"
    )
    dtypes = _string_array(layout.types.values())
    normalized = F.zip_with(
        "ordered",
        dtypes,
        lambda value, dtype: csv_fields.normalize_field(
            value, dtype, layout.missing_tokens
        ),
    )
    repaired = F.when(
        F.array_join("ordered", ",").rlike(layout.tidy_line), F.col("ordered")
    ).otherwise(normalized)
    return (
        df.withColumn("fields", fields)
        .withColumn("ordered", ordered)
        .withColumn("repaired", repaired)
    )


def parse_lines(lines: DataFrame, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Parse each data line as CSV using the declared schema.

    ``reason`` is null for accepted lines. Rejected lines have null values, plus ``bad_columns`` and the raw ``line``.
    """
    reason_sql = f"""CASE WHEN in_order IS NULL THEN 'bad_header'
                      WHEN size(fields) > {len(layout.types)} THEN 'too_many_fields'
                      WHEN exists(repaired, field -> field IS NULL) THEN 'bad_value' END"""
    validated = _normalize_fields(_with_positions(lines, layout), layout).withColumn(
        "reason", F.expr(reason_sql)
    )

    is_accepted = F.isnull("reason")
    normalized_line = F.coalesce(
        F.array_join("repaired", ","), csv_fields.strip_line_ending(F.col("line"))
    )
    bad_columns = F.filter(
        _string_array(layout.types), lambda _, index: F.get("repaired", index).isNull()
    )
    parse_result = F.struct(
        F.from_csv(F.when(is_accepted, normalized_line), to_ddl(layout.types)).alias(
            "record"
        ),
        "reason",
        F.when(F.col("reason") == "bad_value", bad_columns)
        .otherwise(F.array())
        .alias("bad_columns"),
        F.when(~is_accepted, F.col("line")).alias("line"),
    )
    # The generator blocks predicate pushdown. Pushed-down filters would parse the line again for each column.
    parsed = validated.select("file_id", "line_no", F.inline(F.array(parse_result)))
    return parsed.select(
        "file_id", "line_no", "record.*", "reason", "bad_columns", "line"
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("reason", "bad_columns", "line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "bad_columns", "line"
    )


def validate_and_quarantine(
    lines: DataFrame, output: OutputFolder, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Parse the lines once, write ``header_check``, ``quarantine`` and ``accepted``, and return the accepted rows."""
    output.write_table("header_check", check_headers(lines, layout))
    parsed = parse_lines(lines, layout).persist()
    try:
        output.write_table("quarantine", rejected_lines(parsed))
        return output.write_table("accepted", accepted_lines(parsed))
    finally:
        parsed.unpersist()


def profile_types(lines: DataFrame) -> DataFrame:
    """Count missing, integer, decimal and text values and infer the data type for each column of each valid file.

    Values are aggregated by position before the join with the headers, so raw lines are never joined or shuffled.
    """
    n_columns = len(RECORD)
    split_lines = _data_lines(lines).select(
        "file_id", csv_fields.split_fields(F.col("line")).alias("fields")
    )
    padded_sql = f"IF(size(fields) > {n_columns}, NULL, concat(fields, array_repeat('', {n_columns} - size(fields))))"
    value = F.col("field")
    field_kind = (
        F.when(csv_fields.is_integer(value), "integer")
        .when(csv_fields.is_number(value), "decimal")
        .when(csv_fields.is_missing(value), "missing")
        .otherwise("text")
    )
    counts = (
        split_lines.selectExpr(
            "file_id", f"posexplode({padded_sql}) AS (position, field)"
        )
        .withColumn("kind", field_kind)
        .groupBy("file_id", "position")
        .agg(
            *(F.expr(f"count_if(kind = '{name}') AS n_{name}") for name in FIELD_KINDS)
        )
    )
    return counts.join(_valid_headers(lines), "file_id").selectExpr(
        "file_id",
        "lower(names[position]) AS column_name",
        *(f"n_{name}" for name in FIELD_KINDS),
        "CASE WHEN n_text > 0 THEN 'text' WHEN n_decimal + n_missing > 0 THEN 'float64' ELSE 'int64' END AS dtype",
    )


def reconcile_line_counts(lines: DataFrame) -> DataFrame:
    """Return per-file counts of blank, accepted and rejected non-header lines, and of distinct accepted records."""
    record_counts = (
        parse_lines(lines)
        .groupBy("file_id", "reason", *RECORD)
        .agg(F.count("*").alias("n"))
    )
    status_counts = record_counts.groupBy("file_id").agg(
        F.sum("n").alias("n_parsed"),
        F.expr("sum(IF(reason IS NULL, n, 0)) AS n_accepted"),
        *(
            F.expr(f"sum(IF(reason = '{reason}', n, 0)) AS n_{reason}")
            for reason in REJECTION_REASONS
        ),
        F.expr("count_if(reason IS NULL) AS n_records"),
    )
    files = _count_lines(lines).join(status_counts, "file_id", "left").fillna(0)
    rejection_cols = [f"n_{reason}" for reason in REJECTION_REASONS]
    return files.selectExpr(
        "file_id",
        "n_lines",
        "n_lines - n_parsed AS n_blank",
        "n_accepted",
        *rejection_cols,
        "n_records",
    )
