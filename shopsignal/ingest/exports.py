"""Parse CSV export lines into typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import prevent_filter_pushdown
from shopsignal.functions.csv_cells import (
    parse_decimal,
    parse_integer,
    split_cells,
    unquote,
)
from shopsignal.operators.lookup import lookup_join
from shopsignal.schemas import EVENT_COLUMNS, ID_COLUMNS, NUMBER_COLUMNS, TEXT_COLUMNS
from shopsignal.sources.exports import Export
from shopsignal.sources.workspace import materialize

BAD_NUMBER_REASONS = {name: f"bad_{name}" for name in NUMBER_COLUMNS}


def parse_export(export: Export) -> DataFrame:
    """Parse each line into a row with the export's columns, the seven event columns and any rejection `reason`.

    Cells are resolved by header name, and missing cells are treated as empty. Text is unchanged, an empty
    id becomes null and an empty price becomes 0.0. `line_text` is retained only for rejected lines.
    """
    positions = materialize(_column_positions(export.headers()))
    split_lines = lookup_join(
        export.lines, positions, ["file_name"], "left"
    ).withColumn("cells", split_cells(F.col("line_text")))
    raw_cells = split_lines.withColumns(
        {f"{name}_cell": _cell(name) for name in EVENT_COLUMNS}
    )
    typed = raw_cells.withColumns(
        {
            **{name: F.col(f"{name}_cell") for name in TEXT_COLUMNS},
            **{name: parse_integer(F.col(f"{name}_cell")) for name in ID_COLUMNS},
            "price": F.when(F.col("price_cell") == "", 0.0).otherwise(
                parse_decimal(F.col("price_cell"))
            ),
        }
    )
    validated = typed.select(
        *export.lines.columns,
        *EVENT_COLUMNS,
        prevent_filter_pushdown(_reject_reason()).alias("reason"),
    )
    line_text = F.col("line_text")
    return validated.withColumns(
        {
            "is_blank": line_text == "",
            "line_text": F.when(F.isnotnull("reason"), line_text),
        }
    )


def select_accepted_lines(parsed: DataFrame) -> DataFrame:
    return (
        _filter_data_lines(parsed)
        .filter(F.isnull("reason"))
        .select("file_name", "line_no", *EVENT_COLUMNS)
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return (
        _filter_data_lines(parsed)
        .filter(F.isnotnull("reason"))
        .select("file_name", "line_no", "reason", "line_text")
    )


def _filter_data_lines(parsed: DataFrame) -> DataFrame:
    """Drop each file's header (line 1) and any empty lines."""
    return parsed.filter((F.col("line_no") != 1) & ~F.col("is_blank"))


def _column_positions(headers: DataFrame) -> DataFrame:
    """Return the 0-based index of each event column in each file's header, or -1 if the column is missing."""
    headers = headers.select(
        "file_name",
        F.transform(split_cells(F.col("line_text")), unquote).alias("names"),
    )
    positions = [
        (F.array_position("names", name).cast("int") - 1).alias(f"{name}_at")
        for name in EVENT_COLUMNS
    ]
    return headers.select(
        "file_name", F.col("names").isNotNull().alias("header_is_readable"), *positions
    )


def _cell(name: str) -> Column:
    return F.coalesce(unquote(F.get("cells", F.col(f"{name}_at"))), F.lit(""))


def _reject_reason() -> Column:
    reason = F.when(F.col("header_is_readable").isNull(), "no_header").when(
        ~F.col("header_is_readable") | F.col("cells").isNull(), "bad_quoting"
    )
    for name, reason_code in BAD_NUMBER_REASONS.items():
        reason = reason.when(
            (F.col(f"{name}_cell") != "") & F.col(name).isNull(), reason_code
        )
    return reason
