"""Read and parse the labelled transfer history, a PaySim-format CSV without IDs or timestamps.

The history is represented as raw lines (``line_pos``, ``csv_line``) because a transfer's position in the
file determines both its ID and its order in the sender's history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_csv,
    get,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    split,
    struct,
    when,
)

from txrisk.functions.numbers import parse_decimal, parse_integer
from txrisk.functions.structs import with_pushdown_barrier, alias_columns
from txrisk.operators.ordering import number_rows
from txrisk.schemas import BALANCES, MONEY_COLUMNS, TEXT, build_schema
from txrisk.session import materialize

# CSV fields, in file order.
_LINE_SCHEMA = build_schema(
    step=TEXT,
    tx_type=TEXT,
    amount=TEXT,
    sender_id=TEXT,
    sender_balance_before=TEXT,
    sender_balance_after=TEXT,
    receiver_id=TEXT,
    receiver_balance_before=TEXT,
    receiver_balance_after=TEXT,
    is_fraud=TEXT,
    is_flagged_fraud=TEXT,
)
_HEADER_REGEX = r'\A"?step"?,'
_FIELD_REGEX = r'(?:"[^"]*+")*+[^,]*+'
_KNOWN_FIELDS_REGEX = (
    rf"\A(?:{_FIELD_REGEX},){{0,{len(_LINE_SCHEMA) - 1}}}{_FIELD_REGEX}"
)
_LABEL_COLUMNS = ("is_fraud", "is_flagged_fraud")
# A plain line has exactly the expected fields, no quotes or spaces, and only numbers that are safe to cast directly.
_PLAIN_FIELD_REGEXES = (
    dict.fromkeys(_LINE_SCHEMA.names, r"[\w.-]*+")
    | dict.fromkeys(("step", *_LABEL_COLUMNS), r"[0-9]{1,9}+")
    | dict.fromkeys(MONEY_COLUMNS, r"-?+[0-9]{1,30}+(?:\.[0-9]++)?+")
)
_PLAIN_LINE = rf"\A{','.join(_PLAIN_FIELD_REGEXES.values())}\z"


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read the lines of a CSV file, or of a directory of files in name order, skipping the leading header.

    ``line_pos`` is the line number or, for ``numbered`` files, the value of the extra first field of each line.
    """
    if numbered:
        fields = split("value", ",", 2)
        return spark.read.text(path, lineSep="\n").select(
            fields[0].cast("long").alias("line_pos"), fields[1].alias("csv_line")
        )
    # IDs increase within each input split. Materialize them so that they are stable for downstream steps.
    raw_df = materialize(
        spark.read.text(path).select(
            col("value").alias("csv_line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
        )
    )
    lines_df = number_rows(
        raw_df, ["file_path", "file_block_start", "read_order"], "line_pos"
    )
    return lines_df.where(
        (col("line_pos") > 1) | ~col("csv_line").rlike(_HEADER_REGEX)
    ).select("line_pos", "csv_line")


def write_numbered_lines(lines_df: DataFrame, path: str) -> None:
    """Write CSV files with each line prefixed by its position, so that file order doesn't matter."""
    lines_df.select(concat_ws(",", "line_pos", "csv_line")).write.text(
        path, lineSep="\n"
    )


def slice_lines(
    lines_df: DataFrame, skip: int = 0, limit: int | None = None
) -> DataFrame:
    """Return up to ``limit`` non-empty lines after the first ``skip``, with a ``row_no`` column added.

    Malformed lines count too, so consecutive slices cover the file exactly once.
    """
    numbered_df = number_rows(
        lines_df.where(col("csv_line") != ""), ["line_pos"], "row_no"
    )
    remaining_df = numbered_df.where(col("row_no") > skip)
    return (
        remaining_df
        if limit is None
        else remaining_df.where(col("row_no") <= skip + limit)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed columns and ``is_malformed``, which flags a missing field or an unparsable number.

    Plain lines take a fast path that splits on commas. Only the rest need the CSV parser and numeric validation.
    """
    split_fields = col("_parts")
    csv_fields = col("_cells")
    plain_fields = {
        name: get(split_fields, index) for index, name in enumerate(_LINE_SCHEMA.names)
    }
    typed_struct = when(
        split_fields.isNotNull(),
        _build_typed_struct(
            plain_fields,
            lambda cell: cell.cast("int"),
            lambda cell: cell.cast("double"),
        ),
    ).otherwise(
        _build_typed_struct(
            {name: csv_fields[name] for name in _LINE_SCHEMA.names},
            parse_integer,
            parse_decimal,
        )
    )
    null_checks = [
        col(name).isNull() for name in ("step", *MONEY_COLUMNS, *_LABEL_COLUMNS)
    ]
    # Extra fields are ignored. Strip them first, because the CSV parser fails if there are too many.
    csv_expr = from_csv(
        regexp_extract("csv_line", _KNOWN_FIELDS_REGEX, 0),
        _LINE_SCHEMA.simpleString(),
        {"escape": '"'},
    )
    split_expr = when(col("csv_line").rlike(_PLAIN_LINE), split("csv_line", ","))
    return (
        lines_df.withColumn("_parts", with_pushdown_barrier(split_expr))
        .withColumn(
            "_cells", with_pushdown_barrier(when(split_fields.isNull(), csv_expr))
        )
        .select(*lines_df.columns, inline(array(typed_struct)))
        .withColumn("is_malformed", greatest(*null_checks))
    )


def _build_typed_struct(
    cell: dict[str, Column],
    to_int: Callable[[Column], Column],
    to_double: Callable[[Column], Column],
) -> Column:
    """Build a typed struct from the raw string fields in ``cell``, using the given numeric parsers."""

    def get_or_empty(name: str) -> Column:
        return coalesce(cell[name], lit(""))

    fields = alias_columns(
        transaction_id=col("line_pos").cast("string"),
        step=to_int(cell["step"]),
        tx_type=lower(get_or_empty("tx_type")),
        amount=to_double(cell["amount"]),
        sender_id=get_or_empty("sender_id"),
        receiver_id=get_or_empty("receiver_id"),
        **{name: to_double(cell[name]) for name in BALANCES},
        **{name: to_int(cell[name]) != 0 for name in _LABEL_COLUMNS},
        feed_source=lit("paysim"),
    )
    return struct(*fields)


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(~col("is_malformed")).drop("csv_line", "is_malformed")
