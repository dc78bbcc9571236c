"""Test the fast path for history lines that don't need the CSV parser."""

from pyspark.sql.functions import col

from txrisk.sources import history


def test_plain_line_fast_path_matches_csv_parser(spark, monkeypatch):
    # The transfer and its corrupted field values are synthetic test data.
    fields = "346,PAYMENT,6.75,C70,329.23,322.48,M13,2626.37,2633.12,0,1".split(",")
    numeric_edge_cases = [
        "-0",
        "007",
        "1.",
        ".5",
        "1e3",
        "1d",
        "NaN",
        "0x1p3",
        "+1",
        "2147483648",
        "9" * 30,
        "9" * 400,
        "٣",
    ]
    edge_cases = [
        *numeric_edge_cases,
        "",
        "-",
        " 1",
        "1\n",
        '"1"',
        "a,b",
        "#",
        "null",
        "é",
        "A_b.c",
    ]
    csv_lines = [
        ",".join([*fields[:index], value, *fields[index + 1 :]])
        for index in range(12)
        for value in edge_cases
    ]
    lines_df = spark.createDataFrame(
        enumerate([*csv_lines, ",".join(fields[:-1]), "", None]),
        "line_pos long, csv_line string",
    )
    assert (
        40
        < lines_df.where(col("csv_line").rlike(history._PLAIN_LINE)).count()
        < len(csv_lines) / 2
    )
    fast_path_df = history.parse_lines(lines_df)
    monkeypatch.setattr(history, "_PLAIN_LINE", "(?!)")
    assert list(map(repr, fast_path_df.collect())) == list(
        map(repr, history.parse_lines(lines_df).collect())
    )
