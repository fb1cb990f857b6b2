"""Tests for loading delimited files, including header validation and schema inference."""

import pandas as pd
import pytest
from panelkit.sources.tables import read_delimited, read_panel, write_delimited
from tests.helpers import make_extract_line, rows

# Synthetic extract lines, most of them deliberately malformed, paired with their expected status.
_LINE_CASES = [
    (
        make_extract_line(
            " 007 ",
            ctrx_quarter="+5 ",
            mcuentas_saldo="-.5E+2",
            visa_mpagominimo="-Inf\r",
        ),
        "ok",
    ),
    (make_extract_line(ctrx_quarter="-2147483648", mcuentas_saldo="NA"), "ok"),
    (" numero_de_cliente\r,whatever", "header"),
    (None, "field_count"),
    ("", "field_count"),
    (make_extract_line() + ",", "field_count"),
    (make_extract_line(sep="\t"), "field_count"),
    (make_extract_line("1" * 19), "bad_key"),
    (make_extract_line("-1", ctrx_quarter="x"), "bad_key"),
    (make_extract_line(month="202113"), "bad_key"),
    (make_extract_line(month="NA"), "bad_key"),
    *(
        (make_extract_line(ctrx_quarter=text), "bad_value")
        for text in ("2147483648", "1.0", "1e2", "na", "٣", "3\n")
    ),
    *(
        (make_extract_line(mcuentas_saldo=text), "bad_value")
        for text in ("1e999", "1d", ".", "0x1p3", "Infinity", "1 2")
    ),
]


def test_reads_panel_from_gzipped_csv(spark, small_tables, tmp_path):
    panel = read_panel(spark, small_tables)
    write_delimited(panel, f"{tmp_path}/customer_months.csv.gz")
    loaded = read_panel(spark, str(tmp_path))
    assert loaded.schema == panel.schema
    assert rows(loaded) == rows(panel)


def test_read_delimited_infers_schema_and_rejects_mismatched_header(spark, tmp_path):
    path = tmp_path / "table.tsv"
    path.write_text("b\ta\n1\t2.5\n2\tNaN\nNA\t-Inf\n")
    df = read_delimited(spark, str(path), null_value="NA")
    assert df.dtypes == [("b", "int"), ("a", "double")]
    assert rows(df) == [(1, 2.5), (2, None), (None, None)]
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(path), "a int, b double").collect()
