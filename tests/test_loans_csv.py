"""A CSV export of the loan book loads back to the same typed rows."""

import os
import tempfile

import pytest
from conftest import assert_same_rows, rows_of_spark, sf_dir
from lendscope.policy import LOAN_COLUMNS
from lendscope.sources import tables
from lendscope.sources.loans_csv import parse_csv_lines, read_loans_csv


def test_exported_book_round_trips(spark):
    book = tables.loan_book(spark, sf_dir("odd")).select(*LOAN_COLUMNS)
    out = os.path.join(tempfile.mkdtemp(prefix="lendscope-csv-"), "book")
    book.write.option("header", True).csv(out)
    back = read_loans_csv(spark, out)
    assert back.schema == book.schema
    assert_same_rows(rows_of_spark(back), rows_of_spark(book))


def test_header_spelling_padding_and_bad_numbers(spark):
    # A made-up two-line export in the original spreadsheet's header spelling.
    header = ",".join(c.replace("co_applicant", "co-applicant").upper() for c in LOAN_COLUMNS)
    good = {c: "x" for c in LOAN_COLUMNS}
    good.update(id=" 7 ", year="2019", loan_amount=" 1500.50", rate_of_interest="",
                interest_rate_spread="n/a", upfront_charges="0", term="360.0",
                property_value="2e5", income="4800", credit_score="700.5", ltv="80",
                status="1", dtir1="43", gender=" Female ", total_units="1u")
    bad = dict(good, id="ID", year="20x9", term="")
    folder = tempfile.mkdtemp(prefix="lendscope-csv-")
    with open(os.path.join(folder, "loans.csv"), "w") as fh:
        fh.write(header + "\n")
        for row in (good, bad):
            fh.write(",".join(row[c] for c in LOAN_COLUMNS) + "\n")
    rows = {r["year"]: r for r in read_loans_csv(spark, folder).collect()}
    r = rows[2019]
    assert (r["id"], r["term"], r["loan_amount"], r["status"]) == (7, 360, 1500.5, 1)
    assert r["rate_of_interest"] is None and r["interest_rate_spread"] is None
    assert r["property_value"] == 200000.0 and r["credit_score"] is None
    assert r["gender"] == "female" and r["total_units"] == "1U"
    odd = rows[None]
    assert odd["id"] is None and odd["term"] is None and odd["income"] == 4800.0


def test_long_and_oddly_quoted_fields(spark):
    # Made-up records: a megabyte of quoted notes, text after a closing quote, an unclosed quote.
    good = {c: "1" for c in LOAN_COLUMNS} | {"year": "2019"}
    records = [dict(good, region='"' + 'no ""te"", ' * 100_000 + '"'), dict(good, region='"a"b'),
               dict(good, region='"x, ""y"""'), dict(good, dtir1='"open')]
    lines = [",".join(r.values()) for r in records] + ["", "1,2"]
    got = parse_csv_lines(spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")).orderBy("line_no").collect()
    assert [r["reason"] for r in got] == ["broken_line", None, None, None, "field_count", "field_count"]
    assert [r["region"] for r in got[1:3]] == ['"a"b', 'x, "y"']


@pytest.mark.parametrize("condition", ["reason is null", "reason is not null"])
def test_a_filter_does_not_parse_each_line_again(spark, condition):
    lines = spark.createDataFrame([(1, "a,b")], "line_no long, line string")
    plan = parse_csv_lines(lines).where(condition)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("from_csv") <= 2
