from cinder.operators.validation import ledger_rules, validation_clean, validation_errors
from cinder.plans import records
from oracle import assert_matches

COLUMNS = ["dec1", "dec2", "dec3", "dec4", "dec5", "dec6", "dec7",
           "country_id", "currency_id", "company_id"]


def _ledger(spark, rows):
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_five_row_golden_set(spark):
    rows = [
        (0, "1.0", "2.0", "3.1", "3.2", "4.56", "-2.3", "-7", "1", "1", "1"),
        (1, "1.0", "2.0", "3.1", "3.2", "4.56", "-2.3", "-7", "2", "2", "3"),
        (2, "2.2", "3.4", "ee", "-4", "5", "6", "7", "0", "1", "2"),
        (3, "4.5", "tt", "5.6", "xx", "5", "6", "7", "0", "0", "0"),
        (4, "4.5", "3.4", "5.6", "22.3", "5", "6", "7", "100", "100", "100"),
    ]
    df = _ledger(spark, rows)
    errors = validation_errors(df, ledger_rules(), "line_no").collect()
    got = sorted((r.line_no, r.column, r.value, r.message) for r in errors)
    assert got == [(2, "dec3", "ee", "is not decimal"), (3, "dec2", "tt", "is not decimal"),
                   (3, "dec4", "xx", "is not decimal")]
    assert {r.line for r in errors} >= {'{row: 2, column: "dec3"}: "ee" is not decimal'}
    clean = sorted(r.line_no for r in validation_clean(df, ledger_rules()).collect())
    assert clean == [0, 1, 4]


def test_null_and_integer_rules(spark):
    rows = [
        (0, None, None, "", " 1.5e3 ", "8.", ".5", "-0", " 12 ", "1.5", None),
        (1, "+3", "1,5", "NaN", "inf", "1d", "n/a", "qq", "x", "2e3", "1,000"),
    ]
    df = _ledger(spark, rows)
    got = sorted((r.line_no, r.column, r.message)
                 for r in validation_errors(df, ledger_rules(), "line_no").collect())
    assert (0, "dec1", "this field cannot be null") in got
    assert (0, "dec1", "is not decimal") not in got
    assert (0, "dec2", "this field cannot be null") not in got
    assert (0, "dec3", "is not decimal") in got
    assert (0, "currency_id", "is not integer") in got
    assert (0, "company_id", "this field cannot be null") in got
    assert (0, "country_id", "is not integer") not in got
    for col in ["dec2", "dec3", "dec4", "dec5", "dec6", "dec7"]:
        assert (1, col, "is not decimal") in got
    for col in ["country_id", "currency_id", "company_id"]:
        assert (1, col, "is not integer") in got
    rendered = validation_errors(df, ledger_rules(), "line_no").where("column = 'dec1'").collect()
    assert rendered[0].line == '{row: 0, column: "dec1"}: "None" this field cannot be null'


def test_line_breaks_are_not_part_of_a_number(spark):
    df = _ledger(spark, [(0, "1\n", "8.", *["1"] * 5, "12\n", "1", "1")])
    got = {(r.column, r.message) for r in validation_errors(df, ledger_rules(), "line_no").collect()}
    assert got == {("dec1", "is not decimal"), ("country_id", "is not integer")}


def test_clean_and_errors_partition_the_input(spark, sf001):
    errs = records.ledger_validation_errors(spark, sf001)
    clean = records.ledger_clean_rows(spark, sf001)
    bad = {r.line_no for r in errs.select("line_no").distinct().collect()}
    good = {r.line_no for r in clean.select("line_no").collect()}
    total = {r.line_no for r in spark.read.parquet(sf001 + "/ledger.parquet").select("line_no").collect()}
    assert not (bad & good) and (bad | good) == total


def test_ledger_oracles(spark, sf001):
    assert_matches(records.ledger_validation_errors(spark, sf001), sf001,
                   records.LEDGER_VALIDATION_ERRORS_SQL)
    assert_matches(records.ledger_clean_rows(spark, sf001), sf001, records.LEDGER_CLEAN_ROWS_SQL)
