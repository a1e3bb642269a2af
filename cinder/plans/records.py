"""Jobs on flat exports and keyed tables: ledger validation, cell counts,
keyed-table copies and object-store reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinder.operators.tables import distinct_rows, word_count
from cinder.operators.validation import ledger_rules, validation_clean, validation_errors
from cinder.session import read_table, run_path, stable_path
from cinder.sources.files import append_parquet, read_csv_written, scan_parquet, write_csv
from cinder.sources.keyed_store import scan_keyed_table

LEDGER_COLUMNS = ["dec1", "dec2", "dec3", "dec4", "dec5", "dec6", "dec7",
                  "country_id", "currency_id", "company_id"]
ERRORS_SCHEMA = "line_no bigint, column string, value string, message string, line string"
LEDGER_SCHEMA = "line_no bigint, " + ", ".join(f"{c} string" for c in LEDGER_COLUMNS)

# Failed rules of the ledger, with the rendered error line.
LEDGER_VALIDATION_ERRORS_SQL = r"""
WITH cells AS (
  SELECT line_no, 'dec1' AS col, 1 AS ord, dec1 AS value FROM ledger
  UNION ALL SELECT line_no, 'dec2', 2, dec2 FROM ledger
  UNION ALL SELECT line_no, 'dec3', 3, dec3 FROM ledger
  UNION ALL SELECT line_no, 'dec4', 4, dec4 FROM ledger
  UNION ALL SELECT line_no, 'dec5', 5, dec5 FROM ledger
  UNION ALL SELECT line_no, 'dec6', 6, dec6 FROM ledger
  UNION ALL SELECT line_no, 'dec7', 7, dec7 FROM ledger
  UNION ALL SELECT line_no, 'country_id', 8, country_id FROM ledger
  UNION ALL SELECT line_no, 'currency_id', 9, currency_id FROM ledger
  UNION ALL SELECT line_no, 'company_id', 10, company_id FROM ledger
), failed AS (
  SELECT line_no, col, value, 'is not decimal' AS message FROM cells
  WHERE ord <= 7 AND value IS NOT NULL
    AND NOT regexp_full_match(value, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
  UNION ALL
  SELECT line_no, col, value, 'is not integer' FROM cells
  WHERE ord >= 8 AND value IS NOT NULL AND NOT regexp_full_match(value, '[ \t]*[+-]?[0-9]+[ \t]*')
  UNION ALL
  SELECT line_no, col, value, 'this field cannot be null' FROM cells
  WHERE (ord = 1 OR ord >= 8) AND value IS NULL
)
SELECT line_no, col AS "column", value, message,
       '{row: ' || line_no || ', column: "' || col || '"}: "' || coalesce(value, 'None') || '" ' || message AS line
FROM failed
"""

# Ledger rows without any failed rule.
LEDGER_CLEAN_ROWS_SQL = r"""
SELECT * FROM ledger
WHERE (dec1 IS NOT NULL)
  AND (country_id IS NOT NULL) AND (currency_id IS NOT NULL) AND (company_id IS NOT NULL)
  AND regexp_full_match(dec1, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
  AND coalesce(regexp_full_match(dec2, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'), true)
  AND coalesce(regexp_full_match(dec3, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'), true)
  AND coalesce(regexp_full_match(dec4, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'), true)
  AND coalesce(regexp_full_match(dec5, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'), true)
  AND coalesce(regexp_full_match(dec6, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'), true)
  AND coalesce(regexp_full_match(dec7, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*'), true)
  AND regexp_full_match(country_id, '[ \t]*[+-]?[0-9]+[ \t]*')
  AND regexp_full_match(currency_id, '[ \t]*[+-]?[0-9]+[ \t]*')
  AND regexp_full_match(company_id, '[ \t]*[+-]?[0-9]+[ \t]*')
"""

# Normalised cell values of the record table with their counts.
RECORD_WORD_COUNT_SQL = r"""
WITH cells AS (
  SELECT id2 AS cell FROM records UNION ALL SELECT id3 FROM records UNION ALL SELECT id4 FROM records
), words AS (
  SELECT lower(regexp_replace(cell, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g')) AS word
  FROM cells WHERE cell IS NOT NULL
)
SELECT word, count(*) AS count FROM words WHERE length(word) > 0 GROUP BY word
"""

# Distinct rows of the record table.
KEYED_TABLE_DEDUP_SQL = "SELECT DISTINCT id1, id2, id3, id4 FROM records"

# The card transactions table as stored.
OBJECT_STORE_TABLE_READ_SQL = "SELECT * FROM card_transactions"


def ledger_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Check every ledger cell against its column's rules, write the failures
    as a headed CSV report and return the report as written."""
    ledger = read_table(spark, folder, "ledger")
    errors = validation_errors(ledger, ledger_rules(), "line_no")
    path = write_csv(errors, run_path(spark, "ledger_errors"))
    return read_csv_written(spark, path, ERRORS_SCHEMA)


def ledger_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the ledger rows that fail no rule, write them as a headed quoted
    CSV (surrounding spaces kept) and return them as written."""
    ledger = read_table(spark, folder, "ledger")
    clean = validation_clean(ledger, ledger_rules())
    path = write_csv(clean, run_path(spark, "ledger_clean"))
    return read_csv_written(spark, path, LEDGER_SCHEMA)


def record_word_count(spark: SparkSession, folder: str,
                      columns: tuple[str, ...] = ("id2", "id3", "id4")) -> DataFrame:
    """Count normalised cell values across the text columns of the records."""
    return word_count(read_table(spark, folder, "records"), list(columns))


def keyed_table_dedup_append(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the keyed record table, drop repeated rows and append them to a
    Parquet folder; every run appends again.

    The keyed store here is the Parquet export of the table; on a cluster
    the same job scans Cassandra with ``scan_keyed_table`` defaults.
    """
    records = scan_keyed_table(spark, "store", "records",
                               options={"path": f"{folder.rstrip('/')}/records.parquet"},
                               source_format="parquet")
    unique = distinct_rows(records.select("id1", "id2", "id3", "id4"))
    append_parquet(unique, stable_path(spark, "tables", "records_distinct"))
    return unique


def object_store_table_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the card transactions table from its store address; object-store
    addresses take temporary credentials from the environment."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/card_transactions.parquet")
