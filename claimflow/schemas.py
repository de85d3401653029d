"""Declared schemas of every input and output table; no reader infers a schema."""

from pyspark.sql import types as T

S = T.StringType()
MONEY6 = T.DecimalType(18, 6)
MONEY2 = T.DecimalType(18, 2)

ADJUDICATIONS = T.StructType([
    T.StructField("claim_id", S),
    T.StructField("member_id", S),
    T.StructField("provider_npi", S),
    T.StructField("final_payment_amount_usd", MONEY6),
    T.StructField("adjudication_decision", S),
    T.StructField("network_status", S),
    T.StructField("adjudicated_at", T.TimestampType()),
])

PROVIDER_BANK = T.StructType([
    T.StructField("provider_npi", S),
    T.StructField("routing_number", S),
    T.StructField("account_number", S),
])

PAYMENTS = T.StructType([
    T.StructField("claim_id", S),
    T.StructField("member_id", S),
    T.StructField("provider_npi", S),
    T.StructField("final_payment_amount_usd", MONEY2),
    T.StructField("adjudication_decision", S),
    T.StructField("payment_batch_date", T.DateType()),
    T.StructField("ach_batch_id", S),
    T.StructField("payment_status", S),
    T.StructField("settlement_date", T.DateType()),
    T.StructField("rejection_reason", S),
])
PAYMENT_COLUMNS = PAYMENTS.fieldNames()

GL_RECONCILIATION = T.StructType([
    T.StructField("ach_batch_id", S),
    T.StructField("claim_id", S),
    T.StructField("gl_reconciliation_status", S),
    T.StructField("gl_posting_date", T.DateType()),
    T.StructField("variance_amount_usd", MONEY2),
])

SETTLED_CLAIM = T.StructType([
    T.StructField("claim_id", S),
    T.StructField("settlement_date", T.DateType()),
])
REJECTED_CLAIM = T.StructType([
    T.StructField("claim_id", S),
    T.StructField("rejection_code", S),
])

SETTLEMENT_FILES = T.StructType([
    T.StructField("file_name", S),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("settled_claims", T.ArrayType(SETTLED_CLAIM)),
])
REJECTION_FILES = T.StructType([
    T.StructField("file_name", S),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("rejected_claims", T.ArrayType(REJECTED_CLAIM)),
])

# One processor response document as it lands (the file itself carries name and time).
CONFIRMATION_DOCUMENT = T.StructType([T.StructField("settled_claims", T.ArrayType(SETTLED_CLAIM))])
REJECTION_DOCUMENT = T.StructType([T.StructField("rejected_claims", T.ArrayType(REJECTED_CLAIM))])

LEDGER_ITEM = T.StructType([
    T.StructField("accountingDate", T.DateType()),
    T.StructField("description", S),
    T.StructField("reference3", S),
    T.StructField("enteredDebit", MONEY6),
    T.StructField("enteredCredit", MONEY6),
    T.StructField("journalLineId", T.LongType()),
])

LEDGER_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("query_date", T.DateType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(LEDGER_ITEM)),
    T.StructField("hasMore", T.BooleanType()),
])

BATCH_RUNS = T.StructType([
    T.StructField("run_id", S),
    T.StructField("batch_date", T.DateType()),
    T.StructField("run_type", S),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("file_submitted_at", T.TimestampType()),
    T.StructField("state", S),
])

TABLES = {
    "adjudications": ADJUDICATIONS,
    "provider_bank": PROVIDER_BANK,
    "payments": PAYMENTS,
    "gl_reconciliation": GL_RECONCILIATION,
    "settlement_files": SETTLEMENT_FILES,
    "rejection_files": REJECTION_FILES,
    "ledger_pages": LEDGER_PAGES,
    "batch_runs": BATCH_RUNS,
}

PAYMENT_FACT = T.StructType([
    T.StructField("payment_id", S),
    T.StructField("claim_id", S),
    T.StructField("member_id", S),
    T.StructField("provider_npi", S),
    T.StructField("final_payment_amount_usd", MONEY6),
    T.StructField("adjudication_decision", S),
    T.StructField("payment_batch_date", T.DateType()),
    T.StructField("ach_batch_id", S),
    T.StructField("payment_status", S),
    T.StructField("settlement_date", T.DateType()),
    T.StructField("rejection_reason", S),
    T.StructField("gl_reconciliation_status", S),
    T.StructField("gl_posting_date", T.DateType()),
    T.StructField("variance_amount_usd", MONEY2),
    T.StructField("_loaded_at", T.TimestampType()),
])
PAYMENT_FACT_COLUMNS = PAYMENT_FACT.fieldNames()

VARIANCE_REPORT_COLUMNS = [
    "provider_npi", "payments_amount_usd", "ledger_amount_usd", "variance_usd", "status",
    "payment_date",
]
