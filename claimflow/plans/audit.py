"""Jobs that check the feed, the recorded payments and the ledger against each other, claim by claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import schemas
from claimflow.operators import audit, intake, line_matching
from claimflow.plans.reconciliation import LEDGER_LINES_SQL, reconciliation_inputs
from claimflow.session import new_run_dir
from claimflow.sinks.tables import discard, stage, write_table
from claimflow.sources.tables import Source, Tables, read_table

# Expected rows of the queries below (DuckDB dialect, views named after the tables).
DECISION_INTAKE_SQL = """
WITH feed AS (SELECT *, count(*) AS copies FROM adjudications GROUP BY ALL),
own AS (SELECT *, CASE
  WHEN coalesce(trim(translate(adjudication_decision, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), chr(32) || chr(9) || chr(10) || chr(13)), '')
    NOT IN ('APPROVED', 'PARTIAL') THEN 'NONE'
  WHEN adjudication_decision NOT IN ('APPROVED', 'PARTIAL') THEN 'TEXT'
  WHEN adjudicated_at IS NULL THEN 'NO_TIME' WHEN provider_npi IS NULL THEN 'NO_PROVIDER'
  WHEN final_payment_amount_usd IS NULL THEN 'NO_AMOUNT' END AS p FROM feed)
SELECT * EXCLUDE (p), CASE WHEN p = 'NONE' THEN NULL WHEN p IS NOT NULL THEN p WHEN EXISTS (SELECT 1 FROM own o
  WHERE o.claim_id = own.claim_id AND o.p = 'NO_AMOUNT' AND o.adjudicated_at >= own.adjudicated_at) THEN 'SUPERSEDED' END AS problem FROM own
"""
PAYMENTS_AUDIT_SQL = """
WITH seen AS (
  SELECT a.*, r.batch_date, r.started_at, r.run_id FROM adjudications a JOIN batch_runs r ON r.state = 'success'
    AND a.adjudicated_at <= r.started_at AND a.adjudicated_at < r.batch_date + INTERVAL 1 DAY
  WHERE a.adjudication_decision IN ('APPROVED', 'PARTIAL') AND a.provider_npi IN (SELECT provider_npi FROM provider_bank)),
due AS (
  SELECT claim_id, batch_date AS due_date, CAST(round_even(final_payment_amount_usd, 2) AS DECIMAL(18,2)) AS due_amount_usd
  FROM seen QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY started_at, run_id, adjudicated_at DESC, provider_npi,
    final_payment_amount_usd NULLS FIRST, adjudication_decision, network_status NULLS FIRST, member_id NULLS FIRST) = 1),
both_sides AS (
  SELECT claim_id, due_date, due_amount_usd, payment_batch_date AS paid_date, final_payment_amount_usd AS paid_amount_usd
  FROM due FULL JOIN payments USING (claim_id))
SELECT claim_id, CASE WHEN paid_date IS NULL THEN 'MISSED' WHEN due_date IS NULL THEN 'NOT_DUE' WHEN paid_date > due_date THEN 'LATE'
  WHEN paid_date < due_date THEN 'EARLY' WHEN due_amount_usd IS DISTINCT FROM paid_amount_usd THEN 'AMOUNT' END AS finding,
  due_date, due_amount_usd, paid_date, paid_amount_usd FROM both_sides WHERE finding IS NOT NULL
"""
_CLAIM_LINES = (f"SELECT accountingDate AS d, reference3 AS npi, coalesce(enteredDebit, 0) AS amount FROM ({LEDGER_LINES_SQL}) "
                "WHERE starts_with(description, 'CLAIM PAYMENT') AND accountingDate IS NOT NULL")
CLAIM_LEDGER_STATUS_SQL = f"""
WITH lines AS ({_CLAIM_LINES}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_batch_date, provider_npi, final_payment_amount_usd ORDER BY claim_id) AS place,
    sum(final_payment_amount_usd) OVER (PARTITION BY payment_batch_date, provider_npi) AS paid FROM payments),
found AS (
  SELECT r.*, (SELECT count(*) FROM lines l WHERE l.d = r.payment_batch_date AND l.npi IS NOT DISTINCT FROM r.provider_npi) AS n_lines,
    (SELECT sum(amount) FROM lines l WHERE l.d = r.payment_batch_date AND l.npi IS NOT DISTINCT FROM r.provider_npi) AS booked,
    (SELECT count(*) FROM lines l WHERE l.d = r.payment_batch_date AND l.npi IS NOT DISTINCT FROM r.provider_npi
      AND l.amount = r.final_payment_amount_usd) AS n_equal FROM ranked r)
SELECT ach_batch_id, claim_id, CASE WHEN n_lines = 0 THEN 'PENDING' WHEN abs(paid - booked) <= 1 OR place <= n_equal THEN 'MATCHED'
  ELSE 'UNMATCHED' END AS gl_reconciliation_status, CASE WHEN n_lines > 0 THEN payment_batch_date END AS gl_posting_date,
  CAST(CASE gl_reconciliation_status WHEN 'MATCHED' THEN 0 WHEN 'UNMATCHED' THEN final_payment_amount_usd END AS DECIMAL(18,2)) AS variance_amount_usd
FROM found
"""
MISPOSTED_PROVIDER_NUMBERS_SQL = f"""
WITH booked AS (SELECT d, npi, CAST(sum(amount) AS DECIMAL(28,6)) AS amount FROM ({_CLAIM_LINES}) GROUP BY ALL),
paid AS (SELECT payment_batch_date AS d, provider_npi AS npi, CAST(sum(final_payment_amount_usd) AS DECIMAL(28,6)) AS amount FROM payments GROUP BY ALL),
pairs AS (
  SELECT b.d, b.npi AS ledger_npi, p.npi AS payments_npi, b.amount AS x, p.amount AS y,
    damerau_levenshtein(trim(b.npi, chr(32) || chr(9) || chr(10) || chr(13)), trim(p.npi, chr(32) || chr(9) || chr(10) || chr(13))) AS edits
  FROM booked b JOIN paid p ON b.d = p.d WHERE (b.d, b.npi) NOT IN (SELECT (d, npi) FROM paid WHERE npi IS NOT NULL)
    AND (p.d, p.npi) NOT IN (SELECT (d, npi) FROM booked WHERE npi IS NOT NULL) AND b.npi IS NOT NULL AND p.npi IS NOT NULL)
SELECT d AS payment_date, ledger_npi, payments_npi, CAST(edits AS INTEGER) AS edits, x AS ledger_amount_usd, y AS payments_amount_usd FROM pairs WHERE edits <= 1
"""


def decision_intake(spark: SparkSession, tables_dir: str | Source, store_dir: str | None = None) -> DataFrame:
    """Drop repeated deliveries of decisions and set faulty approvals apart, each with its problem.

    The table ``<store>/decisions`` keeps both in a folder of their own. ``accepted_decisions`` names the
    accepted ones as the decisions of a payment job.
    """
    path = f"{store_dir or new_run_dir(spark, 'intake')}/decisions"
    rows = intake.examined(Tables(spark, tables_dir).adjudications)
    write_table(rows.withColumn("accepted", F.col("problem").isNull()), path, ["accepted"])
    return read_table(spark, path, rows.schema)


def accepted_decisions(store_dir: str) -> dict[str, str]:
    """For ``Source.paths``: payment jobs then read only decisions that the intake accepted."""
    return {"adjudications": f"{store_dir.rstrip('/')}/decisions/accepted=true"}


def payments_audit(spark: SparkSession, tables_dir: str | Source) -> DataFrame:
    """Claims that payment runs missed, paid late, early or without being due, or with another amount."""
    t = Tables(spark, tables_dir)
    return audit.payment_findings(audit.due_payments(t.adjudications, t.provider_bank, t.batch_runs), t.payments)


def claim_ledger_status(spark: SparkSession, tables_dir: str | Source, store_dir: str | None = None) -> DataFrame:
    """Match every payment with the ledger's lines and write its status, in the layout the payment fact reads.

    The store gets ``gl_reconciliation`` and ``unmatched_lines``, the claim-payment lines that no payment accounts for.
    """
    store = (store_dir or new_run_dir(spark, "ledger-status")).rstrip("/")
    recorded, all_lines = reconciliation_inputs(spark, tables_dir)
    payments, lines = line_matching.keyed_payments(recorded), line_matching.keyed_lines(all_lines)
    run_dir = new_run_dir(spark, "amount-pairs")
    pairs = stage(line_matching.amount_pairs(payments, lines), run_dir)
    write_table(line_matching.claim_statuses(line_matching.marked(payments, pairs, "payments", ["claim_id"])), f"{store}/gl_reconciliation")
    left = line_matching.marked(lines, pairs, "lines", ["page_id", "position"]).filter("NOT matched")
    write_table(left.drop("group_lines", "matched"), f"{store}/unmatched_lines")
    discard(spark, run_dir)
    return read_table(spark, f"{store}/gl_reconciliation", schemas.GL_RECONCILIATION)


def misposted_provider_numbers(spark: SparkSession, tables_dir: str | Source) -> DataFrame:
    """Ledger postings probably booked under a mistyped provider number, with the provider they belong to."""
    return audit.misposted_numbers(*reconciliation_inputs(spark, tables_dir))
