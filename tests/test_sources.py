"""Readers round-trip landed documents through a fresh folder with their declared schemas."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from claimflow.sources.ledger import ledger_lines, read_landed_pages
from claimflow.sources.responses import confirmation_entries, read_landed_documents, rejection_entries


def _write(root, relative, payload):
    path = os.path.join(root, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(payload)


def test_landed_confirmations_and_rejections(spark, scratch):
    # Made-up processor response documents.
    _write(scratch, "confirmations/2025-11-27/ACH_20251127_CONFIRM_00000.json", json.dumps(
        {"settled_claims": [{"claim_id": "C1", "settlement_date": "2025-11-28"}, {"claim_id": "C2"}]}, indent=2))
    _write(scratch, "confirmations/2025-11-27/ACH_20251127_CONFIRM_00001.json", "{}")
    _write(scratch, "rejections/2025-11-27/ACH_20251127_REJECT_00000.json", json.dumps(
        {"rejected_claims": [{"claim_id": "C3", "rejection_code": None}, {"claim_id": "C4", "rejection_code": "REJ-82"}]}))
    conf = confirmation_entries(read_landed_documents(spark, scratch, "settlement")).collect()
    assert sorted((r.file_name, r.position, r.claim_id, r.settlement_date, r.batch_date) for r in conf) == [
        ("confirmations/2025-11-27/ACH_20251127_CONFIRM_00000.json", 0, "C1", dt.date(2025, 11, 28),
         dt.date(2025, 11, 27)),
        ("confirmations/2025-11-27/ACH_20251127_CONFIRM_00000.json", 1, "C2", None, dt.date(2025, 11, 27))]
    assert all(r.landed_at is not None for r in conf)
    rej = rejection_entries(read_landed_documents(spark, scratch, "rejection")).collect()
    assert sorted((r.claim_id, r.rejection_code) for r in rej) == [("C3", "UNKNOWN"), ("C4", "REJ-82")]


def test_malformed_document_fails_the_read(spark, scratch):
    # Deliberately corrupted document, made up for the test.
    _write(scratch, "rejections/2025-11-27/ACH_20251127_REJECT_00000.json", "{not json")
    with pytest.raises(Exception):
        read_landed_documents(spark, scratch, "rejection").collect()


def test_landed_ledger_pages_keep_exact_decimals(spark, scratch):
    # A made-up ledger page; amounts with more digits than a double holds exactly.
    page = {"page_id": 7, "fetch_id": 1, "query_date": "2025-11-27", "page_offset": 0,
            "fetched_at": "2025-11-28T13:00:00Z", "hasMore": False,
            "items": [{"accountingDate": "2025-11-27", "description": "CLAIM PAYMENT", "reference3": "1234567890",
                       "enteredDebit": "DEBIT", "enteredCredit": 0, "journalLineId": 1},
                      {"accountingDate": "2025-11-27", "description": "BANK FEE", "reference3": None,
                       "enteredDebit": None, "journalLineId": 2}]}
    _write(scratch, "pages/page-7.json", json.dumps(page).replace('"DEBIT"', "12345678901.123456"))
    _write(scratch, "pages/page-8.json", json.dumps({**page, "page_id": 8, "items": None}).replace('"DEBIT"', "1"))
    lines = ledger_lines(read_landed_pages(spark, f"{scratch}/pages")).collect()
    assert [(r.page_id, r.position, r.enteredDebit) for r in sorted(lines, key=lambda r: r.position)] == [
        (7, 0, Decimal("12345678901.123456")), (7, 1, Decimal("0"))]
