"""Fixed-width records of the provider disbursement (ACH) file.

Padding follows minimum-width formatting: text is padded with spaces on the right and numbers
with zeros on the left up to a width, and nothing is ever cut. A negative number keeps its minus
sign inside the width. The layout, field by field:

* File header:   '101 ', company id L10, company name L23, yyMMdd, '00094101', padded to 94.
* Batch header:  '5220', name L16, id L10, 'CLMPAY', yyMMdd, '   1', id L8, '0000001', padded to 94.
* Entry:         '622', routing (9), account L17, cents Z10, 'CLAIM PAYMENT' L15, 'INSURER' L7,
                 '0', first 8 characters of the id, sequence Z7 (77 characters).
* Batch control: '820000000', entries Z6, cents Z12, twelve zeros, id L10, 39 spaces, '0000001' (95).
* File control:  '9000001000001', 6 spaces, entries Z8, cents Z12, twelve zeros, 39 spaces, padded
                 to 94.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPANY_ID = "1234567890"
COMPANY_NAME = "INSURER HEALTH PLAN"
RECORD_WIDTH = 94
MAX_ENTRIES = 999_999
AMOUNT_WIDTH = 10
TOTAL_WIDTH = 12
ROUTING_WIDTH = 9
ACCOUNT_WIDTH = 17


def _pad(line: Column, width: int = RECORD_WIDTH) -> Column:
    return F.format_string(f"%-{width}s", line)


def file_header(batch_date: Column, company_id: str = COMPANY_ID, company_name: str = COMPANY_NAME) -> Column:
    return _pad(F.concat(F.lit("101 "), F.format_string("%-10s", F.lit(company_id)),
                         F.format_string("%-23s", F.lit(company_name)),
                         F.date_format(batch_date, "yyMMdd"), F.lit("00094101")))


def batch_header(batch_date: Column, company_id: str = COMPANY_ID, company_name: str = COMPANY_NAME) -> Column:
    return _pad(F.concat(F.lit("5220"), F.format_string("%-16s", F.lit(company_name)),
                         F.format_string("%-10s", F.lit(company_id)), F.lit("CLMPAY"),
                         F.date_format(batch_date, "yyMMdd"), F.lit("   1"),
                         F.format_string("%-8s", F.lit(company_id)), F.lit("0000001")))


def entry_line(routing: Column, account: Column, cents: Column, seq: Column,
               company_id: str = COMPANY_ID) -> Column:
    """One entry; fields that cannot be rendered fail the job instead of shifting the line."""
    checked_routing = (F.when(routing.isNull() | (F.length(routing) < ROUTING_WIDTH),
                              F.raise_error(F.lit("routing number missing or shorter than 9")))
                       .otherwise(F.substring(routing, 1, ROUTING_WIDTH)))
    checked_account = (F.when(account.isNull() | (F.length(account) > ACCOUNT_WIDTH),
                              F.raise_error(F.lit("account number missing or longer than 17")))
                       .otherwise(account))
    amount = F.format_string(f"%0{AMOUNT_WIDTH}d", cents)
    checked_amount = (F.when(F.length(amount) > AMOUNT_WIDTH,
                             F.raise_error(F.lit("amount does not fit 10 characters")))
                      .otherwise(amount))
    return F.concat(F.lit("622"), checked_routing, F.format_string("%-17s", checked_account),
                    checked_amount, F.format_string("%-15s", F.lit("CLAIM PAYMENT")),
                    F.format_string("%-7s", F.lit("INSURER")), F.lit("0"), F.lit(company_id[:8]),
                    F.format_string("%07d", seq))


def _total(total_cents: Column) -> Column:
    """A file's total; one that is too wide fails the job instead of shifting the line."""
    text = F.format_string(f"%0{TOTAL_WIDTH}d", total_cents)
    return F.when(F.length(text) > TOTAL_WIDTH, F.raise_error(F.lit("total does not fit 12 characters"))).otherwise(text)


def _entry_count(entry_count: Column, width: int) -> Column:
    return F.format_string(f"%0{width}d", F.when(
        entry_count > MAX_ENTRIES, F.raise_error(F.lit("more than 999,999 entries in one file"))).otherwise(entry_count))


def batch_control(entry_count: Column, total_cents: Column, company_id: str = COMPANY_ID) -> Column:
    return F.concat(F.lit("820000000"), _entry_count(entry_count, 6), _total(total_cents), F.lit("0" * 12),
                    F.format_string("%-10s", F.lit(company_id)), F.lit(" " * 39), F.lit("0000001"))


def file_control(entry_count: Column, total_cents: Column) -> Column:
    return _pad(F.concat(F.lit("9000001000001"), F.lit(" " * 6), _entry_count(entry_count, 8), _total(total_cents), F.lit("0" * 12), F.lit(" " * 39)))
