"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null part of a surrogate key, as the usual surrogate-key macro writes it.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-'; dates are rendered yyyy-MM-dd."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]))


def payment_id(claim_id: Column, payment_batch_date: Column) -> Column:
    """Key of one payment record: claim id and batch date."""
    return surrogate_key(claim_id, F.date_format(payment_batch_date, "yyyy-MM-dd"))
