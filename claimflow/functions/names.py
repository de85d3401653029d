"""Batch ids and the file paths of one payment batch."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_id(batch_date: Column, run_id: Column) -> Column:
    """ACH_<yyyyMMdd>_<first 8 characters of the run id>; runs of one date can share it."""
    return F.concat(F.lit("ACH_"), F.date_format(batch_date, "yyyyMMdd"), F.lit("_"),
                    F.substring(run_id, 1, 8))


def outbound_path(batch_date: Column) -> Column:
    """ach/<yyyy-MM-dd>/INSURER_ACH_<yyyyMMdd>.ach (plain text; no encryption suffix)."""
    return F.concat(F.lit("ach/"), F.date_format(batch_date, "yyyy-MM-dd"), F.lit("/INSURER_ACH_"),
                    F.date_format(batch_date, "yyyyMMdd"), F.lit(".ach"))


def confirmation_path(batch_date: Column) -> Column:
    return F.concat(F.lit("confirmations/"), F.date_format(batch_date, "yyyy-MM-dd"), F.lit("/ACH_"),
                    F.date_format(batch_date, "yyyyMMdd"), F.lit("_CONFIRM.json"))


def rejection_path(batch_date: Column) -> Column:
    return F.concat(F.lit("rejections/"), F.date_format(batch_date, "yyyy-MM-dd"), F.lit("/ACH_"),
                    F.date_format(batch_date, "yyyyMMdd"), F.lit("_REJECT.json"))


def scheduled_batch_id(day) -> str:
    """Batch id of the scheduled run of a date (run ids start with 'scheduled__')."""
    return f"ACH_{day:%Y%m%d}_schedule"


def outbound_relative_path(day) -> str:
    return f"ach/{day:%Y-%m-%d}/INSURER_ACH_{day:%Y%m%d}.ach"


def split_relative_path(day, file_no: int) -> str:
    """The path of one of several files of a date; the first has the name that a single file has."""
    path = outbound_relative_path(day)
    return path if file_no == 1 else path.replace(".ach", f"_{file_no}.ach")
