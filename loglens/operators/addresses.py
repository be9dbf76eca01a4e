"""Sign-up addresses: validation and the subscriber list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.addresses import is_loose_address, is_strict_address


def validate_addresses(df: DataFrame, col: str = "address", keep: list[str] | None = None) -> DataFrame:
    """Flag each address under the strict server rule and the loose form rule.

    The address is tested exactly as stored; null is invalid under both.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    return df.select(*keep, is_strict_address(F.col(col)).alias("valid_strict"),
                     is_loose_address(F.col(col)).alias("valid_loose"))


def accepted_subscribers(df: DataFrame, col: str = "address", id_col: str = "signup_id") -> DataFrame:
    """Submissions whose address passes the strict rule; repeats are all kept."""
    return df.filter(is_strict_address(F.col(col))).select(id_col, col)


def append_subscribers(accepted: DataFrame, path: str) -> None:
    """Append accepted rows to the subscriber list (a Parquet folder)."""
    accepted.write.mode("append").parquet(path)
