"""What a loader does with rows it cannot parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("drop", "fail")


def apply_policy(df: DataFrame, ok: Column, on_error: str, what: str, sample: Column) -> DataFrame:
    """Keep valid rows; ``"drop"`` skips invalid ones, ``"fail"`` fails the job.

    Under ``"fail"`` a scalar subquery looks for an invalid row in the whole
    input before the first row comes out, so limit(), filter() and count() of
    the result fail alike.
    """
    if on_error == "drop":
        return df.filter(ok)
    if on_error == "fail":
        shown = F.coalesce(F.substring(sample, 1, 200), F.lit("<null>")).alias("shown")
        invalid = df.filter(~ok).select(shown).limit(1).agg(F.max("shown")).scalar()
        message = F.concat(F.lit(f"invalid {what}: "), invalid)
        return df.filter(F.when(invalid.isNull(), ok).otherwise(F.raise_error(message).cast("boolean")))
    raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
