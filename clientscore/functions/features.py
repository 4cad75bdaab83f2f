"""Column builders for the model inputs: Box-Cox, financial status, validity, vector and scaling.

All derived values are computed in DOUBLE from the FLOAT inputs and cast to FLOAT, the
precision the network was fed with; scaling is done in DOUBLE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientscore.config import FEATURES

# Integer and float feature columns of `needs`, read with NULL as 0.
INT_FEATURES = ("age", "gender", "family_members", "income_investment", "accumulation_investment")
FLOAT_FEATURES = ("financial_education", "income", "wealth")


def zero_if_null(c: Column | str, dtype: str) -> Column:
    """The record reader's view of a column: NULL reads as 0 of the column's type."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0).cast(dtype)).cast(dtype)


def boxcox(x: Column, lam: float) -> Column:
    """(x^lam - 1) / lam in DOUBLE, cast to FLOAT; NULL for negative or NaN input."""
    xd = x.cast("double")
    value = (F.pow(xd, F.lit(lam)) - F.lit(1.0)) / F.lit(lam)
    return F.when((xd < 0) | F.isnan(xd), F.lit(None)).otherwise(value).cast("float")


def financial_status(education: Column, wealth: Column) -> Column:
    """education * ln(raw wealth) in DOUBLE, cast to FLOAT; NULL when wealth <= 0 or NaN."""
    wd = wealth.cast("double")
    value = education.cast("double") * F.log(wd)
    return F.when((wd <= 0) | F.isnan(wd), F.lit(None)).otherwise(value).cast("float")


def invalid_reason(income: Column, wealth: Column) -> Column:
    """Why a record cannot be scored (inputs already read with NULL as 0), else NULL."""
    return (
        F.when(wealth.isNull() | F.isnan(wealth) | (wealth <= 0), F.lit("bad_wealth"))
        .when(income.isNull() | F.isnan(income) | (income < 0), F.lit("negative_income"))
    )


def feature_vector(names: Sequence[str] = FEATURES) -> Column:
    """ARRAY<FLOAT> of the model inputs in network order."""
    return F.array(*[F.col(n).cast("float") for n in names])


def scaled_sql(names: Sequence[str], means: Sequence[float], scales: Sequence[float]) -> list[str]:
    """(x - mean) / scale per input in DOUBLE as SQL text, the scaler's values as plan literals."""
    return [
        f"((CAST(`{n}` AS DOUBLE) - {float(m)!r}D) / {float(s)!r}D)"
        for n, m, s in zip(names, means, scales)
    ]
