"""Operators over the client records (`needs`): read, look up, derive model inputs, reject.

The scorer's record reader sees a missing number as 0; every derived feature follows that rule.
All operators are narrow projections and filters, so they fuse into the Parquet scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.config import INCOME_LAMBDA, WEALTH_LAMBDA
from clientscore.functions import features as FX

# Columns of `needs` as the record reader returns them, with their types.
READ_COLUMNS = (
    ("age", "int"),
    ("gender", "int"),
    ("family_members", "int"),
    ("financial_education", "float"),
    ("risk_propensity", "float"),
    ("income", "float"),
    ("wealth", "float"),
    ("income_investment", "int"),
    ("accumulation_investment", "int"),
    ("financial_status", "float"),
    ("client_id", "bigint"),
)


def scan_needs(needs: DataFrame) -> DataFrame:
    """id and the eleven record columns with NULL read as 0 (created_at is not read)."""
    return needs.select("id", *[FX.zero_if_null(c, t).alias(c) for c, t in READ_COLUMNS])


def lookup_needs(admitted: DataFrame, needs: DataFrame) -> DataFrame:
    """The records named by admitted requests, each once, all columns unchanged.

    A left semi join: a record is emitted once however many requests name it.
    """
    return needs.join(admitted.select("id"), "id", "left_semi")


def boxcox_features(needs: DataFrame, income_lambda: float = INCOME_LAMBDA, wealth_lambda: float = WEALTH_LAMBDA) -> DataFrame:
    """Box-Cox income and wealth of every record (NULL read as 0; negative or NaN gives NULL)."""
    return needs.select(
        "id",
        FX.boxcox(FX.zero_if_null("income", "float"), income_lambda).alias("income_bc"),
        FX.boxcox(FX.zero_if_null("wealth", "float"), wealth_lambda).alias("wealth_bc"),
    )


def financial_status_feature(needs: DataFrame) -> DataFrame:
    """financial_education * ln(raw wealth) of every record (NULL read as 0)."""
    return needs.select(
        "id",
        FX.financial_status(
            FX.zero_if_null("financial_education", "float"), FX.zero_if_null("wealth", "float")
        ).alias("financial_status"),
    )


def features_with_reason(
    needs: DataFrame, income_lambda: float = INCOME_LAMBDA, wealth_lambda: float = WEALTH_LAMBDA, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Every record with its nine model inputs and `reason` (NULL when the record is valid).

    Status uses the raw wealth, not its Box-Cox value. `extra` columns of `needs` are kept.
    """
    income = FX.zero_if_null("income", "float")
    wealth = FX.zero_if_null("wealth", "float")
    education = FX.zero_if_null("financial_education", "float")
    return needs.select(
        "id",
        *extra,
        FX.zero_if_null("age", "int").alias("age"),
        FX.zero_if_null("gender", "int").alias("gender"),
        FX.zero_if_null("family_members", "int").alias("family_members"),
        education.alias("financial_education"),
        FX.boxcox(income, income_lambda).alias("income_bc"),
        FX.boxcox(wealth, wealth_lambda).alias("wealth_bc"),
        FX.zero_if_null("income_investment", "int").alias("income_investment"),
        FX.zero_if_null("accumulation_investment", "int").alias("accumulation_investment"),
        FX.financial_status(education, wealth).alias("financial_status"),
        FX.invalid_reason(income, wealth).alias("reason"),
    )


FEATURE_OUTPUT = (
    "id",
    "age",
    "gender",
    "family_members",
    "financial_education",
    "income_bc",
    "wealth_bc",
    "income_investment",
    "accumulation_investment",
    "financial_status",
)


def prepare_features(needs: DataFrame, income_lambda: float = INCOME_LAMBDA, wealth_lambda: float = WEALTH_LAMBDA, extra: tuple[str, ...] = ()) -> DataFrame:
    """The nine model inputs of every valid record."""
    rows = features_with_reason(needs, income_lambda, wealth_lambda, extra)
    return rows.where(F.col("reason").isNull()).select(*FEATURE_OUTPUT[:1], *extra, *FEATURE_OUTPUT[1:])


def reject_invalid_records(needs: DataFrame) -> DataFrame:
    """id and reason of every record that cannot be scored."""
    income = FX.zero_if_null("income", "float")
    wealth = FX.zero_if_null("wealth", "float")
    return needs.select("id", FX.invalid_reason(income, wealth).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def feature_vectors(features: DataFrame) -> DataFrame:
    """id and the nine inputs as one ARRAY<FLOAT> in network order."""
    return features.select("id", FX.feature_vector().alias("features"))


def needs_null_report(needs: DataFrame) -> DataFrame:
    """Missing values per record column (all but id and created_at), from one aggregation pass."""
    cols = [c for c, _ in READ_COLUMNS]
    agg = needs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
    )
    stacked = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, n_null)", "n_rows").select(
        "column_name", "n_rows", F.col("n_null").cast("bigint").alias("n_null")
    )
