"""Checks for the star schema's key constraints, which Parquet tables cannot enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from rainshed.gold.star import Star
from rainshed.operators.combine import union_all
from rainshed.schemas import GOLD_TABLES


def check_keys(star: Star) -> DataFrame:
    """Count checked rows and violations for the four primary keys and three foreign keys.

    A primary key is violated by each row whose key is null or duplicated. A foreign key, reported
    under its dimension's name, is violated by each fact whose non-null value has no match there.
    Rows are aggregated per key before joining, so a hot key is looked up only once.
    """
    checks = []
    for table_name, df in star.tables().items():
        key = GOLD_TABLES[table_name].names[0]
        key_counts = df.groupBy(key).count()
        checks.append(
            _count_violations(
                "primary", table_name, key_counts, isnull(key) | (col("count") > 1)
            )
        )
        if table_name != "fact_forecast":
            foreign_key_counts = (
                star.fact_forecast.filter(isnotnull(key)).groupBy(key).count()
            )
            joined = foreign_key_counts.join(
                key_counts.toDF(key, "matches"), key, "left"
            )
            checks.append(
                _count_violations("foreign", table_name, joined, isnull("matches"))
            )
    return union_all(checks)


def _count_violations(
    kind: str, table_name: str, key_counts: DataFrame, is_violation: Column
) -> DataFrame:
    return key_counts.agg(
        lit(kind).alias("kind"),
        lit(table_name).alias("table_name"),
        zeroifnull(F.sum("count")).alias("checked_rows"),
        zeroifnull(F.sum(when(is_violation, col("count")))).alias("violations"),
    )
