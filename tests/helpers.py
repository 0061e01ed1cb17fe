"""Builders for small made-up customer tables used by the tests."""

from __future__ import annotations

from custsight.columns import RAW_SCHEMA

DDL = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMA)

BASE = {
    "ID": 1, "Year_Birth": 1970, "Education": "Graduation", "Marital_Status": "Single",
    "Income": 50000.0, "Kidhome": 0, "Teenhome": 0, "Dt_Customer": "01-06-2014",
    "Recency": 10, "MntWines": 10, "MntFruits": 1, "MntMeatProducts": 1,
    "MntFishProducts": 1, "MntSweetProducts": 1, "MntGoldProds": 1,
    "NumDealsPurchases": 1, "NumWebPurchases": 1, "NumCatalogPurchases": 1,
    "NumStorePurchases": 1, "NumWebVisitsMonth": 3, "AcceptedCmp3": 0, "AcceptedCmp4": 0,
    "AcceptedCmp5": 0, "AcceptedCmp1": 0, "AcceptedCmp2": 0, "Complain": 0,
    "Z_CostContact": 3, "Z_Revenue": 11, "Response": 0,
}


def customers(spark, rows, partitions: int | None = None):
    """A raw customer table; each row overrides fields of a made-up base customer."""
    data = [tuple({**BASE, **r}[c] for c, _ in RAW_SCHEMA) for r in rows]
    df = spark.createDataFrame(data, DDL)
    return df.repartition(partitions) if partitions else df
