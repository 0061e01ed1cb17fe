"""Upload parsing: header binding, separators, quoting and rejection reasons."""

from __future__ import annotations

import datetime as dt

from custsight.columns import REQUIRED_COLUMNS

HEADER = ["ID", "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome",
          "Dt_Customer", "Recency", "MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts",
          "MntSweetProducts", "MntGoldProds", "NumDealsPurchases", "NumWebPurchases",
          "NumCatalogPurchases", "NumStorePurchases", "NumWebVisitsMonth", "AcceptedCmp3",
          "AcceptedCmp4", "AcceptedCmp5", "AcceptedCmp1", "AcceptedCmp2", "Complain", "Response"]
VALUES = ["7", "1970", "PhD", "Married", "58138.0", "0", "1", "4-9-2012", "58", "635", "88",
          "546", "172", "88", "88", "3", "8", "10", "4", "7", "0", "0", "0", "0", "0", "0", "1"]


def _table(spark, files):
    """Made-up upload files: {upload_id: (uploaded_at, [lines])}."""
    rows = []
    for uid, (at, lines) in files.items():
        for n, line in enumerate(lines):
            rows.append((uid, f"file_{uid}.csv", at, n, line))
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, "
                                       "uploaded_at timestamp, line_no int, line string")


def _line(values, sep="\t"):
    return sep.join(values)


def test_required_columns_are_twenty_five():
    assert len(REQUIRED_COLUMNS) == 25
