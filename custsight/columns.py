"""Column names and fixed value lists of the customer data model."""

# Columns every customer table must carry, in the order of the raw export schema.
REQUIRED_COLUMNS = [
    "ID", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome",
    "Dt_Customer", "Recency", "MntWines", "MntFruits", "MntMeatProducts",
    "MntFishProducts", "MntSweetProducts", "MntGoldProds", "NumDealsPurchases",
    "NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases",
    "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5", "AcceptedCmp1",
    "AcceptedCmp2", "Complain", "Response",
]

# Full raw export schema: (name, Spark SQL type), in export order.
RAW_SCHEMA = [
    ("ID", "bigint"), ("Year_Birth", "bigint"), ("Education", "string"),
    ("Marital_Status", "string"), ("Income", "double"), ("Kidhome", "bigint"),
    ("Teenhome", "bigint"), ("Dt_Customer", "string"), ("Recency", "bigint"),
    ("MntWines", "bigint"), ("MntFruits", "bigint"), ("MntMeatProducts", "bigint"),
    ("MntFishProducts", "bigint"), ("MntSweetProducts", "bigint"),
    ("MntGoldProds", "bigint"), ("NumDealsPurchases", "bigint"),
    ("NumWebPurchases", "bigint"), ("NumCatalogPurchases", "bigint"),
    ("NumStorePurchases", "bigint"), ("NumWebVisitsMonth", "bigint"),
    ("AcceptedCmp3", "int"), ("AcceptedCmp4", "int"), ("AcceptedCmp5", "int"),
    ("AcceptedCmp1", "int"), ("AcceptedCmp2", "int"), ("Complain", "int"),
    ("Z_CostContact", "int"), ("Z_Revenue", "int"), ("Response", "int"),
]

MNT_COLUMNS = [
    "MntWines", "MntFruits", "MntMeatProducts",
    "MntFishProducts", "MntSweetProducts", "MntGoldProds",
]
ACCEPTED_COLUMNS = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5"]
PURCHASE_COLUMNS = ["NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases", "NumDealsPurchases"]
KID_COLUMNS = ["Kidhome", "Teenhome"]

# The twelve profile columns, in their fixed order.
PROFILE_COLUMNS = [
    "Education", "Marital_Status", "Income", "Kids", "Days_is_client", "Recency",
    "Expenses", "TotalNumPurchases", "TotalAcceptedCmp", "Complain", "Response",
    "Dt_Customer",
]

# Profile columns with a fixed numerical role; z-scores and outliers use these.
NUMERICAL_COLUMNS = [
    "Income", "Kids", "Days_is_client", "Recency", "Expenses",
    "TotalNumPurchases", "TotalAcceptedCmp",
]

# Numeric profile columns (flags included): correlation and feature inputs.
NUMERIC_PROFILE_COLUMNS = NUMERICAL_COLUMNS + ["Complain", "Response"]

TEXT_PROFILE_COLUMNS = ["Education", "Marital_Status"]

# Marital status levels collapsed into two groups; other values pass unchanged.
MARITAL_GROUPS = {
    "Married": "Partner", "Together": "Partner",
    "Divorced": "Single", "Widow": "Single", "Alone": "Single",
    "YOLO": "Single", "Absurd": "Single",
}

# Education levels collapsed into three groups; other values pass unchanged.
EDUCATION_GROUPS = {
    "PhD": "Postgraduate", "Master": "Postgraduate",
    "2n Cycle": "Graduate", "Graduation": "Graduate",
    "Basic": "Undergraduate",
}

# Tokens that mean "missing" in uploaded text fields.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]
