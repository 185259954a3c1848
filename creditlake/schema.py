"""The loan data model: column names, target types and feature slot order.

These names describe the credit-risk CSV that the jobs ingest. Every operator
takes column names as parameters; the defaults below are the loan preset.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve loan columns in the order the raw CSV delivers them.
LOAN_COLUMNS = [
    "person_age",
    "person_income",
    "person_home_ownership",
    "person_emp_length",
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_status",
    "loan_percent_income",
    "cb_person_default_on_file",
    "cb_person_cred_hist_length",
]

# Columns pinned to int and to double when silver is built.
INT_COLUMNS = ["person_age", "loan_status", "cb_person_cred_hist_length"]
DOUBLE_COLUMNS = ["person_income", "loan_amnt", "loan_int_rate", "loan_percent_income"]

# Column filled with the median employment length in silver.
EMPLOYMENT_COLUMN = "person_emp_length"

# Housing status: null becomes this category, and these values mean "owns a home".
HOUSING_COLUMN = "person_home_ownership"
HOUSING_FILL = "OTHER"
HOME_OWNER_VALUES = ("OWN", "MORTGAGE")
HOME_OWNER_FLAG = "is_home_owner"

# The target column and its name in gold.
STATUS_COLUMN = "loan_status"
LABEL_COLUMN = "label"

# The eight numeric feature slots, in vector order.
NUMERIC_FEATURES = [
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_cred_hist_length",
    "is_home_owner",
]

# Numeric columns whose null or NaN becomes 0 in gold (the flag is never null).
ZERO_FILL_COLUMNS = NUMERIC_FEATURES[:7]

# Categorical columns one-hot encoded into the vector, in block order.
CATEGORY_COLUMNS = ["loan_intent", "loan_grade", "cb_person_default_on_file"]

# Categorical columns profiled against the default rate.
PROFILED_CATEGORIES = CATEGORY_COLUMNS + ["person_home_ownership"]

# Intake metadata carried by the loan record table ahead of the loan columns.
RECORD_KEY = ["application_id", "batch_id"]

# Display names of the two outcome classes.
CLASS_NAMES = {0: "Pagou", 1: "Default"}

# The schema a raw file is read against when no inference pass is wanted.
RAW_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType()
            if name in ("person_age", "loan_status", "cb_person_cred_hist_length")
            else T.DoubleType()
            if name
            in (
                "person_income",
                "person_emp_length",
                "loan_amnt",
                "loan_int_rate",
                "loan_percent_income",
            )
            else T.StringType(),
        )
        for name in LOAN_COLUMNS
    ]
)
