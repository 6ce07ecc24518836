"""Declared schemas of the raw feeds and of the stored layers.

Every read passes one of these, so no job infers types from data, an empty
month still loads, and stored tables keep exactly the types they were
written with.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    types = {
        "STRING": StringType(),
        "INT": IntegerType(),
        "DOUBLE": DoubleType(),
        "FLOAT": FloatType(),
        "DATE": DateType(),
        "TIMESTAMP": TimestampType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip(), types[typ], True))
    return StructType(fields)


# Raw feeds, as they land.
LEDGER_FEED_SCHEMA = _schema(
    "loan_id STRING, Customer_ID STRING, loan_start_date DATE, tenure INT, installment_num INT, "
    "loan_amt DOUBLE, due_amt DOUBLE, paid_amt DOUBLE, overdue_amt DOUBLE, balance DOUBLE, "
    "snapshot_date DATE, landed_at TIMESTAMP"
)
ATTRIBUTES_FEED_SCHEMA = _schema(
    "Customer_ID STRING, Name STRING, Age STRING, SSN STRING, Occupation STRING, "
    "snapshot_date DATE, landed_at TIMESTAMP"
)
FINANCIALS_FEED_SCHEMA = _schema(
    "Customer_ID STRING, Annual_Income STRING, Monthly_Inhand_Salary DOUBLE, Num_Bank_Accounts INT, "
    "Num_Credit_Card INT, Interest_Rate INT, Num_of_Loan STRING, Type_of_Loan STRING, "
    "Delay_from_due_date INT, Num_of_Delayed_Payment STRING, Changed_Credit_Limit STRING, "
    "Num_Credit_Inquiries DOUBLE, Credit_Mix STRING, Outstanding_Debt STRING, "
    "Credit_Utilization_Ratio DOUBLE, Credit_History_Age STRING, Payment_of_Min_Amount STRING, "
    "Total_EMI_per_month DOUBLE, Amount_invested_monthly STRING, Payment_Behaviour STRING, "
    "Monthly_Balance DOUBLE, snapshot_date DATE, landed_at TIMESTAMP"
)

# Silver layer.
SILVER_LOANS_SCHEMA = _schema(
    "loan_id STRING, Customer_ID STRING, loan_start_date DATE, tenure INT, installment_num INT, "
    "loan_amt FLOAT, due_amt FLOAT, paid_amt FLOAT, overdue_amt FLOAT, balance FLOAT, "
    "snapshot_date DATE, landed_at TIMESTAMP, mob INT, installments_missed INT, "
    "first_missed_date DATE, dpd INT"
)
SILVER_ATTRIBUTES_SCHEMA = _schema(
    "Customer_ID STRING, Name STRING, Age INT, Occupation STRING, snapshot_date DATE, "
    "landed_at TIMESTAMP, age_group STRING"
)
SILVER_FINANCIALS_SCHEMA = _schema(
    "Customer_ID STRING, Annual_Income FLOAT, Monthly_Inhand_Salary FLOAT, Num_Bank_Accounts INT, "
    "Num_Credit_Card INT, Interest_Rate FLOAT, Num_of_Loan INT, Type_of_Loan STRING, "
    "Delay_from_due_date INT, Num_of_Delayed_Payment INT, Changed_Credit_Limit FLOAT, "
    "Num_Credit_Inquiries FLOAT, Credit_Mix STRING, Outstanding_Debt FLOAT, "
    "Credit_Utilization_Ratio FLOAT, Payment_of_Min_Amount STRING, Total_EMI_per_month FLOAT, "
    "Amount_invested_monthly FLOAT, Payment_Behaviour STRING, Monthly_Balance FLOAT, "
    "snapshot_date DATE, landed_at TIMESTAMP, credit_limit_increased INT, "
    "credit_history_months INT, debt_to_income_ratio FLOAT"
)

# Gold layer.
LABEL_STORE_SCHEMA = _schema(
    "loan_id STRING, Customer_ID STRING, label INT, label_def STRING, snapshot_date DATE, "
    "Annual_Income FLOAT, Num_Credit_Card INT, Credit_Utilization_Ratio FLOAT, debt_to_income_ratio FLOAT"
)
