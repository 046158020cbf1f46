"""Declared schemas of the collections tables.

Ids are BIGINT, money DECIMAL(18,2), dates DATE and event times
TIMESTAMP_NTZ (zone-free). Every non-key column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "branches": _schema(
        ("id", LongType()), ("branch_code", StringType()), ("branch_name", StringType()),
        ("region", StringType()), ("city", StringType()), ("manager_id", LongType()),
        ("is_active", BooleanType())),
    "collection_targets": _schema(
        ("branch_id", LongType()), ("target_year", IntegerType()),
        ("target_month", IntegerType()), ("target_amount", MONEY)),
    "users": _schema(
        ("id", LongType()), ("email", StringType()), ("first_name", StringType()),
        ("last_name", StringType()), ("role", StringType()), ("is_active", BooleanType())),
    "customers": _schema(
        ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
        ("first_name_ar", StringType()), ("last_name_ar", StringType()),
        ("national_id", StringType()), ("risk_category", StringType())),
    "finance_accounts": _schema(
        ("account_id", LongType()), ("customer_id", LongType()), ("branch_code", StringType()),
        ("product_type", StringType()), ("outstanding_amount", MONEY),
        ("monthly_installment", MONEY), ("dpd", IntegerType()), ("bucket", StringType()),
        ("account_status", StringType())),
    "collection_cases": _schema(
        ("case_id", LongType()), ("account_id", LongType()), ("customer_id", LongType()),
        ("assigned_collector_id", LongType()), ("case_status", StringType()),
        ("priority_level", StringType()), ("total_outstanding", MONEY),
        ("created_date", DateType()), ("last_payment_date", DateType()),
        ("last_contact_date", DateType()), ("next_action_date", DateType())),
    "collection_activities": _schema(
        ("activity_id", LongType()), ("case_id", LongType()), ("account_id", LongType()),
        ("collector_id", LongType()), ("activity_type", StringType()),
        ("activity_result", StringType()), ("activity_datetime", TimestampNTZType()),
        ("created_at", TimestampNTZType()), ("promise_amount", MONEY),
        ("promise_date", DateType()), ("notes", StringType())),
    "payment_transactions": _schema(
        ("transaction_id", LongType()), ("account_id", LongType()), ("payment_date", DateType()),
        ("payment_amount", MONEY), ("payment_method", StringType()),
        ("transaction_status", StringType()), ("receipt_number", StringType()),
        ("collected_by", LongType())),
    "promise_to_pay": _schema(
        ("ptp_id", LongType()), ("account_id", LongType()), ("collector_id", LongType()),
        ("created_date", DateType()), ("promise_date", DateType()), ("kept_flag", BooleanType())),
    "collection_transactions": _schema(
        ("id", LongType()), ("branch_id", LongType()), ("customer_id", LongType()),
        ("collector_id", LongType()), ("transaction_date", TimestampNTZType()),
        ("amount", MONEY), ("status", StringType())),
    "user_dashboards": _schema(
        ("id", LongType()), ("user_id", LongType()), ("dashboard_name", StringType()),
        ("layout_config", StringType()), ("is_default", BooleanType()),
        ("created_at", TimestampNTZType())),
    "dashboard_widgets": _schema(
        ("id", LongType()), ("dashboard_id", LongType()), ("widget_type", StringType()),
        ("widget_title", StringType()), ("position_x", IntegerType()),
        ("position_y", IntegerType()), ("width", IntegerType()), ("height", IntegerType()),
        ("config", StringType()), ("is_visible", BooleanType())),
    "collectors": _schema(
        ("collector_id", LongType()), ("employee_name", StringType()), ("is_active", BooleanType())),
    "collector_performance": _schema(
        ("collector_id", LongType()), ("performance_date", DateType()), ("target_amount", MONEY)),
    "finance_account_snapshots": _schema(
        ("account_id", LongType()), ("snapshot_date", DateType()), ("dpd", IntegerType()),
        ("outstanding_amount", MONEY), ("account_status", StringType())),
}

# Primary keys. Activities and payments may be delivered more than once;
# rows sharing one of these ids are identical copies.
KEYS: dict[str, str] = {
    "branches": "id",
    "users": "id",
    "customers": "customer_id",
    "finance_accounts": "account_id",
    "collection_cases": "case_id",
    "collection_activities": "activity_id",
    "payment_transactions": "transaction_id",
    "promise_to_pay": "ptp_id",
    "collection_transactions": "id",
    "user_dashboards": "id",
    "dashboard_widgets": "id",
}
