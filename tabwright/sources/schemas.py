"""Declared schemas of every table the jobs read.

Tables are always read with these schemas, never with inferred ones, so a
file that drifts from the declared layout fails loudly at the scan instead of
silently changing a job's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AUDIT_LOG = _schema(
    ("audit_id", T.LongType()),
    ("table_name", T.StringType()),
    ("pk_value", T.StringType()),
    ("changed_data", T.StringType()),
    ("operation_type", T.StringType()),
    ("change_time", TS),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("full_name", T.StringType()),
    ("status_code", T.LongType()),
    ("created_at", TS),
)

SHOP_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", TS),
    ("comment_text", T.StringType()),
    ("amount", MONEY),
)

SHOP_ORDER_ITEMS = _schema(
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("product_name", T.StringType()),
    ("qty", T.LongType()),
    ("created_at", TS),
)

STUDY_GROUPS = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("c_val", T.LongType()),
)

STUDENTS = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("group_id", T.LongType()),
)

STUDENT_LOG = _schema(
    ("log_id", T.LongType()),
    ("action_type", T.StringType()),
    ("old_id", T.LongType()),
    ("new_id", T.LongType()),
    ("old_name", T.StringType()),
    ("new_name", T.StringType()),
    ("old_group_id", T.LongType()),
    ("new_group_id", T.LongType()),
    ("action_time", TS),
    ("user_name", T.StringType()),
)

DEPARTMENTS = _schema(
    ("dept_id", T.LongType()),
    ("dept_name", T.StringType()),
)

EMPLOYEES = _schema(
    ("emp_id", T.LongType()),
    ("emp_name", T.StringType()),
    ("salary", MONEY),
    ("dept_id", T.LongType()),
    ("hired_at", TS),
)

CATALOG_OBJECTS = _schema(
    ("owner", T.StringType()),
    ("object_type", T.StringType()),
    ("object_name", T.StringType()),
    ("source_lines", T.ArrayType(T.StringType(), True)),
)

CATALOG_COLUMNS = _schema(
    ("owner", T.StringType()),
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("column_id", T.IntegerType()),
    ("data_type", T.StringType()),
    ("data_length", T.IntegerType()),
    ("data_precision", T.IntegerType()),
    ("data_scale", T.IntegerType()),
    ("nullable", T.StringType()),
)

CATALOG_CONSTRAINTS = _schema(
    ("owner", T.StringType()),
    ("table_name", T.StringType()),
    ("constraint_name", T.StringType()),
    ("constraint_type", T.StringType()),
    ("r_owner", T.StringType()),
    ("r_constraint_name", T.StringType()),
    ("column_names", T.ArrayType(T.StringType(), True)),
)

# Clean change log written by the ingest job, partitioned by table and day.
CLEAN_AUDIT_LOG = _schema(
    ("audit_id", T.LongType()),
    ("pk", T.LongType()),
    ("operation_type", T.StringType()),
    ("changed_data", T.StringType()),
    ("change_time", TS),
    ("table_name", T.StringType()),
    ("change_date", T.DateType()),
)

QUARANTINE = _schema(
    ("audit_id", T.LongType()),
    ("table_name", T.StringType()),
    ("pk_value", T.StringType()),
    ("changed_data", T.StringType()),
    ("operation_type", T.StringType()),
    ("change_time", TS),
    ("reason", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "audit_log": AUDIT_LOG,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "study_groups": STUDY_GROUPS,
    "students": STUDENTS,
    "student_log": STUDENT_LOG,
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "catalog_objects": CATALOG_OBJECTS,
    "catalog_columns": CATALOG_COLUMNS,
    "catalog_constraints": CATALOG_CONSTRAINTS,
}
