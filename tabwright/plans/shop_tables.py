"""The audited shop: its three tables, their log labels and how entries are validated and decoded.

The shared audit log stores each change as text: the table name, the key as
text, one row image as ``label=value`` pairs and an operation letter.  This
module is the single place that knows the labels of each table and the
rules an entry must pass before any job uses it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.text import datetime_text, encode_payload, number_text
from tabwright.functions.parsing import label_parts, part_value, parses_or_empty, strict_bigint, strict_decimal, strict_timestamp


@dataclass(frozen=True)
class ShopTable:
    log_name: str  # table name as written in the log, upper case
    source: str  # name of the current-rows table
    key: str  # primary key column
    fields: tuple[tuple[str, str], ...]  # payload labels in order, with kind text/int/ts/money

    @property
    def labels(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.labels]


# Payload labels of each shop table, in the order the row triggers write them.
CUSTOMERS = ShopTable("CUSTOMERS", "shop_customers", "customer_id", (("full_name", "text"), ("status_code", "int"), ("created_at", "ts")))
ORDERS = ShopTable("ORDERS", "shop_orders", "order_id", (("customer_id", "int"), ("order_date", "ts"), ("comment_text", "text"), ("amount", "money")))
ORDER_ITEMS = ShopTable("ORDER_ITEMS", "shop_order_items", "order_item_id", (("order_id", "int"), ("product_name", "text"), ("qty", "int"), ("created_at", "ts")))

SHOP_TABLES: dict[str, ShopTable] = {t.log_name: t for t in (CUSTOMERS, ORDERS, ORDER_ITEMS)}
TABLE_ORDER = ["CUSTOMERS", "ORDERS", "ORDER_ITEMS"]
OPERATIONS = ["I", "U", "D"]


def normalised_table(c: Column | str = "table_name") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def parsed_key(c: Column | str = "pk_value") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return strict_bigint(F.trim(c))


def with_entry_checks(log: DataFrame) -> DataFrame:
    """Add ``t_name`` (normalised table), ``pk`` (parsed key or null) and check flags."""
    return log.select(
        "*",
        normalised_table().alias("t_name"),
        parsed_key().alias("pk"),
    ).select(
        "*",
        F.coalesce(F.col("t_name").isin(TABLE_ORDER), F.lit(False)).alias("_table_ok"),
        F.coalesce(F.col("operation_type").isin(OPERATIONS), F.lit(False)).alias("_op_ok"),
        F.col("pk").isNotNull().alias("_pk_ok"),
    )


def valid_entries(log: DataFrame, tables: list[str] | None = None, need_time: bool = False, need_key: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Entries of known tables with an I/U/D operation (and a parsed key / time when asked).

    Returns ``audit_id, t_name, pk, operation_type, changed_data, change_time``
    (or just ``columns``) with exact copies collapsed to one row.  Asking for
    fewer columns keeps payloads out of the de-duplication shuffle.  Given
    the clean log written by the ingest instead of the raw log, validation
    and de-duplication are skipped, since every stored row already passed.
    """
    keep = columns or ["audit_id", "t_name", "pk", "operation_type", "changed_data", "change_time"]
    if is_clean_log(log):
        if not need_key:
            raise ValueError("the clean log lacks entries with a faulty key, which this job counts: give it the raw log")
        # Already validated and de-duplicated by the ingest; the table filter
        # prunes the table_name folders and no shuffle is needed.
        clean = log.where(F.col("table_name").isin(tables or TABLE_ORDER)).withColumnRenamed("table_name", "t_name")
        if need_time:
            clean = clean.where(F.col("change_time").isNotNull())
        return clean.select(*keep)
    checked = with_entry_checks(log)
    wanted = F.col("t_name").isin(tables or TABLE_ORDER) & F.col("_op_ok")
    if need_key:
        wanted = wanted & F.col("_pk_ok")
    if need_time:
        wanted = wanted & F.col("change_time").isNotNull()
    return checked.where(wanted).select(*keep).distinct()


def is_clean_log(log: DataFrame) -> bool:
    """True for the ingested log (parsed ``pk`` and ``change_date`` columns) rather than the raw one."""
    return "pk" in log.columns and "change_date" in log.columns and "pk_value" not in log.columns


def parse_field(raw: Column, kind: str) -> Column:
    if kind == "text":
        return raw
    if kind == "int":
        return strict_bigint(raw)
    if kind == "ts":
        return strict_timestamp(raw)
    if kind == "money":
        return strict_decimal(raw, 18, 2)
    raise ValueError(kind)


def with_payload_parts(df: DataFrame, table_of_row: Column | ShopTable, payload: str = "changed_data", name: str = "_parts") -> DataFrame:
    """Add the payload's raw values as an array column, one regex pass per row.

    ``table_of_row`` is a ``ShopTable`` or a column holding the normalised
    table name, in which case each row is split with its own table's labels.
    """
    p = F.col(payload)
    if isinstance(table_of_row, ShopTable):
        parts = label_parts(p, table_of_row.labels)
    else:
        parts = None
        for log_name, table in SHOP_TABLES.items():
            branch = label_parts(p, table.labels)
            parts = F.when(table_of_row == log_name, branch) if parts is None else parts.when(table_of_row == log_name, branch)
    return df.withColumn(name, parts)


def typed_values(table: ShopTable, parts: str = "_parts", payload: str = "changed_data") -> tuple[list[Column], Column, Column]:
    """Typed image columns from the parts array, whether all labels were found, whether all values parse."""
    typed, parses = [], F.lit(True)
    for i, (name, kind) in enumerate(table.fields):
        raw = part_value(F.col(parts), F.col(payload), table.labels, i)
        value = parse_field(raw, kind)
        typed.append(value.alias(name))
        parses = parses & parses_or_empty(raw, value)
    return typed, F.col(parts).isNotNull(), parses


def decoded_entries(log: DataFrame, table: ShopTable, prevalidated: DataFrame | None = None) -> DataFrame:
    """Valid entries of ``table`` whose payload decodes, one row per audit id.

    ``prevalidated`` may hold the output of ``valid_entries`` for all tables,
    so jobs that decode several tables validate and de-duplicate the log once.

    Columns: ``audit_id, <key>, op, change_time`` and the typed image columns.
    Entries that do not decode are dropped by exploding a zero-or-one element
    array rather than by a filter, so the optimizer cannot copy the regular
    expression into a pushed-down predicate.
    """
    entries = prevalidated if prevalidated is not None else valid_entries(log, [table.log_name])
    entries = entries.where((F.col("t_name") == table.log_name) & F.col("changed_data").isNotNull())
    base = entries.select("audit_id", F.col("pk").alias(table.key), F.col("operation_type").alias("op"), "change_time", "changed_data")
    with_parts = with_payload_parts(base, table)
    typed, labels_ok, parses = typed_values(table)
    image = F.struct(F.col("audit_id"), F.col(table.key), F.col("op"), F.col("change_time"), *typed)
    kept = with_parts.select(F.explode(F.when(labels_ok & parses, F.array(image))).alias("_e"))
    return kept.select("_e.*")


def written_text(c: Column, kind: str) -> Column:
    """A value the way the row triggers write it; null where they write nothing."""
    text = {"ts": datetime_text, "money": number_text, "int": lambda v: v.cast("string"), "text": lambda v: v}[kind](c)
    return F.nullif(text, F.lit(""))


def encode_image(df: DataFrame, table: ShopTable, payload: str = "changed_data") -> DataFrame:
    """Add the text image of ``table``'s columns, the way the row triggers write it.

    Dates print as ``YYYY-MM-DD HH:MM:SS``, numbers without trailing zeros or
    a leading zero, a null as nothing; text is copied without escaping.
    """
    return df.withColumn(payload, encode_payload([(name, written_text(F.col(name), kind)) for name, kind in table.fields]))
