"""Jobs over the audited shop: point-in-time restore, rollback, version history and checks.

The log's before-image rule makes restore a per-key question: the first entry
after ``t`` decides (see ``tabwright.operators.history``).  Rollback restores
all three tables, checks their references, writes every table as a new
version and switches them, with the purged log, in one commit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.money import is_even_number, parity_verdict
from tabwright.functions.parsing import strict_bigint
from tabwright.functions.text import datetime_text
from tabwright.functions.time import resolve_target, ts_lit
from tabwright.operators.history import capture_stored_changes, restore_as_of
from tabwright.operators.integrity import ColumnRule, column_violations, foreign_key_violations
from tabwright.operators.keys import assign_sequence, max_key, replace_by_key
from tabwright.operators.mutations import change_rows, delete_by_key, delete_where, insert_rows, update_by_key, update_where
from tabwright.operators.ranges import next_event, split_ranges, with_nearest, with_running_count
from tabwright.operators.relational import lookup_by_key
from tabwright.plans.audit import purge_after
from tabwright.plans.shop_tables import CUSTOMERS, OPERATIONS, ORDER_ITEMS, ORDERS, SHOP_TABLES, TABLE_ORDER, ShopTable, decoded_entries, encode_image, normalised_table, written_text, valid_entries
from tabwright.session import fresh_run_path, store_path
from tabwright.sources.export import insert_statements
from tabwright.sources.schemas import SCHEMAS
from tabwright.sources.tables import TableStore, current_paths, read_current, read_table

# Example parameters for the job entry points.
DEFAULT_AS_OF = "2025-04-01 00:00:00"
DEFAULT_NOW = "2025-07-01 00:00:00"
DEFAULT_OFFSET_MS = 7_776_000_000  # ninety days


# --------------------------------------------------------------------------- restore


def restore_shop_table(log: DataFrame, current: DataFrame, table: ShopTable, t: str | dt.datetime, prevalidated: DataFrame | None = None) -> DataFrame:
    """``table`` as it was at ``t``; a change made exactly at ``t`` counts as done."""
    entries = decoded_entries(log, table, prevalidated)
    return restore_as_of(current.select(*table.columns), entries, table.key, "change_time", "audit_id", ts_lit(t), op_col="op")


def _restore_job(spark: SparkSession, base: str, table: ShopTable, t: str | dt.datetime) -> DataFrame:
    return restore_shop_table(read_table(spark, base, "audit_log"), read_table(spark, base, table.source), table, t)


def restore_customers_as_of(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers table at time ``t`` from current rows and the log."""
    return _restore_job(spark, base, CUSTOMERS, t)


def restore_orders_as_of(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders table at time ``t`` from current rows and the log."""
    return _restore_job(spark, base, ORDERS, t)


def restore_order_items_as_of(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Order-items table at time ``t`` from current rows and the log."""
    return _restore_job(spark, base, ORDER_ITEMS, t)


def restore_shop(spark: SparkSession, base: str, t: str | dt.datetime, shared: DataFrame | None = None, store: TableStore | None = None) -> dict[str, DataFrame]:
    """All three shop tables at ``t``; the log is validated and de-duplicated once for the three.

    Only entries after ``t`` can change a restored row.  Within one query the
    three restores reuse the same shuffle; a caller running several actions
    can pass ``shared`` (see ``entries_after``) cached.  With a ``store``, tables and log are
    read as its last commits left them.
    """
    log = read_current(spark, base, "audit_log", store)
    after = shared if shared is not None else entries_after(log, t)
    return {name: restore_shop_table(log, read_current(spark, base, SHOP_TABLES[name].source, store), SHOP_TABLES[name], t, after) for name in TABLE_ORDER}


def entries_after(log: DataFrame, t: str | dt.datetime) -> DataFrame:
    """Valid, de-duplicated entries of the shop tables with change time after ``t``."""
    return valid_entries(log).where(F.col("change_time") > ts_lit(t))


def shop_orphans(restored: dict[str, DataFrame]) -> DataFrame:
    """Restored orders without their customer and items without their order."""
    orders = foreign_key_violations(restored["ORDERS"], restored["CUSTOMERS"], "customer_id", "customer_id").select(
        F.lit("ORDERS").alias("table_name"), F.col("order_id").alias("pk"), F.col("customer_id").alias("parent_id")
    )
    items = foreign_key_violations(restored["ORDER_ITEMS"], restored["ORDERS"], "order_id", "order_id").select(
        F.lit("ORDER_ITEMS").alias("table_name"), F.col("order_item_id").alias("pk"), F.col("order_id").alias("parent_id")
    )
    return orders.unionByName(items)


def restore_orphan_check(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows of the shop rebuilt at ``t`` whose parent row is missing at ``t``."""
    return shop_orphans(restore_shop(spark, base, t))


def rollback_changes(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Preview of a rollback: the key of every shop row that going back to ``t`` would insert (I), update (U) or delete (D).

    The restored tables are written beside the current ones but not committed.
    """
    target = TableStore(spark, fresh_run_path(spark, "rollback-preview"))
    parts = []
    for name, restored in restore_shop(spark, base, t, store=store).items():
        table = SHOP_TABLES[name]
        schema = SCHEMAS[table.source]
        written = spark.read.schema(schema).parquet(target.write_version(restored, table.source))
        cols = [c for c in schema.fieldNames() if c != table.key]
        changes = capture_stored_changes(read_current(spark, base, table.source, store), written, table.key, cols)
        parts.append(changes.select(F.lit(name).alias("table_name"), F.col(table.key).alias("pk"), "op"))
    return reduce(DataFrame.unionByName, parts)


def rollback_shop(spark: SparkSession, base: str, t: str | dt.datetime, store: TableStore | None = None) -> DataFrame:
    """Roll the three shop tables back to ``t`` and purge later log entries.

    Parents are restored first; every restored table and the purged log are
    written as new versions and checked before one commit switches all four.
    A failure before the commit leaves the previous versions current.  With a ``store``, the
    rollback starts from what its last commits hold and fails if another commit comes in between.
    """
    begun = store.last_commit() if store else None
    log = read_current(spark, base, "audit_log", store)
    shared = entries_after(log, t).persist()
    restored = restore_shop(spark, base, t, shared, store)
    store = store or TableStore(spark, store_path(spark, "shop"))
    paths = {}
    for name in TABLE_ORDER:
        paths[SHOP_TABLES[name].source] = store.write_version(restored[name], SHOP_TABLES[name].source)
    written = {name: spark.read.schema(SCHEMAS[SHOP_TABLES[name].source]).parquet(paths[SHOP_TABLES[name].source]) for name in TABLE_ORDER}
    paths["audit_log"] = store.write_version(purge_after(log, t), "audit_log")

    orphans = shop_orphans(written).groupBy("table_name").agg(F.count(F.lit(1)).alias("orphans"))
    rows = None
    for i, name in enumerate(TABLE_ORDER):
        counted = written[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.lit(i).alias("_order"), "rows")
        rows = counted if rows is None else rows.unionByName(counted)
    purged = log.where(F.col("change_time") > ts_lit(t)).count()
    summary = (
        rows.join(orphans, on="table_name", how="left")
        .select("table_name", "_order", F.col("rows").cast("bigint"), F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"), F.lit(purged).cast("bigint").alias("purged"))
        .orderBy("_order")
        .drop("_order")
    )
    # Checks run on the written versions before anything becomes current.
    result = summary.collect()
    store.commit(paths, based_on=begun)
    shared.unpersist()
    return spark.createDataFrame(result, "table_name string, rows bigint, orphans bigint, purged bigint")


def rollback_shop_to_time(spark: SparkSession, base: str, t: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Roll the shop back to ``t``: restore, check references, switch together, purge the log."""
    return rollback_shop(spark, base, t)


def rollback_shop_by_offset(
    spark: SparkSession, base: str, now: str | dt.datetime = DEFAULT_NOW, offset_ms: int | None = DEFAULT_OFFSET_MS, explicit: str | dt.datetime | None = None
) -> DataFrame:
    """Roll the shop back to an explicit time, or to ``offset_ms`` milliseconds before ``now``."""
    return rollback_shop(spark, base, resolve_target(now, explicit=explicit, offset_ms=offset_ms))


# --------------------------------------------------------------------------- logged changes


@dataclass(frozen=True)
class TableChange:
    """What a batch does to one shop table.

    ``images`` has the table's columns and ``op``: the new row of an insert (I), the row before an update (U) or
    delete (D).  ``rows`` is the whole new table, or with ``append`` only what is added to it.
    """

    table: ShopTable
    rows: DataFrame
    images: DataFrame
    append: bool = False


def log_entries(changes: Sequence[TableChange], now: str | dt.datetime, last_id: int) -> DataFrame:
    """The changes as audit log entries, numbered from above ``last_id``."""
    parts = []
    for change in changes:
        encoded = encode_image(change.images, change.table)
        parts.append(encoded.select(F.lit(change.table.log_name).alias("table_name"), F.col(change.table.key).cast("string").alias("pk_value"), "changed_data", F.col("op").alias("operation_type"), ts_lit(now).alias("change_time")))
    entries = reduce(DataFrame.unionByName, parts)
    return assign_sequence(entries, ["table_name", "pk_value"], last_id, "audit_id").select(*SCHEMAS["audit_log"].fieldNames())


def commit_changes(spark: SparkSession, base: str, store: TableStore, changes: Sequence[TableChange], now: str | dt.datetime, based_on: int) -> DataFrame:
    """Write the changed tables and their log entries and make all of them current in one commit.

    Nothing is current before the commit, so a failed batch leaves tables and log as they were.  The
    log only gains a folder with the new entries, which are returned.
    """
    log = read_current(spark, base, "audit_log", store)
    added = store.write_version(log_entries(changes, now, max_key(log, "audit_id")), "audit_log")
    versions = {"audit_log": [*current_paths(base, "audit_log", store), added]}
    for change in changes:
        name = change.table.source
        written = store.write_version(change.rows.select(*change.table.columns), name)
        versions[name] = [*current_paths(base, name, store), written] if change.append else [written]
    entries = spark.read.schema(SCHEMAS["audit_log"]).parquet(added)
    store.commit(versions, {"changes": entries.count()}, based_on)
    return entries


# Value of the order that a customer without a status gets when it is set.
FIRST_ORDER_AMOUNT = "0.50"


def apply_shop_changes(spark: SparkSession, base: str, now: str | dt.datetime = DEFAULT_NOW, store: TableStore | None = None) -> DataFrame:
    """Clean up the shop and log every change, so that a restore to before ``now`` undoes it.

    Customers without a status get status 0 and one small order each, and order items without a
    quantity are deleted.  Returns the log entries.  Further batches on the same ``store`` build on this one.
    """
    store = store or TableStore(spark, fresh_run_path(spark, "shop"))
    begun = store.last_commit()
    customers, orders, items = (read_current(spark, base, SHOP_TABLES[n].source, store) for n in TABLE_ORDER)

    new_customers, updated = update_where(customers, {"status_code": F.lit(0)}, F.col("status_code").isNull())
    numbered = assign_sequence(updated.select("customer_id"), ["customer_id"], max_key(orders, "order_id"), "order_id")
    new_orders = numbered.select("order_id", "customer_id", ts_lit(now).alias("order_date"), F.lit(None).cast("string").alias("comment_text"), F.lit(FIRST_ORDER_AMOUNT).cast("decimal(18,2)").alias("amount"))
    kept_items, deleted = delete_where(items, F.col("qty").isNull())

    changes = [
        TableChange(CUSTOMERS, new_customers, updated.withColumn("op", F.lit("U"))),
        TableChange(ORDERS, new_orders, new_orders.withColumn("op", F.lit("I")), append=True),
        TableChange(ORDER_ITEMS, kept_items, deleted.withColumn("op", F.lit("D"))),
    ]
    return commit_changes(spark, base, store, changes, now, begun)


PRODUCTS = "prod_id bigint, prod_name string, items bigint"


def build_product_table(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Move product names out of the order items into a products table with generated keys.

    Products are inserted by name without a key and numbered from 1.  The order items then hold ``prod_id``
    instead of the name.  Both tables become current together; returns the products with their number of items.
    """
    store = store or TableStore(spark, fresh_run_path(spark, "products"))
    begun = store.last_commit()
    items = read_current(spark, base, "shop_order_items", store)
    names = items.where("product_name is not null").groupBy(F.col("product_name").alias("prod_name")).agg(F.count("*").alias("items"))
    products = insert_rows(spark.createDataFrame([], PRODUCTS), names, "prod_id", "prod_name", {})
    paths = {"products": store.write_version(products, "products")}
    stored = spark.read.schema(PRODUCTS).parquet(paths["products"])
    paths["shop_order_items_by_product"] = store.write_version(replace_by_key(items, "product_name", stored, "prod_name", "prod_id", "items"), "shop_order_items_by_product")
    store.commit(paths, based_on=begun)
    return stored


# --------------------------------------------------------------------------- history


# Order of a key's log entries; those without a time come last.
ENTRY_ORDER = ["undated", "change_time", "audit_id"]


def entry_ranges(log: DataFrame, table: ShopTable, dated: bool = False) -> DataFrame:
    """Decoded entries of ``table`` (only those with a time if ``dated``) in ranges over key and order."""
    undated = F.col("change_time").isNull().alias("undated")
    decode = lambda entries: decoded_entries(log, table, entries).select("*", undated)
    return split_ranges(valid_entries(log, [table.log_name], need_time=dated).select("*", undated), ["pk"], ENTRY_ORDER, then=decode)


def version_history(log: DataFrame, current: DataFrame, table: ShopTable) -> DataFrame:
    """One row per version of each key with its validity interval ``[valid_from, valid_to)``.

    Every update or delete entry closes a version (its image) that began at
    the key's previous entry; the current row is the open version after the
    last entry unless that entry deleted the key.  Only a key's last entry meets the current table.
    """
    key, labels = table.key, table.labels
    ranged = entry_ranges(log, table)
    closes = F.col("op").isin("U", "D")
    linked = with_nearest(ranged, [key], ENTRY_ORDER, F.struct("change_time"), "prev", later=False)
    closed = with_running_count(linked, [key], ENTRY_ORDER, closes, "version").where(closes).select(key, "version", F.col("prev.change_time").alias("valid_from"), F.col("change_time").alias("valid_to"), *labels)
    # Combined map-side: one row per key, however many entries it has.
    per_key = ranged.groupBy(key).agg(F.max(F.struct(*ENTRY_ORDER, "op")).alias("last"), F.count_if(closes).alias("closed"))
    still_there = current.select(*table.columns).join(per_key, key, "left").where("last is null or last.op != 'D'")
    latest = still_there.select(key, (F.coalesce("closed", F.lit(0)) + 1).alias("version"), F.col("last.change_time").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), *labels)
    return closed.unionByName(latest)


def customer_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every customer with the interval in which it was current."""
    return version_history(read_table(spark, base, "audit_log"), read_table(spark, base, "shop_customers"), CUSTOMERS)


def order_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every order (customer, date, comment, amount) with its validity interval."""
    return version_history(read_table(spark, base, "audit_log"), read_table(spark, base, "shop_orders"), ORDERS)


def order_item_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every order item with its validity interval."""
    return version_history(read_table(spark, base, "audit_log"), read_table(spark, base, "shop_order_items"), ORDER_ITEMS)


def next_states(log: DataFrame, current: DataFrame, table: ShopTable, dated: bool = False) -> DataFrame:
    """Log entries with what the log or the table says about the row after each of them.

    ``next`` is the key's next entry (null after the last), ``exists`` whether there is a row before that entry or,
    after the last, in the current table, and ``after`` that row.  Only last entries are joined with the table.
    """
    key, labels = table.key, table.labels
    ranged = entry_ranges(log, table, dated)
    linked = with_nearest(ranged, [key], ENTRY_ORDER, F.struct("audit_id", "op", *labels), "next")
    image = F.struct(*[F.col(f"next.{c}").alias(c) for c in labels])
    inner = linked.where("next is not null").withColumn("exists", F.col("next.op") != "I").withColumn("after", F.when(F.col("exists"), image))
    now = current.select(key, F.struct(*labels).alias("after"))
    # Found by an aggregate, which is combined map-side, instead of a second pass over the ordered ranges.
    columns = [c for c in ranged.columns if c not in (key, *ENTRY_ORDER)]
    newest = ranged.groupBy(key).agg(F.max(F.struct(*ENTRY_ORDER, *columns)).alias("e")).select(key, "e.*")
    last = newest.join(now, key, "left").withColumn("exists", F.col("after").isNotNull())
    return inner.unionByName(last, allowMissingColumns=True)


def noop_update_entries(log: DataFrame, current: DataFrame, table: ShopTable) -> DataFrame:
    """Update entries whose before image equals the row after the update (nulls equal)."""
    same = F.struct(*table.labels).eqNullSafe(F.col("after"))
    unchanged = next_states(log, current, table).where((F.col("op") == "U") & F.col("exists") & same)
    return unchanged.select("audit_id", F.lit(table.log_name).alias("table_name"), F.col(table.key).alias("pk"), "change_time")


def log_gaps(log: DataFrame, current: DataFrame, table: ShopTable) -> DataFrame:
    """Entries that what follows contradicts: a row is LOST, UNLOGGED or CHANGED without an entry.

    Values compare as the log writes them, so empty text equals null and times count to the second.
    """
    same = reduce(Column.__and__, [written_text(F.col(n), kind).eqNullSafe(written_text(F.col(f"after.{n}"), kind)) for n, kind in table.fields])
    problem = (
        F.when((F.col("op") != "D") & ~F.col("exists"), "LOST")
        .when((F.col("op") == "D") & F.col("exists"), "UNLOGGED")
        .when((F.col("op") == "I") & ~same, "CHANGED")
    )
    states = next_states(log, current, table, dated=True).withColumn("problem", problem).where("problem is not null")
    return states.select("audit_id", F.lit(table.log_name).alias("table_name"), F.col(table.key).alias("pk"), F.col("next.audit_id").alias("next_audit_id"), "problem")


def audit_log_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Places where the log misses a change, so that a restore across them would give wrong rows."""
    log = read_table(spark, base, "audit_log")
    return reduce(DataFrame.unionByName, [log_gaps(log, read_table(spark, base, SHOP_TABLES[n].source), SHOP_TABLES[n]) for n in TABLE_ORDER])


def field_changes(log: DataFrame, current: DataFrame, table: ShopTable) -> DataFrame:
    """One row per update and column that it changed, with the old and new value as the log writes them."""
    values = [F.struct(F.lit(n).alias("column_name"), written_text(F.col(n), kind).alias("old_value"), written_text(F.col(f"after.{n}"), kind).alias("new_value")) for n, kind in table.fields]
    updates = next_states(log, current, table).where((F.col("op") == "U") & F.col("exists"))
    changed = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    each = updates.select("audit_id", F.col(table.key).alias("pk"), "change_time", F.explode(changed).alias("v"))
    return each.select("audit_id", "v.column_name", F.lit(table.log_name).alias("table_name"), "pk", "change_time", "v.old_value", "v.new_value")


def field_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Audit trail of the shop tables: every logged change of a single field."""
    log = read_table(spark, base, "audit_log")
    return reduce(DataFrame.unionByName, [field_changes(log, read_table(spark, base, SHOP_TABLES[n].source), SHOP_TABLES[n]) for n in TABLE_ORDER])


def daily_growth(log: DataFrame, current: DataFrame, table: ShopTable, amount: str | None = None) -> DataFrame:
    """By how many rows, and how much of ``amount``, each day's entries changed ``table``.

    An entry takes the table from the row before it to the row after it, so the changes add up to the
    present state and no day's table has to be restored.
    """
    states = next_states(log, current, table, dated=True)
    was_there = F.col("op") != "I"
    value = lambda there, c: F.when(there, F.coalesce(F.col(c), F.lit(0))).otherwise(0) if amount else F.lit(0)
    return states.groupBy(F.to_date("change_time").alias("day")).agg(
        F.sum(F.col("exists").cast("bigint") - was_there.cast("bigint")).alias("rows"),
        F.sum((value(F.col("exists"), f"after.{amount}") - value(was_there, amount)).cast("decimal(28,2)")).alias("amount"),
    ).withColumn("table_name", F.lit(table.log_name))


def shop_state_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the shop tables and value of all orders at the end of each day with changes."""
    log = read_table(spark, base, "audit_log")
    tables = {n: read_table(spark, base, SHOP_TABLES[n].source) for n in TABLE_ORDER}
    growth = reduce(DataFrame.unionByName, [daily_growth(log, df, SHOP_TABLES[n], "amount" if n == "ORDERS" else None) for n, df in tables.items()])
    per_day = growth.groupBy("day").agg(*[F.sum(F.when(F.col("table_name") == n, F.col("rows")).otherwise(0)).alias(n) for n in TABLE_ORDER], F.sum("amount").alias("amount"))
    sizes = {n: df.count() for n, df in tables.items()}
    total = tables["ORDERS"].agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")).first()[0]
    # What later days added is taken off the present state.  There is one row per calendar day.
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    at_end = lambda now, c: F.lit(now) - F.coalesce(F.sum(c).over(later), F.lit(0))
    return per_day.select(
        "day", *[at_end(sizes[n], n).cast("bigint").alias(out) for n, out in zip(TABLE_ORDER, ("customers", "orders", "items"))], at_end(total, "amount").cast("decimal(28,2)").alias("total_amount")
    )


def customer_at_order(log: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with its customer's name and status at the end of the second in which it was placed.

    The first change from then on holds the customer as they were; without one they still are as in ``customers``.
    """
    values = ["full_name", "status_code"]
    second = datetime_text(F.col("order_date")).cast("timestamp_ntz") + F.expr("interval 1 second")
    changes = decoded_entries(log, CUSTOMERS).where("change_time is not null")
    probes = orders.select("order_id", "customer_id", "order_date", second.alias("change_time"))
    joined = next_event(probes, changes, "customer_id", "change_time", "audit_id", ["op", *values], "next")
    current = customers.select("customer_id", F.struct(*values).alias("now"))
    known = joined.join(current, "customer_id", "left")
    then = F.when(F.col("order_date").isNull(), None).when(F.col("next").isNull(), F.col("now")).when(F.col("next.op") != "I", F.struct(*[F.col(f"next.{c}").alias(c) for c in values]))
    return known.withColumn("then", then).select("order_id", "customer_id", "order_date", F.col("then").isNotNull().alias("found"), *[F.col(f"then.{c}").alias(c) for c in values])


def order_customer_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Orders with the customer as they stood when each order was placed."""
    return customer_at_order(read_table(spark, base, "audit_log"), read_table(spark, base, "shop_customers"), read_table(spark, base, "shop_orders"))


def noop_updates(spark: SparkSession, base: str) -> DataFrame:
    """Logged updates of the three shop tables that changed nothing."""
    log = read_table(spark, base, "audit_log")
    parts = [noop_update_entries(log, read_table(spark, base, SHOP_TABLES[n].source), SHOP_TABLES[n]) for n in TABLE_ORDER]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------- checks and rollups


SHOP_COLUMN_RULES = {
    "shop_customers": ("customer_id", [ColumnRule("full_name", "not_null"), ColumnRule("full_name", "max_length", 100)]),
    "shop_orders": ("order_id", [ColumnRule("customer_id", "not_null"), ColumnRule("comment_text", "max_length", 200)]),
    "shop_order_items": ("order_item_id", [ColumnRule("order_id", "not_null"), ColumnRule("product_name", "max_length", 100)]),
}


def shop_column_violations(spark: SparkSession, base: str) -> DataFrame:
    """Not-null and maximum-length rules of the shop tables, one row per broken rule per row."""
    out = None
    for table, (pk, rules) in SHOP_COLUMN_RULES.items():
        found = column_violations(read_table(spark, base, table), table, pk, rules)
        out = found if out is None else out.unionByName(found)
    return out


def order_foreign_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose customer does not exist."""
    orders, customers = read_table(spark, base, "shop_orders"), read_table(spark, base, "shop_customers")
    return foreign_key_violations(orders, customers, "customer_id", "customer_id").select("order_id", "customer_id")


def item_foreign_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Order items whose order does not exist."""
    items, orders = read_table(spark, base, "shop_order_items"), read_table(spark, base, "shop_orders")
    return foreign_key_violations(items, orders, "order_id", "order_id").select("order_item_id", "order_id")


def customer_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Orders, order value, item lines and quantity of every customer.

    Items are summed per order first and orders per customer second; both are
    map-side combined aggregates, so a customer with a huge share of orders
    does not become one oversized task.
    """
    customers = read_table(spark, base, "shop_customers")
    orders = read_table(spark, base, "shop_orders")
    items = read_table(spark, base, "shop_order_items")
    per_order_items = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"), F.sum("qty").alias("_qty"))
    per_order = orders.select("order_id", "customer_id", "amount").join(per_order_items, on="order_id", how="left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("_amount"),
        F.sum(F.coalesce("_items", F.lit(0))).alias("items"),
        F.sum("_qty").alias("_total_qty"),
    )
    out = customers.select("customer_id", "full_name").join(per_customer, on="customer_id", how="left")
    return out.select(
        "customer_id",
        "full_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("_amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("_total_qty", F.lit(0)).cast("bigint").alias("total_qty"),
    )


def order_item_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Item lines, total quantity and distinct products of every order."""
    orders = read_table(spark, base, "shop_orders")
    items = read_table(spark, base, "shop_order_items")
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"), F.sum("qty").alias("_qty"), F.count_distinct("product_name").alias("_products"))
    out = orders.select("order_id", "customer_id").join(per_order, on="order_id", how="left")
    return out.select(
        "order_id",
        "customer_id",
        F.coalesce("_items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("_qty", F.lit(0)).cast("bigint").alias("total_qty"),
        F.coalesce("_products", F.lit(0)).cast("bigint").alias("distinct_products"),
    )


def parity_vote(values: Column, df: DataFrame) -> DataFrame:
    """Even against odd values of a numeric column; nulls count for neither, fractions are odd."""
    even = is_even_number(values)
    counted = df.agg(F.count_if(F.coalesce(even, F.lit(False))).alias("even_count"), F.count_if(F.coalesce(~even, F.lit(False))).alias("odd_count"))
    return counted.select(F.col("even_count").cast("bigint"), F.col("odd_count").cast("bigint"), parity_verdict(F.col("even_count"), F.col("odd_count")).alias("verdict"))


def value_parity_vote(spark: SparkSession, base: str) -> DataFrame:
    """Whether even or odd order amounts are the majority."""
    return parity_vote(F.col("amount"), read_table(spark, base, "shop_orders"))


def amount_quantiles(orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of order amounts with rank error about 1/accuracy."""
    probs = F.array(*[F.lit(q) for q in quantiles])
    est = orders.where(F.col("amount").isNotNull()).agg(F.percentile_approx(F.col("amount").cast("double"), probs, accuracy).alias("_v"))
    pairs = F.arrays_zip(probs.alias("quantile"), F.col("_v").alias("amount"))
    return est.select(F.explode(pairs).alias("_p")).select(F.col("_p.quantile").cast("double").alias("quantile"), F.col("_p.amount").cast("double").alias("amount"))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of current order amounts."""
    return amount_quantiles(read_table(spark, base, "shop_orders"))


# --------------------------------------------------------------------------- export


def customer_insert_statements(customers: DataFrame) -> DataFrame:
    """One ``INSERT`` statement per customer row, with quotes doubled and nulls as ``NULL``."""
    return insert_statements(customers.select(*CUSTOMERS.columns), "shop_customers", key="customer_id")


def export_insert_statements(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Render every customer as an ``INSERT`` statement and write them as a text folder."""
    path = path or store_path(spark, "exports", "shop_customers_inserts")
    statements = customer_insert_statements(read_table(spark, base, "shop_customers"))
    statements.select("statement").write.mode("overwrite").text(path)
    return statements


# --------------------------------------------------------------------------- keyed DML


def update_customers(spark: SparkSession, customers: DataFrame, updates: DataFrame, now: str | dt.datetime, user: str, store: TableStore | None = None) -> DataFrame:
    """Apply keyed ``(customer_id, status_code)`` updates: every match changes, nothing is inserted.

    Writes the new customers version and one change row per updated row, then
    returns ``customer_id, rows_affected`` for every key of the batch.
    """
    store = store or TableStore(spark, store_path(spark, "shop"))
    new_table, affected, updated = update_by_key(customers, updates, "customer_id", ["status_code"])
    changes = change_rows(updated, "shop_customers", "U", "customer_id", F.col("old"), F.col("new"), ts_lit(now), F.lit(user))
    paths = {"shop_customers": store.write_version(new_table, "shop_customers"), "shop_customers_changes": store.write_version(changes, "shop_customers_changes")}
    logged = spark.read.parquet(paths["shop_customers_changes"]).count()
    store.commit(paths, {"rows_updated": logged})
    return affected


def delete_items(spark: SparkSession, items: DataFrame, keys: DataFrame, now: str | dt.datetime, user: str, store: TableStore | None = None) -> DataFrame:
    """Delete order items by key; writes the remaining rows and one ``D`` change per removed row.

    Returns ``order_item_id, rows_affected`` for every requested key, 0 when not found.
    """
    store = store or TableStore(spark, store_path(spark, "shop"))
    remaining, affected, deleted = delete_by_key(items, keys, "order_item_id")
    changes = change_rows(deleted, "shop_order_items", "D", "order_item_id", F.struct(*[F.col(c) for c in items.columns]), None, ts_lit(now), F.lit(user))
    paths = {"shop_order_items": store.write_version(remaining, "shop_order_items"), "shop_order_items_changes": store.write_version(changes, "shop_order_items_changes")}
    logged = spark.read.parquet(paths["shop_order_items_changes"]).count()
    store.commit(paths, {"rows_deleted": logged})
    return affected


def lapsed_customers(spark: SparkSession, base: str, since: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers who have ordered before, but not since a given time: EXISTS and NOT IN as semi and anti join."""
    orders = read_table(spark, base, "shop_orders")
    recent = orders.where(F.col("order_date") >= ts_lit(since))
    customers = read_table(spark, base, "shop_customers").select("customer_id", "full_name", "status_code")
    return customers.join(orders, "customer_id", "left_semi").join(recent, "customer_id", "left_anti")


# Time of the last export in the example run of the job below.
DEFAULT_EXPORTED = "2025-06-01 00:00:00"


def export_changed_items(spark: SparkSession, base: str, since: str | dt.datetime = DEFAULT_EXPORTED) -> DataFrame:
    """Current row of every order item logged since the last export; ``found`` is false for keys that are gone.

    Storing the found rows and deleting the others brings a copy of the table up to date.
    """
    log = read_table(spark, base, "audit_log").where(F.col("change_time") >= ts_lit(since))
    changed = log.where((normalised_table() == "ORDER_ITEMS") & F.col("operation_type").isin(OPERATIONS))
    keys = changed.select(strict_bigint(F.trim("pk_value")).alias("order_item_id"))
    found = lookup_by_key(read_table(spark, base, "shop_order_items"), keys, "order_item_id")
    return found.select("order_item_id", (F.col("matches") > 0).alias("found"), "order_id", "product_name", "qty", "created_at")
