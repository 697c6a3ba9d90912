"""Jobs over employees and departments: select/update/delete requests, keys and pay.

Requests arrive as fields (tables, columns, conditions, IN subqueries,
grouping) and are evaluated with ``select_query`` and the mutation
operators; table changes are written as new versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.money import annual_reward
from tabwright.functions.time import ts_lit
from tabwright.operators.integrity import foreign_key_violations, key_violations
from tabwright.operators.keys import assign_missing_keys, assign_sequence, max_key
from tabwright.operators.mutations import delete_where, in_subquery_flag, insert_rows, update_where
from tabwright.operators.relational import InSubquery, select_query
from tabwright.session import fresh_run_path, store_path
from tabwright.sources.schemas import EMPLOYEES
from tabwright.sources.tables import TableStore, read_current, read_table

# Example bonus percentage for the reward job.
DEFAULT_BONUS_PCT = 10
EMPLOYEE_COLUMNS = EMPLOYEES.fieldNames()


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {"e": read_table(spark, base, "employees"), "d": read_table(spark, base, "departments")}


def select_department_salaries(spark: SparkSession, base: str) -> DataFrame:
    """Select request: employees joined to their department, salary above 1000."""
    return select_query(
        _tables(spark, base),
        ["e.emp_id", "e.emp_name", "d.dept_name", "e.salary"],
        join_conditions=["e.dept_id = d.dept_id"],
        where_conditions=["e.salary > 1000"],
    )


def select_with_in_subquery(spark: SparkSession, base: str) -> DataFrame:
    """Select request with ``emp_id IN (SELECT emp_id FROM employees WHERE salary < 1800)``."""
    tables = _tables(spark, base)
    cheap = tables["e"].where(F.col("salary") < 1800)
    return select_query(
        tables,
        ["e.emp_id", "e.emp_name", "d.dept_name", "e.salary"],
        join_conditions=["e.dept_id = d.dept_id"],
        where_conditions=["e.salary > 1000"],
        subquery_conditions=[InSubquery("e.emp_id", cheap, "emp_id")],
    )


def department_salary_summary(spark: SparkSession, base: str) -> DataFrame:
    """Grouped select request: total and average salary per department over salaries above 1000."""
    out = select_query(
        _tables(spark, base),
        ["dept_id", "dept_name", "sum(e.salary) as total_salary", "avg(cast(e.salary as double)) as avg_salary"],
        join_conditions=["e.dept_id = d.dept_id"],
        where_conditions=["e.salary > 1000"],
        group_by=["d.dept_id as dept_id", "d.dept_name as dept_name"],
    )
    return out.select("dept_id", "dept_name", F.col("total_salary").cast("decimal(28,2)"), F.col("avg_salary").cast("double"))


def raise_salaries(employees: DataFrame, dept_id: int, below: float, pct: float) -> tuple[DataFrame, DataFrame]:
    """``UPDATE ... SET salary = salary * (1 + pct/100) WHERE dept_id = ? AND emp_id IN (salary < ?)``."""
    flagged = in_subquery_flag(employees, "emp_id", employees.where(F.col("salary") < below), "emp_id", "_in")
    hit = (F.col("dept_id") == dept_id) & F.col("_in") & F.col("salary").isNotNull()
    factor = F.lit(1 + pct / 100).cast("decimal(10,4)")
    new_table, hits = update_where(flagged, {"salary": F.round(F.col("salary") * factor, 2)}, hit)
    return new_table.select(*EMPLOYEE_COLUMNS), hits.select("emp_id", F.col("salary").alias("old_salary"), F.col("new_salary").cast("decimal(18,2)"))


def raise_department_salaries(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Update request: five percent more in department 10 for ids with a salary below 1500."""
    new_table, hits = raise_salaries(read_table(spark, base, "employees"), 10, 1500, 5)
    store = store or TableStore(spark, store_path(spark, "staff"))
    path = store.write_version(new_table, "employees")
    affected = hits.count()
    store.commit({"employees": path}, {"rows_affected": affected})
    return hits


def delete_salaries(employees: DataFrame, below: float, dept_id: int) -> tuple[DataFrame, DataFrame]:
    """``DELETE ... WHERE salary < ? AND emp_id IN (SELECT emp_id ... WHERE dept_id = ?)``."""
    flagged = in_subquery_flag(employees, "emp_id", employees.where(F.col("dept_id") == dept_id), "emp_id", "_in")
    remaining, deleted = delete_where(flagged, (F.col("salary") < below) & F.col("_in"))
    return remaining.select(*EMPLOYEE_COLUMNS), deleted.select(*EMPLOYEE_COLUMNS)


def delete_low_salaries(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Delete request: salaries below 1000 of ids that belong to department 20."""
    remaining, deleted = delete_salaries(read_table(spark, base, "employees"), 1000, 20)
    store = store or TableStore(spark, store_path(spark, "staff"))
    path = store.write_version(remaining, "employees")
    store.commit({"employees": path}, {"rows_deleted": deleted.count()})
    return deleted


#: The employee whom the example requests insert.
NEW_EMPLOYEE = {"emp_name": "Torvik Benla", "salary": 1300.0, "dept_id": 10}


def insert_request(employees: DataFrame) -> tuple[DataFrame, int]:
    row = employees.sparkSession.createDataFrame([(*NEW_EMPLOYEE.values(), 0)], [*NEW_EMPLOYEE, "_position"])
    return employees.unionByName(insert_rows(employees, row, "emp_id", "_position", {})), 1


def update_request(employees: DataFrame) -> tuple[DataFrame, int]:
    """``UPDATE ... SET salary = salary * 1.05 WHERE dept_id = 10 AND emp_id IN (... salary < 1500)``."""
    flagged = in_subquery_flag(employees, "emp_id", employees.where("salary < 1500"), "emp_id", "_in")
    raised = F.round(F.col("salary") * F.lit("1.05").cast("decimal(3,2)"), 2)
    rows, hits = update_where(flagged, {"salary": raised}, (F.col("dept_id") == 10) & F.col("_in"))
    return rows.select(*EMPLOYEE_COLUMNS), hits.count()


def delete_request(employees: DataFrame) -> tuple[DataFrame, int]:
    remaining, deleted = delete_salaries(employees, 1000, 20)
    return remaining, deleted.count()


STAFF_REQUESTS = {"INSERT": insert_request, "UPDATE": update_request, "DELETE": delete_request}


def run_staff_requests(spark: SparkSession, base: str, store: TableStore | None = None, requests: Mapping[str, Callable[[DataFrame], tuple[DataFrame, int]]] = STAFF_REQUESTS) -> DataFrame:
    """Run requests in order, each on the employees table that the one before committed.

    A request gets the table and returns the new one with the number of rows it touched.  If it fails, or
    somebody else commits meanwhile, the version before it stays current and the requests after it do not run.
    Returns one row per request with the size and salary total of the table it left.
    """
    store = store or TableStore(spark, fresh_run_path(spark, "staff"))
    done = []
    for step, (name, request) in enumerate(requests.items(), 1):
        begun = store.last_commit()
        rows, affected = request(read_current(spark, base, "employees", store))
        path = store.write_version(rows, "employees")
        size, total = spark.read.schema(EMPLOYEES).parquet(path).agg(F.count("*"), F.sum("salary").cast("decimal(28,2)")).first()
        store.commit({"employees": path}, {"request": name, "rows_affected": affected}, begun)
        done.append((step, name, affected, size, total))
    return spark.createDataFrame(done, "step int, request string, rows_affected bigint, employees bigint, total_salary decimal(28,2)")


def annual_rewards(spark: SparkSession, base: str, pct: float | None = DEFAULT_BONUS_PCT) -> DataFrame:
    """Yearly pay with a bonus percentage for every employee row; null for invalid input."""
    employees = read_table(spark, base, "employees")
    pct_col = F.lit(pct).cast("decimal(10,4)") if pct is not None else F.lit(None).cast("decimal(10,4)")
    return employees.select("emp_id", "emp_name", "salary", annual_reward(F.col("salary"), pct_col).alias("reward"))


def employee_department_violations(spark: SparkSession, base: str) -> DataFrame:
    """Employees pointing at a department that does not exist."""
    employees, departments = read_table(spark, base, "employees"), read_table(spark, base, "departments")
    return foreign_key_violations(employees, departments, "dept_id", "dept_id").select("emp_id", "emp_name", "dept_id")


def employee_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Primary-key check on employees: null and repeated ids."""
    return key_violations(read_table(spark, base, "employees"), "emp_id").select("emp_id", F.col("copies").cast("bigint"))


PENDING_HIRE_ORDER = ["hired_at", "emp_name", "salary", "dept_id"]


def assign_employee_keys(spark: SparkSession, base: str) -> DataFrame:
    """Give pending hires without a key consecutive keys above the largest key, oldest hire first."""
    employees = read_table(spark, base, "employees")
    return assign_missing_keys(employees, "emp_id", PENDING_HIRE_ORDER).select(*EMPLOYEE_COLUMNS)


def insert_employees(spark: SparkSession, employees: DataFrame, request: DataFrame, now: str | dt.datetime, store: TableStore | None = None) -> tuple[DataFrame, int]:
    """Insert request rows (partial column list plus ``_position``) into employees.

    Keys come from the sequence above the largest key in request order;
    ``hired_at`` defaults to ``now``.  Returns the inserted rows as stored
    and how many were inserted.
    """
    inserted = insert_rows(employees, request, "emp_id", "_position", {"hired_at": ts_lit(now)})
    store = store or TableStore(spark, store_path(spark, "staff"))
    path = store.write_version(employees.unionByName(inserted), "employees")
    stored = spark.read.schema(EMPLOYEES).parquet(path)
    rows = stored.join(inserted.select("emp_id"), on="emp_id", how="left_semi")
    count = rows.count()
    store.commit({"employees": path}, {"rows_inserted": count})
    return rows, count


# --------------------------------------------------------------------------- DDL requests


@dataclass(frozen=True)
class DdlRequest:
    """Create or drop a table; ``fields`` are ``(name, spark type)`` pairs.

    ``auto_key`` names the column that inserts fill with generated keys.
    """

    command: str
    table: str
    fields: Sequence[tuple[str, str]] = ()
    if_exists: bool = False
    auto_key: str | None = None


#: Table property that names the column with generated keys.
AUTO_KEY = "tabwright.auto_key"


def run_ddl(spark: SparkSession, database: str, request: DdlRequest) -> str:
    """Apply one DDL request in ``database``; returns a short status.

    Field types are Spark SQL types; ``varchar(n)`` keeps its length rule,
    which Spark enforces on every write to the table.
    """
    quoted = lambda text: "`" + text.replace("`", "``") + "`"
    name = f"{quoted(database)}.{quoted(request.table)}"
    if request.command.upper() == "CREATE":
        if request.auto_key and request.auto_key not in dict(request.fields):
            raise ValueError(f"key column {request.auto_key} is not among the fields")
        columns = ", ".join(f"{quoted(field)} {dtype}" for field, dtype in request.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")
        if request.auto_key:
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{AUTO_KEY}' = :key)", {"key": request.auto_key})
        return "created"
    if request.command.upper() == "DROP":
        exists = spark.catalog.tableExists(f"{database}.{request.table}")
        if not exists and not request.if_exists:
            raise ValueError(f"table {request.table} does not exist")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        return "dropped" if exists else "absent"
    raise ValueError(f"unsupported DDL command {request.command}")


def insert_with_auto_key(spark: SparkSession, database: str, table: str, rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Append ``rows`` to a catalog table created with ``auto_key``, drawing keys from above its largest one."""
    key = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{table}`").collect()}[AUTO_KEY]
    target = spark.table(f"{database}.{table}")
    numbered = assign_sequence(rows.drop(key) if key in rows.columns else rows, order, max_key(target, key), key)
    numbered.select(*target.columns).write.insertInto(f"{database}.{table}")
    return spark.table(f"{database}.{table}")
