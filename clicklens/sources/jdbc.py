"""JDBC adapters for the relational store the tasks, cities and results may live in.

Reads are plain ``spark.read.jdbc`` with predicates pushed into the database.
Writes never leave partial or doubled rows for a task: rows are staged in a
table of their own and moved inside one database transaction.  The SQL for
the move is given per dialect; MySQL-style ``ON DUPLICATE KEY`` and standard
``MERGE`` cover the two upsert forms.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from clicklens import schemas


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               predicates: list[str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def read_cities(spark: SparkSession, url: str, properties: dict[str, str]) -> DataFrame:
    """The whole city dimension (it is small and fixed)."""
    cities = read_table(spark, url, "city_info", properties)
    return cities.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CITIES.fields])


def read_task(spark: SparkSession, url: str, properties: dict[str, str], task_id: int) -> DataFrame:
    """One task row; the id predicate runs in the database."""
    tasks = read_table(spark, url, "task", properties, predicates=[f"task_id = {int(task_id)}"])
    return tasks.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TASKS.fields])


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: Iterable[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _q(name: str, dialect: str) -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def replace_task_sql(table: str, staging: str, cols: list[str], task_ids: list[int],
                     dialect: str = "standard") -> list[str]:
    """Delete the tasks' old rows, then insert the staged ones (run in one transaction)."""
    ids = ", ".join(str(int(t)) for t in task_ids) or "NULL"
    names = ", ".join(_q(c, dialect) for c in cols)
    return [f"DELETE FROM {table} WHERE {_q('task_id', dialect)} IN ({ids})",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}"]


def upsert_sql(table: str, staging: str, cols: list[str], keys: list[str], dialect: str = "standard") -> str:
    """Existing keys take the staged values, new keys are inserted."""
    values = [c for c in cols if c not in keys]
    names = ", ".join(_q(c, dialect) for c in cols)
    if dialect == "mysql":
        sets = ", ".join(f"{_q(c, dialect)} = VALUES({_q(c, dialect)})" for c in values)
        return f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    on = " AND ".join(f"t.{_q(k, dialect)} = s.{_q(k, dialect)}" for k in keys)
    sets = ", ".join(f"{_q(c, dialect)} = s.{_q(c, dialect)}" for c in values)
    ins = ", ".join(f"s.{_q(c, dialect)}" for c in cols)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({ins})")


def insert_missing_sql(table: str, staging: str, cols: list[str], keys: list[str],
                       dialect: str = "standard") -> str:
    """Insert the staged rows whose key the table lacks."""
    names = ", ".join(f"s.{_q(c, dialect)}" for c in cols)
    target = ", ".join(_q(c, dialect) for c in cols)
    on = " AND ".join(f"t.{_q(k, dialect)} = s.{_q(k, dialect)}" for k in keys)
    return (f"INSERT INTO {table} ({target}) SELECT {names} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})")


def replace_task_rows(df: DataFrame, url: str, table: str, properties: dict[str, str],
                      task_ids: list[int], dialect: str = "standard") -> None:
    """Stage ``df``, then in one transaction delete the tasks' old rows and insert the staged ones."""
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(df.sparkSession, url, properties, replace_task_sql(table, staging, df.columns, task_ids, dialect))


def upsert_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], keys: list[str],
                dialect: str = "standard") -> None:
    """Stage ``df`` and merge it into ``table``: existing keys get the staged values, new keys are added."""
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(df.sparkSession, url, properties, [upsert_sql(table, staging, df.columns, keys, dialect)])


def insert_missing(df: DataFrame, url: str, table: str, properties: dict[str, str], keys: list[str],
                   dialect: str = "standard") -> None:
    """Stage the distinct rows of ``df`` and insert only those whose key the table lacks."""
    staging = f"{table}_staging"
    df.dropDuplicates(keys).write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(df.sparkSession, url, properties, [insert_missing_sql(table, staging, df.columns, keys, dialect)])
