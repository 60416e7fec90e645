"""The statements the JDBC writers run, checked in DuckDB (no database server is involved)."""

import duckdb

from clicklens.sources import jdbc


def _db():
    con = duckdb.connect()
    con.execute('CREATE TABLE t (task_id INT, "date" VARCHAR, user_id BIGINT, click_count BIGINT, '
                'PRIMARY KEY ("date", user_id))')
    con.execute("INSERT INTO t VALUES (1, 'd', 1, 3), (2, 'd', 2, 1)")
    con.execute('CREATE TABLE s (task_id INT, "date" VARCHAR, user_id BIGINT, click_count BIGINT)')
    con.execute("INSERT INTO s VALUES (1, 'd', 1, 5), (1, 'd', 3, 1)")
    return con


COLS = ["task_id", "date", "user_id", "click_count"]


def test_upsert_replaces_and_inserts():
    con = _db()
    sql = jdbc.upsert_sql("t", "s", COLS, ["date", "user_id"])
    con.execute(sql)
    con.execute(sql)
    assert con.execute("SELECT user_id, click_count FROM t ORDER BY 1").fetchall() == [(1, 5), (2, 1), (3, 1)]


def test_insert_missing_keeps_existing_rows():
    con = _db()
    sql = jdbc.insert_missing_sql("t", "s", COLS, ["date", "user_id"])
    con.execute(sql)
    con.execute(sql)
    assert con.execute("SELECT user_id, click_count FROM t ORDER BY 1").fetchall() == [(1, 3), (2, 1), (3, 1)]


def test_replace_task_rows_touches_only_that_task():
    con = duckdb.connect()
    con.execute('CREATE TABLE t (task_id INT, "date" VARCHAR, user_id BIGINT, click_count BIGINT)')
    con.execute("INSERT INTO t VALUES (1, 'd', 1, 3), (2, 'd', 2, 1)")
    con.execute('CREATE TABLE s AS SELECT 1 AS task_id, \'d\' AS "date", 9::BIGINT AS user_id, 9::BIGINT AS click_count')
    for sql in jdbc.replace_task_sql("t", "s", COLS, [1]):
        con.execute(sql)
    assert con.execute("SELECT task_id, user_id FROM t ORDER BY 1").fetchall() == [(1, 9), (2, 2)]


def test_mysql_form_uses_on_duplicate_key():
    sql = jdbc.upsert_sql("t", "s", COLS, ["date", "user_id"], dialect="mysql")
    assert "ON DUPLICATE KEY UPDATE `task_id` = VALUES(`task_id`), `click_count` = VALUES(`click_count`)" in sql
