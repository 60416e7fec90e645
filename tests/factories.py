"""Small hand-made inputs with the declared schemas."""

from __future__ import annotations

from clicklens import schemas
from clicklens.operators.tasks import TaskFilter

ACTION_DEFAULTS = dict(date="2026-03-01", user_id=1, session_id="s1", page_id=1, action_time="2026-03-01 10:00:00",
                       search_keyword=None, click_category_id=None, click_product_id=None,
                       order_category_ids=None, order_product_ids=None, pay_category_ids=None,
                       pay_product_ids=None)


def actions(spark, rows: list[dict]):
    data = [tuple({**ACTION_DEFAULTS, **r}[c] for c in schemas.ACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_ACTIONS)


def users(spark, rows: list[dict]):
    base = dict(user_id=1, username="u", name="n", age=30, professional="teacher", city="A", sex="男")
    data = [tuple({**base, **r}[f.name] for f in schemas.USERS.fields) for r in rows]
    return spark.createDataFrame(data, schemas.USERS)


def log(spark, values: list[str], start_offset: int = 0, partition: int = 0):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    data = [(partition, start_offset + i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, schemas.AD_CLICK_LOG)


def everyone(task_id: int = 1, **kw) -> list[TaskFilter]:
    return [TaskFilter(task_id=task_id, **kw)]
