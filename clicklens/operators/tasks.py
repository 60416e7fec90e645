"""Decode and validate analysis tasks.

A task row stores its filters as JSON text.  ``task_params`` turns every row
into typed columns with a ``valid`` flag in one pass; ``load_filters`` brings
the valid rows of the (small) task table to the driver as frozen dataclasses,
from which the jobs build the filters of their plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from clicklens.functions.times import parse_wall_clock

_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def _nonempty(arr):
    return F.when(F.size(arr) > 0, arr)


def task_params(tasks: DataFrame) -> DataFrame:
    """One row per task: ``valid`` plus typed filters (all null when invalid)."""
    v = F.try_parse_json(F.col("task_param"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    ages_raw = F.try_variant_get(v, "$.ages", "array<variant>")
    ages_ok = (F.size(ages_raw) == 2) & F.forall(
        ages_raw, lambda e: F.schema_of_variant(e).rlike(_INTEGRAL))
    ages = F.try_variant_get(v, "$.ages", "array<bigint>")
    age_lo, age_hi = F.get(ages, 0).try_cast("int"), F.get(ages, 1).try_cast("int")
    has_ages = F.try_variant_get(v, "$.ages", "string").isNotNull() | ages_raw.isNotNull()
    ages_valid = ~has_ages | (F.coalesce(ages_ok, F.lit(False)) & age_lo.isNotNull() & age_hi.isNotNull())

    def time_field(name):
        text = F.try_variant_get(v, f"$.{name}", "string")
        parsed = parse_wall_clock(text)
        return parsed, text.isNull() | parsed.isNotNull()

    start, start_ok = time_field("start_time")
    end, end_ok = time_field("end_time")
    flow = F.try_variant_get(v, "$.page_flow", "array<bigint>")
    flow_ok = (F.col("task_type") != "page") | F.coalesce(F.size(flow) >= 2, F.lit(False))

    valid = is_object & ages_valid & start_ok & end_ok & flow_ok
    valid = F.coalesce(valid, F.lit(False))

    def when_valid(c):
        return F.when(F.col("valid"), c)

    return (tasks.select("task_id", "task_type", "task_param")
            .withColumn("valid", valid)
            .select(
                "task_id", "task_type", "valid",
                when_valid(F.when(has_ages, age_lo)).alias("age_lo"),
                when_valid(F.when(has_ages, age_hi)).alias("age_hi"),
                when_valid(_nonempty(F.try_variant_get(v, "$.genders", "array<string>"))).alias("genders"),
                when_valid(_nonempty(F.try_variant_get(v, "$.professionals", "array<string>"))).alias("professionals"),
                when_valid(_nonempty(F.try_variant_get(v, "$.cities", "array<string>"))).alias("cities"),
                when_valid(start).alias("start_time"),
                when_valid(end).alias("end_time"),
                when_valid(flow).alias("page_flow"),
            ))


@dataclass(frozen=True)
class TaskFilter:
    """The typed parameters of one valid task."""

    task_id: int
    task_type: str | None = None
    age_lo: int | None = None
    age_hi: int | None = None
    genders: tuple[str, ...] | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None
    page_flow: tuple[int, ...] | None = None

    @staticmethod
    def from_row(row) -> "TaskFilter":
        def tup(x):
            return None if x is None else tuple(x)
        return TaskFilter(row["task_id"], row["task_type"], row["age_lo"], row["age_hi"],
                          tup(row["genders"]), tup(row["professionals"]), tup(row["cities"]),
                          row["start_time"], row["end_time"], tup(row["page_flow"]))


class InvalidTask(ValueError):
    """A task that does not exist or whose parameters fail validation."""


def load_filters(params: DataFrame, task_id: int | None = None, task_type: str | None = None,
                 need_flow: bool = False, strict: bool = True) -> list[TaskFilter]:
    """Valid tasks as driver-side filters.

    With ``task_id`` the task must exist and be valid (and have a flow when
    ``need_flow``), else ``InvalidTask`` — or, when not ``strict``, an empty
    list.  Without it, every valid task of ``task_type`` (any type when None)
    is returned.
    """
    if not strict:
        try:
            return load_filters(params, task_id, task_type, need_flow, strict=True)
        except InvalidTask:
            return []
    if task_id is not None:
        rows = params.where(F.col("task_id") == F.lit(task_id)).collect()
        if not rows:
            raise InvalidTask(f"task {task_id} does not exist")
        row = rows[0]
        if not row["valid"]:
            raise InvalidTask(f"task {task_id} has invalid parameters")
        if task_type is not None and row["task_type"] != task_type:
            raise InvalidTask(f"task {task_id} is a {row['task_type']} task, not {task_type}")
        if need_flow and (row["page_flow"] is None or len(row["page_flow"]) < 2):
            raise InvalidTask(f"task {task_id} has no page flow of two or more pages")
        return [TaskFilter.from_row(row)]
    selected = params.where("valid")
    if task_type is not None:
        selected = selected.where(F.col("task_type") == F.lit(task_type))
    if need_flow:
        selected = selected.where(F.size("page_flow") >= 2)
    return sorted([TaskFilter.from_row(row) for row in selected.collect()], key=lambda f: f.task_id)
