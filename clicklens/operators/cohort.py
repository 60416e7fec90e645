"""Cohorts of one or many tasks over a single read of the actions.

A user row tells which tasks' user filters it meets, and an action's time gives its
period: the stretch between two neighbouring bounds of the tasks' time ranges.  Rows
are first counted by these two and only then copied to the tasks they belong to, so
what is copied grows with the groups, not with the actions.  What is measured for each
session or user is counted even before the users are joined, so an account with very
many actions brings few rows to that join.  All tasks together are one constant of
the plan, whose size does not depend on their number.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from clicklens.functions.times import ntz_literal
from clicklens.operators.ingest import typed_actions
from clicklens.operators.tasks import TaskFilter
from clicklens.schemas import COHORT_COLUMNS

_TIME_TEXT = "%Y-%m-%d %H:%M:%S"
_JUST_AFTER = dt.timedelta(microseconds=1)
_FILTERS = ("array<struct<age_lo:int, age_hi:int, genders:array<string>, professionals:array<string>, "
            "cities:array<string>>>")
_SPANS = "array<struct<task_id:int, first:int, last:int>>"
_BLOCKS = "array<struct<start:{0}, bounds:array<{0}>>>"


def _constant(value: list, ddl: str) -> Column:
    """``value`` as one literal, however long it is."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def matching_tasks(filters: list[TaskFilter]) -> Column:
    """Positions in ``filters`` of the tasks whose user filters a user row meets; a null filter restricts nothing."""
    rows = []
    for f in filters:
        ages = (f.age_lo, f.age_hi) if f.age_lo is not None and f.age_hi is not None else (None, None)
        rows.append({"age_lo": ages[0], "age_hi": ages[1], "genders": f.genders or None,
                     "professionals": f.professionals or None, "cities": f.cities or None})

    def listed(values: Column, name: str) -> Column:
        return values.isNull() | F.array_contains(values, F.col(name))

    def position_if_met(task: Column, position: Column) -> Column:
        met = ((task["age_lo"].isNull() | F.col("age").between(task["age_lo"], task["age_hi"]))
               & listed(task["genders"], "sex") & listed(task["professionals"], "professional")
               & listed(task["cities"], "city"))
        return F.when(met, position)

    return F.array_compact(F.transform(_constant(rows, _FILTERS), position_if_met))


def user_cohort(users: DataFrame, filters: list[TaskFilter]) -> DataFrame:
    """(task_id, user_id) for every user meeting each task's filters."""
    ids = _constant([f.task_id for f in filters], "array<int>")
    return (users.where(F.col("user_id").isNotNull())
            .select(F.explode(matching_tasks(filters)).alias("position"), "user_id")
            .select(F.get(ids, F.col("position")).alias("task_id"), "user_id"))


def actions_in_ranges(actions: DataFrame, filters: list[TaskFilter]) -> DataFrame:
    """Typed actions between the first start and the last end of the tasks' time ranges.

    Raw actions (text times) are range-filtered on the text column before
    typing, so the bounds reach the Parquet scan; typed actions are filtered
    on the timestamp directly.
    """
    if not filters:
        return actions_in_ranges(actions, [TaskFilter(0)]).where(F.lit(False))
    raw = isinstance(actions.schema["action_time"].dataType, T.StringType)
    value = (lambda t: F.lit(t.strftime(_TIME_TEXT))) if raw else ntz_literal
    starts, ends = [f.start_time for f in filters], [f.end_time for f in filters]
    if None not in starts:
        actions = actions.where(F.col("action_time") >= value(min(starts)))
    if None not in ends:
        actions = actions.where(F.col("action_time") <= value(max(ends)))
    return typed_actions(actions) if raw else actions


def _bounds(filters: list[TaskFilter]) -> list[dt.datetime]:
    """The sorted instants at which some task's time range starts or has just ended."""
    starts = {f.start_time for f in filters if f.start_time is not None}
    ends = {f.end_time + _JUST_AFTER for f in filters if f.end_time is not None}
    return sorted(starts | ends)


def _period(bounds: list[dt.datetime]) -> Column:
    """How many of ``bounds`` an action's time has reached, found by block and then within the block."""
    width = max(1, math.isqrt(len(bounds)))
    texts = [str(bound) for bound in bounds]
    blocks = [{"start": texts[i], "bounds": texts[i:i + width]} for i in range(0, len(texts), width)]
    table = _constant(blocks, _BLOCKS.format("string")).cast(_BLOCKS.format("timestamp_ntz"))
    time = F.col("action_time")
    block = F.size(F.filter(table, lambda one: one["start"] <= time)) - 1
    within = F.size(F.filter(F.get(table, block)["bounds"], lambda bound: bound <= time))
    return F.when(block < 0, 0).otherwise(block * width + within)


class Cohorts:
    """The actions of the tasks' cohorts: rows of known users who meet a task's filters, within its time range.

    ``actions`` has every action between the first and last bound once, of whatever user; the
    methods leave out the users who belong to no task.  ``carry`` keeps user columns (e.g. the
    registered city); without ``user_filters`` every known user belongs to every task.
    """

    def __init__(self, actions: DataFrame, users: DataFrame, filters: list[TaskFilter], user_filters: bool = True,
                 carry: tuple[str, ...] = ()):
        bounds = _bounds(filters)
        self.carry = carry
        self._spans = _constant(
            [{"task_id": f.task_id,
              "first": 0 if f.start_time is None else bisect_right(bounds, f.start_time),
              "last": len(bounds) if f.end_time is None else bisect_right(bounds, f.end_time)}
             for f in filters], _SPANS)
        self._internal = ["_tasks", "_period"] if user_filters else ["_period"]
        if user_filters:
            self._members = users.select("user_id", *carry, matching_tasks(filters).alias("_tasks"))
        else:
            self._members = users.select("user_id", *carry)
        self.actions = actions_in_ranges(actions, filters).drop("date").withColumn("_period", _period(bounds))

    def _copied(self, rows: DataFrame) -> DataFrame:
        """Copy ``rows`` of members to each task they belong to."""
        spans = F.transform("_tasks", lambda at: F.get(self._spans, at)) if "_tasks" in self._internal else self._spans
        held = F.filter(spans, lambda span: F.col("_period").between(span["first"], span["last"]))
        return rows.select(F.explode(F.transform(held, lambda span: span["task_id"])).alias("task_id"),
                           *[name for name in rows.columns if name not in self._internal])

    def by_task(self, rows: DataFrame) -> DataFrame:
        """Copy ``rows``, made from ``actions``, to each task they belong to."""
        return self._copied(rows.join(self._members, "user_id"))

    def totals(self, rows: DataFrame, keys: list[str],
               **measures: tuple[Column, Callable[[str], Column]]) -> DataFrame:
        """Measures per task and ``keys`` of ``rows``, made from ``actions``.

        A measure is the aggregate of single rows and the function that merges such aggregates; with none, the result lists the different keys.
        """
        def grouped(some: DataFrame, names: list[str], columns: list[Column]) -> DataFrame:
            return some.groupBy(*names).agg(*columns) if columns else some.select(*names).distinct()

        first = [one.alias(name) for name, (one, _) in measures.items()]
        if {"session_id", "user_id"} & set(keys):
            copied = self.by_task(grouped(rows, list(dict.fromkeys(["user_id", "_period", *keys])), first))
        else:
            copied = self._copied(grouped(rows.join(self._members, "user_id"), [*self._internal, *keys], first))
        return grouped(copied, ["task_id", *keys], [merge(name).alias(name) for name, (_, merge) in measures.items()])

    def by_period(self, rows: DataFrame, keys: list[str], *columns: Column) -> DataFrame:
        """Aggregates of members' ``rows``, made from ``actions``, per period and ``keys``, for :meth:`gathered`."""
        return rows.join(self._members, "user_id").groupBy(*self._internal, *keys).agg(*columns)

    def gathered(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """(task_id, *keys, parts): the rows of :meth:`by_period` that a task has for each of ``keys``, in one array.

        They are put together once and copied to the tasks afterwards, so nothing is sorted or shuffled task by task.
        """
        parts = rows.groupBy(*keys).agg(F.collect_list(F.struct(*[name for name in rows.columns if name not in keys])).alias("parts"))

        def held(part):
            in_range = part["_period"].between(F.col("span.first"), F.col("span.last"))
            return in_range & F.array_contains(part["_tasks"], F.col("at")) if "_tasks" in self._internal else in_range

        copied = parts.select(*keys, "parts", F.posexplode(self._spans).alias("at", "span")).where(F.exists("parts", held))
        return copied.select("span.task_id", *keys, F.filter("parts", held).alias("parts"))

    def sequences(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        """(task_id, session_id, found): the different values of ``columns`` in each task's part of a session, sorted.

        A session is gathered once and copied to its tasks afterwards.  ``rows`` are made from ``actions``.
        """
        parts = rows.groupBy("user_id", "session_id").agg(F.collect_set(F.struct(*columns, "_period")).alias("found"))
        whole = (parts.join(self._members, "user_id").groupBy("session_id")
                 .agg(F.collect_list(F.struct("_tasks", "found")).alias("parts")))
        copied = (whole.select("session_id", "parts", F.explode(F.array_distinct(F.flatten("parts._tasks"))).alias("at"))
                  .withColumn("span", F.get(self._spans, F.col("at"))))
        own = F.filter("parts", lambda part: F.array_contains(part["_tasks"], F.col("at")))
        found = F.filter(F.flatten(F.transform(own, lambda part: part["found"])),
                         lambda one: one["_period"].between(F.col("span.first"), F.col("span.last")))
        return copied.select("span.task_id", "session_id", F.array_sort(found).alias("found")).where(F.size("found") > 0)

    def rows(self) -> DataFrame:
        """Every task's own copy of its action rows."""
        return self.by_task(self.actions).select(*COHORT_COLUMNS, *self.carry)


def row_count() -> tuple[Column, Callable[[str], Column]]:
    """The number of rows, as a measure of ``Cohorts.totals``."""
    return F.count(F.lit(1)), F.sum


def cohort_sizes(cohorts: Cohorts, task_ids: DataFrame, matched: DataFrame) -> DataFrame:
    """Users matched, active users, sessions and action rows per task (0 for empty cohorts)."""
    users = matched.groupBy("task_id").agg(F.count(F.lit(1)).alias("users"))
    per_session = cohorts.totals(cohorts.actions, ["user_id", "session_id"], actions=row_count())
    active = per_session.groupBy("task_id").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("actions").alias("actions"))
    found = task_ids.join(users, "task_id", "left").join(active, "task_id", "left")
    return found.select("task_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("users", "active_users", "sessions", "actions")])
