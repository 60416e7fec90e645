"""Attribution to the last ad click, and page flows followed within sessions."""

import datetime as dt

from clicklens.operators import pages
from clicklens.operators.attribution import last_click_attribution
from clicklens.operators.cohort import Cohorts
from clicklens.operators.ingest import typed_actions
from clicklens.operators.tasks import TaskFilter
from tests.factories import actions, users


def test_orders_go_to_the_latest_click_before_them(spark):
    click = lambda user, day, time, ad: (user, dt.datetime.fromisoformat(f"2026-03-{day}T{time}+00:00"), ad)
    clicks = spark.createDataFrame(
        [click(1, "01", "10:00:00", 1), click(1, "01", "11:00:00", 3), click(1, "01", "11:00:00", 2),
         click(1, "04", "09:00:00", 4), click(2, "02", "08:00:00", 5)], "user_id long, ts timestamp, ad_id long")
    bought = typed_actions(actions(spark, [
        {"action_time": "2026-03-01 11:30:00", "order_product_ids": "7"},
        {"action_time": "2026-03-01 11:30:00", "order_product_ids": "7"},      # a repeated row
        {"action_time": "2026-03-01 10:00:00", "order_product_ids": "7", "pay_product_ids": "7"},
        {"action_time": "2026-03-03 00:00:00", "pay_product_ids": "8"},        # the click was days ago
        {"action_time": "2026-03-01 09:59:59", "order_product_ids": "9"},      # before any click
        {"user_id": None, "action_time": "2026-03-05 00:00:00", "pay_product_ids": "9"},
        {"user_id": 2, "action_time": "2026-03-05 00:00:00", "click_product_id": 9}]))
    found = {tuple(r) for r in last_click_attribution(clicks, bought).collect()}
    assert found == {(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 0, 0), (4, 1, 0, 0), (5, 1, 0, 0), (None, 0, 1, 1)}


def test_sessions_reach_flow_pages_only_in_order_and_later(spark):
    at = lambda session, *views: [{"session_id": session, "page_id": page, "action_time": f"2026-03-01 10:00:{second:02d}"}
                                  for second, page in views]
    rows = [*at("skips", (1, 1), (2, 3), (3, 2)), *at("all", (1, 1), (2, 9), (3, 2), (4, 3), (5, 3)),
            *at("same second", (1, 1), (1, 2)), *at("backwards", (1, 3), (2, 2), (3, 1)), *at("elsewhere", (1, 9)),
            *at("late start", (1, 2), (2, 1), (3, 2))]
    steps = pages.flow_steps(spark, [TaskFilter(1, page_flow=(1, 2, 3))])
    cohorts = Cohorts(actions(spark, rows), users(spark, [{}]), [TaskFilter(1)])
    reached = pages.sessions_in_order(cohorts, steps)
    assert {(r.step, r.sessions) for r in reached.collect()} == {(1, 5), (2, 3), (3, 1)}
    funnel = pages.session_funnel(pages.split_convert_rate(pages.page_views(cohorts, steps)), reached).orderBy("step")
    assert [(r.step, r.from_sessions, r.to_sessions, r.session_rate) for r in funnel.collect()] == [(1, 5, 3, 0.6), (2, 3, 1, 0.33333)]


def test_a_flow_is_followed_in_each_tasks_own_part_of_a_session(spark):
    views = [(1, 1, "10:00:00"), (2, 2, "10:00:01"), (1, 3, "10:00:02"), (1, 2, "11:00:00"), (1, 3, "11:00:01")]
    acts = actions(spark, [{"user_id": user, "page_id": page, "action_time": f"2026-03-01 {time}"} for user, page, time in views])
    people = users(spark, [{"user_id": 1, "age": 20}, {"user_id": 2, "age": 40}])
    flow = (1, 2, 3)
    filters = [TaskFilter(1, page_flow=flow, end_time=dt.datetime(2026, 3, 1, 10, 30)),
               TaskFilter(2, page_flow=flow, age_lo=10, age_hi=30, end_time=dt.datetime(2026, 3, 1, 10, 30)),
               TaskFilter(3, page_flow=flow, age_lo=10, age_hi=30)]
    reached = pages.sessions_in_order(Cohorts(acts, people, filters), pages.flow_steps(spark, filters))
    plan = reached._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.task_id, r.step) for r in reached.collect()} == {(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 2), (3, 3)}
    assert "Generate" not in plan[plan.index("collect_set"):], "views are gathered before they are copied to tasks"
