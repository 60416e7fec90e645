from clicklens.operators import categories, pages
from clicklens.operators.cohort import Cohorts
from clicklens.operators.tasks import TaskFilter
from tests.factories import actions, users


def _cohort(spark, rows):
    return Cohorts(actions(spark, rows), users(spark, [{"user_id": 1}]), [TaskFilter(1)])


def test_funnel_splits_id_lists_and_counts_an_id_once(spark):
    c = _cohort(spark, [
        {"click_category_id": 1}, {"click_category_id": 2},
        {"order_category_ids": "1,2"}, {"order_category_ids": "1,1"}, {"order_category_ids": "3"},
        {"pay_category_ids": " 2, x,"}])
    got = {r.category_id: (r.click_count, r.order_count, r.pay_count)
           for r in categories.category_funnel(c).collect()}
    assert got == {1: (1, 2, 0), 2: (1, 1, 1)}


def test_top_categories_break_ties_by_next_measure_then_id(spark):
    f = spark.createDataFrame([(1, 5, 5, 1, 1), (1, 6, 5, 1, 1), (1, 7, 5, 2, 0), (1, 8, 4, 9, 9)],
                              "task_id int, category_id bigint, click_count bigint, order_count bigint, "
                              "pay_count bigint")
    order = [r.category_id for r in categories.top_categories(f, 3).orderBy("rank").collect()]
    assert order == [7, 5, 6]


def test_top_sessions_per_category(spark):
    rows = [{"session_id": s, "click_category_id": 1} for s in ["b", "a", "a", "c", "c", "d"]]
    c = _cohort(spark, rows)
    top = categories.top_categories(categories.category_funnel(c))
    got = [(r.rank, r.session_id, r.click_count) for r in
           categories.top_category_sessions(categories.category_session_clicks(c), top, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "c", 2), (3, "b", 1)]


def test_only_sessions_of_leading_categories_are_counted(spark):
    c = _cohort(spark, [{"session_id": s, "click_category_id": n} for s, n in [("a", 1), ("a", 1), ("b", 1), ("a", 2), ("b", None)]])
    top = categories.top_categories(categories.category_funnel(c), 1)
    got = {(r.category_id, r.session_id): r.click_count for r in categories.category_session_clicks(c, top).collect()}
    assert got == {(1, "a"): 2, (1, "b"): 1}


def _views(spark, flow, counts):
    steps = pages.flow_steps(spark, [TaskFilter(1, page_flow=tuple(flow))])
    rows = [{"page_id": p} for p, n in counts.items() for _ in range(n)]
    return pages.page_views(_cohort(spark, rows), steps)


def test_repeated_hops_and_zero_views(spark):
    rates = pages.split_convert_rate(_views(spark, [1, 2, 1, 2, 9], {1: 2, 2: 4}))
    assert [r.rate for r in rates.orderBy("step").collect()] == [2.0, 0.5, 2.0, 0.0]


def test_half_up_rounding_of_exact_fraction(spark):
    v = spark.createDataFrame([(1, 1, 10, 320), (1, 2, 11, 3), (2, 1, 10, 320), (2, 2, 12, 23)],
                              "task_id int, step int, page_id bigint, views bigint")
    got = {(r.task_id): r.rate for r in pages.split_convert_rate(v).collect()}
    assert got == {1: 0.00938, 2: 0.07188}


def test_packed_text_matches_recorded_output(spark):
    flow = [1, 2, 5, 6, 7, 8, 66, 12, 23]
    views = [10, 4, 11, 7, 4, 7, 9, 7, 11]
    v = spark.createDataFrame([(1, i + 1, p, n) for i, (p, n) in enumerate(zip(flow, views))],
                              "task_id int, step int, page_id bigint, views bigint")
    text = pages.packed_convert_rate(pages.split_convert_rate(v)).first().convert_rate
    assert text == "1_2=0.4|2_5=2.75|5_6=0.63636|6_7=0.57143|7_8=1.75|8_66=1.28571|66_12=0.77778|12_23=1.57143"
