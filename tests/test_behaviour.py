from clicklens.operators.retention import retention
from clicklens.operators.searches import search_terms


def test_users_who_return_are_counted_by_days_after_their_first(spark):
    rows = [(1, 1, "2024-03-01 23:59:59"), (1, 1, "2024-03-03 00:00:00"), (1, 1, "2024-03-03 08:00:00"),
            (1, 2, "2024-03-01 10:00:00"), (1, 2, "2024-03-01 10:00:00"), (2, 1, "2024-03-03 00:00:00")]
    cohort = spark.createDataFrame(rows, "task_id int, user_id long, t string").selectExpr(
        "task_id", "user_id", "to_date(t) as day")
    found = {(r.task_id, str(r.first_day), r.days_after, r.users, r.active_users, r.share) for r in retention(cohort).collect()}
    assert found == {(1, "2024-03-01", 0, 2, 2, 1.0), (1, "2024-03-01", 2, 2, 1, 0.5), (2, "2024-03-03", 0, 1, 1, 1.0)}
    assert retention(cohort.limit(0)).count() == 0


def test_search_terms_count_only_what_follows_the_first_search(spark):
    rows = [("a", 1, " Tea  Set", None, None), ("a", 2, None, 7, None), ("a", 3, "tea　\tset\n", None, None),
            ("b", 5, "TEA SET", None, None), ("b", 5, None, 7, None), ("b", 6, None, None, "1,2"),
            ("c", 1, None, 7, None), ("c", 2, "cup", None, None), ("c", 3, " 　", 8, None), ("d", 1, "cup", None, None)]
    actions = spark.createDataFrame(
        rows, "session_id string, action_time int, search_keyword string, click_product_id long, order_product_ids string")
    found = {tuple(r) for r in search_terms(actions).collect()}
    assert found == {("tea set", 3, 2, 1, 1), ("cup", 2, 2, 1, 0)}
