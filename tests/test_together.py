"""Products clicked together, against plain code with exact fractions."""

from collections import Counter
from fractions import Fraction
from itertools import permutations

from clicklens.operators.together import also_clicked


def plain(rows, known):
    sessions = {}
    for session, product in rows:
        if product in known:
            sessions.setdefault(session, set()).add(product)
    alone = Counter(one for found in sessions.values() for one in found)
    both = Counter(pair for found in sessions.values() for pair in permutations(found, 2))
    result = []
    for product in known:
        others = [(-Fraction(n, alone[a] + alone[b] - n), -n, b) for (a, b), n in both.items() if a == product]
        result += [(product, rank, b, -n, float(-share)) for rank, (share, n, b) in enumerate(sorted(others)[:10], 1)]
    return sorted(result)


def test_related_products_with_one_very_long_session(spark):
    rows = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("b", 3), ("c", 1), ("d", None), ("d", 999), ("d", 4)]
    rows += [("long", n) for n in range(3, 60)] + [(f"s{n % 9}", n * 7 % 50) for n in range(60)]
    known = range(60)
    actions = spark.createDataFrame(rows, "session_id string, click_product_id long")
    products = spark.createDataFrame([(n,) for n in known], "product_id long")
    for at_once in (500, 8):
        assert sorted(map(tuple, also_clicked(actions, products, at_once=at_once).collect())) == plain(rows, known)
    assert also_clicked(actions.limit(0), products).count() == 0
