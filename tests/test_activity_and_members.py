"""Activity, streaks, unusual days, budgets over time, duplicate members and spending profiles, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from itertools import combinations

import pytest

from platewise.operators import activity, budgets, people, profiles, subtotals
from platewise.session import shared_dir

DAY = dt.timedelta(1)
ORDERS = "order_id long, order_date date, member_id long, restaurant_id long, total_order decimal(18,2)"


def test_activity_of_any_span(spark):
    first = dt.date(2024, 2, 27)
    days = [(0, 1), (0, 1), (0, 40_000), (3, 1), (6, 5), (50, 5)]
    rows = [(i, first + n * DAY, member, 1, None) for i, (n, member) in enumerate(days)] + [(9, None, 7, 1, None), (9, first, None, 1, None)]
    found = {r[0]: tuple(r)[1:] for r in activity.active_members(activity.daily_activity(spark.createDataFrame(rows, ORDERS))).collect()}
    expected = {}
    for n in range(51):
        counts = tuple(len({m for day, m in days if n - span < day <= n}) for span in (1, 7, 30))
        if counts[2]:
            expected[first + n * DAY] = counts
    assert found == expected and first + 40 * DAY not in found


def test_a_gap_one_day_too_long_splits_a_streak(spark):
    start = dt.date(2024, 1, 1)
    rows = [(i, start + n * DAY, member, 1, None) for i, (member, n) in enumerate(
        [(1, 0), (1, 0), (1, 30), (1, 61), (2, 91), (3, 60)])]
    streaks = activity.order_streaks(activity.orders_by_day(spark.createDataFrame(rows, ORDERS), "member_id"))
    assert sorted(map(tuple, streaks.collect())) == [
        (1, start, start + 30 * DAY, 3, 2, False), (1, start + 61 * DAY, start + 61 * DAY, 1, 1, True),
        (2, start + 91 * DAY, start + 91 * DAY, 1, 1, True), (3, start + 60 * DAY, start + 60 * DAY, 1, 1, False)]


def test_a_closed_day_and_a_peak_stand_out(spark):
    start, rows = dt.date(2024, 1, 1), []
    for n in range(100):
        day = start + n * DAY
        # Closed on Mondays; five orders on other days, but none on day 72 and twenty on day 80.
        orders = 0 if day.weekday() == 0 else {72: 0, 80: 20}.get(n, 5)
        rows += [(len(rows) + i, day, 1, 8, None) for i in range(orders)]
    found = activity.unusual_days(activity.orders_by_day(spark.createDataFrame(rows, ORDERS), "restaurant_id"))
    assert sorted(map(tuple, found.collect())) == [(8, start + 72 * DAY, 0, 5.0, 1.0), (8, start + 80 * DAY, 20, 5.0, 1.0)]


def test_a_raised_budget_leaves_earlier_months(spark):
    orders = spark.createDataFrame([
        (1, dt.date(2025, 6, 30), 1, 1, D("150")), (2, dt.date(2025, 7, 1), 1, 1, D("150")), (3, dt.date(2025, 7, 9), 2, 1, D("5")),
        (4, dt.date(2025, 8, 1), 2, 1, D("5")), (5, dt.date(2025, 8, 1), 3, 1, None)], ORDERS)
    july, august = dt.datetime(2025, 7, 15), dt.datetime(2025, 8, 1)
    states = spark.createDataFrame([
        (1, D("100"), None, july), (1, D("200"), july, None), (2, D("3"), august, None)],
        "member_id long, monthly_budget decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = {(r.member_id, r.order_month.month): (r.monthly_budget, r.is_overspending)
             for r in budgets.historic_budget_status(orders, states).collect()}
    assert found == {(1, 6): (D("100"), True), (1, 7): (D("200"), False), (2, 7): (None, False), (2, 8): (D("3"), True), (3, 8): (None, False)}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def persons(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Every pair compared, then linked through."""
    clean = {i: [(v or "").strip().lower() for v in values] for i, *values in rows}
    group = {i: i for i in clean}
    for a, b in combinations(sorted(clean), 2):
        d = [edits(x, y) for x, y in zip(clean[a], clean[b])]
        if clean[a][2] and clean[b][2] and d[2] <= 1 and sum(d) <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    return {i: (g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_people_with_several_ids(spark):
    """Misspelt names and emails, a chain of them, and an email that many people share."""
    shared_dir(spark)
    made = random.Random(4)
    rows = [(1, "Ann", "Lee", "ann@x.it"), (2, " ann", "LEE", "ANN@x.it "), (3, "Anne", "Lee", "an@x.it"), (4, "Anne", "Leah", "an@x.it"),
            (5, "Ann", "Lee", None), (6, "Ann", "Lee", " "), (7, "José", "Lee", "jo@x.it"), (8, "Jose", "Lee", "jo@x.it"), (9, None, "Ray", "b@x"), (10, "", "Ray", "b@y")]
    rows += [(100 + i, "".join(made.choices("abc", k=made.randint(1, 5))), "".join(made.choices("xy", k=made.randint(1, 4))),
              made.choice(["hot@x.it", "hot@x.it", "hut@x.it", "hot@xx.it"])) for i in range(150)]
    chain = "abcdefghijklmnop"
    rows += [(300 + i, chain[:i] + chain[i].upper() * 2 + "z" * (i + 1), "Chain", "c@x") for i in range(16)]
    found = people.duplicate_members(spark.createDataFrame(rows, "member_id long, first_name string, surname string, email string"))
    assert {r.member_id: (r.person_id, r.id_count) for r in found.collect()} == persons(rows)


def test_long_chains_are_one_group(spark):
    shared_dir(spark)
    places = list(range(60))
    random.Random(1).shuffle(places)
    links = list(zip(places, places[1:])) + [(100, 101), (101, 100), (7, 7)]
    found = people.connected(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(60)] + [(100, 100), (101, 100)]


@pytest.mark.parametrize("factor, order", [(1, 1), (100, -1)])
def test_planted_profiles_are_found(spark, factor, order):
    made, rows = random.Random(9), []
    for member in range(1000):
        expense = (100, 1000)[member % 2]
        for _ in range(3):
            spent = expense * made.uniform(0.95, 1.05)
            rows.append((member, D(f"{spent * factor:.2f}"), spent / (expense * (2, 0.5)[member // 2 % 2])))
    rows += [(2000, None, 0.5), (2001, D("5"), None)]
    table = spark.createDataFrame(rows[::order], "member_id long, total_expense decimal(18,2), spending_ratio double").repartition(5)
    found = {r.member_id: r.profile for r in profiles.spending_profiles(profiles.member_averages(table)).collect()}
    groups = [{found[m] for m in range(k, 1000, 4)} for k in range(4)]
    assert all(len(g) == 1 for g in groups) and set.union(*groups) == {1, 2, 3, 4}
    assert found[2000] is None and found[2001] is None


def test_profiles_of_few_or_equal_members(spark):
    schema = "member_id long, avg_expense double, avg_spending_ratio double"
    equal = spark.createDataFrame([(i, 5.0, 0.5) for i in range(3)] + [(9, 0.0, 0.0)], schema)
    found = {r.member_id: r.profile for r in profiles.spending_profiles(equal).collect()}
    assert found[0] == found[1] == found[2] != found[9]
    assert profiles.spending_profiles(equal.limit(0)).collect() == []


def test_unknown_cuisine_is_told_from_a_subtotal(spark):
    orders = spark.createDataFrame([("Rome", None, "A", 1, D("2")), ("Rome", "Grill", "B", 1, None), (None, None, "A", None, D("3"))],
                                   "restaurant_city string, restaurant_type string, restaurant_name string, member_id long, total_order decimal(18,2)")
    found = {(r.level, r.restaurant_city, r.restaurant_type): (r.total_orders, r.num_members, r.total_revenue)
             for r in subtotals.revenue_subtotals(orders).collect() if r.level != "restaurant"}
    assert found == {
        ("all", None, None): (3, 1, D("5")), ("city", "Rome", None): (2, 1, D("2")), ("city", None, None): (1, 0, D("3")),
        ("cuisine", None, None): (2, 1, D("5")), ("cuisine", None, "Grill"): (1, 1, None),
        ("city_cuisine", "Rome", None): (1, 1, D("2")), ("city_cuisine", "Rome", "Grill"): (1, 1, None), ("city_cuisine", None, None): (1, 0, D("3"))}
