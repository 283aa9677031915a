"""Hot employee-days are looked for once per stored table."""

from datetime import date

from breakwatch.operators import ordered
from breakwatch.operators.break_repair import break_repair_plan
from breakwatch.operators.cards import merge_overlapping_sessions
from breakwatch.operators.sessions import session_profile
from breakwatch.sources import tables
from tests.conftest import data_dir, day_sessions, make_cards, make_rules


def test_scans_of_one_table_share_one_lookup(spark, monkeypatch):
    plans = []
    find = ordered._find_hot_groups

    def counted(groups, hot_rows):
        plans.append(groups._jdf.queryExecution().optimizedPlan().toString())
        return find(groups, hot_rows)

    monkeypatch.setattr(ordered, "_find_hot_groups", counted)
    monkeypatch.setattr(ordered, "_HOT_LISTS", type(ordered._HOT_LISTS)())
    folder = data_dir("sf0.001")
    session_profile(tables.time_cards(spark, folder))
    merge_overlapping_sessions(tables.time_cards(spark, folder))
    break_repair_plan(tables.time_cards(spark, folder), tables.break_rules(spark, folder))
    assert len(plans) == 1
    assert not any(step in plans[0] for step in ("Window", "Join", "Aggregate"))


def test_split_days_get_the_same_plans(spark):
    day = day_sessions(date(2024, 3, 4), [("05:00", "09:00"), ("09:05", "12:00"), ("11:00", "13:00"), ("13:10", "23:00")])
    cards, rules = make_cards(spark, day), make_rules(spark)
    whole, split = (break_repair_plan(cards, rules, hot_rows=n).collect() for n in (None, 2))
    assert whole == split and whole[0].violations > 0
