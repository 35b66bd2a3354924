"""Demand planning against hand-checked cases and a plain-Python reading of the draw and split rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from decimal import Decimal as D
from fractions import Fraction

from gamemart import schemas
from gamemart.plans import planning
from gamemart.sources.tables import read_table
from tests.conftest import sf_dir


def _games(spark, rows):
    created = dt.datetime(2022, 1, 1)
    return spark.createDataFrame(
        [(gid, None, "T", None, None, rel, price, review, None, created) for gid, rel, price, review in rows],
        schemas.INPUT_SCHEMAS["games"])


def test_baseline_examples(spark):
    games = _games(spark, [(1, dt.date(2023, 11, 30), D("59.99"), D("92.00")), (2, None, None, None)])
    got = {(r.game_id, r.month): r.units for r in planning.baseline_demand(games).collect()}
    assert (1, dt.date(2023, 10, 1)) not in got
    assert [got[(1, dt.date(2023, 11, 1))], got[(1, dt.date(2023, 12, 1))], got[(1, dt.date(2024, 1, 1))],
            got[(1, dt.date(2024, 2, 1))]] == [10080, 6912, 4320, 2400]
    assert got[(2, dt.date(2024, 3, 1))] == 2800
    assert planning.month_spine(games, dt.date(2024, 5, 1), dt.date(2024, 4, 1)).count() == 0
    assert planning.month_spine(games).count() == 72


def test_factor_thresholds_both_sides(spark):
    rows = [(i, dt.date(2023, 1, 15), D(p), D(r)) for i, (p, r) in enumerate(
        [("0.00", "90.00"), ("14.99", "89.99"), ("15.00", "80.00"), ("29.99", "79.99"), ("30.00", "70.00"),
         ("49.99", "69.99"), ("50.00", "60.00"), ("-1.00", "59.99")], start=1)]
    f = {r.game_id: r for r in planning.demand_factors(_games(spark, rows), dt.date(2023, 1, 1), dt.date(2023, 1, 1)).collect()}
    assert [f[i].base_units for i in range(1, 9)] == [8000, 6000, 4000, 4000, 2500, 2500, 1500, 8000]
    assert [f[i].review_factor for i in range(1, 9)] == [D(x) for x in
                                                         ("1.60", "1.30", "1.30", "1.00", "1.00", "0.70", "0.70", "0.40")]
    life = planning.demand_factors(_games(spark, [(1, dt.date(2023, 3, 31), None, None)]), dt.date(2023, 1, 1),
                                   dt.date(2025, 1, 1)).collect()
    by_month = {r.month: r.lifecycle_factor for r in life}
    assert by_month[dt.date(2023, 2, 1)] == D("0.00") and by_month[dt.date(2023, 3, 1)] == D("3.00")
    assert by_month[dt.date(2023, 5, 1)] == D("1.80") and by_month[dt.date(2023, 6, 1)] == D("1.00")
    assert by_month[dt.date(2023, 9, 1)] == D("1.00") and by_month[dt.date(2023, 10, 1)] == D("0.50")
    assert by_month[dt.date(2024, 9, 1)] == D("0.50") and by_month[dt.date(2024, 10, 1)] == D("0.25")
    season = {r.month.month: r.seasonal_factor for r in life if r.month.year == 2024}
    assert (season[5], season[6], season[7], season[11], season[12]) == (D("1.00"), D("1.25"), D("1.30"), D("1.40"), D("1.60"))


def test_weights_and_splits(spark):
    base = sf_dir("sf0.01")
    platforms, countries = read_table(spark, base, "platforms"), read_table(spark, base, "countries")
    shares = {(r.dimension, r.member_id): r.share for r in planning.normalize_weights(platforms, countries).collect()}
    assert abs(sum(v for (d, _), v in shares.items() if d == "platform") - 1) < 1e-12
    assert all(abs(v - 1 / 18) < 1e-12 for (d, _), v in shares.items() if d == "country")
    two = platforms.where("platform_id in (1, 4)")
    tiny = {r.member_id: r.share for r in planning.normalize_weights(two, countries, {1: 0.00000001, 4: 1}).collect() if r.dimension == "platform"}
    assert abs(tiny[1] - 1e-8 / (1 + 1e-8)) < 1e-20
    totals = spark.createDataFrame([(1, dt.date(2024, 1, 1), 100), (2, dt.date(2024, 1, 1), 1)], "game_id bigint, month date, units bigint")
    one_country = countries.where("country_id = 1")
    got = {(r.game_id, r.platform_id): r.units for r in planning.allocate_units(totals, two, one_country).collect()}
    assert got[(1, 1)] == 69 and got[(1, 4)] == 30 and got[(2, 1)] == 1 and got[(2, 4)] == 1


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_units_are_split_where_their_game_is(spark, capsys):
    base = sf_dir("sf0.01")
    dims = read_table(spark, base, "platforms"), read_table(spark, base, "countries")
    split = planning.allocate_units(planning.baseline_demand(read_table(spark, base, "games")), *dims)
    plan = _plan(split, capsys)
    # the planned rows move once, before they multiply, and are never copied to every task
    assert plan.count("hashpartitioning(game_id") == 1 and "windowspecdefinition(game_id" not in plan and "Join [game_id" not in plan
    huge = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10 ** 16)], "game_id bigint, month date, units bigint")
    got = {r.platform_id: r.units for r in planning.allocate_units(huge, dims[0].where("platform_id in (1, 4)"), dims[1].where("country_id = 1")).collect()}
    assert got == {1: 10 ** 16 * 45 // 65, 4: 10 ** 16 * 20 // 65}


def test_prices_come_to_the_planned_rows(spark, capsys):
    base = sf_dir("sf0.01")
    games = read_table(spark, base, "games")
    split = planning.allocate_units(planning.baseline_demand(games), read_table(spark, base, "platforms"), read_table(spark, base, "countries"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a catalogue too large to copy
    try:
        plan = _plan(planning.price_allocations(split, games), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin [game_id" in plan and "Sort [game_id" not in plan and plan.count("hashpartitioning(game_id") == 2


def _h(text):
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def test_weighted_draw_matches_rule(spark):
    base = sf_dir("sf0.01")
    games = read_table(spark, base, "games")
    platforms = read_table(spark, base, "platforms")
    baseline = planning.baseline_demand(games).where("month = date'2024-06-01'")
    got = {}
    for r in planning.platform_draw(baseline, platforms).collect():
        got.setdefault(r.game_id, []).append((r.draw_rank, r.platform_id))
    weights = {r.platform_id: Fraction(str(planning.DEFAULT_PLATFORM_WEIGHTS[r.platform_id])) for r in platforms.collect()}
    total = sum(weights.values())
    for r in baseline.collect():
        prefix = f"42|{r.game_id}|{r.month.isoformat()}"
        k = 2 + _h(prefix + "|k") % 3
        keys = sorted((-math.log((_h(f"{prefix}|{p}") + 0.5) / 2 ** 32) / float(w / total), p) for p, w in weights.items())
        assert sorted(got[r.game_id]) == [(i + 1, p) for i, (_, p) in enumerate(keys[:k])]


def test_draws_sort_no_planned_rows(spark, capsys):
    base = sf_dir("sf0.01")
    chosen = planning.platform_draw(planning.baseline_demand(read_table(spark, base, "games")), read_table(spark, base, "platforms"))
    plan = _plan(planning.country_draw(chosen, read_table(spark, base, "countries")), capsys)
    assert "windowspecdefinition(game_id" not in plan and "Sort [game_id" not in plan


def test_plan_build_and_prices(spark):
    import tempfile
    base = sf_dir("sf0.01")
    games = read_table(spark, base, "games")
    plan = planning.build_demand_plan(games, read_table(spark, base, "platforms"), read_table(spark, base, "countries"),
                                      tempfile.mkdtemp(prefix="gamemart-plan-") + "/p")
    rows = plan.where("month = date'2024-06-01'").collect()
    per_group = {}
    for r in rows:
        per_group.setdefault((r.game_id, r.platform_id), set()).add(r.country_id)
    assert all(3 <= len(c) <= 6 for c in per_group.values())
    prices = {r.game_id: r.base_price_usd for r in games.collect()}
    assert all(r.revenue_usd == (r.units * (prices[r.game_id] or 0)) for r in rows)
