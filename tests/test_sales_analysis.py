"""Forecasts, revenue drivers, discounts and the catalogue index, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gamemart.plans import catalogue_index, forecast, sales_drivers
from gamemart.plans.fact_reports import accepted_sales
from gamemart.plans.planning import SEASONAL_FACTORS
from gamemart.sources.tables import load_star, stage_table
from tests.conftest import sf_dir
from tests.edge import edge_tables


@pytest.fixture(scope="module")
def accepted(spark):
    return stage_table(accepted_sales(load_star(spark, sf_dir("odd"))), "accepted_for_tests")


@pytest.fixture(scope="module")
def sales(accepted):
    return accepted.select("game_id", "platform_id", "sale_date", "units_sold", "revenue_usd").collect()


def cents(x: Fraction) -> Decimal:
    """Rounded to 2 places, halves away from zero."""
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_forecast_equals_a_loop_over_months(accepted, sales):
    sold = defaultdict(lambda: defaultdict(int))
    for r in sales:
        sold[r["game_id"]][r["sale_date"].year * 12 + r["sale_date"].month - 1] += r["units_sold"]
    season = lambda m: float(SEASONAL_FACTORS.get(m % 12 + 1, 1))
    last, want = 2025 * 12 + 5, {}
    for game, months in sold.items():
        level = None
        for m in range(min(months), last + 1):
            x = months.get(m, 0) / season(m)
            level = x if level is None else 0.3 * x + 0.7 * level
        if level is not None:
            want |= {(game, dt.date(m // 12, m % 12 + 1, 1)): (level * season(m), months.get(m, 0)) for m in range(last + 1, last + 7)}
    got = forecast.demand_forecast(accepted)
    rows = {(r["game_id"], r["month"]): (r["forecast_units"], r["actual_units"]) for r in got.collect()}
    assert rows.keys() == want.keys()
    assert all(rows[k][0] == pytest.approx(want[k][0]) and rows[k][1] == want[k][1] for k in want)
    errors = {r["month"]: r for r in forecast.forecast_errors(got).collect()}
    july = [v for (_, m), v in want.items() if m == dt.date(2025, 7, 1)]
    assert len(errors) == 6 and errors[dt.date(2025, 7, 1)]["mean_absolute_error"] == pytest.approx(sum(abs(a - b) for a, b in july) / len(july))


def test_later_sales_change_only_the_actual_units(accepted):
    early = forecast.demand_forecast(accepted.where("sale_date < '2025-07-01'"))
    both = early.withColumnRenamed("forecast_units", "f").drop("actual_units").join(forecast.demand_forecast(accepted), ["game_id", "month"], "full")
    assert both.where("not (f <=> forecast_units)").count() == 0 and early.agg(F.sum("actual_units")).first()[0] == 0


def test_growth_drivers_equal_exact_fractions(accepted, sales):
    units, revenue = defaultdict(int), defaultdict(Fraction)
    for r in sales:
        key = r["platform_id"], r["sale_date"].year, r["game_id"]
        units[key] += r["units_sold"]
        revenue[key] += Fraction(r["revenue_usd"])
    want = {}
    for year in (2024, 2025):
        for platform, game in {(p, g) for p, y, g in units if y in (year, year - 1)}:
            now, before = (platform, year, game), (platform, year - 1, game)
            u, u0, r, r0 = units.get(now, 0), units.get(before, 0), revenue.get(now, Fraction()), revenue.get(before, Fraction())
            row = want.setdefault((platform, year), [Fraction()] * 6)
            stayed = u > 0 and u0 > 0
            effects = [(u - u0) * r0 / u0, r - u * r0 / u0, 0, 0] if stayed else [0, 0, r, -r0]
            want[platform, year] = [a + b for a, b in zip(row, [r0, r, *effects])]
    got = {(r["platform_id"], r["year"]): tuple(r)[2:] for r in sales_drivers.revenue_growth_drivers(accepted).collect()}
    assert got == {k: tuple(map(cents, v)) for k, v in want.items()}


def test_discounts_equal_plain_python(spark):
    db = edge_tables(spark)
    rng = random.Random(3)
    price = {1: Decimal("10.00"), 2: Decimal("20.00"), 4: Decimal("5.00")}
    rows = []
    for i in range(600):
        game, units = rng.choice([1, 1, 1, 2, 3, 4]), rng.randint(0, 9)
        share = rng.choice(["1", "0.9", "0.505", "1.005", "1.1"]) if game != 4 else "0.5"  # game 4 never sells at full price
        rows.append((i, game, units, (units * price.get(game, Decimal(3)) * Decimal(share)).quantize(Decimal("0.01"), ROUND_HALF_UP)))
    groups = defaultdict(list)
    for _, game, units, paid in rows:
        if units and game in (1, 2):
            off = 100 * (1 - Fraction(paid) / (units * Fraction(price[game])))
            groups[int((Decimal(off.numerator) / Decimal(off.denominator)).quantize(Decimal(1), ROUND_HALF_UP))].append((game, units, paid))
    mean = {g: Fraction(sum(u for x, u, _ in groups[0] if x == g), sum(x == g for x, _, _ in groups[0])) for g in (1, 2)}
    want = {p: (len(v), sum(u for _, u, _ in v), sum(r for *_, r in v), sum(u * price[g] - r for g, u, r in v), float(sum(u for _, u, _ in v) / sum(mean[g] for g, _, _ in v))) for p, v in groups.items()}
    sales = spark.createDataFrame(rows, "sale_id bigint, game_id bigint, units_sold int, revenue_usd decimal(12,2)")
    got = {r["discount_pct"]: tuple(r)[1:] for r in sales_drivers.discount_effect(sales, db.games).collect()}
    assert got.keys() == want.keys() and got[0][-1] == 1
    assert all(got[p][:4] == want[p][:4] and got[p][4] == pytest.approx(want[p][4]) for p in want)


def test_index_follows_the_language(spark):
    db = edge_tables(spark)
    titles = ["RPG", "Racing", "Ember", "Éclat", " Echo ", "echo", "Zoo", "árvore", "Ana", "Echo"]
    games = spark.createDataFrame([(i, t) for i, t in enumerate(titles, 1)], "game_id bigint, title string")
    out = catalogue_index.catalogue_index(db.with_tables(games=games)).orderBy("position").collect()
    assert [r["title"] for r in out] == ["Ana", "árvore", "echo", "Echo", "Echo", "Éclat", "Ember", "Racing", "RPG", "Zoo"]
    assert [r["position"] for r in out] == [*range(1, 11)] and [r["game_id"] for r in out][3:5] == [5, 10]
    genres = {r["game_id"]: r["genres"] for r in out}
    assert genres[1] == "Indie, Racing, RPG" and genres[3] is None
    binary = catalogue_index.catalogue_index(db.with_tables(games=games), "UTF8_BINARY").collect()
    assert {r["game_id"]: r["genres"] for r in binary}[1] == "Indie, RPG, Racing"
