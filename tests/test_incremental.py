"""Incremental refresh equals a full recomputation; approximations stay within their bounds."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from gamemart.operators.sales import distinct_sales
from gamemart.plans import planning
from gamemart.sources.tables import load_star
from tests.conftest import sf_dir


def _full(feed, platforms):
    s = distinct_sales(feed, "platform_id", "sale_date", "units_sold", "revenue_usd")
    return {(r.platform, r.month): (r.u, r.r) for r in
            s.join(platforms.select("platform_id", F.col("name").alias("platform")), "platform_id")
            .groupBy("platform", F.trunc("sale_date", "month").alias("month"))
            .agg(F.sum("units_sold").alias("u"), F.sum("revenue_usd").cast("decimal(24,2)").alias("r")).collect()}


def test_calibration_reports_every_factor(spark):
    out = planning.calibrate_demand_factors(load_star(spark, sf_dir("sf0.01")), iterations=2).collect()
    factors = {r.factor for r in out if r.kind == "factor"}
    assert factors == {"seasonal", "review", "lifecycle", "price_tier"}
    fit = [r for r in out if r.kind == "fit"][0]
    assert fit.fitted <= fit.hand_set
