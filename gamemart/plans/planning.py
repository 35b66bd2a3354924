"""Demand planning: rule-based baseline units per game and month, weighted choice of platforms and
countries, nested unit splits and prices.

All arithmetic that decides units is exact: factors are decimals, weights are turned into
integers over a common denominator, and splits use integral division. Random draws are
repeatable: each uniform comes from the MD5 of a text key, so a draw depends only on the seed
and the keys, never on partitioning. Work is per (game, month) with the fixed platform and
country dimensions broadcast, so it spreads with the catalogue.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamemart.operators.sales import distinct_sales, month_start
from gamemart.session import work_folder
from gamemart.sources.tables import StarTables, load_star, read_table

PLAN_START = dt.date(2023, 1, 1)
PLAN_END = dt.date(2025, 12, 1)

# Seasonal demand multipliers by calendar month; other months are 1.00.
SEASONAL_FACTORS = {6: "1.25", 7: "1.30", 11: "1.40", 12: "1.60"}
# Review-score multipliers: (minimum positive review percentage, factor), checked in order;
# below the last threshold 0.40, and 0.70 when there is no score.
REVIEW_FACTORS = [(90, "1.60"), (80, "1.30"), (70, "1.00"), (60, "0.70")]
REVIEW_BELOW, REVIEW_MISSING = "0.40", "0.70"
# Lifecycle multipliers by whole calendar months since release: (maximum months, factor), checked
# in order after "before release" (0.00) and "release month" (3.00); 0.25 afterwards, 0.50 without a date.
LIFECYCLE_FACTORS = [(2, "1.80"), (6, "1.00"), (18, "0.50")]
LIFECYCLE_LATER, LIFECYCLE_MISSING, LIFECYCLE_LAUNCH = "0.25", "0.50", "3.00"
# Base monthly units by list price: (price below, units), checked in order; free or unpriced
# games 8000, anything dearer 1500.
PRICE_TIER_UNITS = [(15, 6000), (30, 4000), (50, 2500)]
FREE_UNITS, TOP_TIER_UNITS = 8000, 1500

# Default platform weights by platform id; countries have none (equal shares).
DEFAULT_PLATFORM_WEIGHTS = {1: 0.45, 2: 0.10, 3: 0.03, 4: 0.20, 5: 0.14, 6: 0.08}
DEFAULT_SEED = 42
FACTOR = "decimal(3,2)"


def _dec(v: str) -> Column:
    return F.lit(Decimal(v)).cast(FACTOR)


def month_spine(games: DataFrame, start: dt.date = PLAN_START, end: dt.date = PLAN_END) -> DataFrame:
    """One row per games row and month start from `start` to `end` inclusive; empty when start > end."""
    first, last = start.replace(day=1), end.replace(day=1)
    if first > last:
        return games.select("game_id", F.lit(None).cast("date").alias("month")).limit(0)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    return games.select("game_id", F.explode(months).alias("month"))


def seasonal_factor(month: Column) -> Column:
    m = F.month(month)
    expr = None
    for number, value in SEASONAL_FACTORS.items():
        expr = (F.when(m == number, _dec(value)) if expr is None else expr.when(m == number, _dec(value)))
    return expr.otherwise(_dec("1.00"))


def review_factor(pct: Column) -> Column:
    expr = F.when(pct.isNull(), _dec(REVIEW_MISSING))
    for threshold, value in REVIEW_FACTORS:
        expr = expr.when(pct >= threshold, _dec(value))
    return expr.otherwise(_dec(REVIEW_BELOW))


def months_since(release: Column, month: Column) -> Column:
    """Whole calendar months from the release month to `month` (not fractional months_between)."""
    return (F.year(month) - F.year(release)) * 12 + (F.month(month) - F.month(release))


def lifecycle_factor(release: Column, month: Column) -> Column:
    m = months_since(release, month)
    expr = F.when(release.isNull(), _dec(LIFECYCLE_MISSING)).when(m < 0, _dec("0.00")).when(m == 0, _dec(LIFECYCLE_LAUNCH))
    for limit, value in LIFECYCLE_FACTORS:
        expr = expr.when(m <= limit, _dec(value))
    return expr.otherwise(_dec(LIFECYCLE_LATER))


def price_tier_units(price: Column) -> Column:
    expr = F.when(price.isNull() | (price <= 0), F.lit(FREE_UNITS))
    for below, units in PRICE_TIER_UNITS:
        expr = expr.when(price < below, F.lit(units))
    return expr.otherwise(F.lit(TOP_TIER_UNITS)).cast("int")


def demand_factors(games: DataFrame, start: dt.date = PLAN_START, end: dt.date = PLAN_END) -> DataFrame:
    """The four rule-based factors for every month_spine row."""
    first, last = start.replace(day=1), end.replace(day=1)
    g = games.select("game_id", "release_date", "base_price_usd", "positive_review_pct")
    if first > last:
        g = g.limit(0)
        last = first
    rows = g.withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))))
    return rows.select(
        "game_id", "month",
        seasonal_factor(F.col("month")).alias("seasonal_factor"),
        review_factor(F.col("positive_review_pct")).alias("review_factor"),
        lifecycle_factor(F.col("release_date"), F.col("month")).alias("lifecycle_factor"),
        price_tier_units(F.col("base_price_usd")).alias("base_units"),
    )


def baseline_demand(games: DataFrame, start: dt.date = PLAN_START, end: dt.date = PLAN_END) -> DataFrame:
    """floor(base_units x lifecycle x review x season), exact in decimal; only months with units > 0."""
    f = demand_factors(games, start, end)
    product = (F.col("base_units").cast("decimal(10,0)") * F.col("lifecycle_factor") * F.col("review_factor")
               * F.col("seasonal_factor"))
    return f.select("game_id", "month", F.floor(product).cast("bigint").alias("units")).where(F.col("units") > 0)


# ---------------------------------------------------------------- weights and draws

WEIGHT_SCALE = 10 ** 10


def member_weights(dim: DataFrame, id_col: str, weights: dict[int, float] | None) -> DataFrame:
    """Per member: its weight as an exact integer over a common denominator (`w`) and its share.

    A member without a weight gets 1/n, n being the dimension's row count. Scaling every weight
    by n x 10^10 makes all of them integers for weights given with up to ten decimals.
    """
    spark = dim.sparkSession
    n = dim.agg(F.count(F.lit(1)).alias("_n"))
    given = spark.createDataFrame(
        [(int(k), Decimal(str(v))) for k, v in (weights or {}).items()], f"{id_col} bigint, _weight decimal(20,10)"
    )
    members = dim.select(id_col).join(F.broadcast(given), id_col, "left").crossJoin(F.broadcast(n))
    scaled = F.when(
        F.col("_weight").isNull(), F.lit(WEIGHT_SCALE).cast("decimal(38,0)")
    ).otherwise(((F.col("_weight") * F.lit(WEIGHT_SCALE)).cast("decimal(27,0)") * F.col("_n").cast("decimal(10,0)")).cast("decimal(38,0)"))
    w = members.select(id_col, scaled.alias("w"))
    # Bounded by the dimension: the unpartitioned total runs over its few members.
    total = F.sum("w").over(Window.partitionBy()).cast("double")
    return w.withColumn("share", F.col("w").cast("double") / total)


def normalize_weights(platforms: DataFrame, countries: DataFrame,
                      platform_weights: dict[int, float] | None = None,
                      country_weights: dict[int, float] | None = None) -> DataFrame:
    """Shares summing to one per dimension ('platform', 'country'); members without a weight get 1/n."""
    pw = DEFAULT_PLATFORM_WEIGHTS if platform_weights is None else platform_weights
    p = member_weights(platforms, "platform_id", pw).select(
        F.lit("platform").alias("dimension"), F.col("platform_id").alias("member_id"), "share")
    c = member_weights(countries, "country_id", country_weights).select(
        F.lit("country").alias("dimension"), F.col("country_id").alias("member_id"), "share")
    return p.unionByName(c)


def md5_int(text: Column) -> Column:
    """Integer value of the first 8 hex digits of the MD5 of the UTF-8 text."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_uniform(text: Column) -> Column:
    """(h + 0.5) / 2^32: a uniform in (0, 1) derived from the text."""
    return (md5_int(text) + F.lit(0.5)) / F.lit(float(2 ** 32))


def _key(seed: int, *parts: Column | str) -> Column:
    cols = [F.lit(str(seed))] + [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat_ws("|", *cols)


def weighted_member_sample(baseline: DataFrame, members: DataFrame, member_col: str, group: list[str],
                           k: Column, seed: int = DEFAULT_SEED, key_parts: list[Column] | None = None) -> DataFrame:
    """Choose k members per group by weight (Efraimidis-Spirakis keys -ln(u) / share), repeatably.

    `members` is a small fixed dimension with `member_col` and `share`; `baseline` has one row per group. Each row
    gets all members as an array and draws from it, so no rows are shuffled or sorted.
    Returns the group columns, the member and `draw_rank` 1..k (ascending key, ties by id).
    """
    parts = key_parts or [F.col(c) if c != "month" else F.date_format("month", "yyyy-MM-dd") for c in group]
    offered = members.agg(F.collect_list(F.struct(member_col, "share")).alias("_members"))
    rows = baseline.select(*group, k.cast("int").alias("_k"), *[p.alias(f"_p{i}") for i, p in enumerate(parts)]).crossJoin(F.broadcast(offered))
    part_cols = [F.col(f"_p{i}") for i in range(len(parts))]

    def keyed(m: Column) -> Column:
        return F.struct((-F.log(md5_uniform(_key(seed, *part_cols, m[member_col]))) / m["share"]).alias("key"), m[member_col].alias("id"))

    drawn = F.slice(F.sort_array(F.transform("_members", keyed)), 1, F.col("_k"))
    return rows.select(*group, F.posexplode(drawn).alias("_before", "_drawn")).select(
        *group, F.col("_drawn.id").alias(member_col), (F.col("_before") + 1).alias("draw_rank"))


def platform_draw(baseline: DataFrame, platforms: DataFrame, seed: int = DEFAULT_SEED,
                  weights: dict[int, float] | None = None) -> DataFrame:
    """2 to 4 platforms per (game, month), chosen by platform weight."""
    shares = member_weights(platforms, "platform_id", DEFAULT_PLATFORM_WEIGHTS if weights is None else weights)
    month_text = F.date_format("month", "yyyy-MM-dd")
    k = F.lit(2) + F.pmod(md5_int(_key(seed, F.col("game_id"), month_text, "k")), F.lit(3))
    return weighted_member_sample(_by_game(baseline), shares, "platform_id", ["game_id", "month"], k, seed,
                                  [F.col("game_id"), month_text])


def country_draw(chosen_platforms: DataFrame, countries: DataFrame, seed: int = DEFAULT_SEED,
                 weights: dict[int, float] | None = None) -> DataFrame:
    """3 to 6 countries per chosen (game, month, platform), chosen by country weight."""
    shares = member_weights(countries, "country_id", weights)
    month_text = F.date_format("month", "yyyy-MM-dd")
    k = F.lit(3) + F.pmod(md5_int(_key(seed, F.col("game_id"), month_text, F.col("platform_id"), "k")), F.lit(4))
    return weighted_member_sample(chosen_platforms, shares, "country_id", ["game_id", "month", "platform_id"], k, seed,
                                  [F.col("game_id"), month_text, F.col("platform_id")])


# ---------------------------------------------------------------- splits and prices

def _split(totals: DataFrame, total_col: str, members: DataFrame | None, weights: DataFrame, group: list[str],
           member_col: str, out_col: str) -> DataFrame:
    """max(1, floor(total x w_m / sum of w over the group's members)), in exact integer arithmetic.

    Without `members` every group has all of `weights`, whose sum is then the same for each row, so
    no row has to meet the others of its group.
    """
    w = weights.select(member_col, "w").where(F.col(member_col).isNotNull())
    if members is None:
        joined = totals.crossJoin(F.broadcast(w.withColumn("_sum_w", F.sum("w").over(Window.partitionBy()))))
    else:
        m = members.join(F.broadcast(w), member_col).withColumn("_sum_w", F.sum("w").over(Window.partitionBy(*group)))
        # Both sides grow with the catalogue, though their files look small: never copy one to every task.
        joined = totals.join(m.hint("merge"), group)
    # whole numbers of 64 bits are several times faster; products that don't fit them take the wider type
    part = F.expr(f"coalesce(try_multiply({total_col}, try_cast(w as bigint)) div try_cast(_sum_w as bigint), (cast({total_col} as decimal(38,0)) * w) div _sum_w)")
    return joined.withColumn(out_col, F.greatest(F.lit(1), part).cast("bigint")).drop("w", "_sum_w")


def _by_game(rows: DataFrame) -> DataFrame:
    """`rows` spread over all tasks by game, as a small file of games becomes very many planned rows."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), "game_id")


def allocate_units(baseline: DataFrame, platforms: DataFrame, countries: DataFrame,
                   platform_members: DataFrame | None = None, country_members: DataFrame | None = None,
                   platform_weights: dict[int, float] | None = None,
                   country_weights: dict[int, float] | None = None) -> DataFrame:
    """Split each game-month's units over its platforms, then each platform's over its countries.

    Members default to every platform and every country (fixed dimensions, broadcast).
    """
    pw = member_weights(platforms, "platform_id", DEFAULT_PLATFORM_WEIGHTS if platform_weights is None else platform_weights)
    cw = member_weights(countries, "country_id", country_weights)
    group = ["game_id", "month"]
    if platform_members is not None:
        platform_members = platform_members.select(*group, "platform_id")
    if country_members is not None:
        country_members = country_members.select(*group, "platform_id", "country_id")
    per_platform = _split(_by_game(baseline), "units", platform_members, pw, group, "platform_id", "platform_units")
    per_country = _split(per_platform, "platform_units", country_members, cw, [*group, "platform_id"], "country_id", "country_units")
    return per_country.select(*group, "platform_id", "country_id", F.col("country_units").alias("units"))


def price_allocations(allocations: DataFrame, games: DataFrame) -> DataFrame:
    """units x list price to the cent; 0.00 for free or unpriced games."""
    prices = games.select("game_id", "base_price_usd").dropDuplicates(["game_id"])
    revenue = F.coalesce(F.col("units").cast("decimal(20,0)") * F.col("base_price_usd"), F.lit(0)).cast("decimal(14,2)")
    # `allocate_units` leaves its rows spread by game, so only the prices move, and its many rows need no sort.
    return allocations.join(prices.hint("shuffle_hash"), "game_id", "left").select(
        "game_id", "month", "platform_id", "country_id", "units", revenue.alias("revenue_usd"))


def build_demand_plan(games: DataFrame, platforms: DataFrame, countries: DataFrame, out: str,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Baseline, weighted choice of platforms and countries, nested splits and prices, written
    partitioned by month to `out`; returns the written plan."""
    spark = games.sparkSession
    baseline = baseline_demand(games)
    baseline.write.mode("overwrite").parquet(f"{out}/_baseline")
    baseline = spark.read.parquet(f"{out}/_baseline")
    chosen_platforms = platform_draw(baseline, platforms, seed)
    chosen_countries = country_draw(chosen_platforms, countries, seed)
    allocations = allocate_units(baseline, platforms, countries, chosen_platforms, chosen_countries)
    plan = price_allocations(allocations, games)
    plan.write.mode("overwrite").partitionBy("month").parquet(f"{out}/plan")
    return spark.read.parquet(f"{out}/plan").select("game_id", "month", "platform_id", "country_id", "units", "revenue_usd")


def plan_vs_actual(db: StarTables, start: dt.date = PLAN_START, end: dt.date = PLAN_END) -> DataFrame:
    """Planned baseline units against units sold per catalogue game and month in the window."""
    games = db.games.dropDuplicates(["game_id"])
    planned = baseline_demand(games, start, end).select("game_id", "month", F.col("units").alias("planned_units"))
    last_day = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    s = distinct_sales(db.sales, "game_id", "sale_date", "units_sold").where(
        F.col("sale_date").between(F.lit(start.replace(day=1)), F.lit(last_day))
    )
    actual = (
        s.join(games.select("game_id"), "game_id", "left_semi")
        .groupBy("game_id", month_start("sale_date").alias("month"))
        .agg(F.sum(F.col("units_sold").cast("bigint")).alias("actual_units"))
    )
    joined = planned.join(actual, ["game_id", "month"], "full")
    return joined.select(
        "game_id", "month",
        F.coalesce("planned_units", F.lit(0)).alias("planned_units"),
        F.coalesce("actual_units", F.lit(0)).alias("actual_units"),
        (F.coalesce("actual_units", F.lit(0)) - F.coalesce("planned_units", F.lit(0))).alias("gap"),
    )


# ---------------------------------------------------------------- runners

def _games(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "games")


def run_month_spine(spark: SparkSession, base: str) -> DataFrame:
    return month_spine(_games(spark, base))


def run_demand_factors(spark: SparkSession, base: str) -> DataFrame:
    return demand_factors(_games(spark, base))


def run_baseline_demand(spark: SparkSession, base: str) -> DataFrame:
    return baseline_demand(_games(spark, base))


def run_normalize_weights(spark: SparkSession, base: str) -> DataFrame:
    return normalize_weights(read_table(spark, base, "platforms"), read_table(spark, base, "countries"))


def run_weighted_member_sample(spark: SparkSession, base: str) -> DataFrame:
    return platform_draw(baseline_demand(_games(spark, base)), read_table(spark, base, "platforms"))


def run_allocate_units(spark: SparkSession, base: str) -> DataFrame:
    return allocate_units(baseline_demand(_games(spark, base)), read_table(spark, base, "platforms"),
                          read_table(spark, base, "countries"))


def run_price_allocations(spark: SparkSession, base: str) -> DataFrame:
    games = _games(spark, base)
    alloc = allocate_units(baseline_demand(games), read_table(spark, base, "platforms"), read_table(spark, base, "countries"))
    return price_allocations(alloc, games)


def run_demand_plan_build(spark: SparkSession, base: str) -> DataFrame:
    return build_demand_plan(_games(spark, base), read_table(spark, base, "platforms"),
                             read_table(spark, base, "countries"), work_folder(spark, "demand_plan"))


def run_plan_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    return plan_vs_actual(load_star(spark, base))


# ---------------------------------------------------------------- calibration

FACTOR_LEVELS = {
    "seasonal": lambda: F.month("month").cast("string"),
    "review": lambda: F.when(F.col("positive_review_pct").isNull(), "none")
    .when(F.col("positive_review_pct") >= 90, ">=90").when(F.col("positive_review_pct") >= 80, "80-89")
    .when(F.col("positive_review_pct") >= 70, "70-79").when(F.col("positive_review_pct") >= 60, "60-69").otherwise("<60"),
    "lifecycle": lambda: F.when(F.col("release_date").isNull(), "none")
    .when(months_since(F.col("release_date"), F.col("month")) == 0, "0")
    .when(months_since(F.col("release_date"), F.col("month")) <= 2, "1-2")
    .when(months_since(F.col("release_date"), F.col("month")) <= 6, "3-6")
    .when(months_since(F.col("release_date"), F.col("month")) <= 18, "7-18").otherwise(">18"),
    "price_tier": lambda: F.col("base_units").cast("string"),
}
HAND_SET_COLUMN = {"seasonal": "seasonal_factor", "review": "review_factor", "lifecycle": "lifecycle_factor",
                   "price_tier": "base_units"}


def calibrate_demand_factors(db: StarTables, iterations: int = 6, start: dt.date = PLAN_START,
                             end: dt.date = PLAN_END) -> DataFrame:
    """Fit the four factor tables to observed monthly units and compare with the hand-set ones.

    Observed units per catalogue game and month (each sale once) are fitted with a multiplicative
    model units = tier x lifecycle x review x season by iterative proportional fitting: each
    pass sets every level of one factor to observed / predicted-without-that-factor over its
    rows. Each pass is a group-by over the (game, month) table with the small level tables
    broadcast back. Months before release are left out; months without sales count as zero units and
    net returns lower the sum, so slow levels get low factors. Fitted season, review and lifecycle
    factors are rescaled to the hand-set level of the largest group, the scale moving into the
    price tier. Returns `kind` 'factor' rows (factor, level, hand_set, fitted, rows) and 'fit'
    rows with the root mean squared log error of each model over the game-months with sales.
    """
    games = db.games.dropDuplicates(["game_id"])
    factors = demand_factors(games, start, end).join(
        games.select("game_id", "positive_review_pct", "release_date"), "game_id")
    last_day = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    actual = (
        distinct_sales(db.sales, "game_id", "sale_date", "units_sold")
        .where(F.col("sale_date").between(F.lit(start.replace(day=1)), F.lit(last_day)))
        .join(games.select("game_id"), "game_id", "left_semi")
        .groupBy("game_id", month_start("sale_date").alias("month"))
        .agg(F.sum(F.col("units_sold").cast("double")).alias("actual"))
    )
    rows = (
        factors.where(F.col("lifecycle_factor") > 0).join(actual, ["game_id", "month"], "left")
        .select("game_id", "month", F.coalesce("actual", F.lit(0.0)).alias("actual"),
                *[FACTOR_LEVELS[f]().alias(f"{f}_level") for f in FACTOR_LEVELS],
                *[F.col(c).cast("double").alias(f"{f}_hand") for f, c in HAND_SET_COLUMN.items()])
    )
    spark = db.sales.sparkSession
    path = work_folder(spark, "calibration")
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)

    fitted = {f: rows.groupBy(f"{f}_level").agg(F.first(f"{f}_hand").alias("fit")) for f in FACTOR_LEVELS}
    for _ in range(iterations):
        for f in FACTOR_LEVELS:
            others = [g for g in FACTOR_LEVELS if g != f]
            joined = rows
            for g in others:
                joined = joined.join(F.broadcast(fitted[g].withColumnRenamed("fit", f"{g}_fit")), f"{g}_level")
            rest = F.lit(1.0)
            for g in others:
                rest = rest * F.col(f"{g}_fit")
            levels = joined.groupBy(f"{f}_level").agg(F.coalesce(F.try_divide(F.greatest(F.sum("actual"), F.lit(0.0)), F.sum(rest)), F.lit(0.0)).alias("fit"))
            # A factor has at most a few dozen levels: keep the small fitted table on the driver so
            # the next pass does not re-run the whole chain of earlier passes.
            fitted[f] = spark.createDataFrame(levels.collect(), f"{f}_level string, fit double")

    scale = 1.0
    tables = []
    for f in FACTOR_LEVELS:
        stats = rows.groupBy(f"{f}_level").agg(F.first(f"{f}_hand").alias("hand_set"), F.count(F.lit(1)).alias("rows"))
        t = stats.join(fitted[f], f"{f}_level").withColumnRenamed(f"{f}_level", "level")
        tables.append((f, t))
    out = []
    for f, t in tables:
        if f == "price_tier":
            continue
        anchor = t.orderBy(F.col("rows").desc(), "level").first()
        ratio = anchor.hand_set / anchor.fit if anchor.fit else 1.0
        scale /= ratio
        out.append(t.select(F.lit("factor").alias("kind"), F.lit(f).alias("factor"), "level", "hand_set",
                            (F.col("fit") * F.lit(ratio)).alias("fitted"), "rows"))
    price = dict(tables)["price_tier"]
    out.append(price.select(F.lit("factor").alias("kind"), F.lit("price_tier").alias("factor"), "level", "hand_set",
                            (F.col("fit") * F.lit(scale)).alias("fitted"), "rows"))

    pred_fit = F.lit(1.0)
    joined = rows
    for f in FACTOR_LEVELS:
        joined = joined.join(F.broadcast(fitted[f].withColumnRenamed("fit", f"{f}_fit")), f"{f}_level")
        pred_fit = pred_fit * F.col(f"{f}_fit")
    pred_hand = F.lit(1.0)
    for f in FACTOR_LEVELS:
        pred_hand = pred_hand * F.col(f"{f}_hand")
    err = joined.where((F.col("actual") > 0) & (pred_fit > 0)).agg(
        F.sqrt(F.avg(F.pow(F.log(F.col("actual") / pred_hand), 2))).alias("hand"),
        F.sqrt(F.avg(F.pow(F.log(F.col("actual") / pred_fit), 2))).alias("fit"),
        F.count(F.lit(1)).alias("rows"),
    )
    out.append(err.select(F.lit("fit").alias("kind"), F.lit("all").alias("factor"), F.lit("rmse_log_units").alias("level"),
                          F.col("hand").alias("hand_set"), F.col("fit").alias("fitted"), "rows"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def run_demand_factor_calibration(spark: SparkSession, base: str) -> DataFrame:
    return calibrate_demand_factors(load_star(spark, base))
