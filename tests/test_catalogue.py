"""Catalogue ETL against a plain-Python reading of the same rules, on delivered and odd data."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from gamemart.plans import catalogue as cat
from gamemart.sources.tables import load_star, read_table
from tests.conftest import assert_same_rows, sf_dir

WS = "\t\n\x0b\x0c\r \x85\xa0                　"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _load(body):
    try:
        obj, _ = json.JSONDecoder().raw_decode(body.lstrip(WS))
    except (ValueError, AttributeError):
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def ref_parse(rows):
    out = []
    for appid, fetched_at, body in rows:
        obj = _load(body)
        if obj is None:
            continue
        e = obj.get(str(appid))
        if not isinstance(e, dict) or e.get("success") is not True or not isinstance(e.get("data"), dict):
            continue
        d = e["data"]
        lst = lambda k: None if not isinstance(d.get(k), list) else [_text(x) for x in d[k]]
        genres = d.get("genres")
        genres = None if not isinstance(genres, list) else [g.get("description") if isinstance(g, dict) else None for g in genres]
        po = d.get("price_overview")
        price = po.get("initial") if isinstance(po, dict) and isinstance(po.get("initial"), int) else None
        rd = d.get("release_date")
        out.append((appid, fetched_at, _text(d.get("type")), _text(d.get("name")), lst("publishers"), lst("developers"),
                    genres, price, rd.get("date") if isinstance(rd, dict) else None))
    return out


def strip(s):
    return s.strip(WS)


def ref_valid(rows):
    return [r for r in ref_parse(rows) if r[2] == "game" and r[3] is not None and strip(r[3]) != ""]


def ref_winners(rows):
    best = {}
    valid = [(r, b) for (r, b) in _parsed_with_body(rows) if r[2] == "game" and r[3] is not None and strip(r[3]) != ""]
    for r, body in valid:
        key = (r[1], body)
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return {a: v[1] for a, v in best.items()}


def _parsed_with_body(rows):
    out = []
    for row in rows:
        p = ref_parse([row])
        if p:
            out.append((p[0], row[2]))
    return out


def ref_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})[" + WS + r"]+([A-Za-z]{3}),[" + WS + r"]+([0-9]{4})", text)
    if m:
        d, mon, y = m.group(1), m.group(2), m.group(3)
    else:
        m = re.fullmatch(r"([A-Za-z]{3})[" + WS + r"]+([0-9]{1,2}),[" + WS + r"]+([0-9]{4})", text)
        if not m:
            return None
        mon, d, y = m.group(1), m.group(2), m.group(3)
    if mon.lower() not in MONTHS:
        return None
    try:
        return dt.date(int(y), MONTHS.index(mon.lower()) + 1, int(d))
    except ValueError:
        return None


def ref_fields(w):
    appid, fetched_at, typ, name, pubs, devs, genres, price, rtext = w
    gset = sorted({g for g in (genres or []) if g is not None})
    first = lambda xs: xs[0] if xs and xs[0] is not None else "Unknown"
    p = Decimal(0).quantize(Decimal("0.01")) if price is None else (Decimal(price) / 100).quantize(Decimal("0.01"))
    return dict(appid=appid, title=strip(name), publisher=first(pubs), developer=first(devs), genres=gset,
                is_indie="Indie" in gset, base_price_usd=p, release_date=ref_date(rtext))


def ref_reviews(rows):
    parsed = []
    for appid, fetched_at, body in rows:
        obj = _load(body)
        if obj is None:
            continue
        qs = obj.get("query_summary")
        qs = qs if isinstance(qs, dict) else {}
        tot = qs.get("total_reviews") if isinstance(qs.get("total_reviews"), int) else 0
        pos = qs.get("total_positive") if isinstance(qs.get("total_positive"), int) else 0
        parsed.append((appid, fetched_at, tot, pos))
    return parsed


def ref_scores(rows):
    best = {}
    for appid, fetched_at, tot, pos in ref_reviews(rows):
        key = (fetched_at, -tot)
        if appid not in best or key < best[appid][0]:
            best[appid] = (key, tot, pos)
    out = {}
    for appid, (_, tot, pos) in best.items():
        out[appid] = None if tot == 0 or pos > tot else (Decimal(100 * pos) / Decimal(tot)).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    return out


FOLDERS = ["sf0.01", "odd"]


def _raw(spark, folder, name="app_details_raw"):
    df = read_table(spark, sf_dir(folder), name)
    return df, [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_app_details_parse(spark, folder):
    df, rows = _raw(spark, folder)
    want = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in ref_parse(rows)]
    assert_same_rows(cat.parse_app_details(df), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_valid_and_earliest(spark, folder):
    df, rows = _raw(spark, folder)
    assert_same_rows(cat.valid_game_records(df), [(r[0], r[1], strip(r[3])) for r in ref_valid(rows)])
    winners = ref_winners(rows)
    assert_same_rows(cat.earliest_valid_response(df), [(a, w[1], strip(w[3])) for a, w in winners.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_app_fields(spark, folder):
    df, rows = _raw(spark, folder)
    want = [ref_fields(w) for w in ref_winners(rows).values()]
    got = cat.app_fields(cat.winning_responses(df))
    cols = ["appid", "title", "publisher", "developer", "genres", "is_indie", "base_price_usd", "release_date"]
    assert_same_rows(got.select(*cols), [tuple(tuple(f[c]) if c == "genres" else f[c] for c in cols) for f in want])


@pytest.mark.parametrize("folder", FOLDERS)
def test_reviews(spark, folder):
    df, rows = _raw(spark, folder, "review_summaries_raw")
    assert_same_rows(cat.parse_review_summaries(df), ref_reviews(rows))
    assert_same_rows(cat.review_scores(df), list(ref_scores(rows).items()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_summary(spark, folder):
    df, rows = _raw(spark, folder)
    valid_keys = {(r[0], r[1]) for r in ref_valid(rows)}
    got = cat.payload_quarantine(df).collect()
    assert len(got) + len(ref_valid(rows)) == len(rows)
    assert all((r.appid, r.fetched_at) not in valid_keys or r.reason is None for r in got)
    games = read_table(spark, sf_dir(folder), "games")
    known = {r[0] for r in games.select("steam_appid").collect() if r[0] is not None}
    new = {a for a in ref_winners(rows) if a not in known}
    summary = cat.ingest_summary(df, cat.new_apps_only(cat.winning_responses(df), games)).first()
    assert summary.inserted == len(new)
    assert summary.inserted + summary.skipped == len({r[0] for r in rows})


def test_release_date_cases(spark):
    cases = ["9 Dec, 2020", "Dec 9, 2020", "dec  9,  2020", "31 Feb, 2020", "Coming soon", "Q1 2025", "", None,
             "2020-12-09", "9 Dec 2020", "29 Feb, 2024", "9 Dec,　2020", "09 Dec, 2020\n"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    from gamemart.functions.dates import parse_release_date
    got = [r[0] for r in df.select(parse_release_date(df.t)).collect()]
    assert got == [ref_date(c) for c in cases]
    assert got[0] == dt.date(2020, 12, 9) and got[1] == dt.date(2020, 12, 9) and got[3] is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_upserts_and_append(spark, folder):
    base = sf_dir(folder)
    db = load_star(spark, base)
    raw, rows = _raw(spark, folder)
    reviews = read_table(spark, base, "review_summaries_raw")
    load_time = dt.datetime(2026, 2, 1, 12, 0, 0)
    plan = cat.plan_catalogue_load(db, cat.incoming_games(db, raw, reviews), load_time)

    known = {r[0] for r in db.games.select("steam_appid").collect() if r[0] is not None}
    new = sorted((a, ref_fields(w)) for a, w in ref_winners(rows).items() if a not in known)

    def expect(dim_rows, picks):
        names = {r[1] for r in dim_rows}
        next_id = max([r[0] for r in dim_rows], default=0)
        added = []
        for nm in picks:
            if nm not in names:
                next_id += 1
                names.add(nm)
                added.append((next_id, nm))
        return added

    pubs = [tuple(r) for r in db.publishers.collect()]
    want_pub = expect(pubs, [f["publisher"] for _, f in new])
    assert_same_rows(plan.publishers.select("publisher_id", "name"), [(r[0], r[1]) for r in pubs] + want_pub)
    gen = [tuple(r) for r in db.genres.collect()]
    want_gen = expect(gen, [g for _, f in new for g in f["genres"]])
    assert_same_rows(plan.genres, gen + want_gen)

    max_game = max(r[0] for r in db.games.select("game_id").collect())
    got = {r.steam_appid: r for r in plan.games_added.collect()}
    assert sorted(got) == [a for a, _ in new]
    for i, (a, f) in enumerate(new, start=1):
        assert got[a].game_id == max_game + i
        assert got[a].title == f["title"] and got[a].created_at == load_time
    assert plan.links_added.count() == plan.links_added.distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_price_changes(spark, folder):
    df, rows = _raw(spark, folder)
    latest = {}
    for r, body in _parsed_with_body(rows):
        if r[2] == "game" and r[3] is not None and strip(r[3]) != "":
            key = (r[1], body)
            if r[0] not in latest or key > latest[r[0]][0]:
                latest[r[0]] = (key, r)
    games = read_table(spark, sf_dir(folder), "games")
    want = []
    for g in games.collect():
        if g.steam_appid in latest:
            w = latest[g.steam_appid][1]
            landed = ref_fields(w)["base_price_usd"]
            if g.base_price_usd != landed:
                change = None if g.base_price_usd is None else landed - g.base_price_usd
                want.append((g.game_id, g.steam_appid, g.title, g.base_price_usd, landed, change, w[1]))
    assert_same_rows(cat.catalogue_price_changes(games, df), want)


def ref_reason(appid, body):
    obj = _load(body)
    if obj is None:
        return "unparseable"
    if str(appid) not in obj:
        return "wrong_key"
    e = obj[str(appid)]
    if not isinstance(e, dict) or e.get("success") is not True or not isinstance(e.get("data"), dict):
        return "not_success"
    d = e["data"]
    if d.get("type") != "game":
        return "not_game"
    name = d.get("name")
    if not isinstance(name, str) or strip(name) == "":
        return "blank_name"
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_reasons(spark, folder):
    df, rows = _raw(spark, folder)
    want = [(a, f, ref_reason(a, b)) for a, f, b in rows if ref_reason(a, b) is not None]
    assert_same_rows(cat.payload_quarantine(df), want)


def test_text_after_the_json_object_makes_a_body_unusable(spark):
    now, summary = dt.datetime(2025, 1, 1), '{"query_summary": {"total_reviews": 3, "total_positive": 2}}'
    rows = [(1, now, summary), (2, now, summary + " trailing"), (3, now, summary + "," + summary), (4, now, f" {summary}\n")]
    raw = spark.createDataFrame(rows, "appid bigint, fetched_at timestamp_ntz, body string")
    assert sorted(r.appid for r in cat.parse_review_summaries(raw).collect()) == [1, 4]


def test_each_body_is_parsed_once(spark):
    raw = read_table(spark, sf_dir("odd"), "app_details_raw")
    plan = cat.winning_responses(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
