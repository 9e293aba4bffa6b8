"""The collection jobs agree with a plain sequential model of the same rules.

The model starts from the raw card fields the splitter returns and redoes every
later step in ordinary Python: offer rules, the page-by-page walk of each run,
deduplication, walls, summaries and the run-by-run merge into the history.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

import model
from conftest import tables_dir
from pricetrail.plans import jobs

SCALES = ["sf0.01", "odd"]


def _utc(v):
    if v is None:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


class World:
    def __init__(self, spark, scale):
        d = tables_dir(scale)
        self.d = d
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        self.names = dict(con.execute(f"SELECT category, min(category_name) FROM '{d}/categories.parquet' GROUP BY 1").fetchall())
        cards = [r.asDict() for r in jobs.extract_cards(spark, d).collect()]
        self.offers = model.offers_from_cards(cards, self.names)
        self.by_capture = defaultdict(list)
        for o in self.offers:
            self.by_capture[o["capture_id"]].append(o)
        scanned = jobs.scan_pages(spark, d).drop("html").collect()
        self.settings = {r["execution_id"]: r.asDict() for r in jobs.resolve_run_settings(spark, d).collect()}
        pages = defaultdict(dict)
        for r in sorted(scanned, key=lambda r: r["capture_id"], reverse=True):
            pages[r["execution_id"]][(r["source_idx"], r["page"])] = (r["capture_id"], r["status_code"])
        self.visited = {}
        self.kept = {}
        for run, p in pages.items():
            self.visited[run], self.kept[run] = model.walk_run(p, self.by_capture)
        visited_ids = [v[2] for vs in self.visited.values() for v in vs]
        rows = con.execute(
            f"SELECT DISTINCT capture_id, status_code, final_url, html FROM '{d}/captures.parquet'"
        ).fetchall()
        info = {cid: (st, url, html) for cid, st, url, html in rows}
        self.walled = {}
        for cid in visited_ids:
            st, url, html = info[cid]
            if st == 200:
                marker = any(m in (url or "") or m in (html or "") for m in model.MARKERS)
                self.walled[cid] = marker and not self.by_capture.get(cid)
        self.history_rows = con.execute(f"SELECT * FROM '{d}/price_history.parquet'").fetchdf().to_dict("records")
        self.capture_runs = {r[0] for r in con.execute(f"SELECT DISTINCT execution_id FROM '{d}/captures.parquet'").fetchall()}


@pytest.fixture(scope="module", params=SCALES)
def world(request, spark):
    return World(spark, request.param)


def test_build_offers(spark, world):
    got = {(r["capture_id"], r["card_pos"]): r.asDict() for r in jobs.build_offers(spark, world.d).collect()}
    want = {(o["capture_id"], o["card_pos"]): o for o in world.offers}
    assert got.keys() == want.keys()
    for k, o in want.items():
        g = got[k]
        for col in ["item_id", "price", "original_price", "discount_percent", "seller", "image_url",
                    "promotion_type", "dedupe_key", "category", "category_name", "title", "url"]:
            assert g[col] == o[col], (k, col, g[col], o[col])


def test_cut_pagination(spark, world):
    got = {(r["execution_id"], r["source_idx"], r["page"]): (r["capture_id"], r["stops"])
           for r in jobs.cut_pagination(spark, world.d).collect()}
    want = {(run, s, p): (cid, stops) for run, vs in world.visited.items() for s, p, cid, stops in vs}
    assert got == want


def test_dedupe_within_run(spark, world):
    got = sorted((r["capture_id"], r["card_pos"]) for r in jobs.dedupe_within_run(spark, world.d).collect())
    want = sorted((o["capture_id"], o["card_pos"]) for ks in world.kept.values() for o in ks)
    assert got == want


def test_flag_walled_pages(spark, world):
    got = {r["capture_id"]: r["walled"] for r in jobs.flag_walled_pages(spark, world.d).collect()}
    assert got == world.walled


def _merge_plan(world):
    """Persisted runs in merge order, each with its promotion rows."""
    runs = []
    for run in world.capture_runs:
        s = world.settings[run]
        promos = [o for o in world.kept.get(run, []) if o["original_price"] is not None and o["original_price"] > o["price"]]
        if s["persist"] and promos:
            runs.append((_utc(s["effective_merge_at"]), run, promos))
    runs.sort(key=lambda x: (x[0], x[1]))
    return runs


def test_summarize_runs(spark, world):
    got = {r["execution_id"]: r.asDict() for r in jobs.summarize_runs(spark, world.d).collect()}
    assert set(got) == world.capture_runs
    known = {h["dedupe_key"] for h in world.history_rows}
    merged = {}
    for merge_at, run, promos in _merge_plan(world):
        dups = sum(1 for o in promos if o["dedupe_key"] in known)
        new_keys = {o["dedupe_key"] for o in promos} - known
        merged[run] = (len(promos) - dups, dups, len(new_keys))
        known |= new_keys
    for run in world.capture_runs:
        kept = world.kept.get(run, [])
        promos = [o for o in kept if o["original_price"] is not None and o["original_price"] > o["price"]]
        g = got[run]
        assert g["collected"] == len(kept), run
        assert g["promotions"] == len(promos), run
        assert g["filtered_out"] == len(kept) - len(promos)
        walled = any(world.walled.get(cid) for _s, _p, cid, _st in world.visited.get(run, []))
        assert g["walled"] == walled, run
        if run in merged:
            assert g["persisted"] is True
            assert (g["inserted"], g["duplicates"], g["rows_written"]) == merged[run], run
        else:
            assert g["persisted"] is False
            assert g["inserted"] is None and g["duplicates"] is None and g["rows_written"] is None


def _latest(promos):
    best = {}
    for o in promos:
        k = o["dedupe_key"]
        rank = (-o["collected_at"].timestamp(), o["source_idx"], o["page"], o["card_pos"])
        if k not in best or rank < best[k][0]:
            best[k] = (rank, o)
    return [o for _r, o in best.values()]


def test_collect_and_merge_runs(spark, world):
    history = [dict(h) for h in world.history_rows]
    for h in history:
        for c in ("collected_at", "inserted_at", "last_seen_at"):
            h[c] = _utc(h[c].to_pydatetime() if hasattr(h[c], "to_pydatetime") else h[c])
    by_key = defaultdict(list)
    for h in history:
        by_key[h["dedupe_key"]].append(h)
    for merge_at, run, promos in _merge_plan(world):
        for o in _latest(promos):
            rows = by_key.get(o["dedupe_key"])
            if rows:
                for h in rows:
                    h["last_seen_at"] = merge_at
                    h["promotion_type"] = o["promotion_type"]
            else:
                new = {c: o[c] for c in ["marketplace", "item_id", "url", "title", "price", "original_price",
                                          "discount_percent", "seller", "image_url", "source", "currency",
                                          "category", "category_name", "promotion_type", "dedupe_key",
                                          "execution_id"]}
                new["collected_at"] = _utc(o["collected_at"])
                new["inserted_at"] = merge_at
                new["last_seen_at"] = merge_at
                by_key[o["dedupe_key"]] = [new]
                history.append(new)
    want = sorted((h["dedupe_key"], h["execution_id"], h["last_seen_at"], h["promotion_type"] or "", f"{float(h['price']):.2f}")
                  for h in history)
    got = sorted((r["dedupe_key"], r["execution_id"], _utc(r["last_seen_at"]), r["promotion_type"] or "", f"{float(r['price']):.2f}")
                 for r in jobs.collect_and_merge_runs(spark, world.d).collect())
    assert got == want


def _promos(kept):
    return [o for o in kept if o["original_price"] is not None and o["original_price"] > o["price"]]


def test_page_yield_and_source_yield(spark, world):
    want = {}
    for run, vs in world.visited.items():
        kept = defaultdict(int)
        for o in world.kept.get(run, []):
            kept[o["capture_id"]] += 1
        for s, p, cid, _stops in vs:
            found = len(world.by_capture.get(cid, []))
            if found:
                want[(run, s, p)] = (found, kept.get(cid, 0))
    got = {(r["execution_id"], r["source_idx"], r["page"]): (r["found"], r["new"])
           for r in jobs.page_yield(spark, world.d).collect()}
    assert got == want

    source_of = {}
    con = duckdb.connect()
    for cid, src in con.execute(f"SELECT DISTINCT capture_id, source FROM '{world.d}/captures.parquet'").fetchall():
        source_of[cid] = src
    agg = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for run, vs in world.visited.items():
        for s, p, cid, _stops in vs:
            a = agg[source_of[cid]]
            a[0].add(run)
            a[1] += 1
            if (run, s, p) in want:
                a[2] += 1
                a[3] += want[(run, s, p)][0]
                a[4] += want[(run, s, p)][1]
    want_src = {k: (len(v[0]), v[1], v[2], v[3], v[4]) for k, v in agg.items()}
    got_src = {r["source"]: (r["runs"], r["visited_pages"], r["pages_with_offers"], r["found"], r["new"])
               for r in jobs.source_page_yield(spark, world.d).collect()}
    assert got_src == want_src


def test_run_fetch_health(spark, world):
    con = duckdb.connect()
    caps = con.execute(f"SELECT DISTINCT capture_id, execution_id, status_code FROM '{world.d}/captures.parquet'").fetchall()
    scanned = {r["capture_id"]: r["execution_id"] for r in jobs.scan_pages(spark, world.d).select("capture_id", "execution_id").collect()}
    got = {r["execution_id"]: r.asDict() for r in jobs.run_fetch_health(spark, world.d).collect()}
    for run in world.capture_runs:
        mine = [(cid, st) for cid, eid, st in caps if eid == run]
        cls = [("transient" if st is None or st in (429, 500, 502, 503, 504) else "ok" if 200 <= st <= 399 else "permanent")
               for _cid, st in mine]
        visited = world.visited.get(run, [])
        walled = sum(1 for _s, _p, cid, _st in visited if world.walled.get(cid))
        g = got[run]
        assert g["captured_pages"] == len(mine)
        assert g["requested_pages"] == sum(1 for eid in scanned.values() if eid == run)
        assert g["visited_pages"] == len(visited)
        assert (g["ok_fetches"], g["transient_fetches"], g["permanent_fetches"]) == (
            cls.count("ok"), cls.count("transient"), cls.count("permanent"))
        assert g["walled_pages"] == walled and g["walled"] == (walled > 0)


def test_dry_run_collect(spark, world):
    want = {}
    for run in world.capture_runs:
        if world.settings[run]["persist"]:
            continue
        kept = world.kept.get(run, [])
        promos = sorted(_promos(kept), key=lambda o: (o["source_idx"], o["page"], o["card_pos"]))
        for i, o in enumerate(promos[:5], start=1):
            want[(run, i)] = (o["item_id"], o["dedupe_key"], len(kept), len(promos))
    got = {(r["execution_id"], r["sample_pos"]): (r["item_id"], r["dedupe_key"], r["collected"], r["promotions"])
           for r in jobs.dry_run_collect(spark, world.d).collect()}
    assert got == want


def test_write_offers_json_lines(spark, world):
    import json

    got = [json.loads(r["line"]) for r in jobs.write_offers_json(spark, world.d).collect()]
    want = [o for ks in world.kept.values() for o in _promos(ks)]
    assert len(got) == len(want)
    assert all(len(g) == 17 for g in got)
    assert sorted((g["dedupe_key"], g["price"], g["execution_id"]) for g in got) == sorted(
        (o["dedupe_key"], f"{o['price']:.2f}", o["execution_id"]) for o in want)
    assert all(g["collected_at"].endswith("+00:00") for g in got)


def test_backfill_history(spark, world):
    """Captured runs and accepted landed batches merged one at a time in one merge order."""
    history = [dict(h) for h in world.history_rows]
    for h in history:
        for c in ("collected_at", "inserted_at", "last_seen_at"):
            h[c] = _utc(h[c].to_pydatetime() if hasattr(h[c], "to_pydatetime") else h[c])
    batches = []
    for merge_at, run, promos in _merge_plan(world):
        batches.append((merge_at, run, [dict(o, collected_at=_utc(o["collected_at"])) for o in _latest(promos)]))
    staged = defaultdict(list)
    for r in jobs.StagedMerge(jobs._tables(spark, world.d)).batches().collect():
        staged[(r["merge_at"], r["execution_id"])].append(r.asDict())
    batches += [(m, e, rows) for (m, e), rows in staged.items()]
    by_key = defaultdict(list)
    for h in history:
        by_key[h["dedupe_key"]].append(h)
    for merge_at, run, rows in sorted(batches, key=lambda b: (b[0], b[1])):
        for o in rows:
            hits = by_key.get(o["dedupe_key"])
            if hits:
                for h in hits:
                    h["last_seen_at"] = merge_at
                    h["promotion_type"] = o["promotion_type"]
            else:
                new = {"dedupe_key": o["dedupe_key"], "execution_id": o["execution_id"], "promotion_type": o["promotion_type"],
                       "price": o["price"], "last_seen_at": merge_at}
                by_key[o["dedupe_key"]] = [new]
                history.append(new)
    want = sorted((h["dedupe_key"], h["execution_id"], h["last_seen_at"], h["promotion_type"] or "", f"{float(h['price']):.2f}")
                  for h in history)
    got = sorted((r["dedupe_key"], r["execution_id"], _utc(r["last_seen_at"]), r["promotion_type"] or "", f"{float(r['price']):.2f}")
                 for r in jobs.backfill_history(spark, world.d).collect())
    assert got == want
