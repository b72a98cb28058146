"""Brute-force, single-process statements of what each job computes.

Written straight from the job descriptions with plain Python over rows read by
pyarrow, independent of Spark, so tests can compare whole results.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import math
import re
import unicodedata

import pyarrow.parquet as pq

UTC = dt.timezone.utc
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
STRING_FIELDS = ["id", "text", "username", "created_at", "streaming_timestamp", "batch_id"]
INT_FIELDS = ["likes", "retweets", "total_likes", "total_retweets"]
ISO_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\Z")
BAD = object()


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def records(data_dir):
    """One row per (partition, offset), in key order."""
    seen = {}
    for r in rows(data_dir, "post_messages"):
        seen.setdefault((r["partition"], r["offset"]), r)
    out = []
    for k in sorted(seen):
        r = dict(seen[k])
        r["timestamp"] = naive(r["timestamp"])
        out.append(r)
    return out


def parse(value):
    """The payload as a Python value; BAD when it is not JSON."""
    if value is None:
        return None
    try:
        return json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return BAD


def scalar_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return json.dumps(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return BAD


def tags_of(obj):
    if not isinstance(obj, dict) or not isinstance(obj.get("hashtags"), list):
        return None
    return [scalar_text(e) for e in obj["hashtags"]]


def field(obj, name):
    """A decoded field, or BAD when present with the wrong kind."""
    if not isinstance(obj, dict):
        return None
    v = obj.get(name)
    if v is None:
        return None
    if name in STRING_FIELDS:
        t = scalar_text(v)
        return t
    if name in INT_FIELDS:
        if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
            return v
        return BAD
    if name == "viral_score":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return BAD
    if name == "hashtags":
        if isinstance(v, list) and all(not isinstance(e, (list, dict)) for e in v):
            return tags_of(obj)
        return BAD
    return v


def clean(v):
    return None if v is BAD else v


def tag_key(tag):
    """Sort key: tag by code point, null last."""
    return (tag is None, tag or "")


def rank_rows(counts, by=None):
    """[(key, count)] -> [(key, count, rank)] by count desc, key asc, null last."""
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], tag_key(kv[0])))
    return [(k, c, i + 1) for i, (k, c) in enumerate(ordered)]


def occurrences(data_dir):
    for r in records(data_dir):
        obj = parse(r["value"])
        tags = tags_of(obj)
        for pos, t in enumerate(tags or []):
            yield r, obj, pos, t


def hashtag_counts(d):
    c = collections.Counter(t for _, _, _, t in occurrences(d))
    return list(c.items())


def ranked_leaderboard(d):
    return rank_rows(dict(hashtag_counts(d)))


def top_n_tags(d, n=3):
    return [r for r in ranked_leaderboard(d) if r[2] <= n]


def baseline_console_leaderboard(d):
    return [(None if t is None else "#" + t, c, k) for t, c, k in ranked_leaderboard(d)]


def explode_post_tags(d):
    return [(r["partition"], r["offset"], pos, t) for r, _, pos, t in occurrences(d)]


def select_post_tags(d):
    return [(r["partition"], r["offset"], tags_of(parse(r["value"]))) for r in records(d)]


def tagged_post_filter(d):
    out = []
    for r in records(d):
        obj = parse(r["value"])
        tags = tags_of(obj)
        if tags:
            out.append((r["partition"], r["offset"], clean(field(obj, "id")), tags))
    return out


def next_tick(ts, seconds=5):
    epoch = dt.datetime(1970, 1, 1)
    us = (ts - epoch) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=us - us % step + step)


def tick_floor(ts, seconds=5):
    return next_tick(ts, seconds) - dt.timedelta(seconds=seconds)


def tag_increments_per_tick(d):
    c = collections.Counter((next_tick(r["timestamp"]), t) for r, _, _, t in occurrences(d))
    return [(k[0], k[1], v) for k, v in c.items()]


def leaderboard_history(d):
    inc = collections.defaultdict(collections.Counter)
    for r, _, _, t in occurrences(d):
        inc[next_tick(r["timestamp"])][t] += 1
    out, running = [], collections.Counter()
    for tick in sorted(inc):
        running.update(inc[tick])
        out += [(tick, t, c, k) for t, c, k in rank_rows(dict(running))]
    return out


def top_tags_per_tick(d, n=3):
    inc = collections.defaultdict(collections.Counter)
    for r, _, _, t in occurrences(d):
        if t is not None:
            inc[next_tick(r["timestamp"])][t] += 1
    return [(tick, k, t, c) for tick, cnt in inc.items() for t, c, k in rank_rows(dict(cnt)) if k <= n]


def tag_counts_by_run(d):
    runs = rows(d, "producer_runs")
    owner = {}
    for run in runs:
        for p in range(run["first_partition"], run["first_partition"] + run["partition_count"]):
            owner.setdefault(p, []).append(run["run_id"])
    per = collections.defaultdict(collections.Counter)
    for r, _, _, t in occurrences(d):
        for rid in owner.get(r["partition"], []):
            per[rid][t] += 1
    return [(rid, t, c, k) for rid, cnt in per.items() for t, c, k in rank_rows(dict(cnt))]


def group_offset_resume_counts(d, group="tally-consumers"):
    last = {}
    for g in rows(d, "group_offsets"):
        if g["group_id"] != group:
            continue
        key = (g["committed_at"], g["committed_offset"])
        if g["partition"] not in last or key > last[g["partition"]]:
            last[g["partition"]] = key
    c = collections.Counter(t for r, _, _, t in occurrences(d)
                            if r["partition"] in last and r["offset"] >= last[r["partition"]][1])
    return rank_rows(dict(c))


def exactly_once_tag_counts(d):
    first = {}
    for r in records(d):
        obj = parse(r["value"])
        pid = clean(field(obj, "id"))
        if pid is None:
            continue
        key = (r["timestamp"], r["partition"], r["offset"])
        if pid not in first or key < first[pid][0]:
            first[pid] = (key, tags_of(obj))
    c = collections.Counter(t for _, tags in first.values() for t in (tags or []))
    return rank_rows(dict(c))


def fold(t):
    f = unicodedata.normalize("NFKC", t).strip().lower()
    return f or None


def case_folded_tag_counts(d):
    c = collections.Counter()
    for _, _, _, t in occurrences(d):
        if t is not None and fold(t) is not None:
            c[fold(t)] += 1
    return rank_rows(dict(c))


def pool(d):
    return {r["tag"] for r in rows(d, "tag_pool")}


def off_pool_tags(d):
    c = collections.Counter(t for _, _, _, t in occurrences(d) if t is not None)
    total = sum(c.values())
    p = pool(d)
    return [(t, n, n / total) for t, n in c.items() if t not in p]


def tag_catalog(d):
    stats = {}
    p = pool(d)
    for r, obj, _, t in occurrences(d):
        if t is None:
            continue
        s = stats.setdefault(t, [0, set(), None, None])
        s[0] += 1
        pid = clean(field(obj, "id"))
        if pid is not None:
            s[1].add(pid)
        s[2] = r["timestamp"] if s[2] is None else min(s[2], r["timestamp"])
        s[3] = r["timestamp"] if s[3] is None else max(s[3], r["timestamp"])
    return [(t, s[0], len(s[1]), s[2], s[3], t in p) for t, s in stats.items()]


def tag_user_reach(d):
    users = collections.defaultdict(set)
    for _, obj, _, t in occurrences(d):
        u = clean(field(obj, "username"))
        users[t]
        if u is not None:
            users[t].add(u)
    return [(t, len(u)) for t, u in users.items()]


def engagement_by_tag(d):
    acc = {}
    for _, obj, _, t in occurrences(d):
        if t is None:
            continue
        a = acc.setdefault(t, [0, [], []])
        a[0] += 1
        lk, vs = clean(field(obj, "likes")), clean(field(obj, "viral_score"))
        if lk is not None:
            a[1].append(lk)
        if vs is not None:
            a[2].append(vs)
    return [(t, a[0], sum(a[1]) if a[1] else None, sum(a[1]) / len(a[1]) if a[1] else None,
             sum(a[2]) / len(a[2]) if a[2] else None) for t, a in acc.items()]


def user_top_tags(d, n=3):
    per = collections.defaultdict(collections.Counter)
    for _, obj, _, t in occurrences(d):
        u = clean(field(obj, "username"))
        if u is not None and t is not None:
            per[u][t] += 1
    return [(u, k, t, c) for u, cnt in per.items() for t, c, k in rank_rows(dict(cnt)) if k <= n]


def record_sets(d):
    out = []
    for r in records(d):
        s = sorted({t for t in (tags_of(parse(r["value"])) or []) if t is not None})
        if s:
            out.append(s)
    return out


def tag_cooccurrence_counts(d):
    c = collections.Counter()
    for s in record_sets(d):
        for a, b in itertools.combinations(s, 2):
            c[(a, b)] += 1
    return [(a, b, n) for (a, b), n in c.items()]


def frequent_tag_sets(d, share=0.01):
    sets = [frozenset(s) for s in record_sets(d)]
    m = len(sets)
    out, level = [], [frozenset([t]) for t in {t for s in sets for t in s}]
    size = 1
    while level:
        counts = {c: sum(1 for s in sets if c <= s) for c in level}
        freq = [c for c, n in counts.items() if n >= share * m]
        out += [(sorted(c), size, counts[c]) for c in freq]
        items = sorted({t for c in freq for t in c})
        size += 1
        level = list({c | {t} for c in freq for t in items if t not in c and len(c | {t}) == size})
    return out


def tag_graph_components(d):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in record_sets(d):
        for t in s:
            parent.setdefault(t, t)
        for t in s[1:]:
            a, b = find(s[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    return [(t, min(g), len(g)) for g in groups.values() for t in g]


def decode_post_messages(d):
    names = ["id", "text", "username", "created_at", "hashtags", "likes", "retweets", "total_likes",
             "total_retweets", "viral_score", "streaming_timestamp", "batch_id"]
    out = []
    for r in records(d):
        obj = parse(r["value"])
        vals = [field(obj, n) for n in names]
        corrupt = r["value"] is not None and (not isinstance(obj, dict) or any(v is BAD for v in vals))
        out.append((r["partition"], r["offset"], *[clean(v) for v in vals], corrupt))
    return out


def quarantine_corrupt_messages(d):
    out = []
    names = ["id", "text", "username", "created_at", "hashtags", "likes", "retweets", "total_likes",
             "total_retweets", "viral_score", "streaming_timestamp", "batch_id"]
    for r in records(d):
        v = r["value"]
        if v is None:
            continue
        payload = v.decode("utf-8", "replace")
        try:
            v.decode("utf-8")
            reason = None
        except UnicodeDecodeError:
            reason = "bad_utf8"
        obj = parse(v)
        if reason is None:
            if obj is BAD:
                reason = "not_json"
            elif not isinstance(obj, dict):
                reason = "not_object"
            elif any(field(obj, n) is BAD for n in names):
                reason = "bad_field"
        if reason:
            out.append((r["partition"], r["offset"], r["timestamp"], reason, payload))
    return out


def post_rules(p, id_, tags, likes, retweets, created_at):
    broken = []
    if not (isinstance(id_, str) and re.fullmatch(r"[0-9]{6,}", id_)):
        broken.append("id")
    if not isinstance(tags, list) or len(tags) == 0:
        broken.append("tags_missing")
    if isinstance(tags, list):
        if len(tags) > 4:
            broken.append("tags_count")
        if len(set(tags)) < len(tags):
            broken.append("tags_repeat")
        if any(t is None or t not in p for t in tags):
            broken.append("tags_pool")
    if not (isinstance(likes, int) and 0 <= likes <= 500):
        broken.append("likes")
    if not (isinstance(retweets, int) and 0 <= retweets <= 100):
        broken.append("retweets")
    if not iso_ok(created_at):
        broken.append("created_at")
    return broken


def iso_ok(s):
    if not isinstance(s, str) or not ISO_RE.match(s):
        return False
    try:
        dt.datetime.fromisoformat(s)
        return True
    except ValueError:
        return False


def validate_post_domains(d):
    p = pool(d)
    out = []
    for r in records(d):
        obj = parse(r["value"])
        if not isinstance(obj, dict):
            continue
        tags = field(obj, "hashtags")
        rules = post_rules(p, clean(field(obj, "id")), None if tags is BAD else tags,
                           clean(field(obj, "likes")), clean(field(obj, "retweets")), clean(field(obj, "created_at")))
        out += [(r["partition"], r["offset"], rule) for rule in rules]
    return out


def dedupe_redelivered_records(d):
    c = collections.Counter((r["partition"], r["offset"]) for r in rows(d, "post_messages"))
    return [(r["partition"], r["offset"], r["timestamp"], r["topic"], r["value"], c[(r["partition"], r["offset"])])
            for r in records(d)]


def out_of_order_records(d):
    out = []
    best = {}
    for r in records(d):
        p = r["partition"]
        prior = best.get(p)
        if prior is not None and prior > r["timestamp"]:
            out.append((p, r["offset"], r["timestamp"], (prior - r["timestamp"]) // dt.timedelta(microseconds=1)))
        best[p] = r["timestamp"] if prior is None else max(prior, r["timestamp"])
    return out


def partition_summary(d):
    rws = collections.Counter(r["partition"] for r in rows(d, "post_messages"))
    late = collections.Counter(p for p, *_ in out_of_order_records(d))
    per = collections.defaultdict(list)
    for r in records(d):
        per[r["partition"]].append(r)
    out = []
    for p, rs in per.items():
        offs = [r["offset"] for r in rs]
        ts = [r["timestamp"] for r in rs]
        out.append((p, len(rs), rws[p], min(offs), max(offs), max(offs) - min(offs) + 1 - len(rs), min(ts), max(ts), late[p]))
    return out


def tick_boundaries(d):
    return [(r["partition"], r["offset"], r["timestamp"], tick_floor(r["timestamp"]), next_tick(r["timestamp"]))
            for r in records(d)]


def engagement_audit(d):
    out = []
    for r in records(d):
        obj = parse(r["value"])
        if not isinstance(obj, dict):
            continue
        lk, rt, bid = obj.get("likes"), obj.get("retweets"), obj.get("batch_id")
        if not (isinstance(lk, int) and not isinstance(lk, bool) and isinstance(rt, int) and not isinstance(rt, bool)):
            continue
        if not isinstance(bid, str) or not re.search(r"-[0-9]+\Z", bid):
            continue
        pos = int(bid.rsplit("-", 1)[-1])
        tl, tr, vs = obj.get("total_likes"), obj.get("total_retweets"), obj.get("viral_score")
        isint = lambda v: isinstance(v, int) and not isinstance(v, bool)
        checks = []
        if not (isint(tl) and tl == lk + pos % 100):
            checks.append("total_likes")
        if not (isint(tr) and tr == rt + pos % 50):
            checks.append("total_retweets")
        if not (isinstance(vs, (int, float)) and not isinstance(vs, bool) and isint(tl) and isint(tr)
                and abs(vs - (tl + tr) / 1000) <= 1e-9):
            checks.append("viral_score")
        pid = scalar_text(obj.get("id"))
        out += [(r["partition"], r["offset"], pid, c) for c in checks]
    return out


def viral_posts_top_k(d, k=10):
    best = {}
    for r in records(d):
        obj = parse(r["value"])
        pid, vs = clean(field(obj, "id")), clean(field(obj, "viral_score"))
        if pid is not None and vs is not None:
            best[pid] = max(best.get(pid, vs), vs)
    ordered = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, pid, v) for i, (pid, v) in enumerate(ordered)]


def user_post_leaderboard(d):
    posts_, recs = collections.defaultdict(set), collections.Counter()
    for r in records(d):
        obj = parse(r["value"])
        u = clean(field(obj, "username"))
        if u is None:
            continue
        recs[u] += 1
        pid = clean(field(obj, "id"))
        if pid is not None:
            posts_[u].add(pid)
    total = sum(recs.values())
    ordered = sorted(recs, key=lambda u: (-len(posts_[u]), -recs[u], u))
    return [(u, len(posts_[u]), recs[u], recs[u] / total, i + 1) for i, u in enumerate(ordered)]


def resent_batch_report(d):
    acc = collections.defaultdict(list)
    for r in records(d):
        obj = parse(r["value"])
        pid, st = clean(field(obj, "id")), obj.get("streaming_timestamp") if isinstance(obj, dict) else None
        if pid is not None and isinstance(st, str):
            acc[pid].append(st)
    return [(pid, len(set(s)), len(s), min(s), max(s)) for pid, s in acc.items() if len(set(s)) >= 2]


def post_state_upsert(d):
    latest, deliveries = {}, collections.Counter()
    for r in records(d):
        obj = parse(r["value"])
        pid = clean(field(obj, "id"))
        if pid is None:
            continue
        deliveries[pid] += 1
        key = (r["timestamp"], r["partition"], r["offset"])
        if pid not in latest or key > latest[pid][0]:
            latest[pid] = (key, r["partition"], r["offset"], clean(field(obj, "streaming_timestamp")),
                           clean(field(obj, "total_likes")), clean(field(obj, "total_retweets")),
                           clean(field(obj, "viral_score")))
    return [(pid, *v[1:], deliveries[pid]) for pid, v in latest.items()]


def consumer_lag_report(d):
    ends = {}
    for r in rows(d, "post_messages"):
        ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"] + 1)
    last = {}
    for g in rows(d, "group_offsets"):
        k = (g["group_id"], g["partition"])
        key = (g["committed_at"], g["committed_offset"])
        if k not in last or key > last[k]:
            last[k] = key
    groups = {g["group_id"] for g in rows(d, "group_offsets")}
    out = []
    for g in groups:
        for p, end in ends.items():
            c = last.get((g, p))
            out.append((g, p, c[1] if c else None, naive(c[0]) if c else None, end, end - c[1] if c else None))
    return out


# ---- the stored corpus -------------------------------------------------------

def corpus(d):
    return rows(d, "posts")


def distinct_posts(d):
    seen = {}
    for r in corpus(d):
        seen.setdefault(r["id"], r)
    return list(seen.values())


def labels(tags):
    return " ".join("#" + t for t in (tags or []) if t is not None)


def corpus_validation(d):
    p = pool(d)
    n = collections.Counter(r["id"] for r in corpus(d))
    out = set()
    for r in corpus(d):
        rules = post_rules(p, r["id"], r["hashtags"], r["likes"], r["retweets"], r["created_at"])
        if not r["text"]:
            rules.append("text")
        if not r["username"]:
            rules.append("username")
        if n[r["id"]] > 1:
            rules.append("repeated")
        out |= {(r["id"], rule) for rule in rules}
    return list(out)


def text_tag_consistency(d):
    out = []
    for r in distinct_posts(d):
        tags = [t for t in (r["hashtags"] or []) if t is not None]
        if not tags:
            continue
        text = r["text"]
        if text is not None and text.endswith(" " + labels(tags)):
            continue
        toks = None if text is None else [w[1:] for w in re.split(r"\s+", text) if w.startswith("#")]
        out.append((r["id"], toks, r["hashtags"]))
    return out


def parse_iso(s):
    return dt.datetime.fromisoformat(s) if iso_ok(s) else None


def iso_time_labels(d):
    out = []
    for r in distinct_posts(d):
        ts = parse_iso(r["created_at"])
        out.append((r["id"], ts, ts.strftime("%Y-%m-%dT%H:%M:%S.%f") if ts else None,
                    ts.strftime("%Y-%m-%d %H:%M:%S") if ts else None))
    return out


def format_post_ids(d):
    out = []
    for r in distinct_posts(d):
        if re.fullmatch(r"[0-9]+", r["id"]):
            n = int(r["id"])
            out.append((r["id"], n, f"{n:06d}"))
    return out


def compose_post_text(d):
    out = []
    for r in distinct_posts(d):
        lab = labels(r["hashtags"])
        t = r["text"]
        sentence = None if t is None else (t[: t.index(".") + 1] if "." in t else t)
        out.append((r["id"], lab, None if sentence is None else sentence + " " + lab))
    return out


def hourly_created_tag_trends(d):
    c = collections.Counter()
    for r in distinct_posts(d):
        ts = parse_iso(r["created_at"])
        if ts is None:
            continue
        for t in r["hashtags"] or []:
            if t is not None:
                c[(ts.replace(minute=0, second=0, microsecond=0), t)] += 1
    return [(h, t, n) for (h, t), n in c.items()]


def corpus_usage_summary(d):
    c, first = collections.Counter(), {}
    for r in corpus(d):
        n = int(r["id"]) if re.fullmatch(r"[0-9]+", r["id"]) else math.inf
        for pos, t in enumerate(r["hashtags"] or []):
            c[t] += 1
            first[t] = min(first.get(t, (math.inf, 0)), (n, pos))
    ordered = sorted(c, key=lambda t: (-c[t], first[t]))
    return [(None if t is None else "#" + t, c[t], i + 1) for i, t in enumerate(ordered)]


def positioned(d):
    return [(i + 1, r) for i, r in enumerate(corpus(d))]


def assign_send_batches(d, size=2250):
    return [(s, r["id"], (s - 1) // size, (s - 1) % size) for s, r in positioned(d)]


def stamp(b, start=dt.datetime(2024, 2, 1), every=2):
    return start + dt.timedelta(seconds=every * b)


def stamp_ingest_fields(d, size=2250):
    out = []
    for s, r in positioned(d):
        b, pos = (s - 1) // size, (s - 1) % size
        t = stamp(b)
        epoch = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        out.append((s, t.strftime("%Y-%m-%dT%H:%M:%S.%f"), f"{epoch // 10**6}.{epoch % 10**6:06d}-{pos}"))
    return out


def add_engagement_totals(d, size=2250):
    return [(s, r["likes"] + ((s - 1) % size) % 100, r["retweets"] + ((s - 1) % size) % 50) for s, r in positioned(d)]


def add_viral_score(d, size=2250):
    return [(s, (tl + tr) / 1000) for s, tl, tr in add_engagement_totals(d, size)]


def publish_corpus_to_topic(d, size=1000):
    st = {s: (a, b) for s, a, b in stamp_ingest_fields(d, size)}
    eng = {s: (a, b) for s, a, b in add_engagement_totals(d, size)}
    return [(s, r["id"], (s - 1) // size, (s - 1) % size, *eng[s], sum(eng[s]) / 1000, *st[s]) for s, r in positioned(d)]


def undelivered_posts(d):
    delivered = set()
    for r in rows(d, "post_messages"):
        obj = parse(r["value"])
        if isinstance(obj, dict) and obj.get("id") is not None:
            delivered.add(scalar_text(obj["id"]))
    return [(r["id"], r["username"], r["created_at"]) for r in distinct_posts(d) if r["id"] not in delivered]


def delivery_reconciliation(d):
    ids = {r["id"] for r in corpus(d)}
    n = collections.Counter()
    foreign = 0
    for r in records(d):
        obj = parse(r["value"])
        pid = scalar_text(obj.get("id")) if isinstance(obj, dict) else None
        if pid is None or pid not in ids:
            foreign += 1
        else:
            n[pid] += 1
    return [(len(ids), sum(1 for i in ids if n[i] == 1), sum(1 for i in ids if n[i] >= 2),
             sum(1 for i in ids if n[i] == 0), foreign)]


def payload_corpus_diff(d):
    by_id = {r["id"]: r for r in corpus(d)}
    out = []
    for r in records(d):
        obj = parse(r["value"])
        if not isinstance(obj, dict):
            continue
        pid = scalar_text(obj.get("id"))
        if pid not in by_id:
            continue
        c = by_id[pid]
        for f in ["text", "username", "created_at", "hashtags", "likes", "retweets"]:
            a, b = obj.get(f), c[f]
            if not (a == b and type(a) is type(b) or (a is None and b is None)
                    or (isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and a == b)):
                out.append((r["partition"], r["offset"], pid, f))
    return out


def sent_records(d):
    runs = rows(d, "producer_runs")
    owner = {}
    for run in runs:
        for p in range(run["first_partition"], run["first_partition"] + run["partition_count"]):
            owner[p] = run["run_id"]
    out = []
    for r in records(d):
        obj = parse(r["value"])
        st = obj.get("streaming_timestamp") if isinstance(obj, dict) else None
        if isinstance(st, str) and r["partition"] in owner:
            out.append((owner[r["partition"]], st, r, obj))
    return runs, out


def _batches(d):
    runs, sent = sent_records(d)
    b = collections.defaultdict(collections.Counter)
    for rid, st, _, _ in sent:
        if parse_iso(st) is not None:
            b[rid][st] += 1
    return runs, b


def producer_final_stats(d):
    runs, b = _batches(d)
    out = []
    for run in runs:
        bs = b.get(run["run_id"], {})
        sent = sum(bs.values())
        if bs:
            last = max(bs, key=lambda s: (parse_iso(s), bs[s]))
            secs = (parse_iso(last) - naive(run["started_at"])) / dt.timedelta(seconds=1)
            out.append((run["run_id"], sent, secs, sent / secs if secs > 0 else 0.0, bs[last]))
        else:
            out.append((run["run_id"], 0, None, 0.0, None))
    return out


def producer_ingest_progress(d):
    runs, b = _batches(d)
    out = []
    for run in runs:
        bs = b.get(run["run_id"], {})
        ticks = sorted({next_tick(parse_iso(s)) for s in bs})
        for tick in ticks:
            before = [s for s in bs if parse_iso(s) < tick]
            sent = sum(bs[s] for s in before)
            last = max(before, key=lambda s: (parse_iso(s), bs[s]))
            secs = (tick - naive(run["started_at"])) / dt.timedelta(seconds=1)
            out.append((run["run_id"], tick, sent, run["target"] - sent, 100 * sent / run["target"],
                        sent / secs if secs > 0 else 0.0, bs[last]))
    return out


def send_batch_summary(d):
    _, sent = sent_records(d)
    acc = {}
    for rid, st, r, obj in sent:
        a = acc.setdefault((rid, st), [0, set(), None, [], []])
        a[0] += 1
        pid = clean(field(obj, "id"))
        if pid is not None:
            a[1].add(pid)
        bid = clean(field(obj, "batch_id"))
        if bid is not None and re.search(r"-[0-9]+\Z", bid):
            a[2] = max(a[2] or 0, int(bid.rsplit("-", 1)[-1])) if a[2] is not None else int(bid.rsplit("-", 1)[-1])
        a[3].append(r["timestamp"])
    return [(rid, st, a[0], len(a[1]), a[2], min(a[3]), max(a[3])) for (rid, st), a in acc.items()]


def trending_tags(d, top=5):
    c = collections.Counter()
    for r, _, _, t in occurrences(d):
        if t is not None:
            c[(tick_floor(r["timestamp"], 60), t)] += 1
    rows = collections.defaultdict(list)
    for (m, t), n in c.items():
        prev = c.get((m - dt.timedelta(seconds=60), t), 0)
        rows[m].append((t, n, prev, n - prev))
    out = []
    for m, lst in rows.items():
        lst.sort(key=lambda x: (-x[3], -x[1], x[0]))
        out += [(m, i + 1, t, n, p, rise) for i, (t, n, p, rise) in enumerate(lst[:top])]
    return out


def ingest_latency_exact(d):
    """Per run: records and the sorted delays in ms."""
    runs, sent = sent_records(d)
    delays = collections.defaultdict(list)
    for rid, st, r, _ in sent:
        ts = parse_iso(st)
        if ts is not None:
            delays[rid].append((r["timestamp"] - ts) / dt.timedelta(milliseconds=1))
    return {rid: sorted(v) for rid, v in delays.items()}


def tag_velocity_alerts(d, window=10, factor=3.0, min_count=5):
    c = collections.Counter()
    for r, _, _, t in occurrences(d):
        if t is not None:
            c[(tick_floor(r["timestamp"], 60), t)] += 1
    out = []
    for (m, t), n in c.items():
        trailing = sum(c.get((m - dt.timedelta(minutes=k), t), 0) for k in range(1, window + 1)) / window
        if n >= min_count and n > factor * trailing:
            out.append((m, t, n, trailing, n / trailing if trailing > 0 else None))
    return out


def consumer_catchup_eta(d):
    commits = collections.defaultdict(list)
    for g in rows(d, "group_offsets"):
        commits[(g["group_id"], g["partition"])].append((g["committed_at"], g["committed_offset"]))
    out = []
    for g, p, _, _, _, lag in consumer_lag_report(d):
        c = sorted(commits.get((g, p), []))
        rate = None
        if c:
            secs = (c[-1][0] - c[0][0]) / dt.timedelta(seconds=1)
            rate = (c[-1][1] - c[0][1]) / secs if secs > 0 else None
        eta = lag / rate if rate is not None and rate > 0 and lag is not None else None
        out.append((g, p, lag, rate, eta))
    return out


def leaderboard_truth_check(d):
    ids = {r["id"] for r in corpus(d)}
    c, t = collections.Counter(), collections.Counter()
    for r in corpus(d):
        c.update((r["id"], tag) for tag in r["hashtags"] or [])
    for r in records(d):
        obj = parse(r["value"])
        pid = scalar_text(obj.get("id")) if isinstance(obj, dict) else None
        t.update((pid, tag) for tag in tags_of(obj) or [])
    out = collections.defaultdict(lambda: [0] * 5)
    for pid, tag in set(c) | set(t):
        n, m = c[pid, tag], t[pid, tag]
        own = pid in ids
        for i, v in enumerate([n, m, max(n - m, 0) * own, max(m - n, 0) * own, m * (not own)]):
            out[tag][i] += v
    return [(tag, *v) for tag, v in out.items()]


def leaderboard_intervals(d):
    inc = collections.defaultdict(collections.Counter)
    for r, _, _, tag in occurrences(d):
        inc[tag][next_tick(r["timestamp"])] += 1
    out = []
    for tag, n in inc.items():
        ticks = sorted(n)
        out += [(tag, a, b, sum(n[x] for x in ticks[: i + 1])) for i, (a, b) in enumerate(zip(ticks, ticks[1:] + [None]))]
    return out


def account_posting_sessions(d, gap=dt.timedelta(minutes=5)):
    by = collections.defaultdict(list)
    for r in records(d):
        obj = parse(r["value"])
        name = scalar_text(obj.get("username")) if isinstance(obj, dict) else None
        if name is not None:
            by[name].append((r["timestamp"], scalar_text(obj.get("id"))))
    out = []
    for name, posts in by.items():
        posts.sort(key=lambda x: x[0])
        start = 0
        for i in range(1, len(posts) + 1):
            if i == len(posts) or posts[i][0] - posts[i - 1][0] > gap:
                part = posts[start:i]
                out.append((name, part[0][0], part[-1][0], len(part), len({p for _, p in part if p is not None})))
                start = i
    return out


def consumer_lag_history(d):
    log = collections.defaultdict(list)
    for r in rows(d, "post_messages"):
        log[r["topic"], r["partition"]].append((naive(r["timestamp"]), r["offset"]))
    out = set()
    for r in rows(d, "group_offsets"):
        at = naive(r["committed_at"])
        end = 1 + max((o for t, o in log[r["topic"], r["partition"]] if t <= at), default=-1)
        out.add((r["group_id"], r["topic"], r["partition"], at, r["committed_offset"], end, end - r["committed_offset"]))
    return list(out)


def finish_interrupted_publish(d, size=1000):
    """All columns but ``value``, and the object that ``value`` holds."""
    left = {r[0] for r in undelivered_posts(d)}
    todo = sorted({r["id"]: r for r in corpus(d) if r["id"] in left}.values(), key=lambda r: (len(r["id"]), r["id"]))
    out = []
    for i, r in enumerate(todo):
        batch, pos = divmod(i, size)
        at = dt.datetime(2026, 3, 14, 12) + dt.timedelta(seconds=2 * batch)
        likes, retweets = r["likes"] + pos % 100, r["retweets"] + pos % 50
        fields = {"total_likes": likes, "total_retweets": retweets, "viral_score": (likes + retweets) / 1000,
                  "streaming_timestamp": at.strftime("%Y-%m-%dT%H:%M:%S.%f"),
                  "batch_id": f"{int(at.replace(tzinfo=UTC).timestamp())}.000000-{pos}"}
        post = {k: r[k] for k in ("id", "text", "username", "created_at", "hashtags", "likes", "retweets")}
        out.append(((i + 1, r["id"], batch, pos, *fields.values()), post | fields))
    return out


def kept_records(d):
    """The first record of every post id: what a rebuilt topic holds, in (partition, offset) order."""
    best = {}
    for r in records(d):
        obj = parse(r["value"])
        key = scalar_text(obj.get("id")) if isinstance(obj, dict) else None
        if key is not None:
            best[key] = min(best.get(key, r), r, key=lambda x: (x["timestamp"], x["partition"], x["offset"]))
    return sorted(best.values(), key=lambda r: (r["partition"], r["offset"]))


def rebuild_clean_topic(d):
    seen = collections.Counter()
    out = []
    for r in kept_records(d):
        out.append((r["partition"], seen[r["partition"]], r["offset"], r["timestamp"], r["value"]))
        seen[r["partition"]] += 1
    return out


def migrate_group_offsets(d):
    last = {}
    for r in rows(d, "group_offsets"):
        key, at = (r["group_id"], r["topic"], r["partition"]), (naive(r["committed_at"]), r["committed_offset"])
        last[key] = max(last.get(key, at), at)
    kept = kept_records(d)
    return [(g, t, p, end, sum(r["topic"] == t and r["partition"] == p and r["offset"] < end for r in kept))
            for (g, t, p), (_, end) in last.items()]


def repaired_time(text):
    forms = [(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"), (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}", "%Y-%m-%dT%H:%M:%S.%f"),
             (r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d", "%Y/%m/%d %H:%M:%S")]
    for pattern, form in forms:
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return dt.datetime.strptime(text, form).strftime("%Y-%m-%dT%H:%M:%S.%f")
            except ValueError:
                return None
    return None


def repair_corpus(d):
    def tidy(tags):
        folded = [unicodedata.normalize("NFKC", t).strip().lower() for t in tags or [] if t is not None]
        return list(dict.fromkeys(t for t in folded if t))

    out = []
    for r in {r["id"]: r for r in corpus(d)}.values():
        at = repaired_time(r["created_at"])
        tags = tidy(r["hashtags"]) or tidy([w[1:] for w in (r["text"] or "").split() if w.startswith("#")])
        if r["text"] and r["username"] and at and tags:
            out.append((r["id"], r["text"], r["username"], at, tags, r["likes"], r["retweets"]))
    return out


def rolling_tag_uses(d):
    """(window end, tag) -> the users and the scores of its occurrences in the half hour before."""
    step, uses = dt.timedelta(minutes=5), collections.defaultdict(lambda: ([], []))
    for r, obj, _, tag in occurrences(d):
        start = r["timestamp"] - (r["timestamp"] - dt.datetime(1970, 1, 1)) % step
        for i in range(1, 7):
            if tag is not None:
                users, scores = uses[start + i * step, tag]
                users.append(scalar_text(obj.get("username")))
                scores.append(clean(field(obj, "viral_score")))
    return uses
