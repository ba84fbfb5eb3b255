"""Hotspot clustering, near-duplicate addresses and their groups against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from blotter.operators.addresses import connected_components, near_duplicate_addresses
from blotter.operators.clusters import hotspot_clusters
from blotter.schema import FEED_SCHEMA


def _lloyd(points, max_rounds=100):
    ids = sorted({a for a, _, _ in points})
    xy = np.array([(la, lo) for _, la, lo in points])
    area = np.array([a for a, _, _ in points])
    centres = np.array([xy[area == i].mean(axis=0) for i in ids])
    previous = None
    for _ in range(max_rounds):
        d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        changed = len(xy) if previous is None else int((assign != previous).sum())
        centres = np.array([xy[assign == k].mean(axis=0) if (assign == k).any() else centres[k] for k in range(len(ids))])
        previous = assign
        if changed == 0:
            break
    return {ids[k]: (centres[k][0], centres[k][1], int((previous == k).sum())) for k in range(len(ids))}


def test_hotspots_match_brute_force(spark):
    rng = random.Random(7)
    blobs = [(34.0, -118.2), (34.1, -118.4), (33.9, -118.3)]
    # Made-up points: three blobs, areas assigned partly at random so seeds are off-centre.
    points = []
    for i in range(600):
        cy, cx = blobs[i % 3]
        area = (i % 3) + 1 if rng.random() < 0.7 else rng.randint(1, 4)
        points.append((area, cy + rng.gauss(0, 0.03), cx + rng.gauss(0, 0.03)))
    df = spark.createDataFrame(points, "cluster int, lat double, lon double").repartition(4)
    got = {r.cluster_id: (r.center_lat, r.center_lon, r.points) for r in hotspot_clusters(df).collect()}
    want = _lloyd(points)
    assert set(got) == set(want)
    for k in want:
        assert got[k][2] == want[k][2]
        assert abs(got[k][0] - want[k][0]) < 1e-9 and abs(got[k][1] - want[k][1]) < 1e-9


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _feed_with_locations(spark, names):
    rows = []
    for n in names:
        row = {f.name: None for f in FEED_SCHEMA.fields}
        row.update(location=n, area=1, crm_cd=1, extract_no=1, lat=0.0, lon=0.0)
        rows.append(tuple(row[f.name] for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = ["100 MAIN ST", "100 MAIN AV", "100 MAIN", "100 MAINE ST", "200 OAK PL", "200 OAK PLACE", " 200 OAK PL",
            "200 0AK PL", "100", "1000 MAIN ST", "ÉLAN WY", "ELAN WY", "300 AA", "300 AAA", "300 AAAA", "300 A"]
    names = base + ["".join(rng.choice("AB ") for _ in range(rng.randint(3, 7))) for _ in range(40)]
    feed = _feed_with_locations(spark, names + names[:5])
    got = {(r.name_a, r.name_b): r.distance for r in near_duplicate_addresses(feed).collect()}
    normalized = sorted({re.sub("[ \t\n\x0b\x0c\r]+", " ", x).replace("PLACE", "PL") for x in names})
    want = {}
    for a, b in itertools.combinations(normalized, 2):
        a, b = min(a, b), max(a, b)
        if a.lstrip(" ").split(" ")[0] == b.lstrip(" ").split(" ")[0]:
            d = _levenshtein(a, b)
            if 1 <= d <= 2:
                want[(a, b)] = d
    assert got == want


def test_variants_are_sorted_in_as_many_tasks_as_they_need(spark, monkeypatch):
    from blotter.operators import addresses

    streets = [f"{n} {street} ST" for n in range(40) for street in ("MAIN", "MAIM", "OAKWOOD", "OAKWODO")]
    rows = [tuple(s if f.name == "location" else None for f in FEED_SCHEMA.fields) for s in streets]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    tasks, repartition = [], type(feed).repartition
    monkeypatch.setattr(type(feed), "repartition", lambda df, n, *cols: tasks.append(n) or repartition(df, n, *cols))
    whole = sorted(map(tuple, near_duplicate_addresses(feed).collect()))
    monkeypatch.setattr(addresses, "VARIANTS_PER_TASK", 1000)
    assert sorted(map(tuple, near_duplicate_addresses(feed).collect())) == whole and len(whole) == 80
    assert tasks[0] == 1 and tasks[1] > 10


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)] + [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(20)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in connected_components(node_df, edge_df).collect()}
    assert got == want
    assert connected_components(node_df, edge_df.where(F.lit(False))).where("node != label").count() == 0


def test_packed_points_give_the_sums_of_single_ones():
    import pandas as pd

    from blotter.operators.clusters import _packing, _round_partials

    points = pd.DataFrame({"lat": [0.1, 0.9, 1.2], "lon": [0.0, 1.0, 1.1]})
    ids, centres = np.array([1, 2]), np.array([[0.0, 0.0], [1.0, 1.0]])
    single = next(_round_partials(ids, centres)(iter([points])))
    assert single.equals(next(_round_partials(ids, centres, packed=True)(_packing()(iter([points])))))


def test_round_step_needs_nothing_of_this_package_on_workers():
    import subprocess
    import sys

    import pandas as pd
    from pyspark import cloudpickle

    from blotter.operators.clusters import _round_partials

    step = _round_partials(np.array([1, 2]), np.array([[0.0, 0.0], [1.0, 1.0]]), None)
    payload = cloudpickle.dumps(step)
    batch = pd.DataFrame({"lat": [0.1, 0.9, 1.2], "lon": [0.0, 1.0, 1.1]})
    code = (
        "import pickle, sys\n"
        "sys.path = [p for p in sys.path if 'repo' not in p]\n"
        "step, batch = pickle.loads(sys.stdin.buffer.read())\n"
        "out = next(step(iter([batch])))\n"
        "print(list(out['n']))\n"
    )
    run = subprocess.run(
        [sys.executable, "-c", code], input=cloudpickle.dumps((step, batch)), capture_output=True, cwd="/", check=True
    )
    assert payload and run.stdout.decode().strip() == "[1, 2]"
