"""Connected components against a brute-force union-find, and estimates within their bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plantrisk.operators.graph import bipartite_components
from plantrisk.plans import analytics as A
from plantrisk.sources.raw import RawTables
from tests.conftest import data_dir


def union_find(edges, nodes):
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
    return {n: find(n) for n in nodes}


def test_bipartite_components_on_a_chain(spark):
    # f1-n1-f2-n2-f3 is one component; f4 is alone; f5-n3 alone with its name.
    edges = spark.createDataFrame([("f1", "n1"), ("f2", "n1"), ("f2", "n2"), ("f3", "n2"), ("f5", "n3")], "f string, n string")
    nodes = spark.createDataFrame([("f4",)], "f string")
    labels, names = bipartite_components(edges, "f", "n", nodes=nodes)
    assert {r.f: r.label for r in labels.collect()} == {"f1": "f1", "f2": "f1", "f3": "f1", "f4": "f4", "f5": "f5"}
    assert {r.n: r.label for r in names.collect()} == {"n1": "f1", "n2": "f1", "n3": "f5"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    return RawTables.load(spark, os.path.join(data_dir(), request.param))


def test_address_clusters_match_union_find(raw):
    got = {r.EPAFacilityID: (r.cluster_id, r.size) for r in A.facility_address_clusters(raw).collect()}
    rows = raw.filings.where(F.col("EPAFacilityID").isNotNull() & F.col("FacilityStr1").isNotNull()
                             & F.col("FacilityZipCode").isNotNull()).select(
        "EPAFacilityID", "FacilityStr1", "FacilityZipCode").collect()

    def site(r):
        z = r.FacilityZipCode.strip().split("-")[0]
        return (" ".join(r.FacilityStr1.split()).upper(), z.rjust(5, "0"))
    by_site = {}
    for r in rows:
        by_site.setdefault(site(r), []).append(r.EPAFacilityID)
    edges = [(ids[0], other) for ids in by_site.values() for other in ids[1:]]
    roots = union_find(edges, {r.EPAFacilityID for r in rows})
    sizes = {}
    for n, root in roots.items():
        sizes[root] = sizes.get(root, 0) + 1
    want = {n: (root, sizes[root]) for n, root in roots.items() if sizes[root] >= 2}
    assert got == want and len(want) > 0


def test_company_components_match_union_find(raw):
    got = {r.EPAFacilityID: (r.component_id, r.facilities) for r in A.facility_company_components(raw).collect()}
    rows = raw.filings.where(F.col("EPAFacilityID").isNotNull()).select(
        "EPAFacilityID", "ParentCompanyName", "Company2Name", "OperatorName").collect()

    def norm(s):
        if s is None:
            return None
        v = " ".join(s.split()).upper().lower()
        return v or None
    nodes = {r.EPAFacilityID for r in rows}
    owner = {}
    edges = []
    for r in rows:
        for s in (r.ParentCompanyName, r.Company2Name, r.OperatorName):
            n = norm(s)
            if n is not None:
                if n in owner:
                    edges.append((owner[n], r.EPAFacilityID))
                else:
                    owner[n] = r.EPAFacilityID
    roots = union_find(edges, nodes)
    sizes = {}
    for n, root in roots.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {n: (root, sizes[root]) for n, root in roots.items()}


def test_approx_facilities_within_five_percent(raw):
    est = {r.ChemicalID: r.facilities for r in A.approx_facilities_per_chemical(raw).collect()}
    owners = raw.filings.where(F.col("EPAFacilityID").isNotNull()).select("FacilityID", "EPAFacilityID")
    exact = {r.ChemicalID: r.n for r in A.held_by_filing(raw, owners).groupBy("ChemicalID").agg(
        F.countDistinct("EPAFacilityID").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_approx_quantiles_within_rank_tolerance(raw):
    got = {r.ChemicalID: r for r in A.approx_held_quantity_quantiles(raw).collect()}
    q = F.col("Quantity")
    rows = A.known_held_chemicals(raw).where(q.isNotNull() & ~F.isnan(q)).select("ChemicalID", "Quantity").collect()
    values = {}
    for r in rows:
        values.setdefault(r.ChemicalID, []).append(r.Quantity)
    assert got.keys() == values.keys()
    for cid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cid].n == n
        for p, v in ((0.5, got[cid].q50), (0.9, got[cid].q90), (0.99, got[cid].q99)):
            at_most = sum(1 for x in vs if x <= v)
            below = sum(1 for x in vs if x < v)
            assert below - 0.01 * n <= p * n <= at_most + 0.01 * n, (cid, p, v)


def test_components_of_long_chain_and_random_graph(spark):
    import random
    from plantrisk.operators.graph import connected_components
    rnd = random.Random(7)
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    rnd.shuffle(chain)
    rand = [(f"r{rnd.randrange(400):03d}", f"r{rnd.randrange(400):03d}") for _ in range(300)]
    edges = chain + rand
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(edges, "s string, d string"), "s", "d").collect()}
    nodes = {n for e in edges for n in e}
    want = union_find(edges, nodes)
    assert got == want
    assert got["c0300"] == "c0000"
