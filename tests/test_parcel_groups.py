"""Parcel groups against a union-find over the same sale lines."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from geohousing import jobs


def _union_find_groups(path: str) -> dict[str, tuple[str, int, int]]:
    t = pq.read_table(path, columns=["id_parcelle", "id_mutation"]).to_pylist()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sale = defaultdict(set)
    for r in t:
        parent.setdefault(r["id_parcelle"], r["id_parcelle"])
        by_sale[r["id_mutation"]].add(r["id_parcelle"])
    for parcels in by_sale.values():
        first, *rest = sorted(parcels)
        for p in rest:
            a, b = find(first), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for p in parent:
        members[find(p)].add(p)
    sales = defaultdict(set)
    for r in t:
        sales[find(r["id_parcelle"])].add(r["id_mutation"])
    out = {}
    for root, ps in members.items():
        for p in ps:
            out[p] = (min(ps), len(ps), len(sales[root]))
    return out


def test_parcel_groups_match_union_find(spark, tables_odd):
    got = {r.id_parcelle: (r.groupe, r.nb_parcelles, r.nb_mutations)
           for r in jobs.parcel_groups(spark, tables_odd).collect()}
    want = _union_find_groups(os.path.join(tables_odd, "mutations.parquet"))
    assert got == want
    assert any(v[1] > 1 for v in want.values())
