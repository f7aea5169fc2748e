"""Queries without an exact statement, checked against their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geohousing import jobs


def test_approx_distinct_within_five_percent(spark, tables_odd):
    got = {r.code_commune: r for r in jobs.approx_distinct_parcels_by_commune(spark, tables_odd).collect()}
    exact = (jobs.table(spark, tables_odd, jobs.SALES).groupBy("code_commune")
             .agg(F.countDistinct("id_parcelle").alias("p"), F.countDistinct("id_mutation").alias("m"),
                  F.count(F.lit(1)).alias("n")).collect())
    assert set(got) == {r.code_commune for r in exact}
    for r in exact:
        g = got[r.code_commune]
        assert g.nb_lignes == r.n
        assert abs(g.nb_parcelles - r.p) <= 0.05 * r.p and abs(g.nb_mutations - r.m) <= 0.05 * r.m


def test_approx_median_rank_within_one_percent(spark, tables_small):
    got = jobs.approx_median_price_by_school(spark, tables_small)
    exact = jobs.home_school_pairs_nationwide(spark, tables_small)
    checked = got.join(exact, "code_etablissement").groupBy("code_etablissement", "mediane_approx", "nb_ventes").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prix_metre_carre") < F.col("mediane_approx")).cast("long")).alias("below"),
        F.sum((F.col("prix_metre_carre") <= F.col("mediane_approx")).cast("long")).alias("upto"))
    for r in checked.collect():
        assert r.n == r.nb_ventes
        # some rank among the equal values lies within 1% of n/2; for small odd n no
        # rank can be closer than 0.5, so that is the bound there
        tol = max(0.01 * r.n, 0.5)
        assert r.below + 1 - tol <= r.n / 2 <= r.upto + tol


def test_stratified_sample_bounds_and_reproducible(spark, tables_odd):
    sample = jobs.stratified_sales_sample(spark, tables_odd, seed=7)
    again = jobs.stratified_sales_sample(spark, tables_odd, seed=7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    sizes = {r.code_departement: r["count"] for r in jobs.table(spark, tables_odd, jobs.SALES)
             .groupBy("code_departement").count().collect()}
    drawn = {r.code_departement: r["count"] for r in sample.groupBy("code_departement").count().collect()}
    for dep, n in sizes.items():
        k, mean = drawn.get(dep, 0), 0.01 * n
        assert mean - 3 * math.sqrt(mean) - 1 <= k <= mean + 3 * math.sqrt(mean) + 1
    assert sample.exceptAll(jobs.table(spark, tables_odd, jobs.SALES)).isEmpty()


def test_location_clusters(spark, tables_small):
    clusters = jobs.home_location_clusters(spark, tables_small)
    assert clusters.select("groupe").distinct().count() <= 50
    assert clusters.count() == jobs.cleaned_homes(spark, tables_small).select("latitude_log", "longitude_log").distinct().count()
