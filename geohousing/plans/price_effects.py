"""Prices over time and by distance, with what else differs between homes held constant.

Both are least-squares fits whose normal equations are small, however many sales there are:
Spark adds up their terms in partial aggregates, and only these sums are solved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geohousing.functions.levels import MAIN_LEVELS
from geohousing.operators.nearest import HOME_LOCATION, nearest_distance_by_group
from geohousing.plans.sales_reports import month_start, repeat_sales_pairs

#: search radii for the nearest school; the last is the farthest that counts, in km
PREMIUM_RADII_KM = (5.0, 25.0, 50.0)
#: a combination of distances that varies less than this, relative to the others, doesn't vary
LEAST_VARIATION = 1e-10


def _positive(value: str) -> Column:
    return (F.col(value) > 0) & (F.col(value) < float("inf"))


def monthly_changes(sales: DataFrame) -> DataFrame:
    """Parcels sold twice, counted by department and the months of both sales, with the sum of the logarithms
    of their value ratios. There are at most as many rows as pairs of months, whatever the number of sales."""
    departments = sales.groupBy("id_parcelle").agg(F.min("code_departement").alias("code_departement"))
    pairs = repeat_sales_pairs(sales).where(_positive("valeur_avant") & _positive("valeur_apres"))
    return pairs.join(departments, "id_parcelle").groupBy(
        "code_departement", month_start("date_avant").alias("mois_avant"), month_start("date_apres").alias("mois_apres")).agg(
        F.count(F.lit(1)).alias("nb_paires"), F.sum(F.ln("valeur_apres") - F.ln("valeur_avant")).alias("hausse"))


def _department_index(changes: pd.DataFrame) -> pd.DataFrame:
    """Index by month from one department's changes: the months are nodes, linked by the pairs sold in both."""
    months = sorted({*changes["mois_avant"], *changes["mois_apres"]})
    number = {month: i for i, month in enumerate(months)}
    before, after = (changes[c].map(number).to_numpy() for c in ("mois_avant", "mois_apres"))
    count, rise = changes["nb_paires"].to_numpy(), changes["hausse"].to_numpy()
    pairs, rises = np.zeros((len(months), len(months))), np.zeros(len(months))
    np.add.at(pairs, (before, after), count)
    np.add.at(rises, after, rise)
    np.add.at(rises, before, -rise)
    of_month = pairs.sum(0) + pairs.sum(1) - np.diag(pairs)
    links = pairs + pairs.T
    np.fill_diagonal(links, 0)
    linked = np.arange(len(months)) == 0
    while (links[linked].any(0) & ~linked).any():
        linked |= links[linked].any(0)
    rest = np.flatnonzero(linked)[1:]
    level = np.zeros(len(months))
    level[rest] = np.linalg.solve((np.diag(links.sum(0)) - links)[np.ix_(rest, rest)], rises[rest])
    return pd.DataFrame({"code_departement": changes["code_departement"].iloc[0], "mois": months, "indice": 100 * np.exp(level),
                         "nb_paires": of_month.astype(int)})[linked]


def repeat_sales_price_index(sales: DataFrame) -> DataFrame:
    """Monthly home prices by department, 100 in its first month, from parcels sold more than once.

    Each parcel is compared with itself only, so it doesn't matter which homes happen to be sold in a month.
    The index fits all pairs best in the sense of least squares. Months that no chain of pairs links to the first have no row.
    """
    return monthly_changes(sales).groupBy("code_departement").applyInPandas(
        _department_index, "code_departement string, mois date, indice double, nb_paires long")


def determined_effects(products: np.ndarray, with_outcome: np.ndarray) -> list[float | None]:
    """Solution of ``products @ effects = with_outcome``, None for effects that the equations leave open."""
    size = np.sqrt(np.diag(products))
    varies = np.flatnonzero(size > 0)
    effects: list[float | None] = [None] * len(size)
    if len(varies):
        size = size[varies]
        values, directions = np.linalg.eigh(products[np.ix_(varies, varies)] / np.outer(size, size))
        fixed = values > LEAST_VARIATION * values.max()
        found = directions[:, fixed] @ (directions[:, fixed].T @ (with_outcome[varies] / size) / values[fixed]) / size
        for i, effect, open_part in zip(varies, found, np.abs(directions[:, ~fixed]).max(axis=1, initial=0)):
            effects[i] = float(effect) if open_part < 1e-6 else None
    return effects


def school_proximity_premium(homes: DataFrame, schools: DataFrame, levels: list[str] = MAIN_LEVELS,
                             radii: tuple[float, ...] = PREMIUM_RADII_KM) -> DataFrame:
    """By level, the relative change of a home's price per m² for each km to the nearest school of that level, the
    distances to the other levels being equal.

    Homes are compared only within their commune and dwelling type (``homes`` carry ``code_commune``), and only homes with a school of
    every level within the last of ``radii`` count. An effect is NULL where the distances don't vary enough to tell.
    """
    priced = homes.where(_positive("prix_metre_carre")).select(
        *HOME_LOCATION, "code_commune", "type_local", F.ln("prix_metre_carre").alias("prix"))
    targets = schools.where(F.col("degre_etude").isin(*levels)).select("degre_etude", "latitude_ecole", "longitude_ecole")
    nearest = nearest_distance_by_group(
        priced.select(*HOME_LOCATION), targets, "degre_etude", levels, loc_lat="latitude_log", loc_lon="longitude_log",
        target_lat="latitude_ecole", target_lon="longitude_ecole", radii=radii)
    wide = nearest.groupBy(*HOME_LOCATION).pivot("degre_etude", levels).agg(F.min("distance_km")).dropna(subset=levels)
    columns = [*levels, "prix"]
    terms = [(a, b) for i, a in enumerate(columns[:-1]) for b in columns[i:]]
    # Spark merges covariances without losing precision to large means, so each group's are centred on its own.
    groups = priced.join(wide, HOME_LOCATION).groupBy("code_commune", "type_local").agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in terms])
    total = groups.agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(f"`{a}*{b}`")).alias(f"{a}*{b}") for a, b in terms]).first()
    products = np.zeros((len(columns), len(columns)))
    for a, b in terms:
        i, j = columns.index(a), columns.index(b)
        products[i, j] = products[j, i] = total[f"{a}*{b}"] or 0.0
    effects = determined_effects(products[:-1, :-1], products[:-1, -1])
    return homes.sparkSession.createDataFrame(
        [(level, None if b is None else float(np.expm1(b)), total.n or 0) for level, b in zip(levels, effects)],
        "degre_etude string, effet_par_km double, nb_logements long")
