"""Reports over the sales register: data quality, sale-level views, price
statistics by place and time, and parcel histories.

Sales lines of one sale are co-located with one hash shuffle on ``id_mutation``
wherever a report needs both exact de-duplication and a per-sale aggregate: a
hash partitioning on the sale id also satisfies the de-duplication, so Spark
plans a single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geohousing.functions.geo import is_located
from geohousing.functions.text import normalise_street
from geohousing.operators import cleaning
from geohousing.operators.quantiles import approx_quantiles, exact_median, exact_quantiles
from geohousing.schemas import SALES_COLUMN_NAMES

OFF_PLAN = "Vente en l'état futur d'achèvement"
DECILES = [i / 10 for i in range(1, 10)]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(F.try_divide(num.cast("double"), den.cast("double")))


def period_start(unit: str, ts: str | Column = "date_mutation") -> Column:
    """First day of the UTC calendar month, quarter or year, as a date, whatever the session's time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp(ts, F.current_timezone())), unit)


def month_start(ts: str | Column = "date_mutation") -> Column:
    return period_start("month", ts)


# --- data quality -----------------------------------------------------------------

def sales_quality_report(sales: DataFrame) -> DataFrame:
    """Number and share of sale lines failing each cleaning rule, each rule counted
    on its own, plus the exact repeated lines.

    One pass: lines are grouped by their full content (partially aggregated before
    the shuffle); whether a rule fails depends only on that content, so every count is a
    sum over the groups weighted by their number of copies.
    """
    checks = cleaning.home_rule_checks("latitude", "longitude")
    checks.append((cleaning.RULE_NO_POSTAL_CODE, F.col("code_postal").isNull()))
    grouped = sales.groupBy(*SALES_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    totals = grouped.agg(
        F.sum("_copies").alias("_total"),
        *[F.sum(F.when(cond, F.col("_copies")).otherwise(0)).alias(rule) for rule, cond in checks],
        (F.sum("_copies") - F.count(F.lit(1))).alias(cleaning.RULE_REPEATED),
    )
    rules = [rule for rule, _ in checks] + [cleaning.RULE_REPEATED]
    stacked = totals.select(
        "_total",
        F.explode(F.array(*[F.struct(F.lit(r).alias("regle"), F.col(r).cast("long").alias("nb_lignes"))
                            for r in rules])).alias("_r"))
    n = F.coalesce(F.col("_r.nb_lignes"), F.lit(0))
    return stacked.select("_r.regle", n.alias("nb_lignes"), _ratio(n, F.col("_total")).alias("part"))


def tag_sales(sales: DataFrame) -> DataFrame:
    """Every sale line with ``statut`` ('accepte' or 'rejete') and ``motif``, the
    first cleaning rule it breaks (NULL when accepted)."""
    motif = cleaning.first_broken_rule("latitude", "longitude")
    return (sales.withColumn("motif", motif)
            .withColumn("statut", F.when(F.col("motif").isNull(), F.lit("accepte")).otherwise(F.lit("rejete"))))


def quarantine_split(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted home rows, rejected sale lines with their reason)."""
    tagged = tag_sales(sales)
    accepted = cleaning.clean_homes(tagged.where(F.col("statut") == "accepte"))
    rejected = tagged.where(F.col("statut") == "rejete").select(*SALES_COLUMN_NAMES, "motif")
    return accepted, rejected


# --- sale-level views ---------------------------------------------------------------

def dedupe_sale_lines(sales: DataFrame) -> DataFrame:
    """One row per distinct sale line (all 40 columns, NULL equal to NULL, NaN equal
    to NaN) with ``nb_copies``."""
    return sales.groupBy(*SALES_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("nb_copies"))


def _distinct_lines_by_sale(sales: DataFrame) -> DataFrame:
    # One exchange: hash partitioning on the sale id also satisfies the distinct.
    return sales.select(*SALES_COLUMN_NAMES).repartition("id_mutation").dropDuplicates()


def sale_lines_to_mutations(sales: DataFrame) -> DataFrame:
    """One row per sale: shared attributes, value counted once, areas summed."""
    lines = _distinct_lines_by_sale(sales)
    t = F.col("type_local")
    return lines.groupBy("id_mutation").agg(
        F.min("date_mutation").alias("date_mutation"),
        F.min("nature_mutation").alias("nature_mutation"),
        F.min("code_commune").alias("code_commune"),
        F.max("valeur_fonciere").alias("valeur_fonciere"),
        F.count(F.lit(1)).alias("nb_lignes"),
        F.countDistinct("id_parcelle").alias("nb_parcelles"),
        F.sum(F.when(t == "Maison", 1).otherwise(0)).cast("long").alias("nb_maisons"),
        F.sum(F.when(t == "Appartement", 1).otherwise(0)).cast("long").alias("nb_appartements"),
        F.sum(F.when(t == "Dépendance", 1).otherwise(0)).cast("long").alias("nb_dependances"),
        F.sum("surface_reelle_bati").cast("long").alias("surface_bati_totale"),
        F.sum("surface_terrain").cast("long").alias("surface_terrain_totale"),
    )


def share_sale_values(sales: DataFrame) -> DataFrame:
    """Each home sold with its share of the sale's value, by area: sales of many homes then no longer inflate prices.

    Repeated lines count once. One shuffle brings a sale's lines together, for both the value and the area.
    """
    lines = _distinct_lines_by_sale(sales)
    dwelling = F.coalesce(F.col("type_local").isin(*cleaning.DWELLING_TYPES) & (F.col("surface_reelle_bati") >= cleaning.MIN_BUILT_AREA_M2), F.lit(False))
    sale = Window.partitionBy("id_mutation")
    shared = cleaning.with_area_and_price(lines).withColumns({
        "_home": dwelling,
        "_value": F.max(F.nanvl("valeur_fonciere", F.lit(None).cast("double"))).over(sale),
        "_area": F.sum(F.when(dwelling, F.col("surface_fonciere"))).over(sale)})
    price = F.col("_value") / F.col("_area")
    return shared.where("_home AND _value IS NOT NULL").select(
        "id_mutation", "id_parcelle", "type_local", F.col("longitude").alias("longitude_log"), F.col("latitude").alias("latitude_log"),
        "surface_fonciere", (price * F.col("surface_fonciere")).alias("valeur_partagee"), price.alias("prix_metre_carre"))


def bulk_sales(sales: DataFrame, min_lines: int = 10) -> DataFrame:
    """Sales of at least ``min_lines`` distinct lines, with size and value per line."""
    lines = _distinct_lines_by_sale(sales)
    agg = lines.groupBy("id_mutation").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.sum("nombre_lots").cast("long").alias("nb_lots"),
        F.max("valeur_fonciere").alias("valeur_fonciere"),
        F.min("code_commune").alias("code_commune"),
    ).where(F.col("nb_lignes") >= min_lines)
    return agg.select("id_mutation", "nb_lignes", "nb_lots", "valeur_fonciere",
                      (F.col("valeur_fonciere") / F.col("nb_lignes")).alias("valeur_par_ligne"), "code_commune")


def sales_by_address(sales: DataFrame) -> DataFrame:
    """Sales per normalised street address; exact repeated lines count once."""
    keyed = (sales.where(F.col("adresse_nom_voie").isNotNull() & F.col("adresse_numero").isNotNull())
             .withColumn("adresse_suffixe_k", F.coalesce(F.col("adresse_suffixe"), F.lit("")))
             .withColumn("voie_normalisee", normalise_street("adresse_nom_voie")))
    return keyed.groupBy("code_commune", "adresse_numero", F.col("adresse_suffixe_k").alias("adresse_suffixe"),
                         "voie_normalisee").agg(
        F.countDistinct("id_mutation").alias("nb_mutations"),
        F.countDistinct(F.struct(*SALES_COLUMN_NAMES)).alias("nb_lignes"),
        F.max("date_mutation").alias("derniere_vente"),
    )


def new_build_share_by_department(sales: DataFrame) -> DataFrame:
    """Per department and month, the share of sales that are off-plan new builds."""
    per_sale = sales.groupBy("id_mutation").agg(
        F.min("code_departement").alias("code_departement"),
        F.min("date_mutation").alias("date_mutation"),
        F.min("nature_mutation").alias("nature_mutation"),
    )
    agg = per_sale.groupBy("code_departement", month_start().alias("mois")).agg(
        F.count(F.lit(1)).alias("nb_mutations"),
        F.sum(F.when(F.col("nature_mutation") == OFF_PLAN, 1).otherwise(0)).cast("long").alias("nb_vefa"),
    )
    return agg.withColumn("part_vefa", _ratio(F.col("nb_vefa"), F.col("nb_mutations")))


def approx_distinct_parcels_by_commune(sales: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct parcels and sales per commune with the exact line count, in one pass.

    The sketches hold few values almost exactly and many within about one percent, so
    communes of every size are counted alike.
    """
    def distinct(name: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(name, log_registers)), F.lit(0)).cast("long")

    return sales.groupBy("code_commune").agg(
        distinct("id_parcelle").alias("nb_parcelles"), distinct("id_mutation").alias("nb_mutations"),
        F.count(F.lit(1)).alias("nb_lignes"))


def stratified_sample(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the lines of every department.

    Each line is kept when a seeded hash of its content falls below the fraction, so
    every stratum is sampled at the same rate, the result does not depend on how the
    input is partitioned, and a recomputed task keeps exactly the same lines.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in SALES_COLUMN_NAMES]), F.lit(buckets))
    return sales.where(h < F.lit(int(round(fraction * buckets))))


# --- prices -------------------------------------------------------------------------

def _price_summary(homes: DataFrame, keys: list[str], count_name: str = "nb_ventes") -> DataFrame:
    summary = exact_median(homes, keys, "prix_metre_carre", count_col=count_name, name="prix_median",
                           extra={"_total": (F.sum("prix_metre_carre"), F.sum)})
    return summary.withColumn("prix_moyen", F.col("_total") / F.col(count_name))


def commune_price_summary(homes: DataFrame) -> DataFrame:
    """Per commune and dwelling type: sales, mean and median price per m²."""
    return _price_summary(homes, ["code_commune", "type_local"]).select(
        "code_commune", "type_local", "nb_ventes", "prix_moyen", "prix_median")


def department_monthly_prices(homes: DataFrame) -> DataFrame:
    """Monthly sales and price per m² per department."""
    monthly = homes.withColumn("mois", month_start())
    return _price_summary(monthly, ["code_departement", "mois"]).select(
        "code_departement", "mois", "nb_ventes", "prix_moyen", "prix_median")


def rolling_commune_prices(homes: DataFrame, months: int = 3) -> DataFrame:
    """Rolling mean price per m² over the month and the ``months - 1`` calendar
    months before it, per commune and month with sales."""
    monthly = (homes.withColumn("mois", month_start())
               .groupBy("code_commune", "mois")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("prix_metre_carre").alias("_s"))
               .withColumn("_m", F.year("mois") * 12 + F.month("mois")))
    w = Window.partitionBy("code_commune").orderBy("_m").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "code_commune", "mois",
        F.sum("_n").over(w).cast("long").alias("nb_ventes_3m"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("prix_moyen_3m"),
    )


def price_outliers_by_commune(homes: DataFrame, min_group: int = 5) -> DataFrame:
    """Homes whose price per m² lies outside the interquartile fences of their
    commune and dwelling type (groups of fewer than ``min_group`` rows excluded)."""
    keys = ["code_commune", "type_local"]
    q = exact_quantiles(homes, keys, "prix_metre_carre", [0.25, 0.75], count_col="_n").where(F.col("_n") >= min_group)
    iqr = F.col("q1") - F.col("q0")
    fences = q.select(*keys, (F.col("q0") - 1.5 * iqr).alias("borne_basse"), (F.col("q1") + 1.5 * iqr).alias("borne_haute"))
    joined = homes.join(fences, [homes[k].eqNullSafe(fences[k]) for k in keys]).select(
        *[homes[k] for k in keys], "id_mutation", "id_parcelle", "prix_metre_carre", "borne_basse", "borne_haute")
    p = F.col("prix_metre_carre")
    flagged = joined.withColumn(
        "sens", F.when(p < F.col("borne_basse"), F.lit("bas")).when(p > F.col("borne_haute"), F.lit("haut")))
    return flagged.where(F.col("sens").isNotNull()).select(
        "id_mutation", "id_parcelle", "code_commune", "type_local", "prix_metre_carre", "borne_basse", "borne_haute",
        "sens")


def top_communes_by_price(homes: DataFrame, min_sales: int = 30, top: int = 10) -> DataFrame:
    """The communes with the highest median price per m² among those with at least
    ``min_sales`` homes; ties at the last place all stay."""
    summary = exact_median(homes, ["code_commune"], "prix_metre_carre", count_col="nb_ventes", name="prix_median",
                           extra={"nom_commune": (F.min("nom_commune"), F.min)}).where(F.col("nb_ventes") >= min_sales)
    ranked = summary.withColumn("rang", F.rank().over(Window.orderBy(F.col("prix_median").desc())))
    return ranked.where(F.col("rang") <= top).select(
        "code_commune", "nom_commune", "nb_ventes", "prix_median", F.col("rang").cast("int"))


def _deciles_long(q: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    return q.select(*keys, count_name, F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("decile"), F.col(f"q{i}").alias("valeur")) for i in range(len(DECILES))])).alias("_d")
    ).select(*keys, "_d.decile", "_d.valeur", count_name)


def price_quantiles_by_department(homes: DataFrame) -> DataFrame:
    q = exact_quantiles(homes, ["code_departement"], "prix_metre_carre", DECILES, count_col="nb_ventes")
    return _deciles_long(q, ["code_departement"], "nb_ventes")


def approx_price_quantiles_by_department(homes: DataFrame) -> DataFrame:
    q = approx_quantiles(homes, ["code_departement"], "prix_metre_carre", DECILES, count_col="nb_ventes")
    return _deciles_long(q, ["code_departement"], "nb_ventes")


def price_grid(homes: DataFrame, cell_deg: float = 0.05) -> DataFrame:
    """Sales, mean and median price per m² on a grid of ``cell_deg`` degree cells."""
    gridded = (homes.withColumn("ix", F.floor(F.col("longitude_log") / F.lit(cell_deg)).cast("int"))
               .withColumn("iy", F.floor(F.col("latitude_log") / F.lit(cell_deg)).cast("int")))
    return _price_summary(gridded, ["ix", "iy"]).select("ix", "iy", "nb_ventes", "prix_moyen", "prix_median")


def dwelling_mix_by_postal_code(homes: DataFrame) -> DataFrame:
    t = F.col("type_local")
    agg = homes.groupBy("code_postal").agg(
        F.sum(F.when(t == "Maison", 1).otherwise(0)).cast("long").alias("nb_maisons"),
        F.sum(F.when(t == "Appartement", 1).otherwise(0)).cast("long").alias("nb_appartements"),
        F.avg(F.when(t == "Maison", F.col("surface_fonciere"))).alias("surface_moyenne_maisons"),
        F.avg(F.when(t == "Appartement", F.col("surface_fonciere"))).alias("surface_moyenne_appartements"),
    )
    return agg.select("code_postal", "nb_maisons", "nb_appartements",
                      _ratio(F.col("nb_maisons"), F.col("nb_maisons") + F.col("nb_appartements")).alias("part_maisons"),
                      "surface_moyenne_maisons", "surface_moyenne_appartements")


# --- parcels ------------------------------------------------------------------------

def parcel_sale_history(sales: DataFrame) -> DataFrame:
    """Each parcel's sales in date order, with rank, count and days since the previous sale."""
    per_sale = sales.groupBy("id_parcelle", "id_mutation").agg(F.min("date_mutation").alias("date_mutation"))
    order = Window.partitionBy("id_parcelle").orderBy("date_mutation", "id_mutation")
    whole = Window.partitionBy("id_parcelle")
    return per_sale.select(
        "id_parcelle", "id_mutation", "date_mutation",
        F.row_number().over(order).cast("int").alias("rang"),
        F.count(F.lit(1)).over(whole).alias("nb_ventes"),
        F.datediff(F.to_date("date_mutation"), F.to_date(F.lag("date_mutation").over(order))).cast("int")
        .alias("jours_depuis_precedente"),
    )


def repeat_sales_pairs(sales: DataFrame) -> DataFrame:
    """Consecutive pairs of distinct valued sales of each parcel, with the value ratio."""
    per_sale = (sales.where(F.col("valeur_fonciere").isNotNull())
                .groupBy("id_parcelle", "id_mutation")
                .agg(F.min("date_mutation").alias("date_mutation"), F.max("valeur_fonciere").alias("valeur")))
    order = Window.partitionBy("id_parcelle").orderBy("date_mutation", "id_mutation")
    nxt = per_sale.select(
        "id_parcelle",
        F.col("id_mutation").alias("mutation_avant"),
        F.lead("id_mutation").over(order).alias("mutation_apres"),
        F.col("date_mutation").alias("date_avant"),
        F.lead("date_mutation").over(order).alias("date_apres"),
        F.col("valeur").alias("valeur_avant"),
        F.lead("valeur").over(order).alias("valeur_apres"),
    ).where(F.col("mutation_apres").isNotNull())
    return nxt.withColumn("ratio", _ratio(F.col("valeur_apres"), F.col("valeur_avant")))


def impute_sale_coordinates(sales: DataFrame) -> DataFrame:
    """Lines missing a coordinate, filled from the parcel's located position with the
    smallest latitude (then longitude) among its other lines."""
    located = sales.where(is_located("latitude", "longitude"))
    positions = located.groupBy("id_parcelle").agg(
        F.min(F.struct("latitude", "longitude")).alias("_p"))
    missing = sales.where(~is_located("latitude", "longitude")).select("id_mutation", "id_parcelle")
    filled = missing.join(positions, "id_parcelle", "left")
    return filled.select(
        "id_mutation", "id_parcelle",
        F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude"),
        F.when(F.col("_p").isNotNull(), F.lit("parcelle")).alias("source"),
    )
