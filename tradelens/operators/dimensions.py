"""Joins from facts to the small reference tables.

Reference tables are keyed by short codes (3-digit countries and offices,
chapters 1-99, one-character transport modes), so their size is bounded by the
code space, not by the history. They are deduplicated per code before the
join so a repeated code can never multiply fact rows. The join strategy is
left to Spark: with adaptive execution a side is broadcast only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and a
sort-merge join is the fallback beyond it.

Classification (chapter, sector, country, transport group) is resolved on the
distinct codes first and joined back afterwards, so per-row rules run on a
handful of rows instead of on every fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.names import title_case

# Fallback labels of the dashboard, as shown to users.
OTHER = "Otros"
NO_DATA = "Sin dato"
SPECIAL_AREAS = "Áreas especiales"
SPECIAL_AREA_ORIGIN = "Tierra del Fuego y zonas francas"
SPECIAL_AREA_PREFIXES = ("ZF", "Z.F", "TIERRA DEL FUEGO")
PARTNERS = ("Brazil", "China", "United States")
EU_GROUP = "Unión Europea"
REST_OF_WORLD = "Resto del mundo"
UNKNOWN_TRANSPORT = "Sin informar"
UNKNOWN_TRANSPORT_GROUP = "Otras y sin informar"


def code_table(codes: DataFrame, kind: str) -> DataFrame:
    """(code, label) of one kind, one row per code."""
    return (codes.where(F.col("kind") == kind)
            .groupBy("code").agg(F.min("label").alias("label")))


def decode(df: DataFrame, col: str, codes: DataFrame, kind: str, out: str,
           trim: bool = False, raw_fallback: bool = False) -> DataFrame:
    """Add ``out``: the label of ``col`` in ``codes`` of ``kind``.

    Codes match exactly (or after trimming the fact's code with ``trim``); an
    unknown code falls back to the code itself -- as matched, or as stored
    with ``raw_fallback`` -- and NULL stays NULL.
    """
    key = F.trim(F.col(col)) if trim else F.col(col)
    tmp_code, tmp_label = f"__code_{out}", f"__label_{out}"
    labels = code_table(codes, kind).select(F.col("code").alias(tmp_code),
                                            F.col("label").alias(tmp_label))
    fallback = F.col(col) if raw_fallback else key
    return (df.join(labels, key == F.col(tmp_code), "left")
            .withColumn(out, F.coalesce(F.col(tmp_label), fallback))
            .drop(tmp_code, tmp_label))


def decode_all(df: DataFrame, codes: DataFrame, spec: Sequence[tuple], raw_fallback: bool = False) -> DataFrame:
    """Apply :func:`decode` for each ``(col, kind, out, trim)``."""
    for col, kind, out, trim in spec:
        df = decode(df, col, codes, kind, out, trim, raw_fallback)
    return df


# --- product: chapter name and sector -------------------------------------------------------

def sector_by_chapter(sectors: DataFrame) -> DataFrame:
    """(chapter number, sector) from inclusive chapter ranges.

    Ranges are expanded to one row per chapter; chapters are two-digit numbers,
    so the expansion is clamped to 0-99 and stays at most 100 rows per range.
    """
    lo = F.greatest(F.col("lo"), F.lit(0))
    hi = F.least(F.col("hi"), F.lit(99))
    return (sectors.where(lo <= hi)
            .select(F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("n"), F.col("name").alias("sector"))
            .groupBy("n").agg(F.min("sector").alias("sector")))


def with_product_labels(df: DataFrame, chapters: DataFrame, sectors: DataFrame,
                        col: str = "chapter", dedupe: bool = True) -> DataFrame:
    """Add ``chapter_name`` and ``sector`` for the chapter text in ``col``.

    Two digits: the listed name or 'Otros', and the sector holding the number or
    'Otros'. Anything else (NULL included): 'Sin dato' and 'Otros'. Joins the
    small chapter and sector tables directly; every other column is kept.
    """
    names = chapters.select(F.col("chapter").cast("int").alias("__n"), F.col("name").alias("__name"))
    if dedupe:
        names = names.groupBy("__n").agg(F.min("__name").alias("__name"))
    ranges = sector_by_chapter(sectors).select(F.col("n").alias("__n"), F.col("sector").alias("__sector"))
    keyed = df.withColumn("__n", F.when(F.col(col).rlike(r"^[0-9]{2}$"), F.col(col).cast("int")))
    out = keyed.join(names, "__n", "left").join(ranges, "__n", "left")
    return (out.withColumns({
        "chapter_name": F.when(F.col("__n").isNull(), F.lit(NO_DATA)).otherwise(F.coalesce("__name", F.lit(OTHER))),
        "sector": F.coalesce("__sector", F.lit(OTHER)),
    }).drop("__n", "__name", "__sector"))


def product_dimension(chapters_seen: DataFrame, chapters: DataFrame, sectors: DataFrame,
                      col: str = "chapter") -> DataFrame:
    """Chapter name and sector for each distinct chapter text in ``chapters_seen``."""
    seen = chapters_seen.select(col).distinct()
    return with_product_labels(seen, chapters, sectors, col).select(col, "chapter_name", "sector")


def classify_product(df: DataFrame, chapters: DataFrame, sectors: DataFrame,
                     tariff_col: str = "tariff_code") -> DataFrame:
    """Add ``chapter``, ``chapter_name`` and ``sector`` from the tariff code."""
    with_ch = df.withColumn("chapter", F.substring(F.col(tariff_col), 1, 2))
    dim = product_dimension(with_ch, chapters, sectors).withColumnRenamed("chapter", "__chapter")
    return with_ch.join(dim, F.col("chapter").eqNullSafe(F.col("__chapter")), "left").drop("__chapter")


# --- origin: curated country, region, map name, group ---------------------------------------

def starts_special(label: Column) -> Column:
    cond = F.lit(False)
    for p in SPECIAL_AREA_PREFIXES:
        cond = cond | label.startswith(p)
    return cond


def with_origin_labels(df: DataFrame, countries: DataFrame, code_labels: DataFrame, blocs: DataFrame,
                       col: str = "origin_code", partners: Sequence[str] = PARTNERS,
                       dedupe: bool = True) -> DataFrame:
    """Add origin, iso3, region, map_name, origin_group and country_name for the code in ``col``.

    Curated countries win. Otherwise the raw country label decides: a
    free-trade-zone or Tierra del Fuego label is one special area; anything
    else is the title-cased label ('Sin Dato' when unknown) in region 'Otros'.
    Groups, in order: special area; a named partner; a bloc member; rest of
    world. ``country_name`` is the curated name, NULL when not curated. Joins
    the small reference tables directly; every other column is kept. With
    ``dedupe=False`` the tables are trusted to hold each code once, which
    saves a shuffle per table.
    """
    if dedupe:
        curated = countries.groupBy("code").agg(
            F.min("name").alias("name"), F.min("iso3").alias("iso3"),
            F.min("region").alias("region"), F.min("map_name").alias("map_name"))
        country_labels = code_table(code_labels, "country")
        bloc_members = blocs.select("iso3").distinct()
    else:
        curated = countries.select("code", "name", "iso3", "region", "map_name")
        country_labels = code_labels.where(F.col("kind") == "country").select("code", "label")
        bloc_members = blocs.select("iso3")
    curated = curated.select(F.col("code").alias("__c_code"), F.col("name").alias("__c_name"),
                             F.col("iso3").alias("__c_iso3"), F.col("region").alias("__c_region"),
                             F.col("map_name").alias("__c_map"))
    labels = country_labels.select(F.col("code").alias("__l_code"), F.trim(F.col("label")).alias("__l_label"))
    members = bloc_members.select(F.col("iso3").alias("__b_iso3")).withColumn("__in_bloc", F.lit(True))
    j = (df.join(curated, F.col(col) == F.col("__c_code"), "left")
         .join(labels, F.col(col) == F.col("__l_code"), "left")
         .join(members, F.col("__c_iso3") == F.col("__b_iso3"), "left"))
    label = F.coalesce(F.col("__l_label"), F.lit(NO_DATA))
    known = F.col("__c_code").isNotNull()
    special_label = starts_special(label)
    region = (F.when(known, F.col("__c_region"))
              .when(special_label, F.lit(SPECIAL_AREAS))
              .otherwise(F.lit(OTHER)))
    group = (F.when(region == SPECIAL_AREAS, F.lit(SPECIAL_AREAS))
             .when(F.col("__c_name").isin(list(partners)), F.col("__c_name"))
             .when(F.col("__in_bloc"), F.lit(EU_GROUP))
             .otherwise(F.lit(REST_OF_WORLD)))
    out = j.withColumns({
        "origin": (F.when(known, F.col("__c_name"))
                   .when(special_label, F.lit(SPECIAL_AREA_ORIGIN))
                   .otherwise(title_case(label))),
        "iso3": F.col("__c_iso3"),
        "region": region,
        "map_name": F.col("__c_map"),
        "origin_group": group,
        "country_name": F.col("__c_name"),
    })
    return out.drop("__c_code", "__c_name", "__c_iso3", "__c_region", "__c_map", "__l_code", "__l_label",
                    "__b_iso3", "__in_bloc")


def origin_dimension(codes_seen: DataFrame, countries: DataFrame, code_labels: DataFrame,
                     blocs: DataFrame, col: str = "origin_code",
                     partners: Sequence[str] = PARTNERS) -> DataFrame:
    """Origin, ISO3, region, map name and origin group per distinct (trimmed) code."""
    seen = codes_seen.select(col).distinct()
    return with_origin_labels(seen, countries, code_labels, blocs, col, partners).select(
        col, "origin", "iso3", "region", "map_name", "origin_group")


def classify_origin(df: DataFrame, countries: DataFrame, code_labels: DataFrame, blocs: DataFrame,
                    col: str = "origin_code") -> DataFrame:
    """Add origin, iso3, region, map_name and origin_group for the trimmed ``col``."""
    with_code = df.withColumn("__origin_key", F.trim(F.col(col)))
    dim = origin_dimension(with_code.select(F.col("__origin_key")), countries, code_labels, blocs,
                           col="__origin_key").withColumnRenamed("__origin_key", "__origin_dim")
    return (with_code.join(dim, F.col("__origin_key").eqNullSafe(F.col("__origin_dim")), "left")
            .drop("__origin_dim", "__origin_key"))


# --- transport: mode and group ----------------------------------------------------------------

def with_transport_labels(df: DataFrame, modes: DataFrame, col: str = "transport_code",
                          dedupe: bool = True) -> DataFrame:
    """Add ``transport`` and ``transport_group`` for the code in ``col``.

    Blank, NULL or unknown codes are 'Sin informar' in the catch-all group.
    """
    if dedupe:
        modes = modes.groupBy("code").agg(F.min("name").alias("name"), F.min("mode_group").alias("mode_group"))
    m = modes.select(F.col("code").alias("__m_code"), F.col("name").alias("__m_name"),
                     F.col("mode_group").alias("__m_group"))
    j = df.join(m, F.col(col) == F.col("__m_code"), "left")
    return (j.withColumns({"transport": F.coalesce("__m_name", F.lit(UNKNOWN_TRANSPORT)),
                           "transport_group": F.coalesce("__m_group", F.lit(UNKNOWN_TRANSPORT_GROUP))})
            .drop("__m_code", "__m_name", "__m_group"))


def transport_dimension(codes_seen: DataFrame, modes: DataFrame, col: str = "transport_code") -> DataFrame:
    """Mode name and group per distinct (trimmed) transport code."""
    seen = codes_seen.select(col).distinct()
    return with_transport_labels(seen, modes, col).select(col, "transport", "transport_group")


def classify_transport(df: DataFrame, modes: DataFrame, col: str = "transport_code") -> DataFrame:
    """Add transport and transport_group for the trimmed ``col``."""
    with_code = df.withColumn("__transport_key", F.trim(F.col(col)))
    dim = transport_dimension(with_code.select("__transport_key"), modes, col="__transport_key") \
        .withColumnRenamed("__transport_key", "__transport_dim")
    return (with_code.join(dim, F.col("__transport_key").eqNullSafe(F.col("__transport_dim")), "left")
            .drop("__transport_dim", "__transport_key"))
