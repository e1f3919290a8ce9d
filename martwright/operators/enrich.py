"""Dimension joins: attach buyers, nations, regions, parts and suppliers.

All joins are single-column equi-joins. Null keys never match; repeated keys
on either side multiply rows, as SQL joins do. The join type is an argument
because the reports differ: customer-side reports keep unmatched rows under
null names, supplier-side reports drop them.

No broadcast is forced. Spark broadcasts a join side only when its
estimated size (from the stored file sizes, scaled to the columns read) is
under ``spark.sql.autoBroadcastJoinThreshold``; adaptive execution checks
again with the measured size of each shuffled side. So nation and region,
which never grow, are broadcast, while customers, parts, offers and
suppliers, which grow with the data, fall back to shuffle joins once they
are large. Both sides of such a join are shuffled for it alone, so adaptive
execution splits a key that holds a large share of the fact rows (one buyer,
one supplier). Each side is narrowed to the key and the columns a report needs
before the join, so whatever is broadcast or shuffled is as small as it can be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame



def nation_names(nation: DataFrame) -> DataFrame:
    """Nation key, name and region key: the only nation columns the joins ship."""
    return nation.select("N_NATIONKEY", "N_NAME", "N_REGIONKEY")


def region_names(region: DataFrame) -> DataFrame:
    """Region key and name."""
    return region.select("R_REGIONKEY", "R_NAME")


def attach_nation(df: DataFrame, key: str, nation: DataFrame, how: str) -> DataFrame:
    """Add ``N_NAME`` and ``N_REGIONKEY`` of the nation whose key equals ``df[key]``."""
    n = nation_names(nation)
    return df.join(n, df[key] == n["N_NATIONKEY"], how).drop("N_NATIONKEY")


def attach_region(df: DataFrame, region: DataFrame, how: str) -> DataFrame:
    """Add ``R_NAME`` of the region whose key equals ``df.N_REGIONKEY``."""
    r = region_names(region)
    return df.join(r, df["N_REGIONKEY"] == r["R_REGIONKEY"], how).drop("R_REGIONKEY")


def orders_enriched(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Orders with the buyer and the buyer's nation; orders without a match kept.

    The customer table grows with the data, so at scale it is joined by
    shuffle on both sides, where adaptive execution splits the orders of a
    buyer that has very many.
    """
    o = orders.select("O_ORDERKEY", "O_CUSTKEY", "O_ORDERSTATUS", "O_TOTALPRICE", "O_ORDERDATE",
                      "O_ORDERPRIORITY")
    c = customer.select("C_CUSTKEY", "C_NATIONKEY", "C_ACCTBAL", "C_MKTSEGMENT")
    joined = o.join(c, o["O_CUSTKEY"] == c["C_CUSTKEY"], "left")
    return attach_nation(joined, "C_NATIONKEY", nation, "left")


def customers_enriched(customer: DataFrame, nation: DataFrame, region: DataFrame,
                       how: str = "left") -> DataFrame:
    """Customers with nation and region names; unmatched customers kept by default."""
    c = customer.select("C_CUSTKEY", "C_NATIONKEY", "C_ACCTBAL", "C_MKTSEGMENT")
    return attach_region(attach_nation(c, "C_NATIONKEY", nation, how), region, how)


def suppliers_enriched(supplier: DataFrame, nation: DataFrame, region: DataFrame,
                       how: str = "inner") -> DataFrame:
    """Suppliers with nation and region names; suppliers without both dropped by default."""
    s = supplier.select("S_SUPPKEY", "S_NATIONKEY", "S_ACCTBAL")
    out = attach_region(attach_nation(s, "S_NATIONKEY", nation, how), region, how)
    return out.select("S_SUPPKEY", "S_NATIONKEY", "S_ACCTBAL", "N_NAME", "R_NAME")


def offers_enriched(part: DataFrame, partsupp: DataFrame, supplier: DataFrame,
                    nation: DataFrame) -> DataFrame:
    """One row per offer with its part, its supplier and the supplier's nation.

    Inner joins throughout: offers naming an unknown part or supplier, and
    suppliers without a nation, drop out. The narrow offers (part key,
    supplier key, cost) meet the suppliers first, where adaptive execution
    splits a supplier's very many offers; only then are the part attributes attached, so the wide part columns are
    shuffled once with the part table instead of once per offer.
    """
    p = part.select("P_PARTKEY", "P_TYPE", "P_SIZE", "P_CONTAINER", "P_RETAILPRICE")
    ps = partsupp.select("PS_PARTKEY", "PS_SUPPKEY", "PS_SUPPLYCOST")
    s = attach_nation(supplier.select("S_SUPPKEY", "S_NATIONKEY"), "S_NATIONKEY", nation, "inner")
    s = s.select("S_SUPPKEY", "S_NATIONKEY", "N_NAME")
    offers = ps.join(s, ps["PS_SUPPKEY"] == s["S_SUPPKEY"], "inner")
    offers = offers.join(p, offers["PS_PARTKEY"] == p["P_PARTKEY"], "inner")
    return offers.select("P_PARTKEY", "P_TYPE", "P_SIZE", "P_CONTAINER", "P_RETAILPRICE",
                         "PS_SUPPKEY", "PS_SUPPLYCOST", "S_NATIONKEY", "N_NAME")
