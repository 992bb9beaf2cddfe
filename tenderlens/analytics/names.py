"""Fuzzy matching and entity resolution for vendor names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import clean_name, is_valid_name
from tenderlens.scale.components import connected_components
from tenderlens.scale.containment import containment_join
from tenderlens.scale.groups import lookup
from tenderlens.workspace import materialize


def one_slip_apart(records: DataFrame) -> DataFrame:
    """Find all pairs of cleaned names with a Levenshtein distance of 1.

    Two such names become equal when at most one character is deleted from each. Hashes of these
    deletion variants serve as the join key, so only near matches are compared.
    """
    names = materialize(
        records.filter(is_valid_name("vendor_name"))
        .groupBy(clean_name("vendor_name").alias("name"))
        .agg(F.count("*").alias("records"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    # A run of repeated characters yields one variant; deleting past the end yields the name itself.
    pos, one = F.col("at"), F.lit(1)
    variants = (
        names.withColumn("at", F.explode(F.sequence(one, F.length("name") + 1)))
        .filter(
            (pos == 1) | (F.substr("name", pos, one) != F.substr("name", pos - 1, one))
        )
        .select(F.xxhash64(F.overlay("name", F.lit(""), pos, one)), "id")
    )
    candidates = (
        variants.toDF("variant", "id_a")
        .join(variants.toDF("variant", "id_b").hint("merge"), "variant")
        .filter("id_a != id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    return (
        candidates.join(names.toDF("name_a", "records_a", "id_a"), "id_a")
        .join(names.toDF("name_b", "records_b", "id_b"), "id_b")
        .filter(
            (F.col("name_a") < F.col("name_b"))
            & (F.levenshtein("name_a", "name_b", 1) == 1)
        )
        .select("name_a", "name_b", "records_a", "records_b")
    )


def alias_clusters(technical_rows: DataFrame, financial_rows: DataFrame) -> DataFrame:
    """Map each cleaned name to its alias cluster, labelled by the cluster's smallest name.

    Two names are aliases if one contains the other and a bid lists one in its technical table and
    the other in its financial table. Clusters are the connected components across all bids.
    """

    def get_distinct_names(df: DataFrame, output_col: str) -> DataFrame:
        names = df.filter(is_valid_name("vendor_name")).select(
            "bid_id", clean_name("vendor_name")
        )
        return materialize(names.toDF("bid_id", output_col).distinct())

    technical_names = get_distinct_names(technical_rows, "evaluated")
    financial_names = get_distinct_names(financial_rows, "quoted")
    edges = containment_join(
        technical_names, financial_names, "bid_id", "evaluated", "quoted"
    )
    components = connected_components(edges, "evaluated", "quoted")
    components = lookup(components, components.groupBy("root").count(), ["root"])
    all_names = (
        technical_names.union(financial_names)
        .select(F.col("evaluated").alias("node"))
        .distinct()
    )
    return all_names.join(components, "node", "left").select(
        F.col("node").alias("vendor_name"),
        F.coalesce("root", "node").alias("identity_name"),
        F.coalesce("count", F.lit(1)).alias("identity_size"),
    )
