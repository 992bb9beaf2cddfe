"""Within-category regressions of unit prices on time and on the number of bidders."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.analytics.prices import unit_price_outliers
from tenderlens.functions.text import null_to_empty
from tenderlens.operators.bids import bids

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96

_INDEX_SCHEMA = pa.schema(
    {
        "award_month": pa.date32(),
        "purchases": pa.int64(),
        "base_month": pa.date32(),
        "price_index": pa.float64(),
    }
)


def price_index(records: DataFrame) -> DataFrame:
    """Estimate a monthly price index by regressing log prices on category and month fixed effects.

    Category effects are eliminated in Spark, so only one equation per month is collected to the
    driver. Months are comparable only if a chain of shared categories connects them, so each is
    indexed against the earliest month in its connected component, its ``base_month``.
    """
    terms = _build_month_equations(records).collect()
    months = sorted({term.month for term in terms})
    month_to_idx = {month: idx for idx, month in enumerate(months)}
    adjacency = np.zeros((len(months), len(months)))
    excess = np.zeros(len(months))
    purchase_counts = {}
    for term in terms:
        if term.month == term.other:
            excess[month_to_idx[term.month]], purchase_counts[term.month] = (
                term.excess,
                term.purchases,
            )
        else:
            adjacency[month_to_idx[term.month], month_to_idx[term.other]] = term.weight
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency

    rows = []
    for base_idx, *other_indices in _find_connected_components(adjacency):
        effects = np.linalg.solve(
            laplacian[np.ix_(other_indices, other_indices)], excess[other_indices]
        )
        for idx, effect in zip([base_idx, *other_indices], [0.0, *effects]):
            values = (
                months[idx],
                purchase_counts[months[idx]],
                months[base_idx],
                100 * float(np.exp(effect)),
            )
            rows.append(dict(zip(_INDEX_SCHEMA.names, values)))
    return records.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _INDEX_SCHEMA)
    )


def competition_effect(records: DataFrame) -> DataFrame:
    """Estimate the unit price ratio when the number of bidders doubles, per ministry and overall.

    Uses a within-category least-squares slope with a 95% confidence interval. The estimate is null
    unless the vendor count varies within a category and the residual degrees of freedom exceed 0.
    """
    vendor_count = F.col("named_vendors")
    x, y = F.log2(vendor_count), F.col("log_price")
    scopes = F.array(
        F.struct(
            F.lit("ministry").alias("scope"),
            null_to_empty("ministry").alias("ministry"),
        ),
        F.struct(F.lit("all").alias("scope"), F.lit("*").alias("ministry")),
    )
    moments = {"xx": F.var_pop(x), "xy": F.covar_pop(x, y), "yy": F.var_pop(y)}
    regression_stats = (
        _get_non_outlier_purchases(records, "ministry", "named_vendors")
        .filter(vendor_count > 0)
        .select(F.inline(scopes), "item_category", vendor_count, y)
        .groupBy("scope", "ministry", "item_category")
        .agg(
            F.count("*").alias("bids"),
            (F.min(vendor_count) < F.max(vendor_count)).alias("varies"),
            *[(moment * F.count("*")).alias(name) for name, moment in moments.items()],
        )
        .groupBy("scope", "ministry")
        .agg(
            F.sum("bids").alias("bids"),
            F.count("*").alias("categories"),
            F.bool_or("varies").alias("varies"),
            *[F.sum(name).alias(name) for name in moments],
        )
    )
    degrees_of_freedom = F.col("bids") - F.col("categories") - 1
    x_sum_squares = F.when(F.col("varies") & (degrees_of_freedom > 0), F.col("xx"))
    slope = F.col("xy") / x_sum_squares
    residual_sum_squares = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    margin = _Z_95 * F.sqrt(residual_sum_squares / (degrees_of_freedom * x_sum_squares))
    return regression_stats.select(
        "scope",
        "ministry",
        "bids",
        "categories",
        F.exp(slope).alias("price_ratio"),
        F.exp(slope - margin).alias("ratio_low"),
        F.exp(slope + margin).alias("ratio_high"),
    )


def _get_non_outlier_purchases(records: DataFrame, *columns: str) -> DataFrame:
    """Return non-outlier awards with their log unit price and the requested bid columns."""
    inliers = unit_price_outliers(records).filter("NOT is_outlier AND unit_price > 0")
    log_prices = inliers.select(
        "bid_id", "item_category", F.ln("unit_price").alias("log_price")
    )
    return log_prices.join(bids(records).select("bid_id", *columns), "bid_id")


def _build_month_equations(records: DataFrame) -> DataFrame:
    """Build the normal equation terms, with a ``weight`` for each pair of linked months.

    Diagonal rows (a month paired with itself) hold the month's ``purchases`` count and ``excess``,
    the summed deviation of its log prices from their category means.
    """
    totals = [F.sum(name).alias(name) for name in ("purchases", "total")]
    purchase_share = F.col("cell.purchases") / F.col("purchases")
    return (
        _get_non_outlier_purchases(records, "award_time")
        .filter(F.isnotnull("award_time"))
        .groupBy(
            "item_category", F.trunc(F.to_date("award_time"), "month").alias("month")
        )
        .agg(F.count("*").alias("purchases"), F.sum("log_price").alias("total"))
        .groupBy("item_category")
        .agg(
            F.collect_list(F.struct("month", "purchases", "total")).alias("cells"),
            *totals,
        )
        .withColumn("cell", F.explode("cells"))
        .withColumn("partner", F.explode("cells"))
        .groupBy("cell.month", F.col("partner.month").alias("other"))
        .agg(
            F.sum(purchase_share * F.col("partner.purchases")).alias("weight"),
            F.sum(F.col("cell.total") - purchase_share * F.col("total")).alias(
                "excess"
            ),
            F.sum("cell.purchases").alias("purchases"),
        )
    )


def _find_connected_components(adjacency: np.ndarray) -> Iterator[list[int]]:
    """Yield each connected component as a sorted list of month indices."""
    unvisited = set(range(len(adjacency)))
    while unvisited:
        component = [unvisited.pop()]
        for month_idx in component:
            neighbours = unvisited.intersection(
                np.flatnonzero(adjacency[month_idx]).tolist()
            )
            unvisited -= neighbours
            component.extend(neighbours)
        yield sorted(component)
