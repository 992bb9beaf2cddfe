"""Skew-aware per-key operations that never process a hot key in a single task.

Aggregations are safe because Spark partially aggregates before the shuffle. Results are attached
to the rows with ``lookup``, whose skewed partitions Spark can split, or with a window when the
data is known to have no hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row count above which a key is considered hot. The session setting overrides the default.
HOT_KEY_SETTING = "spark.tenderlens.hotKeyRows"
HOT_KEY_ROWS = 10_000

ROWS_PER_TILE = 512
MAX_TILES = 1024

# Maximum number of 64-bit words broadcast by ``bitmap_prefilter``.
BITMAP_WORDS = 1 << 22

# Maximum number of bits (131,072 words) used by ``hash_prefilter``, regardless of data size.
HASH_SIEVE_BITS = 1 << 23

# An aggregation level: grouping keys and their aggregates by output column name.
_Level = tuple[list[str], Mapping[str, Column]]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> list[int]:
    """Return the hashes of the largest hot keys, if any. Triggers a job that reads only the keys.

    Returns at most one key per shuffle partition: with P partitions, the key ranked P + 1 holds
    less than 1/P of the rows, so it cannot even double an average task. For pre-aggregated input,
    ``weight_col`` names the column holding the row counts.
    """
    conf = rows.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    size = F.sum(weight_col) if weight_col else F.count("*")
    key_sizes = rows.groupBy(F.xxhash64(*keys).alias("hash")).agg(size.alias("size"))
    hot_keys = (
        key_sizes.filter(F.col("size") > threshold)
        .orderBy(F.desc("size"))
        .limit(num_partitions)
    )
    return [row.hash for row in hot_keys.collect()]


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows to enrich with per-``key`` aggregates, plus the hashes from ``find_hot_keys``."""

    rows: DataFrame
    key: str
    hot: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Self:
        """Detect hot keys and repartition by ``key`` if there are none."""
        hot = find_hot_keys(rows, [key])
        return cls(rows if hot else rows.repartition(key), key, hot)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation, which must not change the key or add rows."""
        return replace(self, rows=func(self.rows))

    def with_aggregates(
        self,
        key_aggs: Mapping[str, Column],
        subkey: str | Sequence[str] = (),
        subkey_aggs: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add aggregate columns per key and, optionally, per ``subkey`` within the key.

        Without skew, this uses one shuffle and a window. With skew, a narrow projection is
        aggregated and joined back, so the full rows are still shuffled only once. ``subkey`` may
        be one column or several.
        """
        subkeys = [subkey] if isinstance(subkey, str) else subkey
        levels = [([self.key, *subkeys], subkey_aggs), ([self.key], key_aggs)]
        levels = [(keys, aggregates) for keys, aggregates in levels if aggregates]
        return (
            _aggregate_by_join(self.rows, levels, self.hot)
            if self.hot
            else _aggregate_by_window(self.rows, levels)
        )


def _aggregate_by_window(rows: DataFrame, levels: Sequence[_Level]) -> DataFrame:
    """Compute all levels with one sort, by hash first because ids often share a prefix."""
    finest_keys, _ = levels[0]
    hashed = rows.withColumn("_hash", F.xxhash64(finest_keys[0]))
    window_cols = {
        name: aggregate.over(Window.partitionBy("_hash", *keys))
        for keys, aggregates in levels
        for name, aggregate in aggregates.items()
    }
    # Skip the pre-sort for floating-point keys: the window normalises them and sorts again anyway.
    if not any(
        dtype in ("float", "double")
        for name, dtype in rows.dtypes
        if name in finest_keys
    ):
        hashed = hashed.sortWithinPartitions("_hash", *finest_keys)
    return hashed.withColumns(window_cols).drop("_hash")


def _aggregate_by_join(
    rows: DataFrame, levels: Sequence[_Level], hot: Sequence[int]
) -> DataFrame:
    finest_keys, _ = levels[0]
    aggregated, *coarser_levels = (
        rows.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        for keys, aggregates in levels
    )
    if coarser_levels:
        aggregated = lookup(aggregated, coarser_levels[0], finest_keys[:1], hot=hot)
    if len(finest_keys) > 1:
        hot = find_hot_keys(rows, finest_keys)
    return lookup(
        rows.drop(*aggregated.drop(*finest_keys).columns),
        aggregated,
        finest_keys,
        "left",
        hot,
    )


def lookup(
    rows: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join ``values`` to ``rows`` on possibly skewed ``keys``, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A plain join against an aggregate reuses the aggregate's partitioning
    and so is never split; null-safe equality forces a separate shuffle on each side.

    Keys whose hashes are in ``hot`` (see ``find_hot_keys``) are also salted: their rows are salted
    by current partition id, and the matching ``values`` are replicated for every salt.
    """
    if hot:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.when(F.xxhash64(*keys).isin(*hot), num_partitions).otherwise(1)
        salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated = values.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_cond = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(values.withColumnsRenamed(aliases), join_cond, how).drop(
        *aliases.values()
    )


def bitmap_prefilter(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer ``key`` may be in ``build_side``, without shuffling ``rows``.

    The build-side keys are broadcast as a bitmap of bounded size. Keys that differ by a multiple
    of that size collide and can give false positives, so follow this with an exact join once the
    rows are narrower.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, CAST(`{key}` & 63 AS INT))")
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def hash_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a null-safe ``bitmap_prefilter`` to hashed ``keys``, whose types must match.

    Use this before a selective join. Materialize ``build_side`` first, as the join reads it again.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(HASH_SIEVE_BITS))
    return bitmap_prefilter(
        rows.withColumn("_bit", bit_index),
        build_side.withColumn("_bit", bit_index),
        "_bit",
    ).drop("_bit")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many join that spreads each key's output across multiple tasks.

    Both sides must have the column named by ``size``, an upper bound on the key's right-side row
    count. Right rows are hashed into tiles by ``right_id``, and left rows are replicated to every
    tile. AQE cannot do this: it sees only the join's input, which is far smaller than the output.
    """
    num_tiles = F.least(F.ceil(F.col(size) / ROWS_PER_TILE), F.lit(MAX_TILES))
    replicated_left = left.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    tiled_right = right.withColumn(
        "_tile", F.pmod(F.xxhash64(right_id), num_tiles)
    ).drop(size)
    return lookup(replicated_left, tiled_right.hint("merge"), [*keys, "_tile"]).drop(
        "_tile"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in ascending ``order``."""
    return _one_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key in ascending ``order``."""
    return _one_per_key(rows, keys, order, F.max_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(rows.columns)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first ``places`` rows per key by ``order``, with a 1-based rank in ``place``.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``places``
    rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= places)


def top_n(rows: DataFrame, score: str, name: str, places: int) -> DataFrame:
    """Return the top rows by ``score``, ranked from 1 in ``place``. Ties sort by ``name``."""
    top_rows = rows.orderBy(F.desc(score), name).limit(places)
    entry = F.struct(
        (-F.col(score)).alias("_score"), name, F.struct(*rows.columns).alias("_row")
    )
    ranked = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return ranked.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("place"), "col._row.*"
    )
