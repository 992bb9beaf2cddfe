"""Find connected components of similar items in candidate buckets without comparing all pairs.

Any two members of a bucket may be similar, but only connectivity matters, so pairs that are
already connected can be skipped. Each pass selects some *probes* per bucket, compares them with
all members of other components, and excludes them from later passes. The first pass uses one probe
per bucket, which links a cluster of near duplicates with one comparison each. Each later pass uses
``PROBE_GROWTH`` times as many, sampled from outside the bucket's largest component, until no
bucket spans two components. Within a pass, a few pairs per component are verified first, and the
rest only if their endpoints are still disconnected. The result equals an all-pairs comparison.

``link_hot_buckets`` instead filters pairs within tasks, where each member can stop after its first
few matches. It can therefore start with many probes, and a hot bucket emits few pairs however many
probes its members match.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.dedup.proposals import (
    MEMBERS_PER_TILE,
    ArrayPairFilter,
    propose_candidate_pairs,
)
from tenderlens.scale.components import connected_components
from tenderlens.scale.groups import (
    find_hot_keys,
    lookup,
    bitmap_prefilter,
    tiled_join,
    top_per_key,
)
from tenderlens.workspace import IntermediateTables

PROBE_GROWTH = 64
LINKS_PER_TASK = 500_000
TRIALS_PER_GROUP = 2
# Up to this many pairs, verifying them all is cheaper than pruning the redundant ones.
FEW_PAIRS = 10_000
# Initial probes per bucket and partners per member in ``link_hot_buckets``. Both grow each pass.
FIRST_PROBES = 512
FIRST_PARTNERS = 2
HOT_BUCKET_GROWTH = 8
_SAMPLING_RANGE = 1 << 40
_FILTER_BITS_PER_ROW = 8

PairFilter = Callable[[Column, Column], Column]
Verifier = Callable[[DataFrame], DataFrame]


def filter_shared_buckets(
    steps: IntermediateTables, members: DataFrame, **aggregates: Column
) -> DataFrame:
    """Drop singleton buckets and add the bucket's ``size`` and ``aggregates`` to each member."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size"), *agg_exprs)
    shared = steps.store(buckets.filter(F.col("size") > 1))
    return lookup(
        members, shared, ["bucket"], hot=find_hot_keys(shared, ["bucket"], "size")
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` appear in ``keys_df``, without shuffling them.

    The result may include false positives. ``keys_df`` is read twice.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(_FILTER_BITS_PER_ROW * keys_df.count() + 1))
    rows, keys_df = (df.withColumn("_bit", bit) for df in (rows, keys_df))
    return bitmap_prefilter(rows, keys_df, "_bit").drop("_bit")


def prefilter_pair_endpoints(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Prefilter ``items`` to likely pair endpoints to avoid shuffling them all for a few pairs."""
    endpoints = pairs.select(F.col("one").alias("node")).union(pairs.select("other"))
    return prefilter_by_keys(items, endpoints, "node")


def with_both_ends(
    pairs: DataFrame, items: DataFrame, value: str, how: str = "inner"
) -> DataFrame:
    """Add the ``value`` of the items (keyed by ``node``) as ``of_one`` and ``of_other``."""
    for endpoint in ("one", "other"):
        values = items.select(
            F.col("node").alias(endpoint), F.col(value).alias(f"of_{endpoint}")
        )
        pairs = lookup(pairs, values, [endpoint], how)
    return pairs


def link_buckets(
    steps: IntermediateTables, members: DataFrame, screen: PairFilter, verify: Verifier
) -> DataFrame:
    """Return each linked ``node`` with the smallest node of its connected component as ``root``.

    ``members`` has the columns ``bucket``, ``size`` (an upper bound on the bucket size), ``node``,
    ``rank`` (the lowest is probed first) and ``traits``. Two members of a bucket are linked if
    ``screen`` accepts their ``traits`` and ``verify`` keeps their row (``one``, ``other``).
    """
    members = members.select("bucket", "size", "node", "rank", "traits")
    roots = members.select("node", F.col("node").alias("root")).limit(0)
    for iteration in itertools.count():
        active = steps.store(
            _with_probes(members, roots, iteration, PROBE_GROWTH**iteration)
        )
        if active.isEmpty():
            break
        pairs = steps.store(_generate_candidate_pairs(active, screen))
        if iteration:
            pairs, roots = _run_link_trials(steps, pairs, roots, verify)
        roots = _link_verified_pairs(steps, pairs, roots, verify)
        if active.filter(~F.col("is_settled")).isEmpty():
            break
        members = active.filter(~F.col("is_settled") & ~F.col("is_probe")).select(
            members.columns
        )
    return roots


def link_hot_buckets(
    steps: IntermediateTables,
    members: DataFrame,
    screen: ArrayPairFilter,
    verify: Verifier,
) -> DataFrame:
    """Like ``link_buckets``, but for unranked integer nodes with a struct of integer ``traits``.

    A binary field in ``traits`` packs several 64-bit integers. Each bucket is reprocessed with
    more probes and partners until it holds a single component or every cross-component pair that
    passes ``screen`` has been proposed.
    """
    members = members.select("bucket", "size", "node", "traits")
    roots = members.select("node", F.col("node").alias("root")).limit(0)
    seen_pairs = roots.toDF("one", "other")
    active = members.select(
        "*",
        F.col("node").alias("root"),
        _is_sampled(F.col("size"), 0, FIRST_PROBES).alias("is_probe"),
        (F.col("size") <= FIRST_PROBES).alias("is_settled"),
    )
    for iteration in itertools.count():
        if not (count := active.count()):
            break
        growth = HOT_BUCKET_GROWTH**iteration
        proposals = steps.store(
            propose_candidate_pairs(
                active, count, screen, FIRST_PARTNERS * growth
            ).distinct()
        )
        candidates = proposals.filter(F.isnull("unfinished")).select(
            "one", "other", F.array("of_one", "of_other").alias("roots")
        )
        if iteration:
            candidates = steps.store(
                candidates.join(seen_pairs, ["one", "other"], "left_anti")
            )
        pairs, roots = _run_link_trials(steps, candidates, roots, verify)
        roots = _link_verified_pairs(steps, pairs, roots, verify)
        seen_pairs = seen_pairs.union(candidates.select("one", "other"))

        truncated = proposals.select(F.col("unfinished").alias("bucket")).dropna()
        unsettled = active.filter(~F.col("is_settled")).select("bucket").distinct()
        pending_buckets = steps.store(truncated.union(unsettled))
        if pending_buckets.isEmpty():
            break
        pending_members = prefilter_by_keys(
            active.select(members.columns), pending_buckets, "bucket"
        )
        active = steps.store(
            _with_hot_bucket_probes(pending_members, roots, iteration + 1)
        )
    return roots


def _with_hot_bucket_probes(
    members: DataFrame, roots: DataFrame, iteration: int
) -> DataFrame:
    """Apply ``_with_probes`` to large buckets and mark every member of a small one as a probe."""
    probes = FIRST_PROBES * HOT_BUCKET_GROWTH**iteration
    is_small = F.col("size") <= min(probes, MEMBERS_PER_TILE)
    small = _with_roots(members.filter(is_small), roots).withColumns(
        {"is_probe": F.lit(True), "is_settled": F.lit(True)}
    )
    large = members.filter(~is_small).withColumn("rank", F.lit(0))
    if large.isEmpty():
        return small
    return small.unionByName(_with_probes(large, roots, iteration, probes).drop("rank"))


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup(members, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _link_verified_pairs(
    steps: IntermediateTables, pairs: DataFrame, roots: DataFrame, verify: Verifier
) -> DataFrame:
    """Link the pairs that pass ``verify`` and return the updated ``roots``."""
    if pairs.isEmpty():
        return roots
    edges = steps.store(verify(pairs.select("one", "other")).select("one", "other"))
    return roots if edges.isEmpty() else _compute_components(edges.union(roots))


def _run_link_trials(
    steps: IntermediateTables, pairs: DataFrame, roots: DataFrame, verify: Verifier
) -> tuple[DataFrame, DataFrame]:
    """Verify a sample of pairs per component and return the unresolved pairs and updated roots.

    One edge resolves all pairs between two components. Rounds continue while each halves the
    number of pairs.
    """
    previous_count = math.inf
    while FEW_PAIRS < (pair_count := pairs.count()) <= previous_count / 2:
        pairs_by_root = pairs.select("one", "other", F.explode("roots").alias("root"))
        sample_order = [F.xxhash64("one", "other"), "one", "other"]
        sampled = top_per_key(pairs_by_root, ["root"], sample_order, TRIALS_PER_GROUP)
        trials = steps.store(sampled.select("one", "other").distinct())
        roots = _link_verified_pairs(steps, trials, roots, verify)
        unverified = pairs.select("one", "other").join(
            trials, ["one", "other"], "left_anti"
        )
        pair_roots = F.coalesce("of_one", "one"), F.coalesce("of_other", "other")
        disconnected = with_both_ends(unverified, roots, "root", "left").filter(
            pair_roots[0] != pair_roots[1]
        )
        pairs = steps.store(
            disconnected.select("one", "other", F.array(*pair_roots).alias("roots"))
        )
        previous_count = pair_count
    return pairs, roots


def _with_probes(
    members: DataFrame, roots: DataFrame, iteration: int, probes: int
) -> DataFrame:
    """Return the members of buckets that span several components, with an ``is_probe`` flag.

    A bucket ``is_settled`` after this pass if all its non-probe members are in one component.
    """
    labelled = _with_roots(members, roots)
    components = labelled.groupBy("bucket", "size", "root").agg(
        F.count("*").alias("members"), F.min("rank").alias("rank")
    )
    largest = F.max(F.struct("members", "rank", "root"))
    buckets = components.groupBy("bucket", "size").agg(
        largest["root"].alias("largest"),
        F.min(F.struct("members", "rank", "root"))["root"].alias("first"),
        (F.sum("members") - largest["members"]).alias("outsiders"),
    )
    joined = tiled_join(
        buckets.filter("outsiders > 0"), labelled, ["bucket"], "size", "node"
    )
    is_probe = (F.col("root") != F.col("largest")) & _is_sampled(
        F.col("outsiders"), iteration, probes
    )
    return joined.select(
        *members.columns,
        "root",
        (is_probe if iteration else F.col("root") == F.col("first")).alias("is_probe"),
        (F.col("outsiders") <= probes).alias("is_settled"),
    )


def _is_sampled(population_size: Column, iteration: int, probes: int) -> Column:
    """Sample by node hash, so that buckets with the same members select the same probes."""
    hash_fraction = (
        F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
    )
    return hash_fraction * population_size < probes


def _generate_candidate_pairs(members: DataFrame, screen: PairFilter) -> DataFrame:
    """Pair each probe with the members of other components in its bucket that pass ``screen``."""
    probes = members.filter("is_probe").select(
        "bucket", "size", F.struct("node", "root", "traits").alias("probe")
    )
    matches = tiled_join(probes, members, ["bucket"], "size", "node").filter(
        (F.col("probe.root") != F.col("root"))
        & screen(F.col("probe.traits"), F.col("traits"))
    )
    node_cols = ("probe.node", "node")
    root_cols = ("probe.root", "root")
    return matches.groupBy(
        F.least(*node_cols).alias("one"), F.greatest(*node_cols).alias("other")
    ).agg(
        F.array(F.min(F.least(*root_cols)), F.max(F.greatest(*root_cols))).alias(
            "roots"
        )
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute components, contracting each partition first to save most global iterations."""
    num_partitions = math.ceil(edges.count() / LINKS_PER_TASK)
    star_edges = edges.repartition(num_partitions).mapInArrow(
        _contract_local_components, edges.schema
    )
    return connected_components(star_edges, "one", "other")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, mapping each node to the smallest in its component."""
    parents = {}

    def find(node: object) -> object:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for endpoints in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted(map(find, endpoints))
            if low != high:
                parents[high] = low
    if parents:
        nodes = list(parents)
        yield pa.record_batch([nodes, list(map(find, nodes))], schema=schema)
