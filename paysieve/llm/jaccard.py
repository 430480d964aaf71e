"""Exact Jaccard self-join on word shingles, using prefix filtering under several global orderings.

Under any global ordering of shingles, the prefixes of two similar sets share at least one shingle. A pair is
verified only if it passes this filter under three orderings:

1. Ascending hash. It needs no statistics, so it is applied to the whole corpus first and prunes most documents.
2. Ascending frequency over the remaining sets. Its prefixes avoid boilerplate, so it generates the candidate pairs.
3. Descending hash, whose prefixes are disjoint from the first ordering's in all but the smallest sets.

Identical sets collapse into one node. `find_similar_pairs` lists every edge between nodes. `find_near_duplicates` needs
only the connected components, so it skips pairs that are already connected: all sets that share a prefix shingle are
first compared with one pivot among them, so a cluster of near-duplicates of any size takes linear work.

The length and positional filters are from Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008, and the extended prefixes from Wang, Li and Feng, "Can we beat the prefix filtering?", 2012.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.llm.packed import small_arrow_batches
from paysieve.llm.rows import (
    document_key,
    filter_by_keys,
    deduplicate_by_key,
    unique_column_name,
)
from paysieve.llm.shingles import count_shared_prefixes, summarise_shingle_set
from paysieve.operators.components import connected_components
from paysieve.operators.planning import evaluate_once
from paysieve.operators.skew import HotKeys, salted_join
from paysieve.sources.shipping import ship_package
from paysieve.sources.workspace import ScratchSpace, materialize

# Ascending-hash prefixes gain one shingle per this many in the set, and the required overlap grows accordingly.
_LENGTHEN_BY_ONE_IN = 12

# Sets that share a prefix shingle are compared in tiles of about TILE_SIZE x TILE_SIZE.
TILE_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their shingles of `words` words have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def min_overlap(self, size: Column) -> Column:
        """Return the minimum overlap needed to match a set of `size`, which is also the minimum size of a match."""
        return ceil(size * self.percent / 100)

    def prefix(self, size: Column) -> Column:
        return (size - self.min_overlap(size) + 1).cast("int")

    def lengthened_prefix(self, size: int) -> int:
        return size * (100 - self.percent) // 100 + 1 + size // _LENGTHEN_BY_ONE_IN

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class SimilarityJoinResult(NamedTuple):
    """The representative document for each document's shingle set, and the matching pairs of representatives."""

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct shingle sets in `docs` (`doc_id`, `text`), with their exact similarity.

    - `members` has one row per row of `docs`: `doc_id`, `n_shingles`, and `class_id`, the smallest id among the
      documents with the same set. A text without shingles forms its own class.
    - `pairs` has one row per pair of matching classes: `class_id` < `other_class_id`, `n_shared` and `jaccard`.

    Texts, nulls and duplicate rows are handled as in `find_near_duplicates`. Exact duplicates add no pairs, but mutual
    near-duplicates produce a quadratic number, so prefer that function when only the clusters are needed.
    """
    with ScratchSpace() as scratch, small_arrow_batches(docs.sparkSession):
        summary, row_count, shingle_count = _summarise_shingle_sets(docs, similarity)
        classes = materialize(_deduplicate_shingle_sets(summary))
        sets = deduplicate_by_key(
            _apply_prefix_filter(docs, classes, shingle_count, similarity, scratch),
            "digest",
        )
        sets = scratch.store(_assign_node_ids(sets))
        postings, hot_keys = _materialise_postings(sets, similarity, scratch)
        component_postings = postings.withColumn("component", col("node"))
        edges, _ = _verify(
            _generate_cross_component_pairs(
                component_postings, hot_keys, similarity, scratch
            ),
            sets,
            similarity,
            scratch,
        )
        nodes = sets.select("node", "digest").join(classes, "digest")
        enriched_edges = _join_pair_values(
            edges, nodes, struct("first", "size"), scratch
        )
        pairs = enriched_edges.select(
            least("of_a.first", "of_b.first").document.doc_id.alias("class_id"),
            greatest("of_a.first", "of_b.first").document.doc_id.alias(
                "other_class_id"
            ),
            "n_shared",
            expr("n_shared / (of_a.size + of_b.size - n_shared)").alias("jaccard"),
        )
        pairs = materialize(pairs)

    members = salted_join(
        summary,
        classes.select("digest", "first"),
        ["digest"],
        "document",
        "left",
        row_count,
    )
    class_id = coalesce("first.document", "document").doc_id.alias("class_id")
    return SimilarityJoinResult(
        members.select("document.doc_id", col("size").alias("n_shingles"), class_id),
        pairs,
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster the documents (`doc_id`, `text`) into connected components of the similarity graph.

    Returns one row per row of `docs`, duplicates included: `doc_id`, its `document` key, `n_shingles`, the key of its
    cluster's representative (`leader`), and that document's id (`component_id`), the smallest in the cluster. Null ids
    sort last. Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle is
    one shingle; a null or wordless text has none and matches nothing. Shingles are compared by 64-bit hashes.
    """
    with ScratchSpace() as scratch, small_arrow_batches(docs.sparkSession):
        summary, row_count, shingle_count = _summarise_shingle_sets(docs, similarity)
        classes = scratch.store(_deduplicate_shingle_sets(summary))
        sets = scratch.store(
            _assign_node_ids(
                _apply_prefix_filter(docs, classes, shingle_count, similarity, scratch)
            )
        )
        nodes = _find_components(sets, similarity, scratch).join(
            sets.select("node", "digest"), "node"
        )
        matched_classes = scratch.store(
            nodes.select("digest", "component").distinct().join(classes, "digest")
        )
        component_leaders = matched_classes.groupBy("component").agg(
            F.min("first").alias("group_first")
        )
        clusters = salted_join(
            matched_classes,
            component_leaders,
            ["component"],
            "digest",
            row_count=row_count,
        ).select("digest", "group_first")
        leader = coalesce("group_first", "first").document
        leaders = materialize(
            classes.join(clusters, "digest", "left").select(
                "digest", leader.alias("leader")
            )
        )

    members = salted_join(
        summary, leaders, ["digest"], "document", how="left", row_count=row_count
    )
    leader = coalesce("leader", "document")
    return members.select(
        "document.doc_id",
        "document",
        col("size").alias("n_shingles"),
        leader.alias("leader"),
        leader.doc_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each `find_near_duplicates` cluster's representative, unchanged, picking arbitrarily among duplicate rows."""
    member_counts = (
        find_near_duplicates(docs, similarity).groupBy("document", "leader").count()
    )
    is_leader = col("document") == col("leader")
    duplicates, duplicate_count, duplicate_leader_count = ScratchSpace().store_measured(
        member_counts.filter(~is_leader | (col("count") > 1)),
        count("*"),
        count_if(is_leader),
    )
    unique_leaders = filter_by_keys(
        docs, document_key(), duplicates.select("document"), duplicate_count, keep=False
    )
    if not duplicate_leader_count:
        return unique_leaders
    duplicate_leaders = filter_by_keys(
        docs,
        document_key(),
        duplicates.filter(is_leader).select("document"),
        duplicate_leader_count,
        keep=True,
    )
    key = unique_column_name(docs, "document")
    return unique_leaders.union(
        deduplicate_by_key(duplicate_leaders.withColumn(key, document_key()), key).drop(
            key
        )
    )


def _summarise_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int, int]:
    """Return each row's `document` key and shingle set summary, plus the total row and shingle counts."""
    ship_package(docs.sparkSession)
    set_summary = summarise_shingle_set(
        col("text"), similarity.words, with_shingles=False
    )
    summary = docs.select(
        document_key().alias("document"), set_summary.alias("set")
    ).select("document", "set.*")
    return ScratchSpace().store_measured(summary, count("*"), zeroifnull(F.sum("size")))


def _deduplicate_shingle_sets(summary: DataFrame) -> DataFrame:
    """Return the distinct non-empty sets, each with its `first` document by id (nulls last)."""
    sort_key = struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    return (
        summary.filter("size > 0")
        .groupBy("digest", "owner", "size")
        .agg(F.min(sort_key).alias("first"))
    )


def _assign_node_ids(sets: DataFrame) -> DataFrame:
    return sets.withColumn("node", monotonically_increasing_id())


def _apply_prefix_filter(
    docs: DataFrame,
    classes: DataFrame,
    shingle_count: int,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the distinct sets whose ascending-hash prefix overlaps enough with those of other sets."""
    prefix_length = similarity.lengthened_prefix
    shared_counts = count_shared_prefixes(
        docs, similarity.words, prefix_length, postings=prefix_length(shingle_count)
    )
    has_min_overlap = col("shared") > floor(
        similarity.min_overlap(col("size")) / _LENGTHEN_BY_ONE_IN
    )
    candidate_keys, key_count = scratch.store_counted(
        classes.join(shared_counts, "owner")
        .filter(has_min_overlap)
        .select("first.document")
    )
    texts = filter_by_keys(
        docs.select("doc_id", "text"),
        document_key(),
        candidate_keys,
        key_count,
        keep=True,
    )
    sets = texts.select(
        summarise_shingle_set(col("text"), similarity.words, with_shingles=True).alias(
            "set"
        )
    )
    return sets.select("set.size", "set.digest", "set.shingles")


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    postings, hot_keys = _materialise_postings(sets, similarity, scratch)
    pivot_edges, _ = _verify(
        _generate_pivot_pairs(postings, hot_keys, similarity), sets, similarity, scratch
    )
    components = scratch.store(connected_components(pivot_edges.select("a", "b")))
    component_postings = postings.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    new_edges, new_edge_count = _verify(
        _generate_cross_component_pairs(
            scratch.store(component_postings), hot_keys, similarity, scratch
        ),
        sets,
        similarity,
        scratch,
    )
    return (
        connected_components(components.union(new_edges.select("a", "b")))
        if new_edge_count
        else components
    )


def _materialise_postings(
    sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> tuple[DataFrame, HotKeys]:
    postings, posting_count = scratch.store_counted(
        _build_prefix_postings(sets, similarity)
    )
    return postings, HotKeys.find(postings, ["shingle"], row_count=posting_count)


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting per shared `shingle` in each `node`'s prefix. `left` counts that shingle and those after it."""
    node_shingles = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = salted_join(
        node_shingles,
        node_shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "node",
    )
    shared_by_node = shared_shingles.groupBy("node", "size").agg(
        collect_list(struct("count", "shingle")).alias("common")
    )
    # Shingles unique to one set sort first by frequency, so they use up part of the prefix.
    prefix_length = (F.size("common") - similarity.min_overlap(col("size")) + 1).cast(
        "int"
    )
    prefix = posexplode(F.slice(sort_array("common").shingle, 1, prefix_length)).alias(
        "rank", "shingle"
    )
    postings = shared_by_node.filter(prefix_length > 0).select(
        "node", "size", F.size("common").alias("total"), "common"
    )
    postings = postings.select("node", "size", "total", prefix)
    return postings.select(
        "shingle", "node", "size", (col("total") - col("rank")).alias("left")
    )


def _generate_pivot_pairs(
    postings: DataFrame, hot_keys: HotKeys, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with each prefix shingle's pivot: the set where that shingle has the earliest relative position."""
    # Pack the position and the tie-breaker into one integer, since the minimum of a struct would need a sort.
    pivot_rank = shiftleft(
        floor((1 - col("left") / col("size")) * 2**20), 32
    ) + F.hash("node")
    pivot_aggs = [
        min_by(name, pivot_rank).alias(f"other_{name}")
        for name in ("node", "size", "left")
    ]
    pairs = hot_keys.join(
        postings, postings.groupBy("shingle").agg(*pivot_aggs), spread_by="node"
    )
    return _apply_positional_filter(pairs.filter("node <> other_node"), similarity)


def _generate_cross_component_pairs(
    postings: DataFrame,
    hot_keys: HotKeys,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Generate candidate pairs from `postings` that share a prefix shingle but differ in `component`."""
    component_sizes = (
        postings.groupBy("shingle", "component").count().groupBy("shingle")
    )
    shingle_stats = component_sizes.agg(
        max_by("component", "count").alias("largest"), count("*").alias("components")
    )
    # Materialise so that ties for the largest component are broken the same way for all members.
    members = hot_keys.join(
        postings,
        scratch.store(shingle_stats.filter("components > 1").drop("components")),
        spread_by="node",
    )

    # Every pair has a member outside the largest component. Its smaller set must also have enough remaining shingles
    # to match a set of its own size, which avoids pairing pages that only share a long template.
    can_match_same_size = similarity.reached(col("left"), col("size"), col("size"))
    outside_largest = col("component") != col("largest")

    def make_role(is_probe: bool, size_condition: Column) -> Column:
        return struct(lit(is_probe).alias("seeks"), size_condition.alias("ample"))

    probe_roles = when(outside_largest, make_role(True, lit(True))), when(
        outside_largest & can_match_same_size, make_role(True, lit(False))
    )
    sides = scratch.store(
        members.select(
            "*",
            inline(
                array_compact(
                    array(make_role(False, can_match_same_size), *probe_roles)
                )
            ),
        )
    )
    pairs = _join_in_tiles(sides, ["shingle", "ample"], scratch)
    return _apply_positional_filter(
        pairs.filter("component = largest OR component < other_component"), similarity
    )


def _join_in_tiles(
    sides: DataFrame, keys: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Join the probe rows (`seeks`) to the rest in tiles of bounded size, prefixing probe columns with `other_`."""
    is_probe = col("seeks")
    axis_sizes = {"rows": count_if(is_probe), "columns": count_if(~is_probe)}
    grids = sides.groupBy(*keys).agg(
        *[ceil(size / TILE_SIZE).alias(name) for name, size in axis_sizes.items()]
    )
    with_grid = scratch.store(
        salted_join(sides, grids.filter("rows > 0 AND columns > 0"), keys, "node")
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        bucketed = side.withColumn(hash_axis, pmod(xxhash64("node"), col(hash_axis)))
        return bucketed.withColumn(
            replicate_axis,
            explode(sequence(lit(0).cast("long"), col(replicate_axis) - 1)),
        )

    tile_keys, probes = [*keys, *axis_sizes], assign_tiles(
        with_grid.filter(is_probe), hash_axis="rows", replicate_axis="columns"
    )
    probes = probes.withColumnsRenamed(
        {name: f"other_{name}" for name in probes.columns if name not in tile_keys}
    )
    return assign_tiles(
        with_grid.filter(~is_probe), hash_axis="columns", replicate_axis="rows"
    ).join(probes, tile_keys)


def _apply_positional_filter(
    pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs whose overlap upper bound, the smaller remaining shingle count, meets the threshold."""
    can_match = similarity.reached(
        least("left", "other_left"), col("size"), col("other_size")
    )
    endpoints = least("node", "other_node").alias("a"), greatest(
        "node", "other_node"
    ).alias("b")
    return pairs.filter(can_match).select(*endpoints).distinct()


def _verify(
    pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> tuple[DataFrame, int]:
    """Return the matching `pairs` with `n_shared`, and their count. Full sets are joined only after all filters."""
    length = similarity.prefix(col("size"))
    prefixes = {
        "ascending": F.slice("shingles", 1, length),
        "descending": F.slice("shingles", -length, length),
    }
    # 32-bit hashes are enough for a filter: a collision only causes a false positive.
    hashed_prefixes = [
        transform(prefix, lambda shingle: F.hash(shingle)).alias(order)
        for order, prefix in prefixes.items()
    ]
    candidates = _join_pair_values(pairs, sets, struct(*hashed_prefixes), scratch)
    for order in prefixes:
        candidates = candidates.filter(
            F.size(array_intersect(f"of_a.{order}", f"of_b.{order}")) > 0
        )

    with_shingles = _join_pair_values(
        candidates.select("a", "b"), sets, col("shingles"), scratch
    )
    with_overlap = with_shingles.withColumn(
        "n_shared", evaluate_once(F.size(array_intersect("of_a", "of_b")).cast("long"))
    )
    is_match = similarity.reached(
        col("n_shared"), F.size("of_a").cast("long"), F.size("of_b").cast("long")
    )
    return scratch.store_counted(
        with_overlap.filter(is_match).select("a", "b", "n_shared")
    )


def _join_pair_values(
    pairs: DataFrame, sets: DataFrame, value: Column, scratch: ScratchSpace
) -> DataFrame:
    """Add the `value` of the sets `a` and `b` to each pair, as `of_a` and `of_b`."""
    pairs, pair_count = scratch.store_counted(pairs)
    nodes = pairs.select(explode(array("a", "b"))).distinct()
    node_values = filter_by_keys(
        sets, col("node"), nodes, 2 * pair_count, keep=True
    ).select("node", value)
    joined = pairs
    for join_key, salt_key in ("ab", "ba"):
        joined = HotKeys.find(pairs, [join_key], row_count=pair_count).join(
            joined, node_values.toDF(join_key, f"of_{join_key}"), salt_key
        )
    return joined
