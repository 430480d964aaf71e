"""Build a suffix array and its LCP (longest common prefix) array by prefix doubling (Manber and Myers, 1993).

The input DataFrame has one row per symbol, from any number of sequences:

- `place`: a unique offset. Consecutive symbols of a sequence have consecutive offsets.
- `symbol`: an integer.
- `remaining`: the length of the suffix starting here, including this symbol.

Equal prefixes are deduplicated before sorting and salted in joins, so frequent repeats don't cause task skew.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    first,
    floor,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
    zip_with,
)

from paysieve.operators.ordering import with_position
from paysieve.operators.skew import salted_join
from paysieve.sources.workspace import ScratchSpace

_BLOCKS_PER_PARTITION = 8


def build_suffix_array(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each suffix's `place`, its `position` in sorted order, and its `lcp` with the preceding suffix.

    A suffix sorts before any longer one that it is a prefix of. The order of equal suffixes is unspecified.
    The result is backed by tables in `scratch`.
    """
    with ScratchSpace() as ranking_scratch:
        sorted_suffixes = with_position(
            _rank_prefixes(symbols, ranking_scratch), ["ranks", "place"], scratch
        )
    return _compute_lcp(sorted_suffixes, scratch)


def add_lcp_intervals(probes: DataFrame, suffix_count: int) -> DataFrame:
    """Add `interval`: the first `position` of the run of suffixes that share each probe's first `depth` symbols.

    Args:
        probes: Suffix array rows with a `depth` column. Must include either all suffixes of an interval or none.
    """
    num_blocks = _BLOCKS_PER_PARTITION * int(
        probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = probes.withColumn(
        "block", floor(col("position") / (suffix_count // num_blocks + 1))
    )
    last_start = F.max(when(col("lcp") < col("depth"), col("position")))
    # An interval can span blocks, so carry forward the last interval start from the preceding blocks.
    preceding_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = bucketed.groupBy("depth", "block").agg(last_start.alias("last"))
    carried_starts = last_starts.select(
        "depth", "block", F.max("last").over(preceding_blocks).alias("carried")
    )
    local_start = last_start.over(
        Window.partitionBy("depth", "block").orderBy("position")
    )
    result = bucketed.join(carried_starts, ["depth", "block"]).withColumn(
        "interval", coalesce(local_start, "carried")
    )
    return result.drop("block", "carried")


def _rank_prefixes(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the `ranks` of each suffix's first 1, 2, 4, ... symbols. Sorting by `ranks` gives the suffix order.

    A sequence is finished once the prefix length covers it. Doubling stops when an iteration adds no distinct ranks.
    """
    by_sequence = Window.partitionBy(col("place") + col("remaining")).orderBy("place")
    columns = {"length": first("remaining").over(by_sequence), "ranks": array("symbol")}
    # `peers` counts the suffixes that share a rank. `leads` marks one representative, from their longest sequence.
    suffixes = symbols.withColumns(
        columns | {"peers": lit(None).cast("long"), "leads": lit(False)}
    )
    finished, prev_rank_count = [], None
    for prefix_length in (2**power for power in count()):
        rank_pair = {"first": element_at("ranks", -1)}
        rank_pair["second"] = lead(rank_pair["first"], prefix_length, -(2**63)).over(
            by_sequence
        )
        is_active = col("length") > prefix_length
        paired, rank_count, active_rank_count, active_suffix_count, max_group_size = (
            scratch.store_measured(
                suffixes.select(
                    "place", "remaining", *columns, "peers", "leads"
                ).withColumns(rank_pair),
                count_if("leads"),
                count_if(col("leads") & is_active),
                count_if(is_active),
                F.max("peers"),
            )
        )
        if not active_suffix_count or rank_count == prev_rank_count:
            return reduce(DataFrame.union, finished, paired).select(
                "place", "remaining", "ranks"
            )
        finished.append(paired.filter(~is_active))
        suffixes = _rank_pairs(paired.filter(is_active), max_group_size)
        prev_rank_count = active_rank_count


def _rank_pairs(paired: DataFrame, max_group_size: int | None) -> DataFrame:
    """Rank the (`first`, `second`) pairs in ascending order and append the new rank to `ranks`."""
    keys = ["first", "second"]
    pairs = paired.groupBy(*keys).agg(
        F.count("*").alias("peers"), max_by("place", "length").alias("leader")
    )
    pair_ranks = pairs.orderBy(*keys).withColumn("rank", monotonically_increasing_id())
    ranked = salted_join(
        paired.drop("peers"), pair_ranks, keys, "place", row_count=max_group_size
    )
    is_leader = col("place") == col("leader")
    return ranked.withColumns(
        {"ranks": array_append("ranks", col("rank")), "leads": is_leader}
    )


def _compute_lcp(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the LCP length of each suffix and its predecessor in sorted order.

    Their ranks give the longest shared prefix whose length is a power of two. Both advance by that length and are
    compared again, so a pair needs one iteration per set bit in its LCP length.
    """
    lookup = suffixes.select("place", "remaining", "ranks")
    other_lookup = lookup.toDF("other_place", "other_remaining", "other_ranks")
    prev = suffixes.select((col("position") + 1).alias("position"), *lookup.columns)
    pairs = suffixes.join(
        prev.toDF("position", *other_lookup.columns), "position", "left"
    ).withColumn("lcp", lit(0))

    # Comparisons are null past the shorter array. With no mismatch by then, one suffix is a prefix of the other.
    first_mismatch = array_position(
        zip_with("ranks", "other_ranks", lambda left, right: left == right), False
    )
    min_length = least("remaining", "other_remaining")
    step = (
        when(first_mismatch == 0, min_length)
        .when(first_mismatch > 1, F.pow(lit(2), first_mismatch - 2).cast("long"))
        .otherwise(0)
    )
    result = None
    while True:
        advanced = pairs.select(
            "position",
            *[
                (col(name) + step).alias(name)
                for name in ("lcp", "place", "other_place")
            ],
            # A step of 1 is final: if the next symbols also matched, the step would have been 2.
            ((step > 1) & (step < min_length)).alias("open"),
        )
        advanced, active_count = scratch.store_measured(advanced, count_if("open"))
        done = advanced.filter(~col("open")).select(
            (col("place") - col("lcp")).alias("place"), "position", "lcp"
        )
        result = done if result is None else result.union(done)
        if not active_count:
            return result
        pairs = (
            advanced.filter("open")
            .join(lookup, "place")
            .join(other_lookup, "other_place")
        )
