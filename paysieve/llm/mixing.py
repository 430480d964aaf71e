"""Weighted corpus mixing, with token budgets allocated hierarchically by domain, language and source.

Uses only DataFrame functions; no Python runs on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    least,
    lit,
    md5,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    to_json,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from paysieve.llm.columns import WORD_PATTERN
from paysieve.llm.rows import (
    document_key,
    join_lookup,
    deduplicate_by_key,
    unique_column_name,
)
from paysieve.operators.ordering import with_running_totals_by_group
from paysieve.sources.workspace import ScratchSpace, materialize

LEVELS = ("domain", "lang", "source")

# Weights (in millionths) and token budgets are integers, so allocations sum exactly and are deterministic.
_WEIGHT_SCALE = 1_000_000
_DECIMAL_TYPE = "decimal(18, 0)"


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes, by name. Unlisted and null names get the `default` weight."""

    named: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight <= _WEIGHT_SCALE
            for weight in (self.default, *self.named.values())
        ):
            raise ValueError(f"weights must be from 0 to {_WEIGHT_SCALE}")

    def of(self, name: Column) -> Column:
        scaled_weights = {
            key: round(weight * _WEIGHT_SCALE) for key, weight in self.named.items()
        }
        return _lookup_or_default(
            name, scaled_weights, round(self.default * _WEIGHT_SCALE)
        ).cast(_DECIMAL_TYPE)


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and composition of a data mixture.

    Args:
        domains: Mapping from source to domain. Unlisted sources belong to `default_domain`.
        weights: For each of the `LEVELS`, how a parent's budget is split among its children. Defaults to equal weights.
        tokens: Total token budget. If None, uses the fraction `share` of the corpus token count.
        max_epochs: Maximum number of times a document may be sampled.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    weights: Mapping[str, Weights] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.max_epochs < 1
            or min(self.tokens or 0, self.share) < 0
            or not set(self.weights) <= set(LEVELS)
        ):
            raise ValueError(
                f"a recipe needs an epoch, a size of 0 or more, and weights for the levels {LEVELS}"
            )

    def weight(self, level: str) -> Column:
        return self.weights.get(level, Weights()).of(col(level))


def allocate_token_budgets(
    leaves_df: DataFrame, config: MixtureConfig, total_budget: int
) -> DataFrame:
    """Add a `budget` column to `leaves_df`, which has one row per leaf with its three `LEVELS` and `tokens` count.

    A node's capacity is `max_epochs` times the tokens in its subtree. Any allocation above capacity is redistributed
    to its siblings by weight, and only goes to the parent's siblings once all of the parent's children are at capacity.
    Budgets sum to `total_budget`, or to the total capacity if that is lower. Nodes with weight 0 get no budget.
    """
    has_positive_weight = least(*map(config.weight, LEVELS)) > 0
    # Paths are structs so that join keys still match when a field is null.
    paths = [lit(0), *(struct(*LEVELS[: depth + 1]) for depth in range(len(LEVELS)))]
    capacity = (
        F.sum(when(has_positive_weight, col("tokens") * config.max_epochs))
        .cast(_DECIMAL_TYPE)
        .alias("supply")
    )
    budgets_df = None
    for level, parent, path in zip(LEVELS, paths, paths[1:]):
        nodes = leaves_df.groupBy(
            parent.alias("parent"),
            path.alias("path"),
            config.weight(level).alias("weight"),
        )
        nodes = nodes.agg(capacity).filter("supply > 0")
        if budgets_df is None:
            budgets_df = _allocate_to_children(
                nodes.withColumn("available", lit(total_budget).cast(_DECIMAL_TYPE))
            )
        else:
            budgets_df = _allocate_to_children(
                nodes.join(budgets_df.toDF("parent", "available"), "parent")
            )
    joined_df = leaves_df.withColumn("path", paths[-1]).join(budgets_df, "path", "left")
    return joined_df.withColumn("budget", zeroifnull("budget").cast("long")).drop(
        "path"
    )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample documents (`doc_id`, `text`, `lang`, `source`) to fill each leaf's token budget.

    A leaf's documents form a token stream, in a new seeded order for each epoch, which is truncated at the budget.
    Returns one row per sampled `document` and zero-based `epoch`, with its three `LEVELS`, its `token_offset` in the
    stream, `n_tokens` and `n_taken`. `n_taken` is less than `n_tokens` only if the budget runs out mid-document.
    """
    token_count = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
        .cast("long")
        .alias("n_tokens")
    )
    domain = _lookup_or_default(
        col("source"), config.domains, config.default_domain
    ).alias("domain")
    with ScratchSpace() as scratch:
        token_counts_df = docs.select(
            document_key().alias("document"), domain, "lang", "source", token_count
        )
        token_counts_df = (
            scratch.store(token_counts_df.distinct())
            .filter("n_tokens > 0")
            .withColumn("leaf", _hash_key(*LEVELS))
        )
        leaves_df, leaf_count, corpus_tokens = scratch.store_measured(
            token_counts_df.groupBy("leaf", *LEVELS).agg(
                F.sum("n_tokens").alias("tokens")
            ),
            count("*"),
            zeroifnull(F.sum("tokens")),
        )
        total_budget = (
            round(config.share * corpus_tokens)
            if config.tokens is None
            else config.tokens
        )
        budgets_df = scratch.store(
            allocate_token_budgets(leaves_df, config, total_budget)
            .filter("budget > 0")
            .select("leaf", "tokens", "budget")
        )

        epochs = explode(sequence(lit(0), expr("int((budget - 1) div tokens)")))
        doc_epochs_df = join_lookup(
            token_counts_df, budgets_df, 64 * leaf_count, ["leaf"], "document"
        ).withColumn("epoch", epochs)
        sort_keys = [
            col("epoch"),
            xxhash64(lit(config.seed), "epoch", "document"),
            col("document"),
        ]
        running_totals_df = with_running_totals_by_group(
            doc_epochs_df, "leaf", sort_keys, ["n_tokens"], scratch
        )
        offset = col("running_n_tokens") - col("n_tokens")
        sampled_tokens = least("n_tokens", col("budget") - offset)
        columns = [
            "document",
            *LEVELS,
            "epoch",
            offset.alias("token_offset"),
            "n_tokens",
            sampled_tokens.alias("n_taken"),
        ]
        return materialize(
            running_totals_df.filter(sampled_tokens > 0).select(*columns)
        )


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the rows sampled by `plan_mixture`, once per sampled epoch, truncating `text` where a budget runs out.

    Adds or overwrites `domain`, `epoch`, `token_offset` and `n_tokens` (the sampled token count). Tokens are words
    separated by ASCII whitespace. Null texts and texts without words are never sampled. A null language or source is
    treated as a regular node. Duplicate rows within a leaf count as one document.
    """
    key_col = unique_column_name(docs, "document")
    plan_col = unique_column_name(docs, "use")
    plan_df = plan_mixture(docs, config)
    plan_df = plan_df.select(
        _hash_key("document", "lang", "source").alias(key_col),
        struct(*plan_df.columns).alias(plan_col),
    )
    keyed_df = docs.withColumn(
        key_col, _hash_key(document_key().alias("document"), "lang", "source")
    )
    sampled_df = deduplicate_by_key(keyed_df, key_col).join(plan_df, key_col)
    sampled_tokens = col(plan_col).n_taken

    tokens_with_whitespace = regexp_extract_all("text", lit(r"\G\s*+\S+"), 0)
    truncated_text = array_join(
        F.slice(tokens_with_whitespace, 1, sampled_tokens.cast("int")), ""
    )
    metadata_columns = {
        name: col(plan_col)[name] for name in ("domain", "epoch", "token_offset")
    }
    text = when(sampled_tokens < col(plan_col).n_tokens, truncated_text).otherwise(
        col("text")
    )
    return sampled_df.withColumns(
        {"text": text, **metadata_columns, "n_tokens": sampled_tokens}
    ).drop(key_col, plan_col)


def _allocate_to_children(nodes_df: DataFrame) -> DataFrame:
    """Split each parent's `available` tokens by `weight`, capping each child at its capacity (`supply`).

    When siblings are sorted by capacity per unit weight, the capped ones form a prefix, so a running sum finds them
    without iterating. Each window partition has one row per sibling, regardless of the document count.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(col("supply") / col("weight"), "path")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = (
        col("available") - zeroifnull(F.sum("supply").over(preceding_window))
    ).cast(_DECIMAL_TYPE)
    remaining_weight = (
        F.sum("weight").over(parent_window)
        - zeroifnull(F.sum("weight").over(preceding_window))
    ).cast(_DECIMAL_TYPE)
    flagged_df = nodes_df.withColumn(
        "short", col("supply") * remaining_weight <= remaining_budget * col("weight")
    )

    uncapped_weight = when(~col("short"), col("weight")).otherwise(0)
    capped_total = F.sum(when(col("short"), col("supply")).otherwise(0)).over(
        parent_window
    )
    totals_df = flagged_df.withColumns(
        {
            "rest": (col("available") - capped_total).cast(_DECIMAL_TYPE),
            "all_weight": F.sum(uncapped_weight)
            .over(parent_window)
            .cast(_DECIMAL_TYPE),
            "weight_before": zeroifnull(
                F.sum(uncapped_weight).over(preceding_window)
            ).cast(_DECIMAL_TYPE),
        }
    )
    # Round cumulative allocations rather than individual ones, so no tokens are lost to rounding.
    allocation = expr(
        "rest * (weight_before + weight) div all_weight - rest * weight_before div all_weight"
    )
    return totals_df.select(
        "path",
        when(col("short"), col("supply"))
        .otherwise(allocation)
        .cast(_DECIMAL_TYPE)
        .alias("budget"),
    )


def _hash_key(*columns: Column | str) -> Column:
    """Build a non-null 128-bit hash key. Unlike a struct key, it lets a window and a join share one shuffle."""
    return coalesce(unhex(md5(to_json(struct(*columns)))), lit(b""))


def _lookup_or_default(
    key: Column, mapping: Mapping[str, str | int], default: str | int
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup_map, key), lit(default))
