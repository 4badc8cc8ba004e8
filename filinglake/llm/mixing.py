"""Source mixing with temperature sampling.

A source's weight is its share of the tokens raised to an exponent, then normalized. An exponent of
1 keeps the original proportions, and 0 weights all sources equally. It is found by bisection.

Each source is allocated a share of the token budget according to its weight. Its documents are
hashed into blocks, the block order is reshuffled every epoch, and the last epoch stops when the
budget is exhausted. No document is sampled twice until all documents of its source have been
sampled once. Both the block count and the block size grow with the square root of the largest
source's size, which bounds the size of every window partition.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.expressions import literal, aliased_columns
from filinglake.llm.words import WHITE_SPACE
from filinglake.workspace import materialize, release

# A source of n documents has BLOCK_FACTOR * sqrt(n) blocks. The factor is above 1 because a
# block's summary row is much narrower than a document row.
BLOCK_FACTOR = 8


@dataclass(frozen=True)
class MixTarget:
    """The target uniformity of a mix and its upsampling limit.

    `entropy` is the target entropy of the weights, relative to a uniform distribution. The weights
    are flattened until it is reached, as long as no source is sampled for more than `max_epochs`.
    `budget` is the number of tokens to sample, as a multiple of the corpus size.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError("need 0 <= entropy <= 1 and 0 < budget <= max_epochs")


def find_exponent(
    token_counts: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Find the exponent, given `source_counts[i]` sources of `token_counts[i]` > 0 tokens each."""
    if len(token_counts) < 2:
        return 1.0
    token_counts = token_counts.astype(float)

    def compute_weights(exponent: float) -> np.ndarray:
        return token_counts**exponent / (source_counts @ token_counts**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target.entropy * math.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        epochs = (
            compute_weights(exponent)
            * target.budget
            * (source_counts @ token_counts)
            / token_counts
        )
        return epochs.max() <= target.max_epochs

    return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def word_count(text: Column) -> Column:
    """Count the words in a text. Returns null for null input."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+"))


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Sample documents with `doc_id`, `text` and `source` columns, returning one row per draw.

    The `carry` columns are passed through in the `original` struct; omit the text to plan a mix
    without shuffling it. The output also has the row's `n_tokens`, the zero-based `epoch`, the
    source's `weight` and token `budget`, the `exponent`, and a `position` from 0 to 1. Sorting by
    `position` interleaves the sources so that every contiguous range reflects their weights.

    `tokens` gives a row's token count and defaults to its word count. A document is sampled if at
    least half of it fits, so each budget is met to within half a document. Rows without tokens,
    such as null and empty texts, are never sampled. A null source is treated as its own source, and
    duplicate rows are separate documents. The sample depends on the seed and the rows, not on
    their order or partitioning.
    """
    token_count = word_count(F.col("text")) if tokens is None else tokens
    max_source_docs = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    blocks_per_source = BLOCK_FACTOR * math.isqrt(max_source_docs) + 1
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    hashed_docs = docs.select(
        F.struct(*carry).alias("original"),
        # Struct equality is null-safe on fields, so this join key also matches the null source.
        F.struct("source", F.pmod(doc_hash, blocks_per_source).alias("number")).alias(
            "block"
        ),
        doc_hash.alias("lot"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    blocks = materialize(
        hashed_docs.groupBy("block").agg(F.sum("n_tokens").alias("block_tokens"))
    )
    schedule = materialize(
        _build_sampling_schedule(blocks.where("block_tokens > 0"), target, seed)
    )
    release(blocks)

    running_total = (
        "sum(n_tokens) OVER (PARTITION BY block ORDER BY lot ROWS UNBOUNDED PRECEDING)"
    )
    scheduled_docs = hashed_docs.selectExpr(
        "*", f"{running_total} - n_tokens / 2 AS middle"
    ).join(schedule, "block")
    candidates = scheduled_docs.selectExpr("*", "inline(turns)")
    return candidates.where("n_tokens > 0 AND spent + middle <= budget").selectExpr(
        "original",
        "n_tokens",
        "epoch",
        "(spent + middle) / budget AS position",
        "weight",
        "budget",
        "exponent",
    )


def _build_sampling_schedule(
    blocks: DataFrame, target: MixTarget, seed: int
) -> DataFrame:
    """Compute each block's `turns`: the epochs that sample it and the tokens `spent` before it."""
    # Safe to collect: T tokens allow at most sqrt(2T) distinct source sizes, for any source count.
    source_sizes = blocks.groupBy("block.source").agg(
        F.sum("block_tokens").alias("tokens")
    )
    source_sizes = source_sizes.groupBy("tokens").count().toArrow().sort_by("tokens")
    token_counts = source_sizes["tokens"].to_numpy()
    source_counts = source_sizes["count"].to_numpy()
    exponent = find_exponent(token_counts, source_counts, target)
    normalizer = float(source_counts @ token_counts**exponent)
    total_budget = target.budget * int(source_counts @ token_counts)

    weighted = blocks.selectExpr(
        "*", "sum(block_tokens) OVER (PARTITION BY block.source) AS tokens"
    ).selectExpr(
        "*",
        f"pow(tokens, {literal(exponent)}) / {literal(normalizer)} AS weight",
        f"BIGINT(round(weight * {literal(float(total_budget))})) AS budget",
    )
    block_epochs = weighted.selectExpr(
        "*", "explode(sequence(0, INT(budget DIV tokens))) AS epoch"
    )
    running_total = f"""sum(block_tokens) OVER (
        PARTITION BY block.source, epoch ORDER BY xxhash64({seed}, epoch, block), block.number)"""
    block_epochs = block_epochs.selectExpr(
        "*", f"epoch * tokens + {running_total} - block_tokens AS spent"
    )
    return (
        block_epochs.where("spent < budget")
        .groupBy("block", "weight", "budget")
        .agg(
            *aliased_columns(
                turns="collect_list(struct(epoch, spent))", exponent=literal(exponent)
            )
        )
    )
