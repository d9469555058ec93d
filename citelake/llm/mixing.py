"""Temperature sampling: allocate a token budget across sources using smoothed proportions.

A source's weight is its share of all tokens, raised to an exponent and normalised. An exponent of 1
keeps the original distribution and 0 makes it uniform; bisection finds the exponent that meets the targets.
Each source's quota is then filled with its documents, block by block, in an order that is
reshuffled every epoch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from citelake import scratch
from citelake.llm.rows import deduplicate_by_key
from citelake.llm.skew import salted_join
from citelake.llm.tokenization import count_tokens

_BISECTION_STEPS = 50
_ROUNDING_TOLERANCE = 1e-12
# The smallest sources may be exhausted up to this combined weight; otherwise a one-document source would shrink the mix.
_NEGLIGIBLE_WEIGHT = 0.01


@dataclass(frozen=True)
class MixTargets:
    """Constraints for a data mix.

    ``entropy`` is the target entropy of the weights, as a fraction of the entropy of uniform weights. No source
    is read more than ``max_epochs`` times, even if the entropy target is then missed. ``budget`` is the size of
    the mix, as a multiple of the corpus's token count. If it is None, the largest mix that meets both targets
    is used, so a corpus that is already balanced enough is not downsampled.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: float | None = 1.0

    def __post_init__(self):
        budget = self.max_epochs if self.budget is None else self.budget
        if not (0 <= self.entropy <= 1 and 0 < budget <= self.max_epochs):
            raise ValueError(
                "entropy must be from 0 to 1, and the budget positive and at most max_epochs"
            )


def mix_sources(
    docs: DataFrame,
    targets: MixTargets = MixTargets(),
    vocabulary: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its zero-based ``epoch`` and its ``position``.

    Positions lie between 0 and 1; sorting by them interleaves the sources in proportion to their
    ``weight``. Each source's token ``quota`` is met to within half a document. Documents with a null
    source are treated as a separate source, null or empty text counts as one token, and long documents are
    counted and sampled in full. Rows are deduplicated by id, rows with a null id are dropped, and other columns
    are ignored.
    """
    return mix_from_token_counts(
        count_tokens(deduplicate_by_key(docs, "doc_id", "text", "source"), vocabulary),
        targets,
        seed,
    )


def mix_from_token_counts(
    counts: DataFrame, targets: MixTargets = MixTargets(), seed: int = 0
) -> DataFrame:
    """Like :func:`mix_sources`, for deduplicated documents with a precomputed, positive ``n_tokens``."""
    # Wrap the source in a struct for a null-safe join key, so documents with a null source are kept.
    counts = scratch.stage(
        counts.select("doc_id", struct("source").alias("origin"), "n_tokens"),
        "token-counts",
    )
    source_weights = _compute_source_weights(counts, targets)
    # Split each source into sqrt(documents) blocks, so neither window below puts a whole source in one partition.
    block = pmod(xxhash64(lit(seed), "doc_id"), ceil(sqrt("documents")))
    bucketed_docs = salted_join(counts, source_weights, "origin").select(
        *counts.columns, block.alias("block")
    )
    bucketed_docs = scratch.stage(bucketed_docs, "members")
    blocks = (
        bucketed_docs.groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(source_weights, "origin")
    )

    def sum_preceding_tokens(
        tokens_col: str, id_col: str, *partition_cols: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            xxhash64(lit(seed), "origin", "epoch", id_col), id_col
        )
        return F.sum(tokens_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(tokens_col)

    epoch = explode(sequence(lit(0), floor(col("quota") / col("tokens")).cast("int")))
    block_start = col("epoch") * col("tokens") + sum_preceding_tokens(
        "block_tokens", "block", "origin", "epoch"
    )
    sampled_blocks = (
        blocks.withColumn("epoch", epoch)
        .withColumn("block_start", block_start)
        .filter("block_start < quota")
    )
    doc_start = col("block_start") + sum_preceding_tokens(
        "n_tokens", "doc_id", "origin", "block", "epoch"
    )
    return (
        bucketed_docs.join(sampled_blocks, ["origin", "block"])
        .withColumn("position", (doc_start + col("n_tokens") / 2) / col("quota"))
        .filter("position < 1")
        .select(
            "doc_id",
            "origin.source",
            "epoch",
            "block",
            "position",
            "n_tokens",
            "weight",
            "quota",
            "exponent",
        )
    )


def find_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, targets: MixTargets
) -> float:
    """Find the largest exponent that meets the entropy target, increased if needed to respect ``max_epochs``.

    ``source_counts[i]`` sources have ``sizes[i]`` tokens each. Entropy and epochs both fall as the exponent rises.
    """
    budget = (targets.budget or 0) * (source_counts @ sizes)

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return (
            entropy
            >= targets.entropy * np.log(source_counts.sum()) - _ROUNDING_TOLERANCE
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            compute_weights(exponent) * budget / sizes
        ).max() <= targets.max_epochs + _ROUNDING_TOLERANCE

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(is_within_epoch_limit, 1.0, 0.0),
    )


def compute_token_budget(
    sizes: np.ndarray, source_counts: np.ndarray, exponent: float, targets: MixTargets
) -> float:
    """Return the number of tokens to sample: the target budget if set, otherwise the most the sources can supply.

    ``sizes`` must be sorted in ascending order.
    """
    if targets.budget is not None:
        return float(targets.budget * (source_counts @ sizes))
    weights = sizes**exponent / (source_counts @ sizes**exponent)
    bottleneck_index = np.searchsorted(
        np.cumsum(source_counts * weights), _NEGLIGIBLE_WEIGHT
    )
    return float(
        targets.max_epochs * sizes[bottleneck_index] / weights[bottleneck_index]
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, limit: float
) -> float:
    """Find the value closest to ``limit`` that satisfies ``predicate``, which must hold at ``feasible``."""
    if predicate(limit):
        return limit
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + limit) / 2
        feasible, limit = (
            (midpoint, limit) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _compute_source_weights(counts: DataFrame, targets: MixTargets) -> DataFrame:
    totals = counts.groupBy("origin").agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
    )
    totals = scratch.stage(totals, "sources")
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2 T) distinct source sizes.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = find_exponent(sizes, source_counts, targets) if len(sizes) else 1.0
    weight = F.pow("tokens", lit(exponent)) / float(source_counts @ sizes**exponent)
    target_tokens = F.round(
        weight
        * (
            compute_token_budget(sizes, source_counts, exponent, targets)
            if len(sizes)
            else 0.0
        )
    )
    quota = least(target_tokens, col("tokens") * targets.max_epochs).cast("long")
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )
