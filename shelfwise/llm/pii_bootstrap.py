"""Bootstrapping of lexical patterns from known PII to discover further identifiers.

Lexical patterns and the identifiers they match form a bipartite graph. Confidence propagates from
the seeds to their patterns, from the best patterns to new identifiers, and from those to patterns
that never occur with a seed (Brin, 1998; Agichtein and Gravano, 2000).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from shelfwise.llm.lookups import join_lookup
from shelfwise.llm.staging import Workspace


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the number of propagation iterations.

    A pattern's confidence is the total confidence of its distinct identifiers divided by their
    count plus one. It is trusted if it reaches ``min_confidence`` and has at least ``min_support``
    known identifiers. Seeds have confidence 1 and other identifiers inherit that of their best
    trusted pattern, so confidence decays with each hop from the seeds.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    iterations: int = 3


def lexical_patterns(before: Column, after: Column) -> Column:
    """Return the lowercased context patterns of an identifier, with ``{}`` as its placeholder.

    The contexts are one word before, two words before, two words after, and one word on each side.
    """

    def extract_words(context: Column, pattern: str) -> Column:
        normalised = regexp_replace(lower(context), r"\s+", " ")
        return get(regexp_extract_all(normalised, lit(pattern), 0), 0)

    def words_before(count: int) -> Column:
        return extract_words(before, rf"(?<!\p{{L}})(?:\p{{L}}++\P{{L}}++){{{count}}}$")

    def words_after(count: int) -> Column:
        return extract_words(after, rf"^(?:\P{{L}}++\p{{L}}++){{{count}}}")

    slot = lit("{}")
    templates = [
        (words_before(1), slot),
        (words_before(2), slot),
        (slot, words_after(2)),
        (words_before(1), slot, words_after(1)),
    ]
    return array_compact(array(*[concat(*template) for template in templates]))


def score_graph(
    workspace: Workspace, mentions: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and known identifiers (including seeds) with their ``confidence``.

    Each mention has an ``identifier``, the text ``before`` and ``after`` it, and ``is_seed``.
    Pattern-identifier pairs are deduplicated, so each counts once.
    """
    patterns = explode(lexical_patterns(col("before"), col("after"))).alias("pattern")
    edges = workspace.store(mentions.select(patterns, "identifier").distinct())
    seed_mentions = mentions.filter("is_seed").select(
        "identifier", lit(1.0).alias("confidence")
    )
    known_identifiers = seeds = workspace.store(seed_mentions.distinct())
    trusted_patterns = edges.select("pattern", lit(0.0).alias("confidence")).limit(0)

    confidence = (F.sum("confidence") / (F.count("*") + 1)).alias("confidence")
    support = F.count("confidence").alias("support")
    is_supported = col("support") >= bootstrap.min_support
    # Round so that floating-point summation order cannot change the outcome at the threshold.
    is_confident = F.round("confidence", 9) >= bootstrap.min_confidence
    for _ in range(bootstrap.iterations):
        scores = (
            join_lookup(edges, known_identifiers, ["identifier"])
            .groupBy("pattern")
            .agg(confidence, support)
        )
        trusted_patterns = workspace.store(
            scores.filter(is_supported & is_confident).drop("support")
        )
        propagated = (
            join_lookup(edges, trusted_patterns, ["pattern"], "inner")
            .drop("pattern")
            .unionByName(seeds)
        )
        identifier_scores = propagated.groupBy("identifier").agg(
            F.max("confidence").alias("confidence")
        )
        known_identifiers = workspace.store(identifier_scores)
    return trusted_patterns, known_identifiers
