"""Weighted data mixing by hierarchical budget allocation, using only built-in Spark functions.

The token budget is allocated top-down over a tree of domains, languages and sources. Siblings split their parent's
budget by weight. A node's shortfall is redistributed to its siblings, and moves to the parent's siblings only when all
of them are at capacity. Each leaf fills its quota from consecutive epochs, each a seeded permutation of its documents.

Full epochs need no ordering, so a leaf's sample is defined by the number of full epochs and a cutoff in the final
partial epoch. The cutoff is found without sorting the whole leaf, and the texts are then filtered within their existing
partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    md5,
    regexp_count,
    row_number,
    sequence,
    struct,
    to_json,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import integer_divide
from tickloom.llm.tables import skew_aware_join, doc_identity_hash, text_or_empty
from tickloom.plans.scratch import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """The target composition of a mixture. Weights are relative among siblings and default to 1.

    Attributes:
        domain_sources: The sources in each domain. Unlisted sources belong to ``default_domain``.
        budget_tokens: The mixture size in tokens. Defaults to ``budget_share`` times the corpus token count.
        max_epochs: The maximum number of times a document may be sampled.
    """

    domain_sources: Mapping[str, Sequence[str]] = field(default_factory=dict)
    default_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        limits = [self.budget_tokens or 0, self.budget_share, self.max_epochs]
        if (
            min(
                *limits,
                *(weight for level in self.weights for weight in level.values())
            )
            < 0
        ):
            raise ValueError("weights, budget and epochs cannot be negative")

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings, in ``LEVELS`` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def _map_lookup(
    key_col: str, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return (
        coalesce(try_element_at(map_col, col(key_col)), lit(default))
        if mapping
        else lit(default)
    )


def _node_key(*path_cols: str) -> Column:
    """Hash a tree path into a fixed-width key. Null is treated as a regular value."""
    return unhex(md5(to_json(array(lit("root"), *path_cols))))


def _leaf_key() -> Column:
    return _node_key("lang", "source").alias("leaf")


def _shuffle_key(seed: int, epoch_col: str) -> Column:
    """Return a document's pseudorandom sort key within an epoch."""
    return xxhash64(lit(seed), col(epoch_col).cast("long"), "identity")


def _allocate_quotas(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` into integer quotas, proportional to ``weight`` and capped at ``capacity``.

    Uses water-filling with largest-remainder rounding. Children saturate in order of capacity per unit of weight, and
    the fill level (tokens per unit of weight) is the maximum obtained by saturating any prefix of that order.
    """
    by_parent = Window.partitionBy("parent")
    by_ratio_asc = by_parent.orderBy(col("capacity") / col("weight"), "node")
    by_ratio_desc = by_parent.orderBy(
        (col("capacity") / col("weight")).desc(), desc("node")
    )
    preceding_capacity = F.sum("capacity").over(by_ratio_asc) - col("capacity")
    fill_levels = children.withColumn(
        "level",
        (col("budget") - preceding_capacity) / F.sum("weight").over(by_ratio_desc),
    )
    shares = fill_levels.withColumn(
        "share", least("capacity", F.max("level").over(by_parent) * col("weight"))
    )
    base_quota = floor("share")
    remainder_rank = row_number().over(
        by_parent.orderBy(
            base_quota >= col("capacity"), base_quota - col("share"), "node"
        )
    )
    round_up = remainder_rank <= col("budget") - F.sum(base_quota).over(by_parent)
    return shares.select(
        "node", least("capacity", base_quota + round_up.cast("long")).alias("quota")
    )


def _with_quotas(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``quota`` to each leaf."""
    weights = [
        _map_lookup(level, mapping, 1.0).cast("double")
        for level, mapping in zip(LEVELS, config.weights)
    ]
    eligible = leaves.filter(least(*weights) > 0).withColumn(
        "capacity", col("n_tokens") * config.max_epochs
    )
    budget = config.budget_tokens
    if budget is None:
        budget = round(
            config.budget_share * (leaves.agg(F.sum("n_tokens")).first()[0] or 0)
        )
    quotas = None
    for depth, weight in enumerate(weights):
        keys = _node_key(*LEVELS[:depth]).alias("parent"), _node_key(
            *LEVELS[: depth + 1]
        ).alias("node")
        children = eligible.groupBy(*keys, weight.alias("weight")).agg(
            F.sum("capacity").alias("capacity")
        )
        if quotas is None:
            quotas = _allocate_quotas(children.withColumn("budget", lit(budget)))
        else:
            quotas = _allocate_quotas(
                children.join(quotas.toDF("parent", "budget"), "parent")
            )
    joined = leaves.withColumn("node", _node_key(*LEVELS)).join(quotas, "node", "left")
    return joined.drop("node").withColumn("quota", zeroifnull("quota"))


def _find_quota_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_docs")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("n_tokens")
    return totals.withColumn("wanted", col("wanted") - preceding_tokens).filter(
        col("wanted").between(1, col("n_tokens"))
    )


def _cuts(doc_sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Compute each leaf's full ``epochs``, the cutoff key (``cut``) of the next epoch, and whether it is inclusive.

    A leaf's n documents are aggregated into about sqrt(n) range buckets by sort key, and only the bucket containing
    the cutoff is sorted.
    """
    divisor = greatest("n_tokens", lit(1))
    epochs = leaves.select(
        "leaf",
        "n_docs",
        integer_divide(col("quota"), divisor).alias("epochs"),
        (col("quota") % divisor).alias("wanted"),
    )
    keyed = skew_aware_join(doc_sizes, epochs, ["leaf"], "n_docs", "inner").withColumn(
        "turn", _shuffle_key(seed, "epochs")
    )
    bucket = call_function(
        "shiftright", col("turn"), 63 - (log2("n_docs") / 2).cast("int")
    )
    keyed = keyed.filter("wanted > 0").select(
        "leaf", "wanted", "turn", "n_tokens", bucket.alias("stretch")
    )
    cutoff_buckets = materialize(_find_quota_cutoff(keyed, "stretch").drop("n_tokens"))
    candidates = skew_aware_join(
        keyed.drop("wanted"), cutoff_buckets, ["leaf", "stretch"], "n_docs", "inner"
    )
    is_inclusive = 2 * col("wanted") >= col("n_tokens")
    cutoffs = _find_quota_cutoff(candidates, "turn").select(
        "leaf", col("turn").alias("cut"), is_inclusive.alias("cut_taken")
    )
    return epochs.drop("wanted").join(cutoffs, "leaf", "left")


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan. ``leaves`` holds ``n_docs``, ``n_tokens`` and ``quota`` for each (language, source) pair."""

    leaves: DataFrame
    _docs: DataFrame
    _sizes: DataFrame
    _cuts: DataFrame
    _seed: int

    def _drawn(self, df: DataFrame) -> DataFrame:
        sort_key = _shuffle_key(self._seed, "epochs")
        in_partial_epoch = (sort_key < col("cut")) | (sort_key == col("cut")) & col(
            "cut_taken"
        )
        with_cutoffs = skew_aware_join(df, self._cuts, ["leaf"], "n_docs", "inner")
        sampled = with_cutoffs.withColumn(
            "times", col("epochs") + when(in_partial_epoch, 1).otherwise(0)
        ).filter("times > 0")
        return sampled.withColumn("epoch", explode(sequence(lit(0), col("times") - 1)))

    def draws(self) -> DataFrame:
        """Return each sample's ``doc_id``, tree path, ``n_tokens``, zero-based ``epoch`` and sort key (``turn``)."""
        sort_key = _shuffle_key(self._seed, "epoch").alias("turn")
        return self._drawn(self._sizes).select(
            "doc_id", *LEVELS, "n_tokens", "epoch", sort_key
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows with all their columns, repeated once per time sampled."""
        keyed = self._docs.select(
            struct("*").alias("row"), _leaf_key(), doc_identity_hash().alias("identity")
        )
        return self._drawn(keyed).select("row.*")


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> MixturePlan:
    """Plan how many times to sample each document. ``docs`` must also have ``lang`` and ``source`` columns.

    Quotas sum to the budget unless the corpus is too small to fill it. Documents are never split: each leaf's sample
    ends at the document boundary nearest to its quota. The sample depends on the seed, not on the partitioning.

    A null language or source forms its own branch with weight 1. A null or empty text has no tokens but is sampled
    normally, and long texts are not truncated. IDs may be null or duplicated; rows with the same ID and text are all
    counted and are sampled together. Empty input gives empty output. Other columns do not affect the plan.

    Args:
        n_tokens: A document's token count. Defaults to the number of tokens separated by ASCII whitespace.
    """
    token_count = (
        regexp_count(text_or_empty(), lit(r"\S+"))
        if n_tokens is None
        else zeroifnull(n_tokens)
    )
    source_to_domain = {
        source: domain
        for domain, sources in config.domain_sources.items()
        for source in sources
    }
    domain = _map_lookup("source", source_to_domain, config.default_domain).alias(
        "domain"
    )
    derived_cols = doc_identity_hash().alias("identity"), token_count.cast(
        "long"
    ).alias("n_tokens")
    doc_sizes = materialize(
        docs.select("doc_id", domain, "lang", "source", _leaf_key(), *derived_cols)
    )
    totals = doc_sizes.groupBy("leaf", *LEVELS).agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    leaves = materialize(_with_quotas(materialize(totals), config))
    return MixturePlan(
        leaves.drop("leaf"),
        docs,
        doc_sizes,
        materialize(_cuts(doc_sizes, leaves, config.seed)),
        config.seed,
    )
