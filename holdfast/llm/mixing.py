"""Mix sources to target weights with exact word counts, using only DataFrame operations.

Each source's word budget is split into full epochs and a remainder. Its documents are ordered by a seeded hash, and a
prefix sum of their word counts finds the document that exhausts the remainder. That document's key is the source's
cutoff. Documents are then selected by comparing their key with the cutoff, so the text itself is never sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import NON_SPACE_PATTERN, SPACE_PATTERN, count_words
from holdfast.llm.prefix_sums import with_prefix_sum
from holdfast.llm.scratch import materialize_table, materialize_lookup

# Takes a DataFrame with one row per source and adds a ``weight`` column.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that weights sources by name. The key ``None`` matches documents with a null source."""
    _check_weights([default, *weights.values()])

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default)))
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    _check_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(
            sources, F.lit(0), [F.asc_nulls_last("source")], F.lit(1)
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("before") % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("before")

    return assign_weights


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(f"weights must be finite and not negative, not {weights}")


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct("source").alias("lane")


def _allocate_word_targets(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        remaining_words, uncapped_weight = sources.agg(
            F.sum(
                F.col("source_size") * share - F.when(is_capped, max_words).otherwise(0)
            ),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return F.least(max_words, weight * words_per_weight)
        words_per_weight = remaining_words / uncapped_weight


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: one narrow row per document, and one row per source with its word target and cutoff."""

    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def _decide(self, keyed_docs: DataFrame) -> DataFrame:
        """Add each row's number of full copies and the word count of its final partial copy."""
        whole_copies = F.expr("epochs + if(key < cut_key, 1, 0)")
        partial_words = F.expr("if(key = cut_key, cut_words, 0)")
        return keyed_docs.join(self.cuts, "lane").withColumns(
            {"whole_copies": whole_copies, "last_words": partial_words}
        )

    def ledger(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, source target and words taken, including repeats."""
        words_taken = F.expr("whole_copies * size + least(last_words, size)").alias(
            "taken"
        )
        return self._decide(self.sizes).select(
            "doc_id", "size", "source_size", "target", words_taken
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with the schema of the planned ``docs`` and one row per sampled copy.

        The document at a source's cutoff is truncated to the remaining word budget, and its ``n_chars`` is updated if
        that column exists. Documents without words contribute nothing to the mix and are dropped.
        """
        non_empty_docs = docs.filter(F.col("text").rlike(NON_SPACE_PATTERN))
        allocated = self._decide(
            non_empty_docs.select(
                _source_join_key(),
                _random_key(self.seed).alias("key"),
                F.struct("*").alias("row"),
            )
        )
        n_copies = F.expr("int(whole_copies + if(last_words > 0, 1, 0))")
        copies = allocated.select(
            "*",
            F.posexplode(F.array_repeat(F.lit(0), n_copies)).alias("epoch", "unused"),
        )
        words = F.split("row.text", f"(?<={NON_SPACE_PATTERN})(?={SPACE_PATTERN})")
        truncated_text = F.array_join(
            F.slice(words, 1, F.col("last_words").cast("int")), ""
        )
        truncated_row = F.col("row").withField("text", truncated_text)
        if "n_chars" in docs.columns:
            truncated_row = truncated_row.withField(
                "n_chars",
                F.length(truncated_text).cast(docs.schema["n_chars"].dataType),
            )
        row = F.when(F.expr("epoch < whole_copies"), F.col("row")).otherwise(
            truncated_row
        )
        return copies.select(F.inline(F.array(row)))


def plan_mix(
    docs: DataFrame,
    weighting: WeightingStrategy,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, text, source) with ``share`` times their total word count.

    Each source contributes its target, rounded to a whole word. No document is sampled more than ``max_epochs`` times,
    so the mix is smaller if the weighted sources cannot fill the budget. Null text counts as zero words, and a null
    source is treated as its own source. Rows with the same source, id and text are sampled identically and split the
    words at a cutoff evenly, rounded down. The plan depends on the seed, but not on partitioning or other columns.
    Empty input produces an empty plan.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            f"share must not be negative and max_epochs at least 1, not {share} and {max_epochs}"
        )
    word_counts = docs.select(
        "doc_id",
        _source_join_key(),
        _random_key(seed).alias("key"),
        count_words("text").alias("size"),
    )
    sizes = materialize_table(word_counts, "mix-sizes")
    source_totals = sizes.groupBy(F.col("lane.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize_table(weighting(source_totals), "mix-sources")
    budgets = sources.select(
        _source_join_key(),
        "source_size",
        _allocate_word_targets(sources, share, max_epochs).alias("target"),
    ).withColumns(
        {
            "epochs": F.expr("bigint(round(target)) DIV greatest(source_size, 1)"),
            "remainder": F.expr("bigint(round(target)) % greatest(source_size, 1)"),
        }
    )

    key_totals = sizes.groupBy("lane", "key").agg(
        F.sum("size").alias("words"), F.count("*").alias("n_rows")
    )
    prefix_sums = with_prefix_sum(key_totals, F.col("lane"), ["key"], F.col("words"))
    remainders = materialize_lookup(
        budgets.select("lane", "remainder"), "mix-remainders"
    )
    cutoff_rows = prefix_sums.join(remainders, "lane").filter(
        "before <= remainder AND remainder < before + words"
    )
    cutoffs = cutoff_rows.selectExpr(
        "lane", "key AS cut_key", "(remainder - before) DIV n_rows AS cut_words"
    )
    return MixPlan(
        sizes,
        materialize_lookup(budgets.join(cutoffs, "lane", "left"), "mix-cuts"),
        seed,
    )
