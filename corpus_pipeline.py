"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import exact_copies, jobs, mixing, near_copies, quality
from holdfast.llm.scratch import materialize_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules fitted on the labels in ``sf_dir``. Null text is scored as empty."""
    return quality.drop_low_quality(docs, jobs.fit_quality_rules(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return exact_copies.drop_exact_duplicates(docs, keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster.

    Documents match at a similarity threshold of 80% over five-word shingles. Documents with no words never match.
    """
    return near_copies.drop_near_duplicates(
        docs, near_copies.SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Documents with no words are dropped."""
    return mixing.plan_mix(docs, mixing.round_robin_weights(jobs.SOURCE_WEIGHTS)).apply(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids for each row, with digests of the ids and the decoded text. Null text yields no tokens."""
    return jobs.tokenize(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory.

    Every stage except the last preserves its input columns. Empty input produces empty output at every stage.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs
