"""Jobs that apply each operator to a full input table. Each job takes a Spark session and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    bpe,
    chat,
    exact_copies,
    hidden_markov,
    language,
    mixing,
    near_copies,
    neighbours,
    quality,
)
from holdfast.llm.personal_data import detect_pii, fit_span_model, format_spans
from holdfast.llm.pieces import get_vocabulary_path
from holdfast.llm.span_examples import generate_examples
from holdfast.llm.spans import BASE_RULES

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the document to ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _with_held_out(docs: DataFrame, fold: int, n_folds: int) -> DataFrame:
    return docs.withColumn("held_out", _in_fold(fold, n_folds))


def predict_document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language identifier on a 75% split and predict the language of every document."""
    docs = _with_held_out(read_corpus_table(spark, data_dir), 2, 4)
    pieces = language.read_pieces(
        get_vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    model = language.fit_language_identifier(docs.filter("NOT held_out"), pieces)
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each one whose ID is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search_graph(
        neighbours.build_neighbour_graph(embeddings),
        embeddings.filter("vec_id % 50 = 0"),
        5,
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word contribution to a corpus-sized mix, with round-robin source weights of 1, 2, 3."""
    return mixing.plan_mix(
        read_corpus_table(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    ).ledger()


def format_chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with a loss mask that selects the assistant turns."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def score_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model and a unigram model, both trained on a 90% split."""
    docs = _with_held_out(read_corpus_table(spark, data_dir), 0, 10)
    model = hidden_markov.fit_hidden_markov_model(docs.filter("NOT held_out"))
    return hidden_markov.score_texts(docs, model, keep=["doc_id", "held_out"])


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the highest ID in each group as the one to keep."""
    return exact_copies.find_exact_duplicates(
        read_corpus_table(spark, data_dir), keep_largest=True
    ).drop("row_key")


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph.

    Two documents are linked if their three-word shingles have a Jaccard similarity of at least 90%.
    """
    docs = read_corpus_table(spark, data_dir)
    components = near_copies.find_near_duplicates(
        docs, near_copies.SimilarityConfig(3, 90), count_links=True
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def fit_quality_rules(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Train the quality classifier on an 80% split of the document labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return quality.fit_rule_ensemble(read_corpus_table(spark, data_dir), labels)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and flag those held out from training."""
    docs = _with_held_out(read_corpus_table(spark, data_dir), 0, 5)
    scored = quality.score_quality(docs, fit_quality_rules(spark, data_dir))
    return scored.select("doc_id", "held_out", "score", "predicted")


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token IDs, token count, and SHA-256 digests of the IDs and the decoded text."""
    codec = bpe.BpeCodec(get_vocabulary_path(TOKENIZER, tokenizer_dir))
    return bpe.encode_texts(docs, codec, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for comparing tokenizations."""
    return tokenize(read_corpus_table(spark, data_dir), tokenizer_dir).drop("ids")


def find_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in every document, with counts and a digest of the spans matched by the base rules alone."""
    detections = detect_pii(
        read_corpus_table(spark, data_dir), fit_span_model(generate_examples(spark))
    )
    return detections.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(found.base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_RULES
        ),
        F.sha2(format_spans("found.base"), 256).alias("base_sha256"),
        format_spans("found.spans").alias("spans"),
    )
