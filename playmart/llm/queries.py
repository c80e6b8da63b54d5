"""Predefined queries over a directory containing the documents, pages, labels and benchmark tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    transform,
    unhex,
)

from playmart.folders import join_path
from playmart.llm import (
    decontamination,
    filter_audit,
    html_extraction,
    language_id,
    language_model,
    near_duplicates,
    packing,
    pii,
    search,
    substring_dedup,
    token_counts,
    toxicity,
)
from playmart.llm.batches import sanitize_text
from playmart.llm.pii_spans import RULE_BASED_KINDS
from playmart.llm.text import WORD_PATTERN
from playmart.operators.joins import lookup_join
from playmart.session import materialize

TOKEN_LIMIT = 512
TOXIC_SCORE = 0.7


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split."""
    scores = language_model.score_texts(
        load_table(spark, data_dir, "documents"), ~_is_in_fold(5, 1)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id", _is_in_fold(5, 1), *count_cols, "base_score", "score", "perplexity"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of a 75% split."""
    docs = load_table(spark, data_dir, "documents")
    model = language_id.fit_language_id_model(docs.filter(~_is_in_fold(4, 2)))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", _is_in_fold(4, 2), "lang_pred", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = load_table(spark, data_dir, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.fit_token_weights(pages)
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_into_pieces(
        load_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for every 100th document, including self-matches."""
    docs = load_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % 100 == 0).withColumn(
        "query_id", col("doc_id")
    )
    return search.search(search.build_index(docs), queries)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token limit."""
    docs = load_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, default_tokenizer_path())
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark items, either verbatim or with substituted values."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based ones."""
    docs = load_table(spark, data_dir, "documents")
    detections = pii.find_pii(docs, pii.fit_pii_model(docs))
    rule_based_spans = F.filter("pii", lambda span: span.certain)

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_based_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in RULE_BASED_KINDS),
        sha2(format_spans(rule_based_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(docs, labels.filter(~_is_in_fold(3, 1)))
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _is_in_fold(3, 1), "score", predicted)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% word bigram similarity threshold."""
    config = near_duplicates.SimilarityConfig(shingle_words=2, percent=80)
    return near_duplicates.find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), config
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and summarize the remaining text."""
    deduplicated = substring_dedup.remove_repeats(
        load_table(spark, data_dir, "documents"), window=13
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per source, for all 120 filter orderings.

    The filters reject short texts (A), repetitive texts (B), texts with many uppercase letters (C),
    texts with markup characters (D) and exact duplicates (E).
    """
    docs, labels = (
        load_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    doc_id = col("doc_id").cast("long")
    text = col("text")
    word_count = size("words")
    texts = docs.select(
        doc_id, coalesce("source", lit("")).alias("part"), sanitize_text()
    )
    heuristic_flags = texts.withColumn(
        "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "part",
        unhex(sha2(text, 256)).alias("digest"),
        (word_count < 200).alias("A"),
        (2 * size(array_distinct("words")) < word_count).alias("B"),
        (50 * regexp_count(text, lit("[A-Z]")).cast("long") > length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    )
    all_flags = filter_audit.flag_duplicates(
        materialize(heuristic_flags), "digest", "E"
    )
    doc_labels = labels.groupBy(doc_id.alias("doc_id")).agg(
        F.max(col("quality") == 1).alias("good"),
        F.max(col("toxic") == 1).alias("toxic"),
    )
    labeled_flags = lookup_join(all_flags, doc_labels, ["doc_id"], "left")
    return filter_audit.audit_filters(
        labeled_flags, list("ABCDE"), losses=["good", "toxic"]
    )
