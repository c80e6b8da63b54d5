"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input schema. Empty input produces empty output, texts are never
truncated, and all other columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from playmart.folders import join_path
from playmart.llm import decontamination, language_id, near_duplicates, packing, pii
from playmart.llm.queries import default_tokenizer_path, load_table
from playmart.session import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the languages in ``lang``.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` alone does not
    exclude a document.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_id_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of 5-word shingles, keeping each group's smallest id.

    Repeated rows are reduced to one. Null and blank texts are not duplicates of each other.
    """
    config = near_duplicates.SimilarityConfig(shingle_words=5, percent=80)
    return near_duplicates.drop_near_duplicates(docs, config)


def drop_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if that column exists.

    No rows are dropped, and null texts remain null.
    """
    redacted = pii.redact_pii(docs, pii.fit_pii_model(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces, with token ids, into 2048-token sequences.

    A null or empty text yields only the end token. Use ``packing.assemble_sequences`` to
    concatenate the pieces.
    """
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, default_tokenizer_path())
    )
    return packed.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a new subdirectory of ``out_dir`` named after the stage, which the
    next stage reads. Without ``out_dir``, the outputs are temporary and last until the application
    exits.
    """
    out_dir = out_dir or create_scratch_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = join_path(out_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
