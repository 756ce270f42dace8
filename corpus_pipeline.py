"""Corpus pipeline: language filtering, deduplication, decontamination, PII masking, BPE encoding.

Every stage except the last preserves its input columns. The first stage drops null and empty texts,
and the second drops duplicate rows. A null ``lang`` only excludes a row from training, rows with a
null id are filtered by language only, and all stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import language, pii
from scorebook.llm.byte_bpe import BytePairCodec
from scorebook.llm.decontamination import drop_contaminated
from scorebook.llm.files import vocabulary_path
from scorebook.llm.jaccard_join import drop_near_duplicates
from scorebook.llm.queries import BYTE_VOCABULARY, read_corpus_table
from scorebook.parallelism import spread
from scorebook.storage import scratch_scope


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the languages in the ``lang`` column."""
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on 5-word shingles (Jaccard threshold 0.8), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length."""
    text_length = F.zeroifnull(F.length("text"))
    with_length_offset = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    masked = pii.mask_pii(with_length_offset, pii.fit_span_classifier(docs))
    return masked.withColumn("n_chars", F.col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they round-trip to the original text."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("checksum")
    return docs.select(
        "doc_id", checksum, codec.round_trip("text").alias("coded")
    ).select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.crc32("coded.decoded") == F.col("checksum")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = spread(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope() as materialize_result:
        for _, stage in cleaning_stages:
            with scratch_scope() as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
