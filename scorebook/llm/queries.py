"""Queries that run each corpus operator on its full input table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import language, pii, sharding, token_files, warc
from scorebook.llm.byte_bpe import BytePairCodec
from scorebook.llm.decontamination import detect_contamination
from scorebook.llm.embedding_dedup import find_embedding_duplicates
from scorebook.llm.files import vocabulary_path
from scorebook.llm.jaccard_join import find_near_duplicate_groups
from scorebook.llm.skew import salted_join
from scorebook.parallelism import spread
from scorebook.sources.tables import table_path
from scorebook.storage import materialize, scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as range-coded token ids and return their offsets, lengths and checksums."""
    output_dir = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        vocabulary_path(WORD_VOCABULARY),
        EOS_TOKEN_ID,
        by_word=True,
    )
    tokens = token_files.read_token_files(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and best overlap."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return detect_contamination(_read_documents(spark, data_dir), benchmark)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.93, and its keep flag."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_language_model(documents.filter(~is_held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC, read all records back, and resolve each revisit to its payload."""
    output_dir = scratch_folder(spark, "archive")
    warc.write_archive(
        read_corpus_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    raw_records = warc.read_records(warc.read_index(spark, output_dir), output_dir)
    records_with_size = raw_records.withColumn(
        "bytes", F.length("payload").cast("long")
    )
    records = materialize(records_with_size.drop("payload", "url"))

    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "bytes",
    )
    revisits = records.filter(F.col("record_type") == "revisit").drop("bytes")
    resolved = salted_join(
        revisits, originals.distinct(), "refers_to_record", "record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY))
    results = _read_documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return results.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards; return each one's position and its shard if one is added."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        documents, scratch_folder(spark, "shards"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans of each document, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        items = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(items, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    spans = pii.detect_pii_spans(F.col("text"), pii.fit_span_classifier(documents))
    return documents.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.85, 4-word shingles)."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), width=4, threshold=0.85
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")
