"""Convert landed JSON files to Parquet and quarantine those that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.ingest.cleaning import clean_entries, with_match_month
from scorebook.ingest.validation import parse_and_validate_texts, pass_gate, rejected
from scorebook.session import DOCUMENT_READ_CONF, default_settings
from scorebook.sources.processed_zone import write_by_month
from scorebook.sources.raw_zone import read_file_texts
from scorebook.storage import (
    materialize,
    read_if_present,
    require_disjoint_paths,
    scratch_scope,
)


def clean_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rejected_path: str | None = None,
    layout: str = "files",
) -> DataFrame:
    """Overwrite ``output_path`` with valid files' matches, partitioned by month, and return them.

    The input has one pretty-printed envelope per file, or uses another of the raw zone's
    ``LAYOUTS``. Rejected files are listed at ``rejected_path``, by default
    ``<output_path>_rejected``. If no file is valid, the job fails before modifying the output.
    """
    rejected_path = rejected_path or f"{output_path.rstrip('/')}_rejected"
    require_disjoint_paths(spark, input_path, output_path, rejected_path)
    files = read_file_texts(spark, input_path, layout)
    with default_settings(spark, DOCUMENT_READ_CONF), scratch_scope():
        valid_envelopes = pass_gate(
            materialize(parse_and_validate_texts(files).drop("content")), rejected_path
        )
        return write_by_month(
            with_match_month(clean_entries(valid_envelopes)), output_path
        )


def quarantine_files(files: DataFrame, path: str) -> DataFrame:
    """Append rejected files to the quarantine at ``path`` and return all quarantined files.

    Each file is stored unchanged, with its path and rejection reason. Files already quarantined
    with the same path and content are skipped, and records from earlier runs are retained.
    """
    spark = files.sparkSession
    rejected_files = rejected(parse_and_validate_texts(files)).select(
        "file_path",
        "reason",
        F.octet_length("content").cast("long").alias("content_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
        "content",
    )
    quarantined_files = read_if_present(spark, path, rejected_files.schema)
    new_files = rejected_files.join(
        quarantined_files, ["file_path", "content_sha256"], "left_anti"
    )
    with default_settings(spark, DOCUMENT_READ_CONF):
        new_files.distinct().write.mode("append").parquet(path)
    return read_if_present(spark, path, rejected_files.schema)
