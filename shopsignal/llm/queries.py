"""Queries that run each operator on a full table in a corpus directory, where tables are stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsignal.llm.byte_pairs import BytePairs, encode_documents
from shopsignal.llm.licenses import scan_licenses
from shopsignal.llm.main_text import extract_main_text
from shopsignal.llm.near_duplicates import cluster_near_duplicates
from shopsignal.llm.neighbour_descent import cluster_embeddings
from shopsignal.llm.packing import pack_documents
from shopsignal.llm.personal_data import find_personal_data
from shopsignal.llm.personal_spans import BASE_KINDS
from shopsignal.llm.quality_rules import evaluate_quality
from shopsignal.llm.repeats import find_repeated_spans
from shopsignal.llm.vocabulary import vocabulary_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packing_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token IDs and decoded bytes."""
    vocabulary = BytePairs.load(vocabulary_path(BYTE_RANKS))
    return encode_documents(
        read_table(spark, sf_dir, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences that each match the source distribution of the corpus."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), packing_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count email addresses, IP addresses, card numbers and phone numbers per document, and list all PII spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_listed(filter_spans_by_kind(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("spans"), "kind").alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all bytes covered by a duplicated 400-byte substring, and summarize each document's remaining text.

    Passages of over 50 words can be shorter than 400 bytes. These are retained, but are counted if they also
    appear in another document.
    """
    return find_repeated_spans(
        read_table(spark, sf_dir, "documents"), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_shared_passages",
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, and keep the first in each cluster."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's licenses and their spans, with the coverage of the longest match."""
    sorted_findings = F.array_sort(
        "findings", lambda left, right: right["matched_words"] - left["matched_words"]
    )
    longest_match = F.get(sorted_findings, 0)
    license_names = F.sort_array(F.array_distinct("findings.license"))
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(longest_match[name].alias(name) for name in ("license", "coverage")),
        F.size("findings").cast("bigint").alias("n_findings"),
        F.array_join(license_names, ",").alias("licenses"),
        _listed(F.col("findings"), "license").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a similarity of at least 0.75."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document against quality rules that reject at most 5% of good documents per language."""
    results = evaluate_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *count_columns, "base_failed", "kept", "level")


def _listed(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of `label:start:end` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )
