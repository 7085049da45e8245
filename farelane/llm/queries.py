"""Queries that run each corpus operator with its default settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.chat.formatting import format_conversations
from farelane.llm.core.documents import tokenizer_path
from farelane.llm.decontamination.leaks import find_leaks
from farelane.llm.language.identify import identify_languages
from farelane.llm.language.model import fit_language_model
from farelane.llm.line_dedup import drop_common_lines
from farelane.llm.pieces.sampling import sample_segmentations
from farelane.llm.quality.scoring import fit_quality_model, score_quality
from farelane.llm.simhash.dedup import find_near_duplicate_groups
from farelane.llm.substrings.dedup import drop_repeated_substrings
from farelane.llm.token_counts import count_section_tokens
from farelane.llm.token_files.dataset import read_token_files, write_token_files
from farelane.sources.files import read_dataset
from farelane.workspace import scratch_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and return the position and score of each match."""
    return find_leaks(
        _read_document_texts(spark, data_dir),
        read_dataset(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out 25% of the documents from training to measure accuracy."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    model = fit_language_model(
        read_dataset(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(_read_document_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the tree model fitted to the labels."""
    docs = _read_document_texts(spark, data_dir)
    scored_docs = score_quality(
        docs, fit_quality_model(docs, read_dataset(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back to return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        _read_document_texts(spark, data_dir),
        output_dir,
        tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines removed from each document and a digest of the remaining text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_common_lines(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render every conversation."""
    return format_conversations(read_dataset(spark, data_dir, "conversations"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document and check whether each decodes back to the text."""
    return sample_segmentations(
        _read_document_texts(spark, data_dir), tokenizer_path(PIECE_MODEL_FILE)
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir))


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and per-sentence token counts for each document."""
    return count_section_tokens(
        _read_document_texts(spark, data_dir), tokenizer_path(BYTE_RANKS_FILE)
    ).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes in each document that duplicate earlier text and a digest of the remaining bytes."""
    return drop_repeated_substrings(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select("doc_id", "text")
