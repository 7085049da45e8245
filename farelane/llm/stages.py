"""Pipeline stages that wrap the corpus operators. Each takes a session, the current documents and a data directory.

Every stage except the last preserves its input columns. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.core.documents import materialize, tokenizer_path
from farelane.llm.decontamination.leaks import drop_contaminated
from farelane.llm.language.identify import filter_identified_documents
from farelane.llm.language.model import fit_language_model
from farelane.llm.line_dedup import drop_common_lines
from farelane.llm.pieces.sampling import sample_segmentations
from farelane.llm.queries import PIECE_MODEL_FILE
from farelane.llm.simhash.dedup import drop_near_duplicates
from farelane.sources.files import read_dataset

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = read_dataset(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a model on the labelled languages and drop documents that match none of them.

    Null texts and texts without letters are also dropped.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def remove_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No rows are dropped."""
    cleaned_docs = drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned_docs.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row for the first document in each SimHash group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``data_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_dataset(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each document with its sampled segmentations. A null or empty text yields one empty segmentation."""
    return sample_segmentations(docs, tokenizer_path(PIECE_MODEL_FILE)).drop("text")
