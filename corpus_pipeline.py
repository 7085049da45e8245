"""Corpus pipeline: filter by language, remove boilerplate, deduplicate, decontaminate and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from farelane.llm import stages

STAGES = [
    ("language_id", stages.filter_by_language),
    ("line_dedup", stages.remove_common_lines),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("benchmark_decontamination", stages.remove_benchmark_copies),
    ("sentencepiece_encoding", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, passing each stage's full output to the next."""
    return stages.run_stages(spark, sf_dir, STAGES)
