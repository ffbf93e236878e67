"""From raw documents to token ids: the stages of corpus preparation, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.byte_bpe import encode_texts
from millrace.llm.common import stored, tokenizer_file
from millrace.llm.host_quality import keep_good_documents
from millrace.llm.near_duplicates import keep_one_of_each
from millrace.llm.source_mixing import mixed_documents
from millrace.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are stricter for hosts that mostly fail."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every whole text, by the vocabulary in the folder ``TOKENIZER_DIR``."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each starts from the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
