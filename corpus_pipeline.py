"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame.
All but the last return documents with the columns they came with.  Between
stages the rows are written as Parquet and read again, so a lost executor never
costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardflow.llm.decontamination import drop_contaminated
from cardflow.llm.packing import TOKENIZER_FILE, pack_texts
from cardflow.llm.quality import keep_good_documents
from cardflow.llm.secrets import redact_secrets
from cardflow.llm.simhash import keep_one_of_each_group
from cardflow.session import write_once
from cardflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; short ones are judged like all others."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"), min_words=1)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut secrets from the texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = write_once(stage(spark, docs, sf_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
