"""From raw documents to token files: quality, near-duplicates, benchmark leaks, source mix, tokens.

    python corpus_pipeline.py /data/tables      # the folder that holds documents and benchmark

Each stage takes (spark, docs, tables folder) and returns a DataFrame.  All but the last return
documents with the columns they came with; the last returns a row per document in the token files.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from ingestkit.llm.decontaminate import drop_leaks
from ingestkit.llm.mixing import mix
from ingestkit.llm.quality import keep_good
from ingestkit.llm.shared import stored, table
from ingestkit.llm.simhash import keep_one_per_group
from ingestkit.llm.token_files import default_tokenizer, tokenise


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return tokenise(docs, default_tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each reading what the one before it wrote."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    tokens = run(session, sys.argv[1])
    print(tokens.count(), "documents tokenised")
