"""From raw documents to packed training sequences, in stages that each write a table.

``STAGES`` lists the stages in order. A stage takes the session, the documents that its predecessor kept
and the folder of stored tables, and returns the documents it keeps, with all their columns; the last one
returns token pieces and their places in training sequences. ``run`` applies all of them. An empty table gives
an empty table at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.functions.storage import stored
from flowlens.llm import fertility, near_duplicates, packing, private_data
from flowlens.llm.jobs import tokenizer_path
from flowlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and unusual texts. A null text counts as empty and goes; repeated rows are judged each."""
    return fertility.keep_good(docs, tokenizer_path("piece_bpe_32k.model"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, repeated rows included; documents without an id all stay."""
    return near_duplicates.deduplicate(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind. All rows stay, and a null text stays null."""
    return private_data.redact_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences. A null text counts as empty."""
    return packing.pack(stored(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json")), "pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
