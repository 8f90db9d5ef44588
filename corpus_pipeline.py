"""Convert raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

A corpus directory contains `documents`, the `labels` used to train the toxicity model, and the `benchmark` to
decontaminate against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import held_out, read_documents, read_table
from tallyhouse.llm.decontamination import remove_contaminated
from tallyhouse.llm.encoding import Encoder, resolve_tokenizer_path
from tallyhouse.llm.line_dedup import remove_duplicate_lines
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import tokenize_and_split, pack_pieces
from tallyhouse.llm.toxicity import remove_toxic, train_toxicity_model
from tallyhouse.sources.scratch import ScratchSpace, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return remove_toxic(docs, train_toxicity_model(docs, train_labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and drop documents that become empty.

    Text that was already null or empty is left unchanged. `n_chars` is recomputed from the deduplicated text.
    """
    return remove_duplicate_lines(docs, drop_emptied=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID per cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each chunk's token `ids` and position."""
    encoder = Encoder(spark, resolve_tokenizer_path("word_bpe_49k.json"), by_word=True)
    return pack_pieces(
        tokenize_and_split(docs.select("doc_id", "text"), encoder).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


# Every stage except the last preserves its input columns, including any extra ones.
STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet for the next to read."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (final_name, final_stage) = STAGES
    with ScratchSpace(spark, "corpus-pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
