"""Build packed training sequences from raw documents: language filter, near-dedup, secret masking, mixing and packing.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Each output is materialized as Parquet, so losing an executor recomputes at most one
stage. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from riskloom.llm.jobs import END_OF_DOCUMENT_ID, cycling_weights
from riskloom.llm.language import predict_language, fit_language_models
from riskloom.llm.mixing import mix_documents, word_count
from riskloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from riskloom.llm.secret_scan import mask_secrets_column
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tables import read_corpus
from riskloom.storage import new_scratch_path, materialize

# The match length is about six symbols for text in a known language, and only one for an unknown script.
MIN_MATCH_LENGTH = 1.5

PADDING_ID = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no language in the corpus.

    Language models are fitted on documents with a `lang`. If there are none, all texts containing a letter are kept.
    Rows, including duplicates, are filtered independently and returned unchanged.
    """
    match_length = predict_language(col("text"), fit_language_models(docs))[
        "match_length"
    ]
    return docs.filter(coalesce(match_length >= MIN_MATCH_LENGTH, lit(True)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest doc_id in each group.

    Null and blank texts count as duplicates of each other. Rows with a null doc_id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update `n_chars` where the text changed. All rows are kept, and null text stays null."""
    masked_text = mask_secrets_column(col("text"))
    n_chars = when(masked_text != col("text"), length(masked_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": masked_text, "n_chars": n_chars})


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source (nulls last) follow the repeating ratio 1 : 2 : 3.

    A document appears at most three times and keeps its doc_id. Each input row counts as a separate document.
    """
    return mix_documents(docs, cycling_weights, word_count(col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into padded 2048-token sequences. Null text counts as empty."""
    chunks = tokenize_and_split(docs, END_OF_DOCUMENT_ID, id_bytes=2)
    return assemble_sequences(pack_pieces(chunks), PADDING_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final output. Each stage writes to `output_dir/<stage name>`."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
