"""Jobs that run each operator with its default settings on a full table in a data directory.

`documents` has doc_id, text, lang and source; `pages` has page_id, url and html; `embeddings` has vec_id and embedding.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    floor,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from riskloom.llm.bottom_k import distinct_shingles, fingerprint_documents
from riskloom.llm.knn import is_finite_vector, top_k_neighbours
from riskloom.llm.language import identify_languages, fit_language_models
from riskloom.llm.main_text import extract_main_text, train_content_model
from riskloom.llm.mixing import Source, Weights, mix_sources, word_count
from riskloom.llm.packing import tokenize_and_split, pack_pieces
from riskloom.llm.secret_scan import LITERAL, SECRET_PATTERNS, scan_secrets
from riskloom.llm.sharding import assign_shards, build_equal_value_edges
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.tables import read_corpus
from riskloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from riskloom.storage import materialize

END_OF_DOCUMENT_ID = 1

SITE_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Block gambling hosts, adult hosts and login pages when no site rule matches.
FALLBACK_RULES = (
    UrlRule(BLOCK, "*casino*", priority=-1),
    UrlRule(BLOCK, "*-bet?.*", priority=-1),
    UrlRule(BLOCK, "*porn*", priority=-1),
    UrlRule(BLOCK, "xxx", priority=-1),
    UrlRule(BLOCK, "*", "*/wp-login.php", priority=-1),
)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top-k neighbours by inner product for every `query_every`-th id, quantizing vectors to 1/1024."""
    embeddings = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding")
    finite = embeddings.filter(is_finite_vector(col("embedding")))
    vectors = finite.withColumn(
        "embedding", transform("embedding", lambda x: floor(x.cast("double") * 1024))
    )
    return top_k_neighbours(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict with the matching site `rule`, or `fallback_rule` if none matches."""
    pages = read_corpus(spark, data_dir, "pages", "page_id", "url")
    return apply_url_rules(
        pages, SITE_RULES + FALLBACK_RULES, bare_host=False
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(priority = 0, rule, NULL) AS rule",
        "verdict",
        "if(priority < 0, rule, NULL) AS fallback_rule",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus(spark, data_dir, "pages", "page_id", "url", "html")
    extracted = extract_main_text(pages, train_content_model(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A third are `held_out` from training so accuracy can be measured."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    documents = documents.withColumn(
        "held_out", expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    models = fit_language_models(documents.filter("NOT held_out"))
    return identify_languages(documents, models).select(
        "doc_id", "held_out", "lang_pred", "score", "match_length"
    )


def cycling_weights(sources: Sequence[Source]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with source weights 1, 2, 3."""
    documents = read_corpus(spark, data_dir, "documents", "doc_id", "source", "text")
    word_counts = materialize(
        documents.select("doc_id", "source", word_count(col("text")).alias("words"))
    )
    mix = mix_sources(word_counts, cycling_weights, col("words"))
    return mix.select(
        "row.doc_id", "size", "source_size", "target", "taken", "copies", "row.source"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of the pattern match spans, and all detected spans."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda match: concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda match: match["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda match: match["kind"] != LITERAL)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(LITERAL),
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Shard documents evenly by row count, co-locating duplicate texts where they fit. Null text counts as empty."""
    texts = read_corpus(spark, data_dir, "documents", "doc_id", "text").fillna(
        {"text": ""}
    )
    metadata_exprs = [
        "octet_length(text) + 8L AS size",
        "crc32(text) AS text_crc32",
        "unhex(md5(text)) AS digest",
    ]
    documents = materialize(texts.selectExpr("doc_id", *metadata_exprs))
    sharded = assign_shards(
        documents.drop("digest"),
        build_equal_value_edges(documents, "doc_id", col("digest")),
        n_shards,
    )
    return sharded.selectExpr(
        "* EXCEPT (shard, slot)",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences, returning their positions and checksums instead of token ids."""
    chunks = tokenize_and_split(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"),
        END_OF_DOCUMENT_ID,
        tokenizer_path,
    )
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k sketch and its estimated number of distinct shingles."""
    sketches = fingerprint_documents(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    )
    return sketches.select(
        "doc_id", "sketch", distinct_shingles(col("sketch")).alias("distinct_shingles")
    )
