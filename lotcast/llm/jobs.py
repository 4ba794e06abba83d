"""Corpus jobs. Each applies one operator with its default settings to a full table in a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet. The optional ``url_labels`` (url,
blocked) and ``pii_labels`` (text, spans) tables replace the built-in seed examples when present.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    sort_array,
)

from lotcast.llm.blocks import block_udf
from lotcast.llm.corpus import read_table, small_batches, text_job, sanitize_text
from lotcast.llm.decontamination import find_contamination
from lotcast.llm.embedding_jobs import (
    embedding_cluster_report,
    embedding_clusters,
    whitened_embeddings,
)
from lotcast.llm.exact_dedup import find_exact_duplicates
from lotcast.llm.language_model import score_language
from lotcast.llm.license_templates import FAMILY_NAME_TEMPLATES
from lotcast.llm.licenses import scan_licenses
from lotcast.llm.packing import pack
from lotcast.llm.pii import find_pii, fit_pii_model
from lotcast.llm.pii_examples import generate_pii_examples
from lotcast.llm.pii_rules import RULE_KINDS
from lotcast.llm.quality import (
    QualityModel,
    explain_quality,
    fit_quality,
    score_quality,
    build_threshold_report,
)
from lotcast.llm.saved_models import load_or_fit_model
from lotcast.llm.sharding import MAX_SHARD_BYTES, compute_document_bytes, write_shards
from lotcast.llm.simhash import find_near_duplicates
from lotcast.llm.tokens import get_default_tokenizer_path, tokenize
from lotcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lotcast.llm.url_examples import create_seed_url_labels
from lotcast.llm.url_filter import UrlRule, fit_url_model, classify_urls
from lotcast.session import generate_run_dir
from lotcast.sources.inputs import find_input

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Hold out one in seven documents from language model training.
HELD_OUT_PREDICATE = "crc32(string(doc_id)) % 7 = 2"

# Hold out one in five labels from the quality classifier. Scores at or above the threshold count as high quality.
QUALITY_HELD_OUT_PREDICATE = "crc32(string(doc_id)) % 5 <=> 0"
MIN_QUALITY_SCORE = 0.3


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``grade`` column of the labels.

    If the column is missing, it is derived: 0 for non-toxic, 1 for toxic, and 2 for toxic and low quality.
    """
    labels_df = read_table(spark, data_dir, "labels")
    grade_expr = (
        "grade"
        if "grade" in labels_df.columns
        else "toxic * if(quality <=> 0, 2, 1) AS grade"
    )
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        labels_df.selectExpr("doc_id", grade_expr),
    )


@text_job
def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity with a model trained on the labelled documents."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"),
        fit_corpus_toxicity_model(spark, data_dir),
    )
    return scored_df.select("doc_id", "severity", "grade", "rejected")


@text_job
def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes.

    The base columns only cover name matches for the four common families. ``score`` is the best match's similarity.
    """

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [family.name for family in FAMILY_NAME_TEMPLATES]
        ),
    )
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using the longest matching rule and falling back to the trained model."""
    has_labels = find_input(spark, data_dir, "url_labels")
    model = fit_url_model(
        read_table(spark, data_dir, "url_labels")
        if has_labels
        else create_seed_url_labels(spark)
    )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), model, URL_RULES
    ).drop("url")


@text_job
def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a recurrent language model trained on six sevenths of the corpus."""
    return score_language(
        read_table(spark, data_dir, "documents"), expr(HELD_OUT_PREDICATE)
    )


@text_job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
        "kept",
    )


@text_job
def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the record retained from its exact-duplicate group: the one with the largest ID."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


@text_job
def document_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents to ``shards`` of at most ``max_bytes`` of text each and return the shard assignments."""
    path = f"{out_dir or generate_run_dir(spark)}/shards"
    sharded_df = write_shards(read_table(spark, data_dir, "documents"), path, max_bytes)
    prefix_bits = expr("length(substring_index(shard, '-', 1)) - 1 AS prefix_bits")
    return sharded_df.select(
        "doc_id", "shard", prefix_bits, compute_document_bytes().alias("n_bytes")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 1,024 tokens, returning each piece with its checksum."""
    tokenized_df = tokenize(
        read_table(spark, data_dir, "documents"), get_default_tokenizer_path()
    )
    with small_batches(spark):
        return with_ids_checksum(pack(tokenized_df)).drop("ids")


def with_ids_checksum(pieces_df: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed pieces, computed over 32-bit token IDs so it is independent of the storage width."""

    def compute_checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), lengths.to_pylist(), strict=True)
        uint32_ids = (
            np.frombuffer(data, f"<u{len(data) // length}").astype("<u4")
            for data, length in rows
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    checksum = block_udf(compute_checksums, "BIGINT")("ids", "length").alias(
        "ids_crc32"
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


@text_job
def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and ``base_sha256`` only cover rule-based matches."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    has_labels = find_input(spark, data_dir, "pii_labels")
    model = fit_pii_model(
        read_table(spark, data_dir, "pii_labels")
        if has_labels
        else generate_pii_examples(spark)
    )
    pii_df = find_pii(read_table(spark, data_dir, "documents"), model)
    return pii_df.withColumn(
        "base", expr("filter(pii_spans, span -> span.by_rule)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in RULE_KINDS
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


@text_job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag documents with 5% or more."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def _load_documents_and_quality_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, QualityModel]:
    size_class = floor(log2(octet_length(sanitize_text()) + 1))
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "size_class", size_class
    )

    def fit() -> QualityModel:
        return fit_quality(
            docs_df,
            read_table(spark, data_dir, "labels").filter(
                f"NOT {QUALITY_HELD_OUT_PREDICATE}"
            ),
            ["size_class"],
        )

    return docs_df, load_or_fit_model(spark, model_dir, QualityModel, fit)


@text_job
def document_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each document's quality with a factorization machine trained on 80% of the labels.

    The only metadata feature is the document's size class. Language and source are excluded so that scores depend on
    content rather than provenance. The first run with a ``model_dir`` saves the model there; later runs load it and
    need no labels.
    """
    return score_quality(
        *_load_documents_and_quality_model(spark, data_dir, model_dir)
    ).selectExpr(
        "doc_id",
        f"{QUALITY_HELD_OUT_PREDICATE} AS held_out",
        "quality_score AS score",
        f"int(quality_score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


@text_job
def quality_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each document's quality log odds into contributions from its statistics, size class and words."""
    explained_df = explain_quality(
        *_load_documents_and_quality_model(spark, data_dir, model_dir)
    )
    return explained_df.select("doc_id", "quality_reasons.*")


def quality_thresholds(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report corpus retention and evaluation metrics on the held-out labels for each quality threshold."""
    scored_df = document_quality(spark, data_dir, model_dir).withColumnRenamed(
        "score", "quality_score"
    )
    return build_threshold_report(
        scored_df,
        read_table(spark, data_dir, "labels").filter(QUALITY_HELD_OUT_PREDICATE),
    ).orderBy("min_score")


_JOBS = (
    document_toxicity,
    document_licenses,
    page_url_verdicts,
    document_likelihoods,
    near_duplicate_groups,
    exact_duplicate_groups,
    document_shards,
    packed_pieces,
    document_personal_data,
    benchmark_contamination,
    embedding_clusters,
    embedding_cluster_report,
    document_quality,
    quality_reasons,
    quality_thresholds,
    whitened_embeddings,
)
CORPUS_JOBS = {job.__name__: job for job in _JOBS}
