"""Corpus queries over a folder containing ``documents``, ``benchmark`` and ``pages`` tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from loanloom.llm.decontamination import find_contamination
from loanloom.llm.documents import DOC_ID, TEXT
from loanloom.llm.exact_dedup import ExactDeduplicator
from loanloom.llm.language_id import fit_language_model, identify_languages
from loanloom.llm.lm_scoring import fit_corpus_model, score_documents
from loanloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from loanloom.llm.packing import pack_pieces
from loanloom.llm.secret_scan import BASE_RULES, scan_for_secrets
from loanloom.llm.sharding import assign_shards
from loanloom.llm.substring_dedup import remove_repeated_passages
from loanloom.llm.tokenization import tokenize_into_pieces
from loanloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules, read_rules

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"

# Allow and block rules for the crawl, by domain and path.
CRAWL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_holdout(n_folds: int, fold: int) -> Column:
    """Flag a deterministic holdout fold, using the CRC-32 of the document ID as a string."""
    return crc32(col(DOC_ID).cast("string").cast("binary")) % n_folds == fold


def repeated_passages(
    spark: SparkSession, folder: str, *, window_words: int = 50
) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, folder), window_words)
    return cleaned.select(
        DOC_ID, "n_words", "n_removed", sha2(TEXT, 256).alias("kept_sha256")
    )


def near_duplicates(
    spark: SparkSession, folder: str, *, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_near_duplicates(
        read_table(spark, folder), SimilarityConfig(shingle_words, threshold)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, folder)
    held_out = _is_holdout(3, 1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(DOC_ID, held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(
    spark: SparkSession, folder: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """List the spans of secrets in each document, with counts and a digest for the base rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_for_secrets(
        read_table(spark, folder).select(DOC_ID, TEXT), ledger_dir
    ).select(
        DOC_ID,
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def page_verdicts(
    spark: SparkSession, folder: str, *, rules_file: str | None = None
) -> DataFrame:
    """Allow or block each page using the crawl rules, falling back to the site blocklist.

    ``rules_file`` overrides the crawl rules with lines such as ``block example.org/drafts/``.
    """
    rules = CRAWL_RULES if rules_file is None else read_rules(spark, rules_file)
    verdicts = apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "fallback_rule"
    )


def default_tokenizer_file() -> Path:
    """Return the path to the word-level tokenizer under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def sequence_layout(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each piece's position in the packed sequences and the CRC-32 of its token IDs."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, sequence_tokens
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), sequence_tokens
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize the documents and bin-pack them into training sequences."""
    return sequence_layout(read_table(spark, folder), tokenizer_file, sequence_tokens)


def exact_duplicates(
    spark: SparkSession, folder: str, *, state_dir: str | None = None
) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace."""
    deduplicator = ExactDeduplicator(spark, f"{folder}/documents.parquet", state_dir)
    deduplicator.ingest()
    return (
        deduplicator.groups()
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, holding out a seventh of the documents from training."""
    docs = read_table(spark, folder)
    held_out = _is_holdout(7, 2)
    model = fit_corpus_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        DOC_ID,
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def document_shards(
    spark: SparkSession, folder: str, *, n_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, folder), n_shards).select(
        DOC_ID,
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
