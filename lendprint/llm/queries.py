"""Corpus operators configured with production settings. Each query takes a Spark session and a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lendprint.llm.alignment import align_tokens, score_links
from lendprint.llm.bpe import BytePairEncoding
from lendprint.llm.decontamination import Benchmark, find_contamination
from lendprint.llm.embeddings import find_near_duplicate_vectors
from lendprint.llm.host_reputation import host_reputation, classify_urls, mentions_any
from lendprint.llm.language import identify_language, train_language_model
from lendprint.llm.packing import tokenize_into_pieces, pack_pieces
from lendprint.llm.pseudonyms import pseudonymize
from lendprint.llm.sharding import assign_shards, shard_for_key
from lendprint.llm.simhash import near_duplicate_groups
from lendprint.llm.tasks import spread
from lendprint.llm.token_counts import build_length_table, count_tokens
from lendprint.llm.url_rules import Rule
from lendprint.llm.vocabularies import read_ranks, vocabulary_path
from lendprint.operators.frames import project
from lendprint.sources.tables import read_table

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.lendprint.pseudonymSecret"
# For demos only: this key is public, so anyone can reverse pseudonyms generated with it.
DEMO_KEY = "lendprint trial key"

NUM_SHARDS = 16
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
VOCABULARY = "byte_bpe_50k"
# Hold out 25% of the documents from training so that the language model's accuracy can be evaluated.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# Terms that flag a page as spam.
SPAM_TERMS = ("adult", "casino", "free-bets", "pills", "spam")

_log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> str:
    if (key := spark.conf.get(PSEUDONYM_KEY_CONF, DEMO_KEY)) == DEMO_KEY:
        _log.warning(
            "%s is not set. Anyone can undo these pseudonyms, which use a public trial key.",
            PSEUDONYM_KEY_CONF,
        )
    return key


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by pseudonyms, along with the list of replacements."""
    pseudonymized = pseudonymize(
        _read_documents(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymized.selectExpr("doc_id", "text", "size(pii) AS n_pii", "pii")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, a size and checksum for validation, and its shard after adding a shard."""
    metadata_exprs = {
        "size": "coalesce(octet_length(text), 0) + 1L",
        "text_crc32": "crc32(coalesce(text, ''))",
        "law": "'key'",
    }
    sharded = assign_shards(
        project(read_table(spark, data_dir, "documents"), ["doc_id"], metadata_exprs),
        NUM_SHARDS,
    )
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    docs = _read_documents(spark, data_dir)
    token_counts = count_tokens(
        docs, build_length_table(docs, vocabulary_path(f"{VOCABULARY}.json"))
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return token_counts.selectExpr(
        "doc_id", n_bytes, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = _read_documents(spark, data_dir, "lang").selectExpr(
        "*", f"{IS_HELD_OUT} AS held_out"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matched rule, verdict, and host reputation based on spam terms."""
    pages = read_table(spark, data_dir, "pages")
    reputation = host_reputation(
        pages.select("url", mentions_any("html", SPAM_TERMS).alias("is_bad"))
    )
    return classify_urls(pages.select("page_id", "url"), reputation, URL_RULES).drop(
        "url"
    )


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    return encode_with_digests(spark, _read_documents(spark, data_dir)).drop(
        "token_ids"
    )


def encode_with_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Encode documents and return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``."""
    encoding = BytePairEncoding(
        spark, read_ranks(vocabulary_path(f"{VOCABULARY}.tiktoken"))
    )
    return encoding.round_trip(docs.select("doc_id", "text")).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the match locations."""
    doc_matches = find_contamination(
        _read_documents(spark, data_dir),
        Benchmark(read_table(spark, data_dir, "benchmark")),
    )
    summary_exprs = {
        "contaminated": "array_contains(matches.conclusive, true)",
        "n_items": "size(matches)",
    }
    return project(doc_matches, ["doc_id"], {**summary_exprs, "matches": "matches"})


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and score the links by frequency."""
    tokenizers = vocabulary_path(f"{VOCABULARY}.json"), vocabulary_path(
        "piece_bpe_32k.model"
    )
    summary_exprs = {
        "n_a": "bigint(size(a_ids))",
        "n_b": "bigint(size(b_ids))",
        "n_groups": "bigint(size(a_sizes))",
        "groups_sha256": "IF(groups = '', '', sha2(groups, 256))",
    }
    scored = score_links(
        project(
            align_tokens(_read_documents(spark, data_dir), *tokenizers),
            ["doc_id", "links"],
            summary_exprs,
        )
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, data_dir),
        vocabulary_path("word_bpe_49k.json"),
        0,
        SEQUENCE_TOKENS,
    )
    with_checksums = project(
        pieces, ["doc_id", "piece", "start", "length"], {"ids_crc32": "crc32(tokens)"}
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )
