"""One job per operator: ``job(spark, folder of tables) -> DataFrame`` over whole tables.

The operators return texts, ids and places; some jobs replace large values by
their digest so that results can be compared without storing them twice.
Tokenizer files are read from the folder in the environment variable
``TOKENIZER_DIR`` on the machine that starts the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, line_dedup, main_text, packing, quality_rules, secret_scan, simhash, token_counts, toxicity, url_filter

MAX_TOKENS = 2048
TOXIC_SCORE = 0.7
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of 2048 tokens."""
    count = token_counts.count_tokens(spark, F.col("text"), _tokenizer("word_bpe_49k.json"))
    docs = _read(spark, sf_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.filter_urls(_read(spark, sf_dir, "pages"), URL_RULES)


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    codec = bpe.Codec(spark, _tokenizer("word_bpe_49k.json"))
    docs = _read(spark, sf_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("r")).select("doc_id", "r.*")
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition statistics and verdict per document."""
    return _read(spark, sf_dir, "documents").select("doc_id", quality_rules.judge(F.col("text")).alias("q")).select("doc_id", "q.*")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, exactly or nearly; with its number of lines before."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", "text", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return line_dedup.dedup_lines(docs)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, sf_dir: str):
    """A column function that scores texts, learned from the labels of documents that are not held out."""
    labels = _read(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.fit(toxicity.sample_labels(_read(spark, sf_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict per document."""
    score = toxicity_model(spark, sf_dir)
    docs = _read(spark, sf_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens, with the digest of its token ids."""
    packed = packing.pack(_read(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select(*[F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in packed.columns])


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = simhash.near_duplicates(_read(spark, sf_dir, "documents"), shingle=4, max_distance=4)
    return docs.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _read(spark, sf_dir, "pages")
    pages = pages.select("page_id", "url", main_text.main_text(spark, F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of secrets in every document; ``base_sha256`` is the digest of the places that patterns alone find."""
    docs = _read(spark, sf_dir, "documents").select("doc_id", secret_scan.scan(F.col("text")).alias("found"))
    kinds = [p.kind for p in secret_scan.PATTERNS]
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    places = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(places(of(*kinds)), 256).alias("base_sha256"),
        places("found").alias("spans"),
    )
