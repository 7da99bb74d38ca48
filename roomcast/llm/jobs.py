"""Ready-made jobs over a folder of Parquet tables: one result table each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm import bit_slices, bpe, cotraining, decontaminate, katz, mixing, personal_data, repeats, secret_scan, simhash, token_files
from roomcast.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _span_list(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _span_report(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Counts by kind, a checksum of the spans of these kinds, and all spans."""
    known = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *[_count_kind(spans, kind) for kind in kinds],
                        F.sha2(_span_list(known), 256).alias("base_sha256"), _span_list(F.col(spans)).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    return _span_report(found, "secrets", [kind for kind, *_ in secret_scan.KNOWN])


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return _span_report(found, "entities", list(personal_data.KNOWN))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and sum up what they give when read back."""
    return token_file_digest(table(spark, folder, "documents"))


def token_file_digest(docs: DataFrame) -> DataFrame:
    """Place, length and checksum of each document in freshly written token files."""
    path = new_run_dir(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, path)
    ids = token_files.read_token_files(docs.sparkSession, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes.

    Within a source, documents are preferred by the logarithm of their length: a longer one is likelier to be taken.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", "text", F.log2(F.length("text") + 2).alias("preference"))
    mixed = mixing.mix_sources(docs, preference="preference")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    hits = decontaminate.benchmark_hits(table(spark, folder, "documents").select("doc_id", "text"),
                                        table(spark, folder, "benchmark"))
    return hits.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       decontaminate.is_contaminated("hits").alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is good, by text, by page metadata and by both, and whether to keep it."""
    docs = table(spark, folder, "documents")
    scored = cotraining.score_documents(docs, cotraining.train_classifier(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", F.col("quality.text").alias("text_score"), F.col("quality.metadata").alias("metadata_score"),
                         "quality.score", (F.col("quality.score") >= 0.5).alias("keep"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return bit_slices.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20, scale=64)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 35 words that repeat anywhere."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a word-pair model learnt from six sevenths of them."""
    return katz.score_texts(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and checksums of its ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    summed = coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return (bpe.decode_ids(summed, tokenizer)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")))
