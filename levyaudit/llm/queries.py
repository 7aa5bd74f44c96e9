"""The text operators with production settings, each over whole tables of a dataset folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyaudit.llm import centroid_clusters, hamming_search, html_text, line_dedup, mixing, near_duplicates, packing, quality_model, quality_rules
from levyaudit.llm import token_files, vector_codes, vector_search
from levyaudit.llm.tokens import read_definition
from levyaudit.sources.sinks import fresh_output


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packing.packed_pieces(
        packing.pack_examples(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=2, control_ids=True)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    model = quality_model.train_quality_model(docs, read(spark, folder, "labels"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", "text_score", "metadata_score", "quality_score", F.col("good").alias("kept")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows, by Hamming distance of sign codes, of every vector whose id 20 divides."""
    vectors = read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.arrow_udf(hamming_search.sign_codes, "binary")("embedding").alias("code")
    )
    return hamming_search.nearest_codes(vectors.where("id % 20 = 0"), vectors, k=10)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return html_text.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mixing.schedule(read(spark, folder, "documents"), (1, 2, 3)).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_passes")).alias("taken"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), shingle_words=2, threshold=0.8)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compressed files and list what reading them back finds."""
    path = fresh_output(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2, control_ids=True)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every line of every document, the first line of its group of near-equal lines."""
    return line_dedup.line_groups(read(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rule verdicts of every document."""
    return quality_rules.apply_quality_rules(read(spark, folder, "documents"))


def _digest(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """16 clusters of the 64-dimensional embeddings, with each cluster's and the whole table's inertia."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    assigned, centroids = centroid_clusters.cluster_vectors(vectors, k=16, rounds=3, scale=64, length=64)
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [(n, inertia.get(n, 0), sum(inertia.values()), _digest(c)) for n, c in enumerate(centroids)]
    columns = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(columns), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows of largest inner product with every vector whose id 20 divides."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_search.nearest_by_product(vectors.where("id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of the embeddings, with the error of each code and of each label."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    codes, codebooks = vector_codes.compress_vectors(vectors, parts=4, entries=256, rounds=4, scale=1024)
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256"),
    )
