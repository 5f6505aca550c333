"""The operators applied to whole tables; each function takes (spark, root), the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.llm import (exact_search, learned_partitions, licence_scan, prefix_bpe, quality_rules, secret_scan, sentencepiece_codec, sharding, simhash,
                            source_mix, target_resampling, token_files, zone_clusters)
from voxelframe.llm.tables import read
from voxelframe.session import new_output_path

#: Least score of a document that counts as good.
GOOD = 0.3
FOLDS = 5
END_ID = 2


def held_out() -> Column:
    """The fold of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def quality_model(spark: SparkSession, root: str) -> quality_rules.RuleModel:
    """Rules learned from the labelled documents outside the held-out fold."""
    return quality_rules.fit(read(spark, root, "documents"), read(spark, root, "labels").filter(~held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, and the decision taken on it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return quality_rules.score(docs, quality_model(spark, root)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents in shards of at most 64 MiB of text and list which shard each is in."""
    path = new_output_path(spark, "shards")
    name = sharding.write_shards(read(spark, root, "documents"), path)
    return spark.read.parquet(path).select("doc_id", F.col(name).alias("shard"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def largest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest integer inner products of every 20th vector with all others."""
    return exact_search.top_inner_products(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that near copies link it to."""
    return simhash.near_duplicates(read(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document: how many of each known form, and where."""
    spans = F.col("spans")
    text = lambda of: F.concat_ws(",", F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.scan(read(spark, root, "documents"), secret_scan.read_vocabulary()).select(
        "doc_id", *map(count, ("assign", "access", "hex")), F.sha2(text(F.filter(spans, lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        text(spans).alias("spans"), count("random"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    model = sentencepiece_codec.read_model()
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", "text", sentencepiece_codec.encoded(F.col("text"), model).alias("ids"))
    return found.select("doc_id", "ids", F.size("ids").alias("n_ids"), (sentencepiece_codec.decoded(F.col("ids"), model) == F.col("text")).alias("restored"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    return source_mix.taken_words(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in each document, with the similarity of the closest notice."""
    return licence_scan.scan(read(spark, root, "documents")).select(
        "doc_id", F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["licence"]))).alias("licences"),
        F.array_max(F.transform("notices", lambda n: n["dice"])).alias("dice"), F.size("notices").alias("n_notices"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the 5 nearest neighbours by cosine of every 50th vector."""
    return learned_partitions.nearest_by_cosine(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to a compressed file, read it back and say where each document's ids lie."""
    path = new_output_path(spark, "tokens")
    token_files.write_tokens(read(spark, root, "documents"), path, token_files.read_vocabulary(), END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of 16 centroids for each vector, after three rounds, with the squared distances summed up."""
    return zone_clusters.cluster(read(spark, root, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(zone_clusters.centroid_text(F.col("centroid")).cast("binary"), 256).alias("centroid_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's weight towards the words of the benchmark, and the rank of those drawn by it."""
    return target_resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes that they decode to."""
    ranks = prefix_bpe.read_ranks()
    found = prefix_bpe.encode(read(spark, root, "documents"), ranks)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(prefix_bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
