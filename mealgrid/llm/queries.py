"""Corpus jobs with their production settings, each over whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm import (
    centroids,
    decontamination,
    language,
    licences,
    near_duplicates,
    packing,
    secrets,
    token_files,
    url_filter,
    web_archives,
    windows,
)
from mealgrid.llm.tokenizing import tokenizer_path
from mealgrid.sources.tables import table_path

#: Sites that are always crawled and sites that never are.
SITE_RULES = [
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to compressed files and describe what these hold."""
    documents = _table(spark, root, "documents")
    files = token_files.write_token_files(documents, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_documents(files).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"),
                                  tokenizer_path("word_bpe_49k.json"), end_id=0)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find the benchmark's items in all documents."""
    return decontamination.find_benchmark_passages(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of credentials in all documents; known forms are also counted and digested."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("entropy"))

    def count(name: str):
        kind = secrets.KINDS.index(name)
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}")

    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(secrets.listed(known), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents, learned from those outside the held-out third."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labelled = documents.where(~held_out).select("text", "lang")
    judged = language.identify_languages(documents.select("doc_id", "text"), labelled)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrases_per_letter")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents with their near duplicates."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Find licence notices in all documents."""
    return licences.find_licences(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and describe what the archives hold."""
    return web_archives.read_archives(web_archives.archive_pages(_table(spark, root, "pages")))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block the URLs of all pages."""
    judged = url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all embeddings around 8 centroids; each row tells its centroid's digest."""
    clustered = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    listed = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(listed, 256).alias("centroid_sha256"))


def cut_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Lay all documents end to end and cut them into sequences of 2048 tokens."""
    return windows.cut_into_sequences(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
