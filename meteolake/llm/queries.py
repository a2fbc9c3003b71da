"""Each operator applied to a whole table: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import bpe, html_extract, neighbours, packing, phrases, quality, simhash, token_counts, toxicity, url_filter, vector_dedup, whitening
from meteolake.llm.common import with_library
from meteolake.sources import tables

#: Hosts with a fixed verdict; the longest fitting rule counts.
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]
#: Ends each document in the packing vocabulary.
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_table(with_library(spark), tables_dir, name)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's BPE ids and of the text they decode to."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), bpe.vocabulary_text("byte_bpe_50k.json"))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), token_counts.unigram_pieces())


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"), bpe.vocabulary_text("word_bpe_49k.json"), END_OF_DOCUMENT)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge(read_table(spark, tables_dir, "pages"), URL_RULES, url_filter.train(url_filter.labelled_urls(spark)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit(docs.select("doc_id", "text"), labels.where(~toxicity.held_out()).select("doc_id", "toxic"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return vector_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit(docs.select("doc_id", "text"), labels.where(~toxicity.held_out()).select("doc_id", "quality"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
