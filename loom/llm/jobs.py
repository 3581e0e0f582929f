"""The corpus operators applied to a folder of tables, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.llm import collocations, language, leaks, lines, packing, passages, private, quality, shards, similar, toxicity, warc
from loom.session import read_table, work_dir


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for evaluation, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def vocabulary() -> str:
    """The vocabulary file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, likeness to trusted text and verdict of every document."""
    trusted = quality.trusted_ids(read_table(spark, base_dir, "labels"))
    rated = quality.rate_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"), trusted)
    return rated.drop("text")


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    tagger = private.ShapeTagger(private.labelled_sentences())
    return private.find_private(read_table(spark, base_dir, "documents"), tagger)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is never learned from."""
    docs, held = read_table(spark, base_dir, "documents").select("doc_id", "text"), held_out(5, 0)
    labels = read_table(spark, base_dir, "labels").filter(~held).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of similar documents that each document is in."""
    return similar.group_similar(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is never learned from."""
    docs, held = read_table(spark, base_dir, "documents"), held_out(4, 2)
    found = language.identify(docs, language.train(docs.filter(~held).select("doc_id", "text", "lang")))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in token sequences."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary(), with_ids=False)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every document."""
    return shards.assign_shards(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return leaks.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives and report every record read back."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path, compressed=True)

    def page(record: str) -> Column:
        return F.regexp_extract(record, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    records = warc.read_archives(spark, path, payloads=False).filter("problem is null")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that came before."""
    return lines.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document when passages that earlier ones have are gone."""
    cut = passages.drop_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, base_dir, "documents"))
