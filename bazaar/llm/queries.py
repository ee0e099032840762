"""The corpus operators applied to whole tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    byte_bpe,
    decontamination,
    html_text,
    jaccard_join,
    license_scan,
    line_dedup,
    paragraph_dedup,
    personal_data,
    quality,
    resampling,
    toxicity,
    url_filter,
)
from bazaar.llm.hash_filter import listed
from bazaar.llm.storage import stored
from bazaar.sources.tables import read_table


def rank_file(tokenizers: str | None = None) -> str:
    """The English byte-level rank file in ``tokenizers``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.load_ranks(rank_file(tokenizers))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode(docs, ranks).drop("text")
    return byte_bpe.decode(tokens, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and a digest of the items they come from."""
    hits = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its text statistics and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    stats = stored(quality.with_statistics(docs).drop("text"), "quality-statistics")
    return quality.judge(stats, quality.fit_peers(stats)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


#: Sites and folders that are always blocked or allowed; the longest rule that fits a URL decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: the longest fitting rule decides, else the terms in the URL."""
    pages = url_filter.count_terms(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    pages = pages.withColumn("host", url_filter.host(F.col("url"))).withColumn("path", url_filter.path(F.col("url")))
    pages = pages.withColumn("rule", url_filter.longest_rule(F.col("host"), F.col("path"), URL_RULES))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in URL_RULES.items()))
    by_terms = F.when(url_filter.rejected(), F.lit("block")).otherwise(F.lit("allow"))
    return pages.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"), "strict_terms", "soft_terms")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the license phrases and notices it holds, with the best match's score."""
    docs = license_scan.find_notices(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["phrase"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return docs.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["first"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
    )


def personal_data_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many plain identifiers of each kind it holds, their digest, and all spans, disguised ones included."""
    docs = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id",
        *(F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its word shingles and the smallest document id that near copies lead to."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_paragraph_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph and short-lined text that stands in several places of the documents, and every passage that several others share.

    ``removed`` is false for the place that stays.  ``word`` and ``n_words`` are null for whole paragraphs.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    paragraphs = stored(paragraph_dedup.repeated_paragraphs(docs), "repeated-paragraphs")
    passages = paragraph_dedup.repeated_passages(docs, paragraphs.where("removed"))
    texts = paragraph_dedup.repeated_texts(docs)
    return paragraphs.unionByName(passages, allowMissingColumns=True).unionByName(texts, allowMissingColumns=True)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that stand in an earlier place too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lines = lambda text: F.when(F.col(text) == "", 0).otherwise(F.size(F.split(text, "\n", -1)))
    cleaned = line_dedup.remove_repeated_lines(docs.withColumn("n_lines", F.coalesce(lines("text"), F.lit(0))))
    return cleaned.withColumn("n_lines_left", F.coalesce(lines("text"), F.lit(0)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, found where the pages of its host agree that it stands."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labelled ones; ``held_out`` marks those never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    labelled = listed(docs.select(F.col("doc_id").alias("id"), "text"), "id", labels).join(labels, "id")
    scores = toxicity.with_score(docs, toxicity.fit(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_like_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark's texts more likely, and rank the drawn ones."""
    return resampling.draw(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
