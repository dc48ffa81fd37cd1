"""Corpus jobs over a data folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import bpe, credentials, decontamination, exact_dedup, language_id, main_text, manifest, near_dedup, packing, toxicity, url_rules
from platewise.llm.grams import fold
from platewise.llm.hard_negatives import mine_negatives
from platewise.llm.store import bound_batches, read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences, each piece with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of equal texts and whether it stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, counted and as spans with a checksum of the strong ones."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, credentials.STRONG),
                        F.sha2(joined(strong).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


# Sites and sections that are decided by hand: verdict, host, start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (fold(F.col("doc_id"), 3) == 1).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.predicted(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (fold(F.col("doc_id"), 4) == 2).alias("held_out"))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.where("not held_out"), labels)
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near-identical texts, by runs of four words."""
    return near_dedup.near_groups(read_table(spark, folder, "documents"), shingle=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, also with other names and numbers."""
    found = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "windows", "item_windows")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in token ids and back, as checksums of the ids and of the decoded bytes."""
    bound_batches(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    docs = docs.withColumn("decoded", bpe.decode(F.col("ids")))
    return docs.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tampering_proofs(spark: SparkSession, folder: str, levels: int = manifest.LEVELS) -> DataFrame:
    """The proof of every document in a manifest by source, and which ones fail it after half lost their line breaks."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    joined_lines = F.when(fold(F.col("doc_id"), 2) == 0, F.translate("text", "\n", ""))
    proofs = manifest.prove(docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("key"), manifest.row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(joined_lines != F.col("text"), manifest.row_digest(*fields, joined_lines)).alias("found")), levels)
    return proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                         F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, by scores in whole steps; a seventh of the labels is moved on by one."""
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(finite).select(
        F.col("vec_id").alias("id"), moved.alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return mine_negatives(vectors, F.col("id") % 50 == 0)
