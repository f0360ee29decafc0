"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes the session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row per document (or query) with the figures and
digests that a run can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (bpe, context_tree, group_join, inner_product, language, linear, near_duplicates as near_duplicate, overlap, packing,
                            personal_data, repeats, source_terms, token_alignment, toxicity)

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
RANK_FILE = "byte_bpe_50k.tiktoken"
#: A document is contaminated if at least one word in this many is part of a test passage.
CONTAMINATED_SHARE = 20


def read(spark: SparkSession, folder: str, table: str, *columns: str | Column) -> DataFrame:
    """Columns of a table; also lets Python workers on this machine import the package."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def rank_file(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from learning, by the checksum of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", bpe.round_trip(spark, F.col("text"), rank_file()).alias("found"))
    return found.select("doc_id", "found.*").select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and spans as kind:start:end."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data("text").alias("spans"))
    base = [kind.name for kind in personal_data.BASE_KINDS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, by products of 256ths."""
    rows = read(spark, folder, "embeddings", F.col("vec_id").alias("id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select(
        "id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return inner_product.top_inner_products(vectors, vectors.where("id % 50 = 0"), 5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    labels = read(spark, folder, "labels", "doc_id", "toxic").where(
        ~held_out("doc_id", 5, 0) & F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"])
    # A few thousand ids, bounded by the sample size, so no text is moved to meet them.
    sample = linear.labelled_sample(labels, "doc_id", "toxic", toxicity.SAMPLE_PER_LABEL)
    model = toxicity.train(docs.join(F.broadcast(sample), "doc_id"), "text", "toxic", "doc_id")
    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                         toxicity.toxicity(F.col("text"), docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2048 token ids and positions, with the lengths of their segments."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    return packing.pack(docs.select("doc_id", "text"), encode=packing.text_encoder(spark, rank_file()))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents."""
    docs = read(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(~held_out("doc_id", 5, 0)), "text", "lang", "doc_id")
    found = docs.select("doc_id", language.predict_language(F.col("text"), docs, model).alias("found"))
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= n_words)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items found."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", overlap.benchmark_overlap(
        F.col("text"), read(spark, folder, "benchmark", "item_id", "text")).alias("found"))
    counts = found.select("doc_id", "found.n_words", F.size("found.hit_words").cast("bigint").alias("n_hit"),
                          F.size("found.items").cast("bigint").alias("n_items"),
                          F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"))
    return counts.withColumn("contaminated", contaminated(F.col("n_hit"), F.col("n_words")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under 85 % common three-word shingles; the first of each is kept."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    groups = near_duplicate.near_duplicate_groups(docs, size=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def context_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them, beside word counts."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    scored = context_tree.score_texts(docs, F.col("doc_id"), F.col("text"), ~held_out("doc_id", 7, 2))
    return scored.select(F.col("id").alias("doc_id"), held_out("id", 7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    cut = repeats.remove_repeats(docs, F.col("doc_id"), F.col("text"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Links between the tokens that two tokenizers make of every document."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align_tokens(docs, F.col("doc_id"), F.col("text"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                                         os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2(F.col("alignment").cast("binary"), 256))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))


def source_term_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words, and the words that stand out in each."""
    return source_terms.source_divergences(read(spark, folder, "documents", "lang", "source", "text"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under 80 % common five-word shingles, no link left out."""
    groups = group_join.similar_documents(read(spark, folder, "documents", "doc_id", "text"), size=5, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
