"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes the documents that the one before it kept and returns those it keeps,
with all their columns; the last one returns their token ids. Between two stages the
documents are stored as Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, jobs, language, near_duplicates, overlap, personal_data
from ledgerline.session import scratch_path


#: Rows in one exchange with a Python worker; texts may be long, so far fewer than by default.
TEXTS_PER_BATCH = 1000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def _where(docs: DataFrame, value: Column, keep: Column) -> DataFrame:
    """Rows for which ``keep`` holds, a condition on ``value``, which is named ``found``."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), value.alias("found"))
    return whole.where(keep).select("doc.*")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    The classifier names a language that occurs in ``lang`` for every other text, so all of them stay.
    """
    _small_batches(spark)
    model = language.train(docs, "text", "lang", "doc_id")
    return _where(docs, language.predict_language(docs["text"], docs, model),
                  F.col("found.lang") != language.UNDETERMINED)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group with 80 % common five-word shingles.

    Documents without id are in no group and stay; of rows that repeat both id and text
    one stays.
    """
    _small_batches(spark)
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = groups.where("id IS NULL OR id = component").groupBy("row").agg(F.count("*").alias("copies")).checkpoint()
    row = near_duplicates.row_key(docs["doc_id"], docs["text"])
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), row.alias("row")).join(kept, "row")
    alone = F.when(F.col("doc.doc_id").isNull(), F.monotonically_increasing_id())
    repeated = whole.where("copies > 1").groupBy("row", alone).agg(F.first("doc").alias("doc"))
    return whole.where("copies = 1").select("doc.*").union(repeated.select("doc.*"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words stand in benchmark passages."""
    _small_batches(spark)
    benchmark = jobs.read(spark, sf_dir, "benchmark", "item_id", "text")
    hits = F.size("found.hit_words")
    return _where(docs, overlap.benchmark_overlap(docs["text"], benchmark), ~jobs.contaminated(hits, F.col("found.n_words")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in them replaced by its kind; ``n_chars`` follows the text."""
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), personal_data.personal_data("text").alias("spans"))
    masked = found.select("doc", personal_data.masked("doc.text", "spans").alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("bigint")}
    return masked.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents (little-endian, 32 bits) and the text they decode to."""
    _small_batches(spark)
    found = docs.select("doc_id", bpe.round_trip(spark, docs["text"], jobs.rank_file()).alias("found"))
    return found.select("doc_id", (F.octet_length("found.ids") / 4).cast("bigint").alias("n_tokens"),
                        F.col("found.ids").alias("token_ids"), F.col("found.decoded").cast("string").alias("text"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
