"""Corpus jobs: each reads the tables of a folder and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.llm import (
    bpe,
    fill_middle,
    importance,
    packing,
    languages,
    passages,
    quality,
    ratio_rules,
    sharding,
    tiling,
    trie_model,
    wavelet,
)
from litsieve.llm.near_duplicates import near_duplicate_groups
from litsieve.session import cut_lineage, fresh_dir

END_ID = 2
GOOD = 0.3  # least quality score of an accepted document


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    tokenizer = bpe.default_tokenizer()
    coded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def wavelet_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus's token ids as wavelet-matrix shards and describes each document read back."""
    path = fresh_dir(spark, "token-shards")
    wavelet.write_shards(_table(spark, folder, "documents"), bpe.default_tokenizer(), path, END_ID)
    return wavelet.id_checksums(wavelet.read_documents(spark.read.parquet(path)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies over 4-word shingles, and the one that stays."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=4)


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language and language proportions; a quarter of the documents is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = languages.infer(docs, languages.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without long passages that a document before it holds, and where those are."""
    return passages.remove_repeats(_table(spark, folder, "documents"), report=True)


def likelihood_ratio_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood ratio and verdict of every document; good labelled documents are the target."""
    docs = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return ratio_rules.apply_rules(docs, ratio_rules.learn_ratio(docs, trusted))


def trie_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a model of four fifths of them."""
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    scored = trie_model.trie_scores(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document holds, and how far it covers them."""
    found = tiling.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"), "matches", "short_matches")


def splitter_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """The classifier, fitted on the labelled documents outside the held-out fifth."""
    return quality.fit(quality.document_statistics(docs), _quality_labels(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the labels is held out."""
    stats = cut_lineage(quality.document_statistics(_table(spark, folder, "documents")))
    scored = quality.score_statistics(stats, quality.fit(stats, _quality_labels(spark, folder)))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as an infilling example cut at lines, as digests of it and of the text read back from it."""
    made = fill_middle.restore_texts(fill_middle.fill_in_middle(_table(spark, folder, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a quarter of the documents by their likeness to the benchmark texts."""
    return importance.importance_resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), packing.default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
