"""Whole jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm import decontaminate, grammar, language, licenses, lm, packing, quality, simhash, suffixes, toxicity, whitening
from tallyrank.llm.tokens import tokenizer_path
from tallyrank.llm.words import in_small_batches
from tallyrank.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, to keep one of each group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token ids in training sequences of 1024, with a checksum of the ids."""
    return packing.packed_places(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, with the share of the item they cover."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans of each document that repeat passages of earlier ones, and a hash of the rest."""
    found = suffixes.repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page and its probability, from text, markup, address and host."""
    model = language.fit_text_model(_table(spark, data_dir, "documents"))
    return language.identify(language.page_evidence(_table(spark, data_dir, "pages")), model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, a plain length and repetition check, and the verdict of the voting rules."""
    found = quality.judge(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "probability",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score(docs, toxicity.fit(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids as compressed files, read them back, and check-sum each document."""
    path = output_dir or scratch_path(spark, "token_files")
    grammar.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return grammar.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every web page, from its own notice or the nearest folder above that has one."""
    return licenses.license_scan(licenses.page_files(_table(spark, data_dir, "pages")), licenses.notices(spark))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document by word counts and by a recurrent model; a tenth is held out of both."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    found = lm.score(docs)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, in fixed point so that sums are exact.

    A row for each embedding and component. ``deviation`` is the squared distance from the
    centre times the square of the fit's size, null where that exceeds 64 bits.
    """
    table = _table(spark, data_dir, "embeddings").where(whitening.usable("embedding"))
    points = table.select("vec_id", F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("x"))
    model = whitening.fit(points, "x", components=16)
    totals = F.array(*(F.lit(int(t)) for t in model.totals)).cast("array<long>")
    distances = F.zip_with("x", totals, lambda x, t: F.try_subtract(F.try_multiply(F.lit(model.n), x), t))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    found = whitening.whiten(points, "x", model).where("whitened is not null").withColumn("deviation", deviation)
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
