"""The corpus operators applied to whole tables, with production parameters.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.align import align_tokenizers
from tessera.llm.audit import filter_orders, text_failures
from tessera.llm.decontaminate import benchmark_passages
from tessera.llm.jaccard import similar_documents
from tessera.llm.language import fit_languages, identify_languages
from tessera.llm.lines import repeated_lines
from tessera.llm.pieces import encode_pieces
from tessera.llm.secrets import KINDS, find_secrets
from tessera.llm.store import keep, shared_folder, small
from tessera.llm.tokenfile import read_token_files, write_token_files
from tessera.llm.topk import top_inner_products
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.llm.warc import read_records, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id; one fold is held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles: (doc_id,
    n_shingles, component_id)."""
    return similar_documents(_table(spark, folder, "documents"), percent=85, width=4)


def labelled_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label) of the labelled documents outside the held-out fold."""
    known = labels.filter(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label")).dropna()
    return docs.select("doc_id", "text").join(small(known), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted, terms).
    Documents of the held-out fold teach the model nothing."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(labelled_toxicity(docs, _table(spark, folder, "labels")))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "terms")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: (doc_id, held_out, lang_pred, score). Documents
    of the held-out fold teach the model nothing."""
    docs = _table(spark, folder, "documents")
    model = fit_languages(docs.filter(_fold(4) != 2))
    return identify_languages(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item: (doc_id, item_id, windows, changed)."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that nearly repeat an earlier one: (doc_id, repeated, compared)."""
    return repeated_lines(_table(spark, folder, "documents"))


def with_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` as SentencePiece ids: (doc_id, pieces, n_pieces, restored).
    ``tokenizers`` is the folder of the model file, by default that of TOKENIZER_DIR."""
    return encode_pieces(docs, f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids: (doc_id, pieces, n_pieces, restored)."""
    return with_pieces(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every 50th one:
    (query_id, rank, vec_id, score)."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages as read back from the WARC archives they were written to: (page_id,
    payload_bytes, payload_digest, record_type, refers_to)."""
    archives = shared_folder(spark)
    write_archives(_table(spark, folder, "pages"), archives)
    return read_records(spark, archives)


def document_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of documents as read back from their binary files: (doc_id, start,
    n_tokens, ids_crc32). ``tokenizers`` is the folder of the tokenizer file, by
    default that of TOKENIZER_DIR."""
    files = shared_folder(spark)
    write_token_files(_table(spark, folder, "documents"), f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", files)
    return read_token_files(spark, files).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def aligned_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document: (doc_id, n_a,
    n_b, n_groups, n_links, n_best, count_sum, groups_sha256). ``tokenizers`` is the
    folder of their files, by default that of TOKENIZER_DIR."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: (doc_id, n_assign, n_access, n_hex, base_sha256,
    spans). ``spans`` lists kind:start:end of all, ``base_sha256`` is a digest of that
    list without the kinds that have a checksum."""
    found = find_secrets(_table(spark, folder, "documents"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language in every order: (part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley)."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = keep(docs.select("doc_id", F.col("lang").alias("part")).join(labels, "doc_id", "left").withColumnRenamed("doc_id", "id"))
    return filter_orders(labelled, text_failures(docs))
