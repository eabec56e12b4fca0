"""The corpus operators applied to whole tables.

Each function takes a SparkSession and the folder of the input tables.
Tokenizer files are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebook.llm import archives, byte_pairs, leaks, near_copies, nearest_codes, page_text, quality, repeats, shards, token_files, vector_codes
from rulebook.llm import token_counts as counts
from rulebook.sources.tables import read_table

#: Longest document, in tokens, that a training window takes whole.
TOKEN_LIMIT = 2048
#: Token id that ends each document in a training file.
END_ID = 1


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training window."""
    counted = counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_digests(documents: DataFrame, path: str) -> DataFrame:
    """Encode and decode whole texts; return the count and digests of ids and decoded text."""
    both = byte_pairs.decode(byte_pairs.encode(documents, path), path)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoded_digests(read_table(spark, tables_dir, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers, units or names."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def judge_by_source(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge documents with their source as the host and its language part as the path."""
    return quality.judge(documents, labels, F.col("source"), F.concat_ws("/", "source", "lang"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of low quality and of toxic language for every document, and whether to keep it."""
    return judge_by_source(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because an earlier one has them, and a digest of the rest."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of nearly equal texts for every document."""
    return near_copies.near_copy_classes(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    dealt = shards.deal(read_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows whose sign codes are nearest to every hundredth row's, itself included."""
    codes = read_table(spark, tables_dir, "embeddings").select("vec_id", nearest_codes.sign_code(F.col("embedding")).alias("code"))
    asked = codes.where(F.col("vec_id") % 100 == 0).select(F.col("vec_id").alias("query_id"), "code")
    return nearest_codes.nearest(codes, asked)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, then find and read every one by its URL."""
    pages = read_table(spark, tables_dir, "pages")
    index = archives.write_index(archives.write_archives(pages))
    records = archives.read_records(archives.look_up(index, pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return page_text.extract(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def vector_codes_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their error and that of their label."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    books = vector_codes.learn_codebooks(embeddings)
    coded = vector_codes.with_group_error(vector_codes.encode(embeddings, books, "vec_id", "label"), "label")
    return coded.select("vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(books.digest()).alias("codebooks_sha256"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files; return where each lies there and a checksum of its ids."""
    folder = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file(), END_ID)
    written = token_files.read_token_files(spark, folder)
    return written.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
