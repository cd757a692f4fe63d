"""Each job of this subpackage over a folder of tables, with production settings.

Vocabulary files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.chat import conversation_digests, training_examples
from reelflow.llm.embedding_duplicates import near_duplicate_embeddings
from reelflow.llm.exact_duplicates import exact_duplicates
from reelflow.llm.licenses import license_matches, license_notices
from reelflow.llm.mixing import mix
from reelflow.llm.near_duplicates import ngram_jaccard_join
from reelflow.llm.segmentation import sample_segmentations
from reelflow.llm.token_alignment import link_counts
from reelflow.llm.token_counts import prefix_token_counts, token_count
from reelflow.llm.token_files import read_token_files, with_checksums, write_token_files
from reelflow.llm.top_k import exact_top_k
from reelflow.llm.toxicity import fit_chain, toxicity
from reelflow.session import fresh_folder

#: Label columns in the order of the chain; the last decides.
CATEGORIES = ("quality", "toxic")
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's category probabilities, and whether it is toxic."""
    docs = read(spark, sf_dir, "documents")
    return toxicity(docs, fit_chain(docs, read(spark, sf_dir, "labels"), CATEGORIES))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents sampled to evened-out shares of sources, languages and topics."""
    return mix(read(spark, sf_dir, "documents"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_matches(read(spark, sf_dir, "documents"), license_notices(spark))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every 50th vector, components in steps of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read(spark, sf_dir, "embeddings").where(~finite).select("vec_id", whole.alias("embedding"))
    found = exact_top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label."""
    return near_duplicate_embeddings(read(spark, sf_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents linked by the Jaccard similarity of their word 5-grams."""
    return ngram_jaccard_join(read(spark, sf_dir, "documents"))


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives the text back."""
    return segmented(read(spark, sf_dir, "documents"))


def segmented(docs: DataFrame) -> DataFrame:
    """``doc_id``, the sampled ``piece_ids``, their number, and whether they decode to the text."""
    pieces = sample_segmentations(docs, vocabulary_file("piece_bpe_32k.model"), check=True)
    return pieces.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their training examples."""
    return conversation_digests(training_examples(turns))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read(spark, sf_dir, "documents")
    counts = prefix_token_counts(docs.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit("")))), vocabulary_file("piece_bpe_32k.model"), keep=("n_bytes",))
    n_tokens = token_count(F.col("prefix_tokens")).cast("long")
    return counts.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"), (n_tokens > CONTEXT_TOKENS).alias("over_limit"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each one's place and checksum."""
    folder = fresh_folder(spark, "token-files")
    write_token_files(read(spark, sf_dir, "documents"), folder, vocabulary_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return with_checksums(read_token_files(spark, folder)).select("doc_id", "start", "n_tokens", "ids_crc32")


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    found = exact_duplicates(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.col("keep_doc_id").alias("keep_id"), "group_size", "kept", F.col("text_digest").alias("text_sha256"))


def document_token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how its tokens of two tokenizers are linked, weighed over all documents."""
    return link_counts(read(spark, sf_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
