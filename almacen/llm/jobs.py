"""One function per corpus job, each taking the session and the folder of the corpus tables.

``documents`` holds doc_id, text, lang, source and n_chars; ``benchmark``,
``labels`` and ``pages`` are read where a job needs them.  Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm.contamination import benchmark_hits
from almacen.llm.conversation_trie import conversation_trie, digest_ends
from almacen.llm.fingerprints import hashes, likeness, winnow, with_next_text
from almacen.llm.licenses import scan_licenses
from almacen.llm.near_duplicates import near_duplicates
from almacen.llm.piece_tokens import encode_pieces
from almacen.llm.repeated_text import remove_repeated_text
from almacen.llm.shards import place_on_shards
from almacen.llm.token_alignment import align_tokens
from almacen.llm.token_counts import count_tokens
from almacen.llm.token_files import encode_words, read_token_files, write_token_files
from almacen.llm.toxicity import THRESHOLD, fit_toxicity, toxicity
from almacen.llm.web_archive import page_records, read_archive, write_archive
from almacen.session import shared_folder
from almacen.sources import fs


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(fs.join(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 100-byte strings leaves of each document."""
    cut = remove_repeated_text(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("unrepeated.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "unrepeated.n_bytes",
        removed.alias("n_removed"),
        F.size("unrepeated.spans").cast("long").alias("n_spans"),
        F.sha2("unrepeated.kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, with an end id, and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(documents, model, decoded_column="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    hits = benchmark_hits(documents, _table(spark, folder, "benchmark")).select("doc_id", "benchmark_hits.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _new_folder(spark: SparkSession, name: str) -> str:
    return fs.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex}")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and describe the records."""
    archive = _new_folder(spark, "web-archive")
    write_archive(page_records(_table(spark, folder, "pages")), archive)
    return read_archive(spark, archive).select(
        F.col("record_id").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How the fingerprint of each document changes when its second half is replaced by text of the next one."""
    texts = with_next_text(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("next_text", F.lit("")).alias("next_text"),
    )
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    step = texts.withColumns({"n_chars": n_chars.cast("long"), "edited": edited})
    for column, out in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        step = winnow(step, column, out).withColumn(out, hashes(F.col(out)))
    readable = {name: F.array_join(F.transform(name, lambda h: F.hex(h.bitwiseAND((1 << 40) - 1))), " ") for name in ("own", "changed")}
    return step.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        readable["own"].alias("fingerprint"),
        readable["changed"].alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to sequence files and describe what the files hold of each."""
    files = _new_folder(spark, "token-files")
    documents = _table(spark, folder, "documents")
    write_token_files(encode_words(documents, tokenizer_file("word_bpe_49k.json"), end_id=2), files)
    return read_token_files(spark, files).withColumnRenamed("id", "doc_id")


def shard_documents(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """The shard of each document."""
    names = [f"shard-{i:03d}" for i in range(shards)]
    return place_on_shards(_table(spark, folder, "documents").select("doc_id"), names)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the held-out quarter of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _table(spark, folder, "labels").filter(~held_out))
    return toxicity(documents, model, score_column="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


#: Names of web pages that state the terms of their directory.
TERMS_PAGES = r"(?i)^(licen[cs](e|es|ing)|copying|copyright|notice|legal|terms|tos)([._-][^/]*)?$"


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of each page: its own notice, else that of the nearest licence or terms page above it on its host."""
    address = F.regexp_replace(F.regexp_replace("url", r"[?#].*$", ""), r"^(?i:[a-z][a-z0-9+.-]*:)?//|/+$", "")
    host = F.substring_index(address, "/", 1)
    # The home page lies in the folder of its host like all other pages.
    path = F.concat(F.lower(host), F.when(address == host, "/").otherwise(F.substring(address, F.length(host) + 1, F.length(address))))
    files = _table(spark, folder, "pages").select("page_id", path.alias("path"), "html")
    return scan_licenses(files, license_files=TERMS_PAGES, text_column="html", keep=("page_id",), common_root=False)


#: Tokens that a model reads at once.
CONTEXT_TOKENS = 2048


def token_count_report(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a model's context.

    ``cache`` is the folder of counts from earlier runs; without one, every distinct text is encoded.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    counts = count_tokens(documents, tokenizer_file("word_bpe_49k.json"), cache or _new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document."""
    found, _ = align_tokens(
        _table(spark, folder, "documents").select("doc_id", "text"),
        tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest_groups=True,
    )
    return found.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})


def conversation_trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, with a digest of the ids that end at each; see :func:`conversation_trie`."""
    nodes, ends = conversation_trie(turns, conversations)
    none = F.sha2(F.lit(""), 256)
    return nodes.join(digest_ends(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
