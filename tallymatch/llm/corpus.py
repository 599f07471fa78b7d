"""The corpus jobs: each applies one operator to a whole table and returns checkable digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.llm import chat, curves, decontaminate, divergence, importance, minhash, phrase_dedup, ppm, suffix_dedup, tokens, toxicity, warc
from tallymatch.llm.staging import shared_folder
from tallymatch.sources.tables import read_table


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and sum up each conversation.

    ``turns_sha256`` covers role and text of every turn read back, and
    ``loss_sha256`` the plain text that a model learns from.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = chat.INSTRUCT
        count = learned = size = 0
        allowed, turns, loss = True, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            rows: list[tuple] = []
            for row in batch.to_pylist():
                whole = "".join(s["text"] for s in row["segments"])
                role, text = template.read(whole)
                turns.update(f"{role}\n{text}\n".encode())
                for segment in row["segments"]:
                    if segment["loss"]:
                        plain = template.plain(segment["text"])
                        loss.update(plain.encode())
                        learned += len(plain)
                count, size, allowed = count + 1, size + len(whole), allowed and row["allowed"]
                if row["last"]:
                    rows.append((row["conversation"], count, turns.hexdigest(), learned, loss.hexdigest(), size, allowed))
                    count = learned = size = 0
                    allowed, turns, loss = True, hashlib.sha256(), hashlib.sha256()
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid_order"]
            kinds = [batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema(list(zip(names, kinds, strict=True))))

    formatted = chat.format_turns(turns)
    kind = formatted.schema["conversation"].dataType.simpleString()
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid_order boolean"
    return formatted.mapInArrow(read_back, f"conv_id {kind}, {schema}")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of ten words, or whole shorter items, of the benchmark."""
    found = decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without sequences of 35 words that recur anywhere."""
    cut = phrase_dedup.remove_phrases(read_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that stood earlier."""
    cut = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document to token ids and decode it again; ``TOKENIZER_DIR`` holds the vocabulary."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = tokens.encode(read_table(spark, tables_dir, "documents"), ranks)
    decoded = tokens.decode(encoded, ranks)
    return decoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, arc_path: str) -> DataFrame:
    """Convert ARC files whose URIs end in ``#page-<number>`` to WARC and list what the WARC files hold.

    Of pages with equal payloads the one with the smallest number is kept as
    a response, and the others refer to it.
    """
    number = F.regexp_extract("target_uri", r"#page-(-?\d+)$", 1).try_cast("long")
    path = shared_folder(spark, "warc")
    warc.convert_arc(spark, arc_path, path, number)
    headers = {"target_uri": "WARC-Target-URI", "refers": "WARC-Refers-To-Target-URI", "digest": "WARC-Payload-Digest", "bytes": "X-Payload-Length"}
    read = warc.read_warc(spark, path).select("record_type", *(F.col("headers")[h].alias(c) for c, h in headers.items()))
    return read.select(
        number.alias("page_id"),
        F.col("bytes").cast("long").alias("payload_bytes"),
        F.substring_index("digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers", r"#page-(-?\d+)$", 1).try_cast("long").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, at a similarity of 85 percent."""
    groups = minhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "row.doc_id",
        F.col("shingles").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def sampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled for their likeness to those labelled as good and not toxic."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    sampled = importance.resample(docs, labels, "quality = 1 and toxic = 0")
    return sampled.select("row.doc_id", "log_weight", F.lit(True).alias("kept"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours found for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = curves.nearest(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document under a byte model and under single words.

    One document in seven, by a checksum of its id, is held out of training;
    documents without id are trained on.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    training = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 7, 0) != 2"
    looked, others = ppm.partial_scores(docs, ppm.train(docs.where(training)))
    words = ppm.word_scores(looked.select("row.*", "number", "common"), training)
    score = F.col("row.common") + F.coalesce("others", F.lit(0.0))
    joined = words.join(others, F.col("row.number") == others["number"], "left")
    return joined.select("row.doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", score.alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; one in three, by a checksum of its id, is held out of training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3, 0) = 1"
    lexicon = toxicity.learn(docs, labels.where(f"not ({held_out})"))
    scored = toxicity.score(docs.select("doc_id", "text"), lexicon)
    return scored.select("row.doc_id", "score").select("doc_id", F.expr(held_out).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))
