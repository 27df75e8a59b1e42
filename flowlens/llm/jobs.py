"""Complete text jobs over the stored tables of a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.storage import new_output, stored
from flowlens.llm import (
    byte_pairs,
    credentials,
    fertility,
    fingerprints,
    language_model,
    licenses,
    main_text,
    near_duplicates,
    packing,
    private_data,
    vector_codes,
    web_archive,
)
from flowlens.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A file of the folder of public tokenizers that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hex_code(fingerprint: str) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def count_kind(spans: str, kind: int | str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans (start, kind number, end) as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(slim, "pieces"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: exact wordings of the base notices, and labels of all notices.

    The score is the likeness of the best match to the notice's usual wording, 0 without any notice.
    """
    found = licenses.license_notices(read_table(spark, folder, "documents"))
    base = F.filter("notices", lambda m: m["notice"].isin(*licenses.BASE) & (m["errors"] == 0))
    places = F.transform(base, lambda m: m["first_word"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda m: m["label"]))), ",")

    score = F.array_max(F.transform("notices", lambda m: 1 - m["errors"] / F.length(m["notice"])))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.coalesce(score, F.lit(0.0)).alias("score"), "notices")


def private_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by rule, and where everything found lies."""
    found = private_data.private_spans(read_table(spark, folder, "documents"))
    counts = [count_kind("spans", k).alias(f"n_{kind}") for k, kind in enumerate(private_data.RULES)]
    everything = F.array_sort(F.concat("spans", "learned"))
    return found.select("doc_id", *counts,
                        F.sha2(span_list(F.col("spans"), private_data.KINDS), 256).alias("base_sha256"),
                        span_list(everything, private_data.KINDS).alias("spans"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like the documents that were labelled good."""
    good = read_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return language_model.score_texts(read_table(spark, folder, "documents"), good, tokenizer_path("piece_bpe_32k.model"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by rule, and where everything found lies."""
    docs = read_table(spark, folder, "documents")
    found = credentials.secrets(docs, credentials.train(docs))
    base = F.filter("secrets", lambda s: s["kind"] != "model")
    counts = [count_kind("secrets", kind).alias(f"n_{kind}") for kind in credentials.KINDS[:3]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document, and the bytes that they decode to, as digests."""
    rank_file = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(read_table(spark, folder, "documents"), rank_file)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode(F.col("ids"), byte_pairs.read_ranks(rank_file)), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives, read the archives back, and describe each page's capture."""
    path = new_output(spark, "archives")
    web_archive.write_archives(read_table(spark, folder, "pages"), path)
    captures = web_archive.captures(web_archive.read_records(spark, path), with_payload=False)
    return captures.select("metadata.page_id", "response.payload_bytes", "response.payload_digest",
                           F.col("response.type").alias("record_type"), "metadata.refers_to", "response.uri")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and token measures of every document, and whether it is good enough to keep."""
    return fertility.quality(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    groups = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", hex_code("fingerprint"))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how many documents lie near.

    n_near, the number of documents whose fingerprints differ in up to 3 bits, the document itself
    included, is looked up for every fiftieth doc_id and null for the others.
    """
    marks = stored(fingerprints.edited_fingerprints(read_table(spark, folder, "documents")), "edited-fingerprints")
    asked = F.col("doc_id") % 50 == 0
    near = fingerprints.count_near(marks.where(asked), marks)
    found = marks.where(asked).join(near, "fingerprint", "left").select(*marks.columns, "n_near")
    rest = marks.where(~F.coalesce(asked, F.lit(False))).withColumn("n_near", F.lit(None).cast("long"))
    return found.unionByName(rest).withColumns(
        {c: hex_code(c) for c in ("fingerprint", "edited_fingerprint")})


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every usable vector, with its squared error and that of all vectors of its label."""
    vectors = vector_codes.whole_vectors(read_table(spark, folder, "embeddings"), keep=["label"])
    codebooks = vector_codes.train(vectors)
    encoded = stored(vector_codes.encode(vectors, codebooks), "vector-codes")
    labels = encoded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(vector_codes.codebook_text(codebooks).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return (encoded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    texts = main_text.extract(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
