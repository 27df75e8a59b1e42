"""Text operators against plain Python on small tables with odd rows: nulls, repeats, ties, empty and long texts."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlens.llm import (
    byte_pairs,
    credentials,
    fertility,
    fingerprints,
    language_model,
    licenses,
    near_duplicates,
    packing,
    private_data,
    web_archive,
)

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
PROSE = " ".join(f"the {a} fox number{k} jumped over some lazy dogs near river {a}{k}" for k, a in enumerate("abcdefgh"))
SCHEMA = "doc_id long, text string, lang string, n_words int"
# Invented texts; the names, numbers and keys in them are made up for the tests.
TEXTS = [None, "", " \n ", "word", PROSE, PROSE, PROSE + " end", "ünïcode Straße 東京 " * 30,
         "mail jo.e_x@a.example.org, b@c..d or x@y.z_q@r.st now", "call +1 (555) 010-2030 or 4539578763621486 at 10.1.2.3.4",
         'password = "hunter22" Token:abc  secret=zzzzzz AKIA' + "A1" * 10, "0 " * 5000 + "1" * 30_000,
         "CC-BY and cc by; All rights reserved. all right reserved", "a\nb c\na\n\nb c\n" * 4]


def table(spark, texts=TEXTS, repeat=True):
    rows = [(None if k == 3 else k, t, "en", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[4:5] * repeat, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark).cache()


OPERATORS = {
    "packing": lambda d: packing.pack(packing.token_pieces(d, f"{VOCABULARIES}/word_bpe_49k.json", 64).drop("ids"), 64),
    "licenses": licenses.license_notices,
    "private": private_data.private_spans,
    "redacted": private_data.redact_documents,
    "scores": lambda d: language_model.score_texts(d, d.where("doc_id < 6"), f"{VOCABULARIES}/piece_bpe_32k.model"),
    "secrets": lambda d: credentials.secrets(d, credentials.train(d)),
    "bytes": lambda d: byte_pairs.encode(d, f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken", most_common=5),
    "quality": lambda d: fertility.quality(d, f"{VOCABULARIES}/piece_bpe_32k.model"),
    "kept": lambda d: fertility.keep_good(d, f"{VOCABULARIES}/piece_bpe_32k.model"),
    "groups": near_duplicates.near_duplicates,
    "unique": near_duplicates.deduplicate,
    "edited": fingerprints.edited_fingerprints,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(docs, name):
    whole = name not in ("packing", "kept", "unique")
    found = OPERATORS[name](docs)
    assert found.count() == docs.count() if whole else found.count() <= docs.count() or name == "packing"
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_pieces_fill_sequences_without_gaps(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    pieces = spark.createDataFrame([(k, 0, int(n)) for k, n in enumerate(lengths)], "doc_id long, piece int, length long")
    placed = packing.pack(pieces, 100).toPandas().sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert len(placed) == 3000 and (before == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 100
    assert placed["sequence_id"].nunique() <= 1.01 * lengths.sum() / 100 + 1


def test_word_ids_equal_those_of_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = f"{VOCABULARIES}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    letters = [chr(k) for k in range(0x21, 0x3D0)]
    words = ["", "Don't,", "x\u00a0y", "e\u0301", "12ab!!", "<|endoftext|>", "東京", *letters, *[f"a{c}'S" for c in letters]]
    encode = packing.word_ids(path).encode
    assert encode(words) == encode(words) == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_texts_keep_their_ids_and_share_words():
    from tokenizers import Tokenizer

    path = f"{VOCABULARIES}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = np.random.default_rng(5)
    parts = ["a", "Bc", "'s", "'S", "'", "t", "ll", "!", "...", "12", " ", "\n", "\v", "\x1c", "\u0130", "<|endoftext|>", "\u00e9", "\u00bd", "\u00bf"]
    texts = ["", " ", *(f"x{chr(k)}!'s {chr(k)}'Sy" for k in range(1, 0x250)),
             *("".join(rng.choice(parts + ["\u0301", "\u6771"] * (k % 2), rng.integers(1, 12))) for k in range(3000))]
    ids, ends = packing.word_ids(path).of(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, ends[:-1])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]

    words = packing.word_ids(path)
    words.of(pa.array(["Word, word. (WORD) word's"]))
    assert len(words.rows) <= 7


def test_byte_pairs_agree_with_the_public_library(docs):
    import tiktoken

    ranks = byte_pairs.read_ranks(f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = OPERATORS["bytes"](docs).select("doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks).alias("raw")).collect()
    for row in found:
        text = TEXTS[3 if row["doc_id"] is None else row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["raw"]) == text.encode()


def test_words_are_split_as_by_the_pattern():
    import pyarrow as pa
    import regex

    rng = np.random.default_rng(3)
    parts = [" ", " ", "  ", "\n", "\u00a0", "\0", "a", "bc", "'s", ".", "!!", "12", "é", "東", "\t "]
    texts = ["", " ", *("".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(3000))]
    words, numbers, ends = byte_pairs.split_words(pa.array(texts), byte_pairs.PATTERN)
    found, begin = [words[k] for k in numbers], 0
    for text, end in zip(texts, ends.tolist()):
        assert found[begin:end] == regex.findall(byte_pairs.PATTERN, text)
        begin = end


def test_long_words_are_merged_in_time():
    import tiktoken

    ranks = byte_pairs.read_ranks(f"{VOCABULARIES}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for size, letters in ((100_000, "etaoinshr"), (3000, "ab"), (3000, "a"), (300, "東京é"), (1, "a")):
        word = "".join(np.random.default_rng(size).choice(list(letters), size))
        assert byte_pairs.merge_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = list({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, 3)) for c in centres for _ in range(12)})
    groups = {c: {c} for c in codes}
    for a, b in combinations(codes, 2):
        if (a ^ b).bit_count() <= 3 and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for c in groups[b]:
                groups[c] = groups[a]
    df = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    for size in (20_000, 5):  # the second splits every shared shard
        edges = near_duplicates.linked_stars(df, 3, 5, size)
        found = {r["node"]: r["component"] for r in near_duplicates.connected(edges).collect()}
        assert all(found.get(c, c) == min(groups[c]) for c in codes)


def test_distinct_texts_that_share_an_id_all_stay(spark):
    texts = [PROSE, " ".join(f"quite another text {k}" for k in range(60)), PROSE]
    rows = spark.createDataFrame([(1, t, "en", 7) for t in texts] + [(2, texts[1], "en", 7)], SCHEMA)
    assert sorted((r["doc_id"], r["text"]) for r in near_duplicates.deduplicate(rows).collect()) == sorted((1, t) for t in texts[:2])


def test_rule_spans_equal_leftmost_matches(docs):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for row in private_data.private_spans(docs).where("doc_id is not null").collect():
        text = TEXTS[3 if row["doc_id"] is None else row["doc_id"]] or ""
        assert [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == 0] == [m.span() for m in email.finditer(text)]
    kinds = {r["doc_id"]: [private_data.KINDS[s["kind"]] for s in r["spans"]] for r in private_data.private_spans(docs).collect()}
    assert kinds[9] == ["phone", "card", "ip"]


def test_contexts_reveal_unknown_identifiers(spark):
    known = [f"we saw member 4539578763621486 and card {k} today" for k in range(3)]
    cards = ["4539578763621486", "4556737586899855", "4916338506082832", "4024007198964305"]
    texts = known + [f"note: member {c} joined" for c in cards] + ["note: member 77120045 joined", "page 12345678 is long"]
    spans = {r["doc_id"]: r["learned"] for r in private_data.private_spans(table(spark, texts, repeat=False)).collect()}
    assert [(s["start"], s["end"]) for s in spans[7]] == [(13, 21)] and not spans[8]


def test_seeds_of_every_kind_make_contexts(spark):
    """Phones, e-mail and short IP addresses are seeds too; all values are made up for the test."""
    phones = [f"reach us: tel. +1 (743) 555-38{k} today" for k in range(10, 18)]
    mails = [f"now contact user{k}@example.org please" for k in range(8)]
    hosts = [f"the host 10.0.0.{k} answers" for k in range(8)]
    texts = phones + mails + hosts + [
        "reach us: tel. 555 010 2030 today", "now contact (743) 555-3824 please", "the host 300.1.2.3 answers", "order 555 010 2030 came"]
    found = private_data.private_spans(table(spark, texts, repeat=False).withColumn("doc_id", F.monotonically_increasing_id()), ["text"])
    learned = {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["learned"]] for r in found.collect()}
    assert [learned[t] for t in texts[-4:]] == [["555 010 2030"], ["(743) 555-3824"], [], []]
    assert not any(learned[t] for t in texts[:-4])


def test_context_with_half_of_its_values_known_is_not_trusted(spark):
    """Half of the numbers after two words are made-up card numbers, the others are order numbers."""
    cards = ["4539578763621486", "4556737586899855", "4916338506082832", "4024007198964305"]
    texts = [f"the {word} {n} came" for word in ("order", "parcel") for n in [*cards, *range(77120045, 77120049)]]
    assert not any(r["learned"] for r in private_data.private_spans(table(spark, texts, repeat=False)).collect())


def test_misspelt_notices_are_found_and_exact_ones_kept_apart(docs):
    found = {r["doc_id"]: r["notices"] for r in licenses.license_notices(docs).collect()}[12]
    assert [(n["notice"], n["first_word"], n["errors"]) for n in found] == [
        ("cc by", 0, 0), ("cc by", 3, 0), ("all rights reserved", 5, 0), ("all rights reserved", 8, 1)]


def test_random_field_finds_secrets_that_no_rule_knows():
    rng = np.random.default_rng(3)
    value = lambda: "".join(rng.choice(list("abcdef0123456789"), 32))  # noise made up for the test
    training = [f'{PROSE[:200]} token = "{value()}" {PROSE[200:400]}' for _ in range(40)] + [PROSE] * 40
    model = credentials.fit(training)
    texts = pa.array([f'{PROSE[:90]} passphrase = "Zq81LmN0pR5sT9uV2wX4" {PROSE[:80]}', PROSE])
    shapes, places, ends, files = credentials.features(texts)
    tags = credentials.viterbi(credentials.scores(model, shapes, places, ends, files), model["moves"], ends)
    words = " ".join(texts.to_pylist()).split()
    assert [words[k] for k in np.flatnonzero(tags != credentials.OUTSIDE)] == ['"Zq81LmN0pR5sT9uV2wX4"']


def test_secret_next_to_a_rule_match_is_kept():
    """The key and the value after it are made up for the test."""
    text = "key AKIA" + "Q7" * 10 + " Zq81LmN0pR5sT9uV2wX4 end"
    tags = np.array([credentials.OUTSIDE, credentials.BEGIN, credentials.INSIDE, credentials.OUTSIDE])
    found = credentials.uncovered_spans(text, tags, credentials.rule_spans(text))
    assert [text[a:b] for a, _, b in found] == ["Zq81LmN0pR5sT9uV2wX4"]


def test_archives_give_back_every_page(spark, tmp_path):
    html = [None, "", "<p>x</p>\r\n\r\nWARC/1.1\r\nWARC-Type: fake\r\n\r\n", "é" * 1000, "same", "same", "same"]
    pages = spark.createDataFrame([(k, None if k == 4 else f"http://a.example/{k}", h) for k, h in enumerate(html)],
                                  "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "archives"))
    found = {r["metadata"]["page_id"]: r for r in web_archive.captures(
        web_archive.read_records(spark, str(tmp_path / "archives"))).collect()}
    assert {k: r["metadata"]["refers_to"] for k, r in found.items()} == {0: 1, 1: None, 2: None, 3: None, 4: 6, 5: 6, 6: None}
    for k in (1, 2, 3, 6):
        assert bytes(found[k]["response"]["payload"]) == html[k].encode() and found[k]["request"]["type"] == "request"
    assert found[4]["response"]["payload_bytes"] == 4


def test_edits_use_the_next_text(docs):
    rows = table(docs.sparkSession, TEXTS[4:10], repeat=False).where("doc_id is not null")
    texts = {r["doc_id"]: r["text"] for r in rows.collect()}
    order = sorted(texts, reverse=True)
    for row in fingerprints.edited_fingerprints(rows).collect():
        text, after = texts[row["doc_id"]], texts[order[(order.index(row["doc_id"]) + 1) % len(order)]]
        half = len(text) // 2
        assert row["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()


def test_ordinary_text_is_kept_and_noise_is_not(spark):
    rng = np.random.default_rng(4)
    words = re.findall("[a-z]+", PROSE) + "many other plain words make up an ordinary text about nothing at all".split()
    texts = [" ".join(rng.choice(words, 120)), " ".join(["lorem"] * 120), " ".join(map(str, rng.integers(10**17, 10**18, 90))),
             "\u2063".join(map(chr, range(0x12000, 0x12400))).replace("\u2063", " ")]
    assert [r["doc_id"] for r in OPERATORS["kept"](table(spark, texts, repeat=False)).collect()] == [0]


def test_labelled_junk_is_rejected_and_clean_text_kept(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "labels"))
    found = OPERATORS["quality"](docs).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share"))
    shares = {r["quality"]: r["share"] for r in found.collect()}
    assert shares[0] < 0.1 and shares[1] > 0.98


def test_target_texts_score_lower(spark):
    texts = [f"stars and planets orbit {k} quietly in space" for k in range(30)] + [f"boil the soup {k} with salt" for k in range(30)]
    docs = table(spark, texts, repeat=False)
    scores = language_model.score_texts(docs, docs.where("doc_id < 20"), f"{VOCABULARIES}/piece_bpe_32k.model")
    held_out = {r["doc_id"]: r["score"] for r in scores.where("doc_id >= 20").collect()}
    assert max(s for k, s in held_out.items() if k < 30) < min(s for k, s in held_out.items() if k >= 30)


def test_losses_equal_exact_pair_counts(spark):
    """Many rare pairs: each has its own count, so none borrows from another."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{VOCABULARIES}/piece_bpe_32k.model")
    rng = np.random.default_rng(5)
    texts = [" ".join("".join(w) for w in rng.choice(list("abdeiklmnorstu"), (400, 4))) for _ in range(60)] + ["", None]
    found = {r["doc_id"]: r for r in language_model.score_texts(
        table(spark, texts, repeat=False), spark.range(10, 30).toDF("doc_id"), f"{VOCABULARIES}/piece_bpe_32k.model").collect()}
    ids = [sum(pieces.encode((t or "").split()), []) for t in texts]
    for name, chosen in (("background_loss", ids), ("target_loss", ids[10:30])):
        both = Counter(p for own in chosen for p in zip([0, *own], own))
        before, single = Counter(), Counter()
        for (a, b), n in both.items():
            before[a] += n
            single[b] += n
        total, size = sum(single.values()), pieces.vocab_size()
        for k in (0, 15, 59):
            shares = [(both[a, b] + 50 * (single[b] + 1) / (total + size)) / (before[a] + 50) for a, b in zip([0, *ids[k]], ids[k])]
            assert found[k][name] == pytest.approx(-np.mean(np.log(shares)), rel=1e-6)
    assert found[60]["n_tokens"] == found[61]["n_tokens"] == 0 and found[60]["score"] is None


def test_many_numbers_take_linear_time(spark):
    # made-up numbers, one of which passes as a payment card
    text = "12 345 " * 200_000 + "card 4539578763621486, " + "67.8 " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    begin = time.monotonic()
    row = private_data.private_spans(docs).first()
    clean = private_data.redact_documents(docs).first().text
    assert [text[s.start:s.end] for s in row.spans] == ["4539578763621486"] and clean == text.replace("4539578763621486", "<card>")
    assert time.monotonic() - begin < 120


def test_redaction_of_many_and_overlapping_spans(spark):
    text, rng = "".join(chr(0x61 + k % 26) for k in range(3000)), np.random.default_rng(5)
    spans = sorted((int(s), int(k), int(s + n)) for s, k, n in zip(rng.integers(0, 2900, 400), rng.integers(0, 5, 400), rng.integers(1, 30, 400)))
    want, at = "", 0
    for start, kind, end in spans:
        if start >= at:
            want += text[at:start] + f"<{private_data.KINDS[kind]}>"
        at = max(at, end)
    got = spark.createDataFrame([(text, spans)], f"text string, spans {private_data.SPAN}").select(private_data.redact(F.col("text"), F.col("spans")))
    assert got.first()[0] == want + text[at:]
