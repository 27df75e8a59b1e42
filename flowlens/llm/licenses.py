"""Short license notices in running text, also when they are slightly misspelt.

A notice with at most k edits, cut into k + 1 pieces, still holds one piece unchanged (pigeonhole). The
pieces are searched as exact seeds, all at once; where one is found, the regex library looks for the
whole notice around it with at most k errors and reports where it lies. Texts are compared as words, so
line breaks, quotes and punctuation within a notice do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.workers import ship_module
from flowlens.llm.workers import kept, portions

ship_module(__name__)

#: Notice: label and most edits. Short notices are matched exactly, as one edit makes them other words.
NOTICES = {
    "cc by": ("cc-by", 0),
    "general public license": ("gpl", 2),
    "all rights reserved": ("reserved", 2),
    "mit license": ("mit", 1),
    "apache license": ("apache", 1),
    "mozilla public license": ("mpl", 2),
    "creative commons attribution": ("cc-by", 2),
    "permission is hereby granted free of charge": ("mit", 4),
    "redistribution and use in source and binary forms": ("bsd", 4),
    "released into the public domain": ("public-domain", 3),
}
BASE = ("cc by", "general public license", "all rights reserved")

#: Bytes that separate words become spaces: all of ASCII but digits and lower-case letters.
TO_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 32 for b in range(256))


def word_line(text: str) -> bytes:
    """The words of a text in UTF-8, A-Z lower-cased, with a space around each."""
    return b" " + b" ".join(text.encode().lower().translate(TO_WORDS).split()) + b" "


def seeds(notices: dict[str, tuple[str, int]]) -> dict[bytes, list[tuple[str, int]]]:
    """Exact pieces to search for, each with the notices that hold it and where it starts in them."""
    found: dict[bytes, list[tuple[str, int]]] = {}
    for notice, (_, edits) in notices.items():
        line = f" {notice} ".encode() if not edits else notice.encode()
        cuts = [len(line) * k // (edits + 1) for k in range(edits + 2)]
        for a, b in zip(cuts, cuts[1:]):
            found.setdefault(line[a:b], []).append((notice, a - (not edits)))
    return found


class Searcher:
    """Finds notices in a line of words."""

    def __init__(self, notices: dict[str, tuple[str, int]]):
        import ahocorasick
        import regex

        self.notices, self.seeds = notices, ahocorasick.Automaton()
        for seed, places in seeds(notices).items():
            self.seeds.add_word(seed.decode(), [(notice, offset + len(seed) - 1) for notice, offset in places])
        self.seeds.make_automaton()
        self.near = {n: regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (n.encode(), k)) for n, (_, k) in notices.items()}

    def find(self, line: bytes) -> list[tuple[int, int, str, int]]:
        """Spans (start, end, notice, errors) in ``line``; of overlapping spans of a notice the best stays."""
        spans: dict[str, dict[tuple[int, int], int]] = {}
        tried = set()
        for end, places in self.seeds.iter(line.decode("latin-1")):  # a character for each byte
            for notice, offset in places:
                at = end - offset
                if (notice, at) in tried:
                    continue
                tried.add((notice, at))
                edits, size = self.notices[notice][1], len(notice)
                if line[max(at - 1, 0):at + size + 1] == b" %s " % notice.encode():
                    spans.setdefault(notice, {})[at, at + size] = 0
                elif edits:
                    m = self.near[notice].search(line, max(at - edits - 1, 0), at + size + edits + 1)
                    if m:
                        spans.setdefault(notice, {})[m.span()] = sum(m.fuzzy_counts)
        out = []
        for notice, found in spans.items():
            taken: list[tuple[int, int]] = []
            for (a, b), errors in sorted(found.items(), key=lambda x: (x[1], x[0])):
                if all(b <= c or d <= a for c, d in taken):
                    taken.append((a, b))
                    out.append((a, b, notice, errors))
        return sorted(out)


def license_notices(docs: DataFrame, notices: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """License notices in each text: doc_id, n_words and notices, sorted by place.

    A notice has label, notice (its usual wording), first_word and last_word (places of its words, from
    0), errors (edits away from the wording) and text (the words found). A null text counts as empty and
    has no notices. Rows with a null or repeated id are searched like any other; other columns are left
    out.
    """
    notices = NOTICES if notices is None else notices

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = kept(f"licenses:{notices}", lambda: Searcher(notices))
        kind = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                                   ("last_word", pa.int64()), ("errors", pa.int32()), ("text", pa.string())]))
        for part in portions(batches):
            counts, found = [], []
            for text in part.column("text").to_pylist():
                line = word_line(text)
                counts.append(max(line.count(b" ") - 1, 0) if len(line) > 2 else 0)
                rows, word, at = [], 0, 1
                for a, b, notice, errors in searcher.find(line):
                    word, at = word + line.count(b" ", at, a), a
                    own = line[a:b]
                    rows.append({"label": notices[notice][0], "notice": notice, "first_word": word,
                                 "last_word": word + own.count(b" "), "errors": errors,
                                 "text": own.decode(errors="replace")})
                found.append(rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "notices"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, notices array<struct<label:string,notice:string,"
                                 "first_word:long,last_word:long,errors:int,text:string>>")
