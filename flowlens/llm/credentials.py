"""Secrets in text: rules for well-known forms, and a linear-chain conditional random field for the rest.

The field tags each white-space separated word as the beginning of a secret, inside one, or outside. Its
features are the word's shape, the words on either side and what the whole file looks like. It learns
from what the rules find in a bounded sample of texts, and so carries their contexts over to values that
the rules do not know. All texts of a batch are decoded together by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.functions.workers import ship_module
from flowlens.llm.workers import portions, split_words

ship_module(__name__)

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = ("assign", "access", "hex", "model")

#: What a word may look like.
SHAPES = (
    r"(?i)password|passwd|secret|token|api_?key|credential|bearer",
    r"^[:=]$", r"[:=]$", r".[:=].", r"^[\"'`]", r"[0-9]", r"[0-9][A-Za-z]", r"[A-Za-z][0-9]",
    r"^[^A-Za-z]+$", r"^[A-Za-z][a-z]*[.,;:!?]*$", r"[0-9a-f]{16}", r"[A-Za-z0-9+/_=-]{12}", r"[A-Za-z0-9+/_=-]{24}",
    r"[A-Z0-9]{16}", r"@|://", r"[0-9]\.[0-9]",
)
BEGIN, INSIDE, OUTSIDE = 0, 1, 2
NEVER = -1e4


def rule_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all matches of the rules."""
    found, low = [], text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shapes of the distinct words, the place of each word among them, each text's end, and its file features."""
    distinct, places, ends = split_words(texts)
    words = pa.array(distinct, pa.string())
    shapes = np.stack([pc.match_substring_regex(words, s).to_numpy(zero_copy_only=False) for s in SHAPES]
                      + [np.ones(len(words), bool)], axis=1).astype(np.float32)
    starts = np.concatenate(([0], ends[:-1]))
    sizes = np.maximum(ends - starts, 1)
    marked = np.concatenate(([0], np.cumsum(shapes[:, [0, 2, 5]][places], axis=0)[:, 0])) if len(places) else np.zeros(1)
    digits = np.concatenate(([0], np.cumsum(shapes[places, 5]))) if len(places) else np.zeros(1)
    files = np.stack([marked[ends] > marked[starts], (digits[ends] - digits[starts]) / sizes > 0.05], axis=1)
    return shapes, places, ends, files.astype(np.float32)


def scores(model: dict[str, np.ndarray], shapes, places, ends, files) -> np.ndarray:
    """The score of each tag for each word."""
    own, before, after = (shapes @ model[k] for k in ("own", "before", "after"))
    out = own[places]
    out[1:] += before[places[:-1]]
    out[:-1] += after[places[1:]]
    edges = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(places))]
    out[edges] -= before[places[edges - 1]]
    out[edges - 1] -= after[places[edges]]
    return out + np.repeat(files @ model["file"], np.diff(ends, prepend=0), axis=0)


def steps(ends: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the first word of every text, then of the second words, and so on; longest texts first."""
    lengths = np.diff(ends, prepend=0)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (ends - lengths)[order], lengths[order]
    going = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
    for k, n in enumerate(going):
        yield starts[:n] + k


def viterbi(emitted: np.ndarray, moves: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The best tags of every text."""
    best, origin, walked = emitted.copy(), np.zeros(emitted.shape, np.int8), []
    for at in steps(ends):
        if walked:
            ways = best[at - 1][:, :, None] + moves
            origin[at] = ways.argmax(1)
            best[at] += ways.max(1)
        else:
            best[at, INSIDE] += NEVER
        walked.append(at)
    tags = np.full(len(emitted), OUTSIDE, np.int8)
    for k in range(len(walked) - 1, -1, -1):
        at = walked[k]
        on = len(walked[k + 1]) if k + 1 < len(walked) else 0
        tags[at[:on]] = origin[at[:on] + 1, tags[at[:on] + 1]]
        tags[at[on:]] = best[at[on:]].argmax(1)
    return tags


def fit(texts: list[str], rounds: int = 60, rate: float = 0.3, stretch: int = 40) -> dict[str, np.ndarray]:
    """Maximum-likelihood weights of the field, with what the rules find in ``texts`` as the truth."""
    shapes, places, ends, files = features(pa.array(texts, pa.string()))
    truth = np.full(len(places), OUTSIDE)
    for text, at in zip(texts, np.concatenate(([0], ends[:-1]))):
        spans = sorted(rule_spans(text))
        at += WORD.match(text) is None  # leading white space makes an empty word
        inside, upto = -1, 0
        for k, word in enumerate(WORD.finditer(text) if spans else ()):
            hit = next((s for s in spans if s[0] < word.end() and word.start() < s[2]
                        and any(map(str.isalnum, word[0])) and word[0].lower().strip("\"':=") not in NAMES), None)
            if hit:
                truth[at + k] = INSIDE if inside == k - 1 and hit[0] < upto else BEGIN
                inside, upto = k, max(upto, hit[2])
    cuts = np.unique(np.concatenate([ends, np.arange(stretch, len(places), stretch)]))
    owner = np.searchsorted(ends, cuts - 1, side="right")
    rng = np.random.default_rng(0)
    model = {k: rng.normal(0, 0.01, (n, 3)).astype(np.float32)
             for k, n in (("own", shapes.shape[1]), ("before", shapes.shape[1]), ("after", shapes.shape[1]), ("file", 2))}
    model["moves"] = np.zeros((3, 3), np.float32)
    held = {k: np.zeros_like(v) for k, v in model.items()}
    cut_files, sizes = files[owner], np.diff(cuts, prepend=0)
    same = np.ones(len(places), bool)
    same[np.concatenate(([0], cuts[:-1]))] = False
    one_hot = np.eye(3, dtype=np.float32)[truth]
    on = np.flatnonzero(same)
    counted = np.zeros((3, 3), np.float32)
    np.add.at(counted, (truth[on - 1], truth[on]), 1)
    seen, order = shapes[places], list(steps(cuts))
    for _ in range(rounds):
        emitted = scores(model, shapes, places, cuts, cut_files)
        weights = np.exp(emitted - emitted.max(1, keepdims=True))
        moves = np.exp(model["moves"])
        moves[OUTSIDE, INSIDE] = 0
        ahead, behind, scale = weights.copy(), np.ones_like(weights), np.ones((len(weights), 1), np.float32)
        for k, at in enumerate(order):
            now = (ahead[at - 1] @ moves) * weights[at] if k else weights[at]
            scale[at] = now.sum(1, keepdims=True)
            ahead[at] = now / scale[at]
        for at in reversed(order[1:]):
            behind[at - 1] = (weights[at] * behind[at] / scale[at]) @ moves.T
        pairs = moves * (ahead[on - 1].T @ (weights[on] * behind[on] / scale[on]))
        wrong = one_hot - ahead * behind
        slopes = {"own": seen.T @ wrong, "before": seen[on - 1].T @ wrong[on], "after": seen[on].T @ wrong[on - 1],
                  "file": cut_files.T @ np.add.reduceat(wrong, np.concatenate(([0], cuts[:-1]))), "moves": counted - pairs}
        for name, slope in slopes.items():
            slope = slope - 0.1 * model[name]
            held[name] += slope ** 2
            model[name] += rate * slope / np.sqrt(held[name] + 1e-6)
    model["moves"][OUTSIDE, INSIDE] = NEVER
    return model


def uncovered_spans(text: str, tags: np.ndarray, rules: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Runs of tagged words as (start, "model", end), without the words that a match of ``rules`` covers."""
    spans: list[tuple[int, str, int]] = []
    rules, at, upto, going = sorted(rules), 0, 0, False
    for tag, word in zip(tags, WORD.finditer(text)):
        while at < len(rules) and rules[at][0] < word.end():
            at, upto = at + 1, max(upto, rules[at][2])
        if tag == OUTSIDE or word.start() < upto:
            going = False
        elif tag == INSIDE and going:
            spans[-1] = (spans[-1][0], "model", word.end())
        else:
            spans.append((word.start(), "model", word.end()))
            going = True
    return spans


def train(docs: DataFrame, sample: int = 300, most_chars: int = 20_000) -> dict[str, np.ndarray] | None:
    """A model from at most ``sample`` different texts with a named secret or access key and as many of any kind.

    The texts are those of the lowest hashes among texts of up to ``most_chars`` characters. The hashes are
    found first, so that only the chosen texts are brought together. None if no text has such a secret.
    """
    named = reduce(or_, [F.contains(F.lower("text"), F.lit(name)) for name in NAMES]) | F.contains("text", F.lit("AKIA"))
    known = named & F.col("text").rlike(f"(?i:{ASSIGN.pattern})|{ACCESS.pattern}")
    short = docs.where(F.length("text") <= most_chars).select("text", F.xxhash64("text").alias("hash"))
    hashes = stored(short.groupBy("hash").agg(F.max(known).alias("known")), "text-hashes")
    upto = [d.orderBy("hash").limit(sample).agg(F.max("hash")).first()[0] for d in (hashes.where("known"), hashes)]
    if upto[0] is None:
        return None
    chosen = short.where(F.col("hash") <= max(upto)).join(F.broadcast(
        hashes.where((F.col("known") & (F.col("hash") <= upto[0])) | (F.col("hash") <= upto[1]))), "hash")
    rows = sorted(chosen.groupBy("hash", "known").agg(F.min("text").alias("text")).collect())
    with_secret, others = ([r.text for r in rows if r.hash <= last and (r.known or k)] for k, last in enumerate(upto))
    return fit([t for t in with_secret + others if t.strip()])


def secrets(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """Secrets in each text: doc_id and secrets, an array of (kind, start, end, text) by start, then kind.

    Kinds are assign (a named value), access (a cloud access key), hex (a long hexadecimal value) and model
    (words tagged by the random field that no rule match covers). Places count characters from 0; the end is
    exclusive. A null text counts as empty and has none. Rows with a null or repeated id are searched like
    any other; other columns are left out. Without a model only the rules apply.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))
        for part in portions(batches):
            texts = part.column("text")
            found = [rule_spans(t) for t in texts.to_pylist()]
            if model:
                shapes, places, ends, files = features(texts)
                tags = viterbi(scores(model, shapes, places, ends, files), model["moves"], ends)
                tagged = np.flatnonzero(tags != OUTSIDE)
                for doc in np.unique(np.searchsorted(ends, tagged, side="right")).tolist():
                    first = int(ends[doc - 1]) if doc else 0
                    own, text = tags[first:ends[doc]], texts[doc].as_py()
                    own = own[1:] if WORD.match(text) is None else own
                    found[doc] += uncovered_spans(text, own, found[doc])
            rows = [[{"kind": k, "start": a, "end": b, "text": t[a:b]} for a, k, b in sorted(
                spans, key=lambda s: (s[0], KINDS.index(s[1])))] if spans else []
                for t, spans in zip(texts.to_pylist(), found)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, kind)], ["doc_id", "secrets"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,end:long,text:string>>")
