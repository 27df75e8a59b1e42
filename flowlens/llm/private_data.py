"""Personal data in text: rules for well-known forms, and identifiers learned from their contexts.

Matches of the rules, of every kind, are the seeds. The word before a seed is a lexical pattern; patterns
and the values that follow them form a graph. Scores pass along it for a few rounds: a pattern is as good
as the share of its values that are known, a value as good as its best trusted pattern. Only trusted
patterns vouch for values, so none becomes trusted by its own word. They then find numbers that no rule
knows. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.storage import stored
from flowlens.llm.columns import bound, running

#: Kind: pattern, and a cheap condition without which it cannot match. A match starts where its first run
#: of characters does or where the last match ended, and runs are possessive: long runs take linear time.
RULES = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){13}"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
#: Seven digits or more with separators: one character, or a parenthesis and a space or hyphen.
NUMBER = r"[0-9](?:(?: ?\(|\)[ -]?|[ .-])?+[0-9]){6,40}+(?![0-9A-Za-z])"
#: A word, then a value: an e-mail address, an IP address, or a number, possibly with a few letters, + or ( before it.
BEFORE_VALUE = r"(?<!\S)\S++\s++[\"'<\[]*+"
CANDIDATE = (BEFORE_VALUE + r"(?:[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
             r"|[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++(?![0-9A-Za-z])|[A-Za-z]{0,4}+\+?+\(?+" + NUMBER + ")")
#: What every value that no rule knows holds.
SEVEN_DIGITS = r"[0-9](?:(?: ?\(|\)[ -]?|[ .-])?[0-9]){6}"
#: What every candidate holds.
ANY_VALUE = rf"@|[0-9]\.[0-9]|{SEVEN_DIGITS}"
SPAN = "array<struct<start:int,kind:int,end:int>>"
KINDS = (*RULES, "learned")


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: an array of (start, end, value); places count characters from 0."""
    def place(values: Column) -> Column:
        steps = F.zip_with(F.split(text, pattern, -1), values, lambda gap, v: F.length(gap) + F.length(v))
        ends = running(F.slice(steps, F.lit(1), F.size(values)), lambda a, b: a + b)
        return F.zip_with(values, ends, lambda v, end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & passes_luhn(digits(value))
    return F.length(digits(value)).between(10, 15) if kind == "phone" else F.lit(True)


def rule_spans(text: Column) -> Column:
    """Valid matches of all rules as SPAN, by start, then kind; a kind is its place in KINDS."""
    def found(k: int, kind: str, pattern: str, needs: str) -> Column:
        valid = F.filter(matches(text, pattern), lambda m: is_valid(kind, m["value"]))
        spans = F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end")))
        return F.when(text.rlike(needs), spans).otherwise(F.array())

    rules = [found(k, kind, *rule) for k, (kind, rule) in enumerate(RULES.items())]
    return F.array_sort(F.concat(*rules)).cast(SPAN)


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def learned_spans(docs: DataFrame, rounds: int = 3, least_score: float = 0.8, least_values: int = 3) -> DataFrame:
    """Values that good contexts give away and no rule knows: text_key and learned (SPAN), per distinct text.

    ``docs`` has text (not null) and spans, its rule spans. A context needs ``least_values`` distinct values
    and a score of ``least_score``, from known values and from those that other such contexts vouch for.
    """
    found = F.when(F.col("text").rlike(ANY_VALUE), matches(F.col("text"), CANDIDATE))
    value = F.regexp_replace("m.value", BEFORE_VALUE.replace(r"(?<!\S)", "^"), "")
    near = docs.select(text_key(F.col("text")).alias("text_key"), "spans", F.explode(found).alias("m")).select(
        "text_key", "spans", F.lower(F.regexp_extract("m.value", r"^\S++", 0)).alias("context"), value.alias("value"),
        (F.col("m.end") - F.length(value)).alias("start"), F.col("m.end").alias("end"))
    seen = F.exists("spans", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    places = stored(near.select("text_key", "context", "value", "start", "end", seen.alias("known")).distinct(), "contexts")

    edges = places.groupBy("context", "value").agg(F.max(F.col("known").cast("double")).alias("seed"))
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        contexts = scored.groupBy("context").agg((F.sum("score") / F.count("*")).alias("trust"), F.count("*").alias("values"))
        trusted = contexts.where((F.col("values") >= least_values) & (F.col("trust") >= least_score)).select("context", "trust")
        best = edges.join(trusted, "context").groupBy("value").agg(F.max("trust").alias("best"))
        scored = edges.join(best, "value", "left").select(
            "context", "value", "seed", F.greatest("seed", F.coalesce("best", F.lit(0.0))).alias("score"))
    span = F.struct("start", F.lit(len(RULES)).alias("kind"), "end")
    unknown = places.where(~F.col("known") & F.col("value").rlike(SEVEN_DIGITS))
    return (unknown.join(trusted, "context").groupBy("text_key")
            .agg(F.sort_array(F.collect_set(span)).cast(SPAN).alias("learned")))


def private_spans(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Personal data in each text: the columns ``keep`` (doc_id) and spans, learned (both SPAN).

    ``spans`` holds what the rules find: e-mail and IP addresses, payment card and phone numbers.
    ``learned`` holds values found by their context alone. A null text counts as empty and has neither.
    Rows with a null or repeated id each give a row.
    """
    keep = ["doc_id"] if keep is None else keep
    filled = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    spans = rule_spans(F.col("_text")).alias("spans")
    learned = learned_spans(filled.select(F.col("_text").alias("text"), spans))
    marked = filled.select(*keep, text_key(F.col("_text")).alias("text_key"), spans)
    return marked.join(learned, "text_key", "left").select(
        *keep, "spans", F.coalesce("learned", F.array().cast(SPAN)).alias("learned"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def put_together(ordered: Column) -> Column:
        # up to where the text is done before each span, and after the last
        done = F.concat(F.array(F.lit(0)), running(F.transform(ordered, lambda s: s["end"]), F.greatest))
        parts = F.zip_with(ordered, done, lambda s, at: F.when(
            s["start"] >= at, F.concat(F.substring(text, at + 1, s["start"] - at), F.get(names, s["kind"]))))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(done, -1) + 1, F.length(text)))

    return bound(F.array_sort(spans), put_together)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in column text replaced by its kind; all other columns stay.

    n_chars, if there is one, is counted anew for changed texts. A null text stays null. Only texts that
    may hold a learned value are joined, and so moved, to look for it.
    """
    numbered = F.coalesce(F.col("text").rlike(SEVEN_DIGITS), F.lit(False))
    learned = learned_spans(docs.where("text is not null").select("text", rule_spans(F.col("text")).alias("spans")))
    found = docs.where(numbered).withColumn("_key", text_key(F.col("text"))).join(
        learned, F.col("_key") == F.col("text_key"), "left").select(*docs.columns, "learned")
    found = found.union(docs.where(~numbered).select("*", F.lit(None).cast(SPAN).alias("learned")))
    spans = F.concat(rule_spans(F.col("text")), F.coalesce("learned", F.array().cast(SPAN)))
    clean = found.withColumn("_spans", spans).withColumn(
        "text", F.when(F.size("_spans") > 0, redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
