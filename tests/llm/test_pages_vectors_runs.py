"""Main text of pages, vector codes and periodic runs against plain Python, on small tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import main_text, vector_codes, word_runs

PROSE = "A sentence of the article, which goes on for a while and tells of one thing &amp; another. " * 2
STORY = [" ".join(PROSE.replace("&amp;", "&").split()) + f" {k}" for k in range(3)]
ARTICLE = f"<h1><a href=/x>The&nbsp;title</a></h1><p>{PROSE} 0<p>{PROSE}\n <b>1</b></p><div class='ad'>Buy!</div><p>{PROSE} 2</p><p>End.</p>"
AROUND = ("<html><head><title>T</title><script>var t='</p><article>';</script></head><body class='has-sidebar'>"
          "<nav><ul><li><a href=/>Home</a></ul></nav><div id='cookie-notice'>We use cookies on all of our pages.</div>{}"
          "<section class='comments'><p>{}</section><form><p>Write to us</p></form><footer>&copy; us</footer>")


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main>{}</main>", "<div class='post-content no-sidebar'>{}</div>", "<div>{}</div>"])
def test_main_text_is_the_article(frame):
    page = AROUND.format(frame.format(ARTICLE), PROSE)
    assert main_text.main_text(page) == "\n".join(["The title", *STORY, "End."])


def test_short_article_and_broken_markup():
    assert main_text.main_text("<div class=ad>Buy this now, it is cheap</div><article><h1>Hi</h1></article><footer>c</footer>") == "Hi"
    assert main_text.main_text("<article><p>a < b &lt; c &#x41;<br>d<!-- e --></p><p title='>'>f") == "a < b < c A d\nf"
    for broken in ("<a ", "<!--", "<a b='", "<title>", "<?", "<div>", "</p>", "&#"):  # linear time
        main_text.main_text(broken * 100_000)


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", "<p>one</p>", "x"), (2, None, None, None), (3, "v", "", "y"), (1, "u", "<p>one</p>", "x"), (None, "w", "<nav>n</nav>", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract(pages)
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(
        [(1, "u", "one"), (2, None, ""), (3, "v", ""), (1, "u", "one"), (None, "w", "")], "page_id long, url string, text string").collect())
    assert main_text.extract(pages.limit(0)).count() == 0


def plain_codes(rows, parts, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry in Python's own integers."""
    width = len(rows[0]) // parts
    cut = [[row[k * width:(k + 1) * width] for row in rows] for k in range(parts)]
    books = [column[:entries] for column in cut]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for k, column in enumerate(cut):
            groups = {}
            for point in column:
                groups.setdefault(nearest(point, books[k])[1], []).append(point)
            books[k] = [[sum(x) // len(groups[e]) for x in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(books[k])]
    found = [[nearest(column[r], book) for column, book in zip(cut, books)] for r in range(len(rows))]
    return books, [[k for _, k in f] for f in found], [sum(d for d, _ in f) for f in found]


def test_vector_codes_equal_plain_comparison(spark):
    rng = random.Random(5)
    # few different values, so that many entries are equal or equally far
    rows = [[rng.choice([-1.0, -0.3, 0.0, 0.1, 0.3, 2.5]) * rng.choice([1, 1, 1, 40]) for _ in range(12)] for _ in range(300)]
    odd = [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 8]
    table = spark.createDataFrame([(k, v, k % 3) for k, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, codes int").repartition(5)
    vectors = vector_codes.whole_vectors(table, keep=["codes"])
    books = vector_codes.train(vectors, parts=4, entries=20)
    found = vector_codes.encode(vectors, books).orderBy("vec_id").collect()
    whole = [[int(np.floor(np.float32(x).astype(float) * 256)) for x in row] for row in rows]
    want_books, codes, errors = plain_codes(whole, 4, 20, 2)
    assert [b.tolist() for b in books] == want_books
    assert [r.codes for r in found] == codes and [r.error for r in found] == errors
    assert max(abs(a - b) for a, b in zip(vector_codes.decode(found[0].codes, books), rows[0])) < 60


def test_vector_codes_of_nothing_and_of_few(spark):
    table = spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4), (2, [1e30] * 4)], "vec_id long, embedding array<double>")
    none = vector_codes.whole_vectors(table.limit(0))
    assert vector_codes.train(none) == [] and vector_codes.encode(none, []).count() == 0
    vectors = vector_codes.whole_vectors(table)
    assert [r.codes for r in vector_codes.encode(vectors, vector_codes.train(vectors, 2)).orderBy("vec_id").collect()] == [[0, 0], [0, 0], [2, 2]]


def plain_runs(words):
    """Runs by comparing the words of each distance one after another."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_equal_plain_comparison(spark):
    rng, texts = random.Random(7), [None, "", " \n", "a " * 40, "\ta\x0bb\x0c" * 9 + " c d c"]
    for _ in range(300):
        n, different = rng.choice([11, 12, 13, 30, 90, 200]), rng.choice([1, 2, 3, 60])
        words = [f"w{rng.randrange(different)}" for _ in range(n)]
        start, period = rng.randrange(n), rng.randint(1, 30)
        texts.append(" ".join(words[:start] + [words[start + k % min(period, n - start)] for k in range(n - start)]))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    found = {r.doc_id: r for r in word_runs.collapse_runs(docs.union(docs.where("doc_id = 3"))).collect()}
    for k, text in enumerate(texts):
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        runs = plain_runs(words)
        dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert [(r.start, r.period, r.length) for r in found[k].runs] == runs and found[k].n_words == len(words)
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def test_long_periodic_text(spark):
    text = " ".join(f"w{k % 9000}" for k in range(30_000)) + " x" * 20_000
    row = word_runs.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(
        "runs", F.length("collapsed").alias("size")).first()
    assert [tuple(r) for r in row.runs] == [(0, 30_000, 9000), (30_000, 20_000, 1)]
    assert row.size == len(" ".join(f"w{k}" for k in range(9000)) + " x")
