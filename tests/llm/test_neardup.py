"""Near-duplicate classes against all pairs compared by brute force."""

import numpy as np
from pyspark.sql import functions as F

from textpulse.llm.neardup import near_duplicates

DOCS = "doc_id long, text string"


def aligned(one, two):
    """Longest common subsequence of two sequences."""
    best = [0] * (len(two) + 1)
    for x in one:
        left = 0
        for j, y in enumerate(two, 1):
            left, best[j] = best[j], left + 1 if x == y else max(best[j], best[j - 1])
    return best[-1]


def shingles(text):
    words = text.lower().split()
    seen, out = {}, {}
    for i in range(max(1, len(words) - 4)):
        s = tuple(words[i:i + 5])
        seen[s] = seen.get(s, 0) + 1
        out[s, seen[s]] = None
    return out


def brute_force_classes(texts):
    """Smallest index linked to each text by chains of pairs with 0.8 or more in common and in order."""
    sets = [shingles(t) if t and t.strip() else None for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a.keys() & b) >= 0.8 * len(a | b) and \
                    aligned(a, b) >= 0.8 / 1.8 * (len(a) + len(b)):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_classes_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(3000)]  # made-up words
    prose = lambda n: list(draw.choice(vocabulary, n))
    passage = prose(60)
    texts = [None, "", "  \n", "one", "One ", "a b c", "x " * 300, "x " * 290]
    for size in (12, 80, 400):
        for _ in range(6):
            base = prose(size)
            texts.append(" ".join(base))
            for edits in (0, 1, 2, size // 40, size // 8):
                copy = list(base)
                for at in draw.integers(0, size, edits):
                    copy[at] = "edit" + str(at)
                texts.append(" ".join(copy))
            texts.append(" ".join(base[size // 2:] + base[:size // 2]).upper())
    texts += [" ".join(prose(40) + passage + prose(40)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumns({"node": F.lit(1), "hub": F.lit(2)})
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    want = brute_force_classes(texts)
    assert len(got) == len(texts)
    assert [got[i].class_id for i in range(len(texts))] == want
    assert all(got[i].class_size == want.count(want[i]) for i in range(len(texts)))


def edited(draw, words, edits):
    """Words with made-up ones at some places, far enough from each other to change five shingles each."""
    copy = list(words)
    for at in draw.choice(np.arange(5, len(copy) - 5, 5), edits, replace=False):
        copy[at] = f"edit{draw.integers(1 << 40)}"
    return copy


def test_copies_of_copies_in_a_large_group(spark):
    draw = np.random.default_rng(5)
    origin = [f"w{i}" for i in range(204)]  # made-up words
    texts = [origin] + [edited(draw, origin, 2) for _ in range(200)]
    for _ in range(30):
        copy = edited(draw, origin, 1)
        texts += [copy, edited(draw, copy, 4)]
    texts = [" ".join(t) for t in texts]
    got = dict(near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).select("doc_id", "class_id").collect())
    # every text is linked to the first by its own edits, or by those of the copy that it was made from
    assert [got[i] for i in range(len(texts))] == [0] * len(texts)


def test_near_copies_among_texts_of_one_template(spark):
    draw = np.random.default_rng(6)
    template, texts = [f"w{i}" for i in range(150)], []  # made-up words
    for i in range(150):
        own = template + [f"own{i}-{j}" for j in range(60)]
        texts += [" ".join(own), " ".join(edited(draw, own, 4))]
    got = dict(near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).select("doc_id", "class_id").collect())
    assert [got[i] for i in range(len(texts))] == [i - i % 2 for i in range(len(texts))]


def test_short_texts_without_their_first_or_last_word(spark):
    texts = []
    for i in range(20):
        words = [f"w{i}-{j}" for j in range(9 + i)]  # made-up words
        texts += [" ".join(words), " ".join(words[1:]), " ".join(words[:-1])]
    got = dict(near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).select("doc_id", "class_id").collect())
    assert [got[i] for i in range(len(texts))] == [i - i % 3 for i in range(len(texts))]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_white_space_at_the_edges_does_not_matter(spark):
    spaces = ["", "\n", "\u00a0", "\t\u2028"]
    texts = [space + text.replace(" ", space or " ") + space for text in ("a b c d e", "one") for space in spaces]
    docs = spark.createDataFrame([*enumerate(texts), (90, "\u2003\n"), (91, "\u2003\n")], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert [classes[i] for i in range(8)] == [0] * 4 + [4] * 4 and (classes[90], classes[91]) == (90, 91)


def test_texts_are_read_once_to_be_compared(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # made-up texts with three quarters in common: they share sketches, but aren't similar
    texts = [" ".join([*(f"w{k}" for k in range(150)), *(f"own{i}_{k}" for k in range(50))]) for i in range(10)]
    docs = spark.createDataFrame([*enumerate(texts)], DOCS)
    assert near_duplicates(docs.mapInArrow(counted, docs.schema)).where("class_size = 1").count() == 10
    assert read.value <= 40  # for sketches, comparisons, class sizes and the result
