"""Near-duplicates, repeated passages, embeddings and components against plain loops."""

from __future__ import annotations

import random
import re

import numpy as np

from shelfmart.llm import embedding_dedup, jaccard, repeats
from shelfmart.llm.components import connected_components


def groups(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


def made_up_texts():
    """Chains and groups of near copies, exact copies, short and odd texts."""
    draw = random.Random(5)
    word = lambda: f"W{draw.randrange(4000)}"
    texts = [None, "", " \t ", "one", "ONE", "one two", "a\x0bb c", "a b C"]
    for size in (12, 40, 150, 400):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(size)] = word()
            texts.append(draw.choice([" ", "\n", "  "]).join(copy))
            base = copy if draw.random() < 0.5 else base
    draw.shuffle(texts)
    return texts


def test_jaccard_groups(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, size int, hash int")
    for n, percent in ((3, 90), (5, 80)):
        sets = []
        for text in texts:
            own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            sets.append({tuple(own[i : i + n]) for i in range(len(own) - n + 1)} or ({tuple(own)} if own else set()))
        links = [
            (i, j)
            for i in range(len(texts))
            for j in range(i)
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
        ]
        found = {r.doc_id: r for r in jaccard.near_duplicates(rows, n, percent).collect()}
        assert {i: r.component_id for i, r in found.items()} == groups(range(len(texts)), links)
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert jaccard.near_duplicates(rows.limit(0)).count() == 0


def test_repeated_passages(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[-1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    for window in (23, 50):
        first, expected = {}, {}
        for number, text in enumerate(texts):
            own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            gone = set()
            for at in range(len(own) - window + 1):
                if first.setdefault(tuple(own[at : at + window]), number) < number:
                    gone |= set(range(at, at + window))
            expected[number] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
        found = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(documents, window).collect()}
        assert found.pop(None)[1] == 0
        assert found == expected
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def test_short_texts_alone_and_last(spark):
    # Made-up texts of every length near the size of a window, each in a task of its own.
    text = lambda n: " ".join(f"w{i}" for i in range(n))
    rows = [(n, text(n)) for n in range(61)]
    alone = spark.createDataFrame(rows, "doc_id long, text string").repartition(61, "doc_id")
    found = {r.doc_id: r for r in repeats.remove_repeats(alone).collect()}
    assert [found[n].n_removed for n in range(61)] == [0] * 51 + list(range(50, 60))
    one = repeats.remove_repeats(spark.createDataFrame([(1, text(20))], "doc_id long, text string")).first()
    assert (one.n_words, one.n_removed, one.kept) == (20, 0, text(20))


def test_embedding_links(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 16))
    vectors = [(centres[i % 30] + 0.12 * draw.standard_normal(16)).tolist() for i in range(600)]
    vectors += [vectors[0]] * 50
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(rows).collect()}
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counts <= near.sum(axis=1)).all() and counts.sum() >= 0.98 * near.sum()
    components = groups(range(len(vectors)), [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a > b])
    assert sum(found[i].component_id == c for i, c in components.items()) >= 0.99 * len(vectors)
    for i in range(len(vectors), len(vectors) + len(odd)):
        assert (found[i].n_links, found[i].component_id) == (0, i)
    assert embedding_dedup.near_duplicates(rows.limit(0)).count() == 0


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (1, 0), (1, 0)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
    assert {r.node: r.component for r in found.collect()} == expected


def test_large_sets_far_apart_are_ruled_out_before_their_ngrams_are_compared(spark):
    draw = np.random.default_rng(5)
    grams = np.unique(draw.integers(0, 2**64, 6_000, np.uint64))
    # Sets 1 and 2 share 90 % and link, 1 and 3 share 40 %, 1 and 4 nothing; 5 is 1 with a tenth more.
    sets = {1: grams[:2000], 2: grams[100:2100], 3: grams[850:2850], 4: grams[3000:5000], 5: grams[:2200]}
    parities = spark.createDataFrame([(i, bytearray(jaccard._parity(s))) for i, s in sets.items()], "id long, parity binary")
    pairs = [(1, other, 2000, len(sets[other])) for other in (2, 3, 4, 5)]
    pairs = spark.createDataFrame(pairs, "a long, b long, size_a long, size_b long")
    assert {r.b for r in jaccard._plausible(pairs, parities, 80).collect()} == {2, 5}
