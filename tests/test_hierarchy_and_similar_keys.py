"""The learnt category hierarchy and nearly equal keys against plain loops."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfmart.operators.hierarchy import ancestors, without_cycles
from shelfmart.operators.similar import similar_keys
from shelfmart.plans import catalogue, jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_pairs(keys):
    keys = sorted({k for k in keys if k and len(k) >= 3}, key=lambda k: (len(k), k))
    found = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if len(b) - len(a) <= 2 and (n := edits(a, b)) <= (2 if len(a) >= 6 else 1):
                found[a, b] = n
    return found


def test_similar_keys_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(7)
    keys = [None, "", "ab", "abc", "abd", "ééé", "éé", "ééc", "a" * 200, "a" * 199 + "b", "a" * 202]
    keys += ["".join(draw.choice("abc -") for _ in range(draw.randrange(2, 9))) for _ in range(250)]
    keys += ["".join(draw.choice("abcdef") for _ in range(12)) for _ in range(30)]
    keys += [k[:i] + draw.choice(["", "x", "yz"]) + k[i + 1 :] for k in keys[-30:] for i in (0, 5, 11)]
    rows = spark.createDataFrame([(k, 1) for k in keys], "key string, length int")
    assert {(r.a, r.b): r.distance for r in similar_keys(rows, "key").collect()} == plain_pairs(keys)


def test_a_shared_ending_does_not_bring_keys_together(spark, capfd):
    # 6,000 invented names of one length that end alike: in thirds, nearly all pairs would share the last one.
    draw = random.Random(11)
    keys = sorted({"".join(draw.choices("abcdefghijklmnopqrst", k=10)) + " foods" for _ in range(6_000)})
    found = similar_keys(spark.createDataFrame([(k,) for k in [*keys, "x" + keys[0][1:]]], "key string"), "key")
    assert [(r.distance, {r.a, r.b}) for r in found.collect()] == [(1, {keys[0], "x" + keys[0][1:]})]
    found.explain()
    assert "Broadcast" not in capfd.readouterr().out


def plain_tree(lists):
    """Parents without cycles from ordered tag lists, and the lists below every tag."""
    direct = Counter(tag for tags in lists for tag in tags)
    before = {}
    for tags in lists:
        for at, tag in enumerate(tags):
            before.setdefault(tag, Counter())[tags[at - 1] if at else None] += 1
    parent = {t: min(c, key=lambda p: (-c[p], p is not None, p or "")) for t, c in before.items()}
    for start in sorted(parent):
        path, node = [], start
        while node is not None and node not in path:
            path.append(node)
            node = parent[node]
        if node is not None:
            parent[min(path[path.index(node) :], key=lambda t: (-direct[t], t))] = None

    def chain(tag):
        return [tag, *chain(parent[tag])] if tag is not None else []

    total = Counter(tag for tags in lists for tag in {above for own in tags for above in chain(own)})
    return {t: (parent[t], chain(t)[-1], len(chain(t)) - 1, direct[t], total[t]) for t in parent}


def test_cycles_lose_their_heaviest_link(spark):
    # A chain into a cycle of three, a cycle of two with equal weights, a node before itself, a plain chain.
    links = {"a": "b", "b": "c", "c": "d", "d": "b", "p": "q", "q": "p", "s": "s", "x": "y", "y": None}
    weights = {"a": 99, "c": 5}
    rows = spark.createDataFrame([(n, p, weights.get(n, 1)) for n, p in links.items()], "node string, parent string, weight int")
    found = without_cycles(rows)
    assert {r.node: r.parent for r in found.collect()} == links | {"c": None, "p": None, "s": None}
    above = {(r.node, r.ancestor): r.distance for r in ancestors(found).collect()}
    assert above["a", "c"] == 2 and above["d", "c"] == 2 and above["x", "x"] == 0 and ("c", "b") not in above


def test_ancestors_of_a_long_chain(spark):
    rows = spark.range(40).selectExpr("id as node", "case when id > 0 then id - 1 end as parent")
    found = [(r.node, r.ancestor, r.distance) for r in ancestors(rows).collect()]
    assert sorted(found) == sorted((i, j, i - j) for i in range(40) for j in range(i + 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_category_tree_and_brands_equal_plain_loops(spark, data_root, folder):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no {folder} tables")
    tables = str(data_root / folder)
    lists = {}
    for r in catalogue.product_tag_bridges_job(spark, tables).where("dimension = 'category'").collect():
        lists.setdefault(r.product_code, []).append((r.position, r.tag))
    expected = plain_tree([[tag for _, tag in sorted(tags)] for tags in lists.values()])
    found = catalogue.category_tree_job(spark, tables).collect()
    assert len(found) == len(expected) and {r.category_code: tuple(r)[1:] for r in found} == expected

    keyed = jobs.silver(spark, tables, "test_brand_counts")
    counts = Counter(r.brand_key for r in catalogue.brand_candidates(keyed).collect())
    pairs = set()
    for (a, b), distance in plain_pairs(counts).items():
        brand, suspect = sorted((a, b), key=lambda k: (-counts[k], k))
        pairs.add((suspect, brand, distance, counts[suspect], counts[brand]))
    assert set(map(tuple, catalogue.misspelt_brands_job(spark, tables).collect())) == pairs
