"""Quality rules, the filter audit and the tree of shared beginnings against plain loops."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from shelfmart.llm import filter_audit, prefix_trie, quality_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Invented prose of two languages, with junk, copies, and odd rows."""
    draw = random.Random(11)
    syllables = ["ka", "lo", "mi", "ru", "sen", "tor", "vel"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randrange(1, 5)))
    prose = lambda n: ".\n".join(" ".join([word().capitalize(), *(word() for _ in range(11))]) for _ in range(n // 12))
    rows = [(prose(draw.randrange(72, 300)), ("xx", "yy")[i % 2], f"s{i % 3}") for i in range(600)]
    junk = [" ".join(f"{word()}###" for _ in range(90)), "RUN!! " + " ".join(f"{word().upper()}!!" for _ in range(90))]
    rows += [(text, "xx", "s0") for text in junk]
    odd = [None, "", " \n\t", "one", "same same " * 60, "a\x0bb\n\na\x0bb\nx", "É|é " * 30, prose(40_000), rows[0][0], rows[0][0]]
    rows += [(text, draw.choice(["xx", None]), draw.choice(["s1", "rare", None])) for text in odd]
    return [(i, *row) for i, row in enumerate(rows)]


def frame(spark, rows):
    """Documents whose other columns carry names that the operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, words string, n int, part int, label int, kept int"
    return spark.createDataFrame([(*row, "x", 1, 2, 3, 4) for row in rows], schema).repartition(4)


def test_quality_measures_and_verdicts(spark):
    rows = made_up_documents()
    found = {r.doc_id: r for r in quality_rules.judge(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for number, text, _, _ in rows:
        own, seen, repeated_lines = WORDS.findall(text or ""), set(), 0
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        counts = Counter(windows)
        covered = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(3)}
        for line in filter(WORDS.search, (text or "").split("\n")):
            repeated_lines += line in seen
            seen.add(line)
        row = found[number]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(own), sum(map(len, own)), repeated_lines)
        assert (row.n_symbols, row.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(covered))
        assert row.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own))
        assert not (row.base_failed and (row.kept or row.reasons))
    assert "symbols" in found[600].reasons and "exclamations" in found[601].reasons
    assert sum(not found[i].kept for i in range(600)) <= 6
    assert quality_rules.judge(frame(spark, rows).limit(0)).count() == 0


def test_thresholds_follow_the_group(spark):
    # Invented measures: source "b" uses far more symbols than "a", and "c" has too few documents.
    columns = "n_words, n_words * 5 as word_chars, 0L as n_capitals, 0L as n_exclamations, 0L as n_repeat_words, 0L as n_dup_lines"
    rows = spark.range(1210).selectExpr("case when id < 600 then 'a' when id < 1200 then 'b' else 'c' end as source", "id", "100L as n_words")
    rows = rows.selectExpr("'xx' as lang", "source", *columns.split(", "), "case when source = 'b' then 20 + id % 9 else 0 end as n_symbols")
    found = {r.source: r.symbols for r in quality_rules.thresholds(rows).collect()}
    assert found["a"] == 0.06 and 0.3 < found["b"] < 0.5 and found["c"] > 0.3


def test_positional_counts_equal_plain_sums():
    draw = np.random.default_rng(2)
    for size, groups in ((0, 1), (1, 1), (2, 3), (1000, 1), (5000, 700)):
        words = draw.integers(0, 2**32, size, np.uint64).astype(np.uint32)
        group = np.sort(draw.integers(0, groups, size))
        expected = np.zeros((groups, 32), int)
        for word, own in zip(words.tolist(), group.tolist()):
            expected[own] += [word >> bit & 1 for bit in range(32)]
        assert (filter_audit.positional_counts(words, group, groups) == expected).all()


def test_filter_orders_equal_filtering_in_that_order(spark):
    rows = made_up_documents()
    labels = [(i, i % 4 and 1, int(i % 5 == 0)) for i in range(0, 500, 2)] + [(1, None, None), (None, 1, 1), (0, 0, 1)]
    label_rows = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    survivors = filter_audit.subset_survivors(frame(spark, rows), label_rows)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.order_report(survivors).collect()}
    marks, first, checked = {}, {}, []
    for number, quality, toxic in labels:
        good, bad = marks.get(number, (False, False))
        marks[number] = (good or quality == 1, bad or toxic == 1)
    for number, text, _, source in rows:
        text = text or ""
        own = WORDS.findall(text)
        failures = {
            "A": len(own) < 50,
            "B": 100 * len(set(own)) < 65 * len(own),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": first.setdefault(text, number) < number,
        }
        checked.append((source or "", {name for name, failed in failures.items() if failed}, *marks.get(number, (0, 0))))
    expected, in_all = {}, Counter()
    for part in {row[0] for row in checked}:
        for order in permutations("ABCDE"):
            left = everyone = [row for row in checked if row[0] == part]
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                in_all[part, name] += len(gone)
                fails = sum(name in row[1] for row in everyone)
                alone = sum(row[1] == {name} for row in everyone)
                lost = [sum(bool(row[i]) for row in gone) for i in (2, 3)]
                expected[part, "".join(order), step] = (len(left), len(gone), fails - len(gone), alone, *lost)
    assert found == {key: (*row, in_all[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}
    empty = filter_audit.subset_survivors(frame(spark, rows).limit(0), label_rows)
    assert filter_audit.order_report(empty).count() == 0


def plain_tree(conversations):
    """Members, parent and totals of every distinct beginning."""
    members, children, totals = {}, {}, {}
    for number, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(number)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(leaves for leaves, _ in below) or 1, saved + sum(more for _, more in below))
    return {
        (min(own), len(node)): (min(members[node[:-1]]) if node else None, len(own), len(children.get(node, [])), *totals[node])
        for node, own in members.items()
    }


def test_prefix_trie_of_chains_and_copies(spark):
    # Made-up turns: many copies, shared beginnings, a very long chain, and odd rows.
    draw = random.Random(3)
    said = {i: tuple(("user", draw.choice(["a", "bb", "c\n"])) for _ in range(draw.randrange(7))) for i in range(150)}
    said |= {i: (("user", "hello"),) for i in range(200, 260)}
    said[300] = said[0] + tuple(("assistant", str(i)) for i in range(60))
    said[301] = said[300][:40] + (("", ""),)
    rows = [(c, turn, role or None, text or None, "x") for c, turns in said.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, node string")
    conversations = spark.createDataFrame([(c, 1) for c in [*said, None, 5]], "conv_id long, depth int")
    trie = prefix_trie.prefix_trie(turns.repartition(3), conversations)
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    found = {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in trie.nodes.collect()}
    assert found == plain_tree(said)
    ends = {}
    for number, own in sorted(said.items()):
        ends.setdefault(own, []).append(str(number))
    digests = [r.sha256 for r in prefix_trie.member_digests(trie.ends).collect()]
    assert sorted(digests) == sorted(hashlib.sha256(",".join(own).encode()).hexdigest() for own in ends.values())
    empty = prefix_trie.prefix_trie(turns.limit(0), conversations.limit(0))
    assert empty.nodes.count() == 0 and prefix_trie.member_digests(empty.ends).count() == 0
