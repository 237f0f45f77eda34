import hashlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.membership import mark_possible_members
from eventide.llm.repeated_lines import without_repeated_lines
from eventide.llm.simhash import SMALL_GROUP, near_duplicate_links, near_duplicates
from eventide.llm.texts import whole_text
from tests.llm.conftest import ODD_TEXTS, words_of


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def drop_lines(texts, min_documents):
    keyed = [[(lower_ascii(line).strip("\x20\x09\x0a\x0b\x0c\x0d"), line) for line in (text or "").split("\n")] for _, text in texts]
    holders = defaultdict(set)
    for row, lines in zip(texts, keyed):
        for key, _ in lines:
            holders[key].add(row)
    gone = {key for key, rows in holders.items() if key and len(rows) >= min_documents}
    return Counter(
        (row[0], len(lines), sum(k in gone for k, _ in lines), "\n".join(line for k, line in lines if k not in gone)) for row, lines in zip(texts, keyed)
    )


def kept(docs, min_documents):
    rows = without_repeated_lines(docs, whole_text(), min_documents).select("document.doc_id", "n_lines", "n_dropped", "kept_text")
    return Counter(tuple(r) for r in rows.collect())


def test_lines_of_many_documents(spark, make_documents, odd_documents, no_documents):
    """One line is in every document, often more than once, so that it fills
    several partitions; another is in just too few documents."""
    texts = [(i, "\n".join(["Common LINE ", f"own {i}", *[" common line"] * (i % 4), f"shared by ten {i // 10}", f"by nine {i // 9}", ""])) for i in range(900)]
    assert kept(make_documents(texts), 10) == drop_lines(texts, 10)
    odd = [*ODD_TEXTS, (11, "a source that is missing")]
    assert kept(odd_documents, 2) == drop_lines(odd, 2)
    assert without_repeated_lines(no_documents, whole_text()).count() == 0


def slow_simhash(text, n=3):
    words = words_of(lower_ascii(text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def groups_within(values, distance):
    """Component number of each value, by comparing all pairs."""
    values, seen = np.array(values, dtype=np.uint64), {}
    for start in range(len(values)):
        if start in seen:
            continue
        waiting = [start]
        seen[start] = start
        while waiting:
            at = waiting.pop()
            for other in np.flatnonzero(np.bitwise_count(values ^ values[at]) <= distance).tolist():
                if other not in seen:
                    seen[other] = start
                    waiting.append(other)
    return [seen[i] for i in range(len(values))]


def test_near_duplicates_of_odd_texts(odd_documents, no_documents):
    texts = [*ODD_TEXTS, (11, "a source that is missing")]
    prints = [slow_simhash(text) for _, text in texts]
    groups = groups_within(prints, 3)
    smallest = {g: min((i for (i, _), h in zip(texts, groups) if h == g and i is not None), default=None) for g in groups}
    got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(odd_documents).collect())
    assert got == Counter((i, p, smallest[g]) for (i, _), p, g in zip(texts, prints, groups))
    assert near_duplicates(no_documents).count() == 0


def test_links_connect_what_all_pairs_connect(spark):
    """Random values with neighbours 1 to 5 bits away, a crowd around one value
    larger than what is compared pair by pair, and bits within one block."""
    rng = np.random.default_rng(7)
    flip = lambda value, bits: int(value) ^ sum(1 << int(b) for b in bits)
    centres = [int(x) for x in rng.integers(0, 2**63, 150)]
    values = {flip(c, rng.choice(64, n, replace=False)) for c in centres for n in (0, 1, 2, 3, 4, 5)}
    values |= {flip(centres[0], rng.choice(64, rng.integers(1, 4), replace=False)) for _ in range(40 * SMALL_GROUP)}
    values |= {flip(centres[1], range(a, a + 3)) for a in range(0, 60, 7)}
    values = sorted(values)
    for distance in (1, 2, 3, 4):
        some = values if distance < 4 else values[:60]
        rows = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in some], "fingerprint long")
        links = near_duplicate_links(rows, distance)
        roots = {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
        assert all(bin((r.a ^ r.b) % 2**64).count("1") <= distance for r in links.collect())
        expected = groups_within(some, distance)
        pairs = {(g, roots.get(v, v)) for v, g in zip(some, expected)}
        assert len(pairs) == len({g for g, _ in pairs}) == len({r for _, r in pairs})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 4000), (5000, 5000), (4000, 5000)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = dict(map(tuple, rows))
    assert len(rows) == len(roots) == 300 + 399 + 1
    assert {roots[i] for i in range(1, 301)} == {0} and {roots[i] for i in range(1001, 1400)} == {1000} and roots[5000] == 4000


def test_kept_text_is_the_text_when_nothing_repeats(make_documents):
    texts = [(i, hashlib.md5(str(i).encode()).hexdigest() + "\r\n\n x ") for i in range(5)]
    assert kept(make_documents(texts), 10) == Counter((i, 3, 0, t) for i, t in texts)


def test_texts_that_repeat_a_line_without_end(make_documents):
    texts = [(1, "\n".join(["shared"] * 60_000 + ["own"])), (2, "alone\n" * 110_000)] + [(i, f"shared\n{i}") for i in range(3, 14)]
    assert kept(make_documents(texts), 10) == drop_lines(texts, 10)


def test_no_member_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(40_000).selectExpr("id", "xxhash64(id) as h")
    marked = mark_possible_members(rows, rows.filter("id % 4 = 0"), F.col("h"))
    assert marked.count() == 40_000 and marked.filter("id % 4 = 0 and not member").count() == 0
    assert marked.filter("id % 4 <> 0 and member").count() < 3_000
    assert mark_possible_members(rows, rows.limit(0), F.col("h")).filter("member").count() == 0
