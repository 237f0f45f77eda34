import gzip
import io
import json
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from eventide.llm import warc
from eventide.llm.packing import Sequences, best_fit, cheapest_fit, pack_documents
from eventide.llm.source_mix import Mix, Quota, mix_rows, plan_mix, route, source_quotas
from eventide.llm.texts import stored
from eventide.session import run_folder
from tests.llm.conftest import ODD_TEXTS, words_of


def test_targets_are_shared_by_weight_up_to_the_repeats():
    quotas = source_quotas({"a": 100, None: 1000, "b": 1000, "c": 1000}, 3100, Mix())
    assert quotas["a"].target == 200
    assert sum(q.target for q in quotas.values()) == pytest.approx(1.5 * 3100)
    assert quotas["b"].target / quotas["c"].target == pytest.approx(2) and quotas[None].target == 2000


def test_flow_is_as_cheap_as_the_best_of_all():
    """Compared with every way to take 0 to 2 rounds' words of each pattern."""
    patterns = {'["a"]': 2, '["a","b"]': 3, '["b","c"]': 2, '["c"]': 1}
    for targets in product((1, 3, 5), repeat=3):
        quotas = {name: Quota(0, t) for name, t in zip("abc", targets)}
        taken = route(patterns, quotas, 2)

        def fits(amounts):
            for chosen in product((0, 1), repeat=3):
                names = {n for n, c in zip("abc", chosen) if c}
                if sum(a for p, a in zip(patterns, amounts) if set(json.loads(p)) <= names) > sum(quotas[n].target for n in names):
                    return False
            return True

        cost = lambda amounts: sum(max(0, a - size) for a, size in zip(amounts, patterns.values()))
        ways = [w for w in product(*(range(2 * size + 1) for size in patterns.values())) if fits(w)]
        most = max(map(sum, ways))
        assert sum(taken.values()) == most and fits(taken.values())
        assert cost(taken.values()) == min(cost(w) for w in ways if sum(w) == most)


def mixed(docs, mix=Mix()):
    rows = stored(mix_rows(docs, F.array("source"), mix).select("document.doc_id", "document.source", "pattern", "size", "at"), "test")
    plan = plan_mix(rows, mix)
    return plan.quotas, plan.taken(rows).collect()


def test_sources_meet_their_targets(make_documents, odd_documents, no_documents):
    docs = make_documents([(i, "w " * (i % 37)) for i in range(3000)], source="big")
    docs = docs.union(make_documents([(5000 + i, "w " * 9) for i in range(11)], source='sm"äll\x1f'))
    docs = docs.union(make_documents([(6000 + i, "w " * 5) for i in range(50)], source=None)).union(make_documents([(7000, "")], source="empty"))
    for data in (docs, odd_documents):
        quotas, rows = mixed(data)
        taken = defaultdict(int)
        for r in rows:
            assert 0 <= r.taken <= 2 * r.size
            taken[r.source] += r.taken
        assert len(rows) == data.count() and all(abs(taken[s] - q.target) <= 2 for s, q in quotas.items())
        assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixed(data)[1]), key=str)
    assert mixed(no_documents) == ({}, [])


def test_pieces_fill_sequences_without_overlap(odd_documents, make_documents, no_documents):
    sequences = Sequences(lengths=(64, 256, 1024), group_pieces=100)
    texts = [(i, "w " * (i * 7919 % 1500)) for i in range(400)]
    for docs, expected in ((make_documents(texts), texts), (odd_documents, [*ODD_TEXTS, (11, "a source that is missing")])):
        rows = pack_documents(docs, sequences).collect()
        words, filled = Counter(), defaultdict(list)
        for r in rows:
            words[r.doc_id] += r.length
            if r.sequence is not None:
                filled[r.sequence, r.capacity].append((r.offset, r.length))
        truth = Counter()
        for doc_id, text in expected:
            truth[doc_id] += len(words_of(text))
        assert words == truth and {r.doc_id for r in rows} == set(truth)
        assert len({s for s, _ in filled}) == len(filled)
        for (_, capacity), parts in filled.items():
            ends = [0]
            for offset, length in sorted(parts):
                assert offset == ends[-1]
                ends.append(offset + length)
            assert capacity == min(c for c in sequences.lengths if c >= ends[-1])
    assert pack_documents(no_documents).count() == 0


def test_best_fit_prefers_the_least_room():
    places, offsets, capacities = best_fit([700, 600, 400, 300, 20], Sequences(lengths=(100, 1000), fixed_cost=1e6))
    assert places == [0, 1, 1, 0, 2] and offsets == [0, 0, 600, 700, 0] and capacities == [1000, 1000, 100]


def plain_best_fit(lengths, sequences):
    """Capacities of all sequences, trying every open one for every piece."""
    sequences_open, left = [], list(lengths)

    def cost_per_word(capacity):
        words = 0
        for piece in left:
            words += piece if words + piece <= capacity else 0
        return sequences.cost(min(c for c in sequences.lengths if c >= words)) / words

    for piece in lengths:
        fitting = [s for s in sequences_open if s[0] - s[1] >= piece]
        if fitting:
            best = min(fitting, key=lambda s: s[0] - s[1])
        else:
            best = [min((c for c in sorted(sequences.lengths) if c >= piece), key=cost_per_word), 0]
            sequences_open.append(best)
        best[1] += piece
        left.remove(piece)
    return sorted(min(c for c in sequences.lengths if c >= words) for _, words in sequences_open)


def test_lengths_are_chosen_from_what_is_left_to_pack():
    sequences = Sequences()
    total = lambda capacities: sum(map(sequences.cost, capacities))
    opened = {}
    for name, lengths in {
        "short": [256] * 400, "just over half": [2100] * 60, "long": [5000] * 9 + [3000] * 9, "mixed": [i * i % 8191 + 1 for i in range(700)], "few": [40, 30],
    }.items():
        lengths.sort(reverse=True)
        mixed = best_fit(lengths, sequences)
        assert sorted(mixed[2]) == plain_best_fit(lengths, sequences)
        chosen = cheapest_fit(lengths, sequences)[2]
        singles = [best_fit(lengths, sequences, only)[2] for only in sequences.lengths if only >= lengths[0]]
        assert total(chosen) <= min(map(total, [mixed[2], *singles]))
        opened[name] = set(mixed[2])
    assert max(opened["short"]) == 4096 and 8192 in opened["just over half"] and opened["few"] == {512}


def test_pages_survive_the_archives(spark):
    long_page = "<p>é𝒳</p>" * 40_000
    pages = [(1, "http://a/\r\nX: y", long_page), (2, None, long_page), (9, "u", long_page), (-3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "no id"), (6, "", "")]
    pages += [(7, "u", "r" * 2000), (7, "u", "r" * 2000)]
    df = spark.createDataFrame([(*p, "x", "x") for p in pages], "page_id long, url string, html string, digest string, payload string")
    rows = warc.read_archives(warc.archive_pages(df, run_folder(spark, "test"))).collect()
    by_id = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    assert [(by_id[i].record_type, by_id[i].refers_to) for i in (1, 2, 9, -3, 7)] == [("revisit", 9), ("revisit", 9), ("response", None), ("response", None), ("response", None)]
    assert by_id[1].payload_bytes == by_id[9].payload_bytes == len(long_page.encode()) and by_id[1].payload_digest == by_id[9].payload_digest
    assert by_id[5].payload_bytes == 0
    assert warc.read_archives(warc.archive_pages(df.limit(0), run_folder(spark, "test"))).count() == 0


def test_one_stream_becomes_a_member_per_record():
    records = []
    for page_id, payload in ((1, b"one"), (2, b""), (3, b"three\r\n\r\nWARC/1.1\r\n" * 9)):
        header, http = warc.record_headers(page_id, "http://x/", "0" * 40, len(payload), None)
        records.append(header + http + payload + b"\r\n\r\n")
    for source in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        target = io.BytesIO()
        index = warc.normalise_archive(io.BytesIO(source), target)
        data = target.getvalue()
        assert [gzip.decompress(data[e["offset"] : e["offset"] + e["length"]]) for e in index] == records
        assert gzip.decompress(data) == b"".join(records)
    with pytest.raises(EOFError):
        warc.normalise_archive(io.BytesIO(gzip.compress(records[0][:-30])), io.BytesIO())
