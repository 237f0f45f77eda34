import hashlib
import re
from collections import Counter, defaultdict

from eventide.llm.exact_copies import exact_copies, mark_possible_repeats
from eventide.llm.host_rules import Rules, host_verdicts, judge_documents, text_measures
from tests.llm.conftest import ODD_TEXTS, words_of


def test_one_of_equal_texts_is_kept(odd_documents):
    got = exact_copies(odd_documents).collect()
    groups = defaultdict(list)
    for doc_id, text in [*ODD_TEXTS, (11, "a source that is missing")]:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    assert Counter((r.text_sha256, r.doc_id) for r in got) == Counter((sha, i) for sha, ids in groups.items() for i in ids)
    for row in got:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(dict.fromkeys(groups, 1))
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_no_documents(no_documents):
    assert exact_copies(no_documents).count() == 0
    assert judge_documents(no_documents).count() == 0


def test_a_filter_of_any_size_misses_no_repeat(spark):
    rows = spark.range(20_000).selectExpr("id % 15000 as v")
    for bits in (1, 16):
        marked = mark_possible_repeats(rows, "v", bits_per_row=bits)
        assert marked.filter("v < 5000 and not repeated").count() == 0
    assert marked.filter("v >= 5000 and repeated").count() < 1500


def measures(text):
    """The measures of a text, one window and one line at a time."""
    words = words_of(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    seen, duplicates = set(), 0
    for line in (text or "").split("\n"):
        if words_of(line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated)


def test_measures_of_odd_texts(odd_documents, make_documents):
    more = [(20, "a b c\na b c\nx\nx\nx\n \n \n"), (21, "a b a b a b a"), (22, "p q r s p q r t q r s"), (23, "<b># 5% & |*$>")]
    for docs, texts in ((odd_documents, [*ODD_TEXTS, (11, "a source that is missing")]), (make_documents(more), more)):
        got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judge_documents(docs).collect())
        assert got == Counter((i, *measures(text)) for i, text in texts)


def test_documents_go_with_a_host_that_mostly_fails(make_documents):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    docs = make_documents([(i, good) for i in range(1000, 1200)], source="fine")
    docs = docs.union(make_documents([(100 + i, good if i < 4 else bad) for i in range(60)], source="poor"))
    docs = docs.union(make_documents([(200, good), (201, bad)], source="small"))
    docs = docs.union(make_documents([(300, good), (301, bad)], source=None))
    kept = {r.doc_id for r in judge_documents(docs, Rules()).filter("kept").collect()}
    assert kept == {*range(1000, 1200), 200, 300}


def test_a_host_goes_by_any_rule_that_it_mostly_fails(make_documents):
    words = [f"word{i}" for i in range(60)]
    styles = {
        "fine": " ".join(words),
        "scattered": " ".join(chr(0x400 + i) for i in range(60)),
        "symbols": " ".join(f"<{w}>" for w in words),
        "repeated_lines": "\nmore\n".join(words),
        "unspaced": " ".join("漢字仮名交じり文" * 3 + str(i) for i in range(60)),
    }
    docs = make_documents([(0, styles["fine"])], source="first")
    for n, (host, text) in enumerate(styles.items(), start=1):
        docs = docs.union(make_documents([(1000 * n + i, styles["fine"] if i < 10 else text) for i in range(60)], source=host))
    got = judge_documents(docs).collect()
    assert not any(r.base_failed for r in got)
    assert {r.host for r in got if r.kept} == {"first", "fine", "unspaced"}
    for row in got:
        assert row.kept or max(row.failure_rates.asDict(), key=row.failure_rates.asDict().get) == row.host


def test_rates_are_shrunk_towards_those_of_all_hosts(make_documents):
    """Equal to the beta prior worked out host by host."""
    texts = ["too short", " ".join(f"w{i}" for i in range(60))]
    failing = {"a": (30, 40), "b": (5, 50), "c": (0, 30), "d": (1, 1)}
    docs = None
    for host, (bad, n) in failing.items():
        rows = make_documents([(i, texts[i >= bad]) for i in range(n)], source=host)
        docs = rows if docs is None else docs.union(rows)
    total = sum(n for _, n in failing.values())
    mean = sum(bad for bad, _ in failing.values()) / total
    spread = sum(n * (bad / n - mean) ** 2 for bad, n in failing.values()) / total
    strength = mean * (1 - mean) / (spread - mean * (1 - mean) * len(failing) / total) - 1
    strength = min(max(strength, 1), 1000)
    for row in host_verdicts(text_measures(docs), Rules()).collect():
        bad, n = failing[row.host]
        assert abs(row.failure_rates.short - (bad + mean * strength) / (n + strength)) < 1e-9
        assert row.failure_rates.repetitive == 0
