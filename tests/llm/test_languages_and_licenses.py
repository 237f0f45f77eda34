import numpy as np
from pyspark.sql import functions as F

from eventide.llm import language_id
from eventide.llm.language_id import UNKNOWN, held_out, identify_languages, identify_languages_job, score_texts, train
from eventide.llm.license_scan import WORDS, Scan, TemplateIndex, align, scan_licenses, scan_text
from eventide.llm.license_texts import TEMPLATES
from eventide.llm.texts import documents
from tests.llm.conftest import ODD_TEXTS


def test_accuracy_on_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    truth = documents(spark, tables).select("doc_id", "lang")
    found = identify_languages_job(spark, tables).filter("held_out").join(truth, "doc_id").filter("lang is not null")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.97


def test_training_ignores_held_out_and_unlabelled_rows(make_documents):
    docs = make_documents([(i, "alpha beta gamma") for i in range(40)], lang="aa").union(make_documents([(50, "zzz")], lang=None))
    model = train(docs.filter(~held_out(F.col("doc_id"))), docs_per_language=5)
    assert model.languages == ["aa"]


def test_odd_texts_and_models(odd_documents, no_documents):
    model = train(odd_documents)
    rows = identify_languages(odd_documents, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    without_letters = {3, 4, 5, 8}
    assert all((r.lang_pred == UNKNOWN) == (r.doc_id in without_letters) for r in rows if r.doc_id is not None)
    assert all(0 <= r.score <= 1 for r in rows)
    assert identify_languages(no_documents, train(no_documents)).count() == 0
    assert {r.lang_pred for r in identify_languages(odd_documents, train(no_documents)).collect()} == {UNKNOWN}


def one_by_one(text, table):
    """Log-likelihoods summed over one n-gram after the other."""
    characters, total = [ord(c) for c in f" {text.lower()} "], 0
    for at in range(len(characters)):
        value = 0
        for n in range(4):
            following = characters[at + n] if at + n < len(characters) else 0
            value = (value * 0x9E3779B1 + following) % 2**32 if n else following
            mixed = value * 0x85EBCA6B % 2**32
            total = total + table[(mixed ^ mixed >> 15) % (1 << 15)].astype(float)
    return total


def test_scores_equal_adding_up_every_ngram(monkeypatch):
    """Also where a text is cut into pieces and a batch into several products."""
    rng = np.random.default_rng(1)
    table = np.log(rng.dirichlet(np.ones(1 << 15), 3).T).astype(np.float32)
    texts = ["some text with a few n-grams", None, "", "12 +", "Straße İstanbul 漢字 𝒳 " * 9, "a", "x" * 64 + "yz" * 40]
    for name, size in (("CHUNK", 1 << 19), ("CHUNK", 16), ("PRODUCTS", 50)):
        monkeypatch.setattr(language_id, name, size)
        for text, (found, score) in zip(texts, score_texts(["a", "b", "c"], table, texts)):
            if not any(map(str.isalpha, text or "")):
                assert (found, score) == (UNKNOWN, 0.0)
                continue
            total = one_by_one(text, table)
            relative = np.exp((total - total.max()) / 4)
            assert found == "abc"[int(total.argmax())] and abs(score - relative.max() / relative.sum()) < 1e-6


def test_notices_with_changed_words(make_documents):
    apache = " ".join(TEMPLATES["Apache-2.0 header"].split())
    edited = apache.replace("You may obtain a copy", "You can get one copy").replace("express or implied", "implied")
    texts = [
        (1, "Some İ text.\nReleased under the MIT License.\nMore text. released UNDER the mit license"),
        (2, f"# {edited} import os"),
        (3, "Licensed under the stars. Released in May. The license of a driver."),
        (4, None),
        (5, ""),
        (6, "Licensed under CC BY-NC 4.0. " * 500),
    ]
    rows = scan_licenses(make_documents(texts)).collect()
    got = {(r.doc_id, r.license, dict(texts)[r.doc_id][r.start : r.end].lower()) for r in rows if r.doc_id == 1}
    assert got == {(1, "MIT", "released under the mit license")}
    assert [(r.license, r.coverage > 0.9) for r in rows if r.doc_id == 2] == [("Apache-2.0 header", True)]
    assert sum(r.doc_id == 6 and r.license == "CC-BY-NC-4.0" for r in rows) == 500
    assert not [r for r in rows if r.doc_id in (3, 4, 5)]


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_alignment_finds_the_longest_common_sequence():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (list(map(str, rng.integers(0, 4, rng.integers(1, 12)))) for _ in range(2))
        matched, start, end = align(a, b, 0, 12)
        assert matched == longest_common(a, b)
        assert not matched or longest_common(a, b[start:end]) == matched


def test_every_template_is_found_anywhere():
    scan = Scan()
    index = TemplateIndex(TEMPLATES, scan)
    for name, text in TEMPLATES.items():
        found = scan_text(f"{'x y ' * 50} {text} {'z ' * 30}", index, scan)
        assert [(m[0], m[4]) for m in found] == [(name, 1.0)]


def test_notices_next_to_each_other():
    scan = Scan()
    index = TemplateIndex(TEMPLATES, scan)
    for first in TEMPLATES:
        for second in TEMPLATES:
            text = f"{TEMPLATES[first]}\n{TEMPLATES[second]}"
            found = [(m[0], WORDS.findall(text[m[1] : m[2]])) for m in scan_text(text, index, scan)]
            assert found == [(name, WORDS.findall(TEMPLATES[name])) for name in (first, second)]


def test_changed_notices_next_to_each_other():
    scan = Scan()
    index = TemplateIndex(TEMPLATES, scan)
    for text, names in (
        ("Released under the MIT License. Issued under the MIT License.", ["MIT", "MIT"]),
        ("Licensed under CC BY 4.0. Used under CC BY-SA 4.0.", ["CC-BY-4.0", "CC-BY-SA-4.0"]),
    ):
        assert [m[0] for m in scan_text(text, index, scan)] == names


def test_gnu_mozilla_and_bsd_notices():
    scan = Scan()
    index = TemplateIndex(TEMPLATES, scan)
    gnu = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution."""
    third = "* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    for text, name in (
        ("This file " + gnu.format("General Public License", "2"), "GPL-2.0 header"),
        ("This file " + gnu.format("General Public License", "3"), "GPL-3.0 header"),
        ("This file " + gnu.format("Lesser General Public License", "2.1"), "LGPL-2.1 header"),
        ("This file " + gnu.format("Affero General Public License", "3"), "AGPL-3.0 header"),
        ("It is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", "MPL-2.0 header"),
        (f"{bsd} THIS SOFTWARE IS PROVIDED", "BSD-2-Clause text"),
        (f"{bsd} {third} THIS SOFTWARE IS PROVIDED", "BSD-3-Clause text"),
    ):
        assert [m[0] for m in scan_text(text, index, scan)] == [name]


def test_the_word_that_tells_licenses_apart_decides():
    scan = Scan()
    index = TemplateIndex(TEMPLATES, scan)
    for text, names in (
        ("Released under the ISC License.", ["ISC"]),
        ("Licensed under CC BY 3.0.", ["CC-BY-3.0"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
        ("This work is licensed under the GNU General Public License, version 1.", ["GPL-1.0"]),
        ("This work is licensed under the GNU General Public License, version 4.", []),
        ("Released under the XYZ License.", []),
        ("Licensed under CC BY 9.0.", []),
    ):
        assert [m[0] for m in scan_text(text, index, scan)] == names


def test_fingerprints_miss_no_notice_that_trying_every_place_finds(monkeypatch):
    """Made-up texts of notices with a word changed, left out or put in near an end."""
    scan = Scan()
    index = TemplateIndex(TEMPLATES, scan)
    rng = np.random.default_rng(4)
    names = [name for name, text in TEMPLATES.items() if len(WORDS.findall(text)) >= 6]
    texts = []
    for _ in range(25):
        parts = []
        for name in rng.choice(names, 2):
            words = TEMPLATES[name].split()
            change = int(rng.integers(4))
            words = {0: words, 1: ["Now", *words[1:]], 2: words[1:], 3: [words[0], "now", *words[1:]]}[change]
            parts += [*rng.choice(["some", "plain", "words", "under", "license"], rng.integers(0, 9)), *words]
        texts.append(" ".join(parts))
    found = [scan_text(text, index, scan) for text in texts]
    assert sum(map(len, found)) > 35
    everywhere = lambda words, index, scan: {name: set(range(-scan.band, len(words))) for name in index.words}
    monkeypatch.setattr("eventide.llm.license_scan.candidate_places", everywhere)
    assert [scan_text(text, index, scan) for text in texts] == found


def test_licenses_of_odd_rows(odd_documents, no_documents, make_documents):
    assert scan_licenses(no_documents).count() == 0
    assert scan_licenses(odd_documents).count() == 0
    texts = [(1, "word " * 200_000 + "Released under the MIT License."), (2, "Licensed under CC BY 4.0."), (2, "Licensed under CC BY 4.0."), (None, "Licensed under CC BY 4.0.")]
    found = sorted((str(r.doc_id), r.license, r.start) for r in scan_licenses(make_documents(texts)).collect())
    assert found == [("1", "MIT", 1_000_000), ("2", "CC-BY-4.0", 0), ("2", "CC-BY-4.0", 0), ("None", "CC-BY-4.0", 0)]
