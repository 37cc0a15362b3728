"""Text operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transitwx.llm import conversations, decontaminate, licences, mixing, near_duplicates, page_language, page_text, quality, repeated_text, secrets
from transitwx.llm.hashing import word_chunks


def test_quality_counts_match_plain_python(spark, corpus, prose):
    texts = [None, "", " \t\n", "one", "a b " * 30, "same line\nsame line\n \nsame line", prose(1, 300), "# x | y &é z", (prose(2, 12) + "\n") * 3]
    docs = corpus(*enumerate(texts), (0, None))
    trusted = spark.createDataFrame([(6,)], "doc_id long")
    got = {r.doc_id: r for r in quality.rate_quality(docs, trusted).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts, inside = Counter(windows), set()
        for k, w in enumerate(windows):
            if counts[w] > 1:
                inside |= set(range(k, k + 8))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_tells_trusted_prose_from_noise(spark, corpus, prose):
    """Half of the good documents are trusted; the other half and the noise are held out."""
    clean = [(i, " ".join(prose(k, 1) for k in range(i * 7 % 40, i * 7 % 40 + 60))) for i in range(80)]
    noise = [(100 + i, " ".join(prose(k, 1).upper() + "!!" for k in range(i, i + 60))) for i in range(8)]
    trusted = spark.createDataFrame([(i,) for i in range(0, 80, 2)], "doc_id long")
    kept = {r.doc_id for r in quality.without_rejected(corpus(*clean, *noise), trusted).collect()}
    assert kept == {i for i, _ in clean}


def test_secrets_are_found_and_blanked_out(corpus):
    # Made-up credentials for this test.
    texts = {
        1: "token = 'abcdefghijkl0' and Password: short then AKIAABCDEFGHIJKLMN.",
        2: "deadbeefdeadbeef0 café token=my_token: abcdefghijklmnop",
        3: None,
        4: "nothing here",
        5: "-----BEGIN RSA PRIVATE KEY-----\nAbC=\n-----END",
        6: "api_key=secret=0123456789abcdef",
    }
    docs = corpus(*texts.items(), (1, texts[1])).withColumn("rule_bits", F.lit(1))
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in got[1].secret_spans] == [("assign", 0, 22), ("access", 49, 67)]
    assert [(s.kind, s.start, s.end) for s in got[2].secret_spans] == [("hex", 0, 17)]
    assert [s.kind for s in got[5].secret_spans] == ["private_key"]
    clean = {r.doc_id: r for r in secrets.without_secrets(docs).collect()}
    assert clean[3].text is None and clean[4].text == texts[4]
    assert clean[1].text == "[SECRET]' and Password: short then [SECRET]."
    assert clean[6].text == "[SECRET]" and clean[6].n_chars == 8
    assert secrets.without_secrets(docs).count() == 7


def test_rules_without_literals_scan_everything():
    assert secrets.mandatory_literals("[0-9a-f]{16,}+") == []
    assert secrets.mandatory_literals("AKIA[A-Z]+") == [{"akia"}]
    assert {"apikey", "api_key", "token"} <= secrets.mandatory_literals(secrets.RULES[0].pattern)[0]


def test_mix_reaches_targets(corpus):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 5 else None) for i in range(2000)]
    docs = corpus(*rows, (5000, None, "s1"), (5001, "", "empty"))
    mixed = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    assert len(mixed) == len(rows) + 2
    taken, targets = Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert all(abs(taken[s] - t) <= 9 for s, t in targets.items())
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "source", "mix.*").collect()
    assert Counter(again) == Counter(mixed)


def test_documents_are_drawn_with_the_odds_that_fill_the_target(corpus):
    # One source takes 1.5 times its words: one copy of each document, and half of the words again.
    sizes = (4, 32, 256, 2048)
    docs = corpus(*[(i, "w " * sizes[i % 4]) for i in range(2400)])
    drawn = Counter()
    for seed in range(4):
        drawn += Counter(r.mix.size for r in mixing.mix_sources(docs, seed).where("mix.copies = 2").collect())
    appeal = {n: n / (n + mixing.HALF_CHANCE_WORDS) for n in sizes}
    level = sum(sizes) / 2 / sum(n * appeal[n] for n in sizes)
    for n in sizes:
        chance = level * appeal[n]
        assert abs(drawn[n] / 2400 - chance) < 4 * (chance * (1 - chance) / 2400) ** 0.5


def test_the_longest_documents_are_certain_when_much_is_drawn(spark):
    # Of 1000 words each in documents of 1, 64 and 4096 words, 2500 are wanted: the long ones are drawn for certain.
    lengths = spark.createDataFrame([("s", 2500.0, d, 1000) for d in (0, 6, 12)] + [("none", 0.0, 0, 0)], "source string, rest double, doublings int, words long")
    [row] = mixing.draw_levels(lengths).collect()
    chances = [min(1, row.level * 2**d / (2**d + mixing.HALF_CHANCE_WORDS)) for d in (0, 6, 12)]
    assert chances[1:] == [1, 1] and sum(chances) == pytest.approx(2.5)


def test_control_strings_survive_a_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\s>", "<\\\\|x", "[\\/INST]", "<<SYS>><s>", None, "", "a\n\nb", "\\"]
    rows = [(7, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(None, 0, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.conversation_digests(frame).collect()}
    listed = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:-1])
    trained = "".join(r[3] or "" for r in rows[:-1] if r[2] == "assistant")
    assert got[7].turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert (got[7].loss_chars, got[7].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert got[None].n_turns == 1


def test_best_branch_of_a_reply_tree(spark):
    # tree "t": 1 -> 2 -> 4 and 1 -> 3 -> 5 -> 6; the second branch has the better mean score.
    rows = [("t", 1, None, 0.0), ("t", 2, 1, 1.0), ("t", 4, 2, 0.0), ("t", 3, 1, 2.0), ("t", 5, 3, 2.0), ("t", 6, 5, 1.0), ("u", 1, None, None), ("u", 9, 8, 5.0)]
    frame = spark.createDataFrame(rows, "tree string, node long, parent long, score double")
    got = sorted((r.tree, r.depth, r.node) for r in conversations.best_branches(frame).collect())
    assert got == [("t", 1, 1), ("t", 2, 3), ("t", 3, 5), ("t", 4, 6), ("u", 1, 1)]


def test_trees_of_unequal_depth_and_loops(spark):
    chain = [("deep", i, i - 1 if i > 1 else None, 1.0) for i in range(1, 38)]
    rows = [*chain, ("flat", 1, None, 0.0), ("loop", 1, None, 0.0), ("loop", 2, 3, 9.0), ("loop", 3, 2, 9.0)]
    frame = spark.createDataFrame(rows, "tree string, node long, parent long, score double")
    got = sorted((r.tree, r.depth, r.node) for r in conversations.best_branches(frame).collect())
    assert got == [*[("deep", i, i) for i in range(1, 38)], ("flat", 1, 1), ("loop", 1, 1)]


def test_near_copies_share_a_group(corpus, prose):
    text = prose(3, 200)
    words = text.split()
    near = " ".join(words[:50] + ["changed"] + words[51:])
    far = " ".join(w if i % 9 else "changed" for i, w in enumerate(words))
    rows = [(5, text), (2, text.upper()), (9, near), (4, far), (6, prose(4, 200)), (7, "a b"), (8, "A, b!"), (10, ""), (11, None), (5, text)]
    got = near_duplicates.near_duplicates(corpus(*rows)).collect()
    assert {(r.doc_id, r.group_id, r.group_size) for r in got} == {
        (5, 2, 4), (2, 2, 4), (9, 2, 4), (4, 4, 1), (6, 6, 1), (7, 7, 2), (8, 7, 2), (10, 10, 1), (11, 11, 1)
    }
    left = near_duplicates.without_near_copies(corpus(*rows)).collect()
    assert sorted(r.doc_id for r in left) == [2, 4, 6, 7, 10, 11]


@pytest.mark.parametrize("block", [3, 400])
def test_groups_of_near_copies_equal_brute_force(corpus, prose, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = []
    for family in range(6):
        # Each text changes a few words of the one before, so that the ends of a chain are far apart.
        words = prose(family, 150).split()
        for step in range(12):
            texts.append(" ".join(words))
            for k in range(1 + family):
                words[(step * 37 + k * 29) % 150] = f"new{step}x{k}"
    shared = prose(50, 90)
    texts += [f"{shared} {prose(100 + i, 20 + 3 * i)}" for i in range(20)] + [prose(200 + i, 60) for i in range(10)]

    def bag(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(corpus(*enumerate(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == group
    assert 20 < len(set(group)) < len(texts) - 20


def test_exact_copies_without_words_share_a_group(corpus, prose):
    rows = [(3, "*** --- ***"), (1, "*** --- ***"), (2, "--- *** ---"), (4, ""), (5, ""), (6, None), (7, prose(1, 30))]
    got = {r.doc_id: (r.group_id, r.group_size) for r in near_duplicates.near_duplicates(corpus(*rows)).collect()}
    assert got == {3: (1, 2), 1: (1, 2), 2: (2, 1), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1)}
    assert sorted(r.doc_id for r in near_duplicates.without_near_copies(corpus(*rows)).collect()) == [1, 2, 4, 5, 6, 7]


def test_repeated_strings_are_cut(corpus, prose):
    a, b, c = prose(5, 150), prose(6, 150), prose(7, 90)
    rows = [(1, a), (2, b + c[:450] + a[:10]), (3, "é" * 500 + c[:450]), (4, a[100:600] + b[300:699]), (5, "x" * 399), (6, "x" * 399), (7, None), (8, b[1:401])]
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k : k + 400] for d in data.values() for k in range(len(d) - 399))
    for r in repeated_text.without_repeats(corpus(*rows)).collect():
        d = data[r.doc_id]
        gone = {j for k in range(len(d) - 399) if seen[d[k : k + 400]] > 1 for j in range(k, k + 400)}
        assert bytes(r.kept) == bytes(x for j, x in enumerate(d) if j not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(d), len(gone), sum(j - 1 not in gone for j in gone))


def test_benchmark_passages_are_found(spark, corpus, prose):
    items = spark.createDataFrame([(i, prose(20 + i, 15 + 9 * i)) for i in range(5)] + [(9, None), (10, ""), (11, "too short")], "item_id long, text string")
    held = {r.item_id: r.text for r in items.collect()}
    rows = [(i, f"{prose(40 + i, 70)} {held[i].upper()}, {prose(50 + i, 33)}") for i in range(5)]
    rows += [(6, held[4]), (7, " ".join(held[4].split()[:25])), (8, None), (9, ""), (10, "too short")]
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(corpus(*rows), items).collect()}
    assert got == {(i, i) for i in range(5)} | {(6, 4), (10, 11)}
    assert {r.doc_id for r in decontaminate.without_leaks(corpus(*rows), items).collect()} == {7, 8, 9}


def test_similarity_to_an_item_does_not_depend_on_the_others_in_its_block(spark, corpus, prose, monkeypatch):
    """Items share a beginning, and the documents miss a part of it."""
    shared = prose(1, 40)
    items = spark.createDataFrame([(i, f"{shared} {prose(20 + i, 40)}") for i in range(6)] + [(9, prose(9, 50))], "item_id long, text string")
    docs = corpus(*((r.item_id, " ".join(r.text.split()[4:])) for r in items.collect()))

    def found():
        return {(r.doc_id, r.item_id): round(r.similarity, 9) for r in decontaminate.find_leaks(docs, items).collect()}

    whole = found()
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", 2)
    assert whole.keys() == {(i, i) for i in [*range(6), 9]} and found() == whole


def test_windows_reach_the_end_of_the_last_text(prose):
    item = prose(1, 45)
    index = decontaminate.ItemIndex([(7, item)], decontaminate.Spread(1, np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    for before in range(100, 110):
        [words] = word_chunks(pa.array([f"{prose(2, before)} {item}"]))
        assert before in index.candidates(words.hashes)[1]


def test_licence_notices_are_found(corpus, prose):
    rows = [(i, f"{prose(i, 40 + i)}\n{t}\n{prose(9 + i, 5)}") for i, t in enumerate(licences.TEMPLATES.values())]
    got = {r.doc_id: r.licences for r in licences.find_licences(corpus(*rows, (20, None), (21, "license"), (22, prose(1, 99)))).collect()}
    assert got == {**{i: [n] for i, n in enumerate(licences.TEMPLATES)}, 20: [], 21: [], 22: []}


def test_main_text_of_a_page():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies, a lot.</div><article><h1>Head</h1><p>First &amp; <b>best</b>\n line, long enough.<br>Next"
        "<p>Second, also a long enough sentence.</p><script>var a='<p>no</p>'</script><p>End.</p></article>"
        "<section id=comments><p>Reader: I disagree, strongly, with all of it.</p></section><aside>More</aside><footer>&copy; Me</footer>"
    )
    assert page_text.main_text(page) == "Head\n\nFirst & best line, long enough. Next\n\nSecond, also a long enough sentence.\n\nEnd."
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p></p>") == ""


def test_licences_are_named_in_many_ways(corpus, prose):
    # Notices as projects word them, and made-up sentences that only talk about licenses.
    cases = [
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("Released under the MIT License.", ["MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under the MIT License", ["MIT"]),
        ("This project is MIT licensed.", ["MIT"]),
        ("License: MIT", ["MIT"]),
        ("## License\n\nMIT", ["MIT"]),
        ("MIT License\n\nCopyright (c) 2020 X", ["MIT"]),
        (" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n", ["GPL-3.0"]),
        ("# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1"]),
        ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License. You may modify it under the terms of the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this", ["MPL-2.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR BSD-3-Clause) */", ["BSD-3-Clause", "GPL-2.0"]),
        ("SPDX-License-Identifier: MulanPSL-2.0\nfoo", ["MulanPSL-2.0"]),
        ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("dual-licensed under the MIT and Apache 2.0 licenses", ["Apache-2.0", "MIT"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", ["CC-BY-NC-SA-4.0"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike License 4.0; additional terms", ["CC-BY-SA-4.0"]),
        ("see https://creativecommons.org/licenses/by-nd/3.0/", ["CC-BY-ND-3.0"]),
        ("Photo: Ann, CC BY-SA 2.0", ["CC-BY-SA-2.0"]),
        ("released under CC0 1.0", ["CC0-1.0"]),
        ("Use of this source code is governed by a BSD-style license that can be found", ["BSD"]),
        ("distributed under the 3-clause BSD license", ["BSD-3-Clause"]),
        ("Released under the ISC license", ["ISC"]),
        ("under the terms of version 2 of the GNU General Public License. You may use it under the terms of version 2 of the GNU General Public License", ["GPL-2.0"]),
        ("Distributed under the GPLv3.", ["GPL-3.0"]),
        ("Distributed under the GPL", ["GPL"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n", ["GPL-3.0"]),
        ("Apache License\nVersion 2.0, January 2004", ["Apache-2.0"]),
        ("The MIT License is short. Many like the GNU General Public License less.", []),
        ("Der Hund geht mit dem license Hut", []),
        ("license", []),
        ("You need a driving licence to use a car under the bridge by MIT.", []),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("licensed under the SIL Open Font License, Version 1.1", ["OFL-1.1"]),
        ("released under the Eclipse Public License 2.0", ["EPL-2.0"]),
    ]
    docs = corpus(*((i, f"{prose(i, 30)}.\n\n{text}\n\n{prose(50 + i, 30)}") for i, (text, _) in enumerate(cases)))
    got = {r.doc_id: r.licences for r in licences.find_licences(docs).collect()}
    assert {text: got[i] for i, (text, _) in enumerate(cases)} == dict(cases)


def test_reworded_licence_terms_are_found(corpus, prose):
    terms = (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    )
    [row] = licences.find_licences(corpus((1, f"{prose(1, 200)}\n{terms}\n{prose(2, 200)}"))).collect()
    assert row.licences == ["ISC (terms)"]


@pytest.mark.parametrize(
    "page",
    [
        "<nav>Home</nav><article>{head}<div class=body>{body}</div></article><footer>Me</footer>",
        "<nav>Home</nav><main><header>{head}</header><article><div>{body}</div></article></main><footer>Me</footer>",
        "<nav>Home</nav><div id=page>{head}<div class=share>Share</div><div class=body>{body}</div></div><div>Log in</div><footer>Me</footer>",
        "<nav>Home</nav>{head}<div class=body>{body}</div><footer>Me</footer>",
    ],
)
def test_headline_and_lead_outside_the_body_element_stay(page):
    body = [f"Paragraph {i} " + "goes on, and on. " * 18 + "End." for i in range(60)]
    html = page.format(head="<h1>Headline</h1><p>A short lead, in one sentence.</p>", body="".join(f"<p>{p}</p>" for p in body))
    assert page_text.main_text(f"<html><body>{html}</body></html>").split("\n\n") == ["Headline", "A short lead, in one sentence.", *body]


def test_unmarked_text_around_an_article_with_its_own_heading_is_left_out():
    page = "<body><div><h1>Site</h1>Log in</div><nav>Home</nav><article><h2>Head</h2><div><p>One sentence, and another.</p></div></article></body>"
    assert page_text.main_text(page) == "Head\n\nOne sentence, and another."


def test_languages_from_text_and_other_evidence(spark):
    words = {"en": "the quick brown fox and the lazy dog went there", "de": "der schnelle braune fuchs und der faule hund ging dahin"}
    docs = spark.createDataFrame([(i, words[k], k) for i, k in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    rows = [(i, f"https://{k}.example.org/{k}/{i}", f"<html lang={k}><p>{words[k]}</p>") for i, k in enumerate(["en", "de"] * 10)]
    rows += [(90, "https://de.example.org/de/x", "<html lang=de>"), (91, None, None)]
    got = {r.page_id: r.lang for r in page_language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert all(got[i] == k for i, k in enumerate(["en", "de"] * 10)) and got[90] == "de" and 91 in got


def test_rare_languages_are_told_apart_too(spark, prose):
    """Made-up languages, each with words of its own; the last ones have the shortest texts."""
    texts = {f"l{i:03}": prose(i, 260 - i) for i in range(203)}
    docs = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    asked = ["l000", "l100", "l199", "l200", "l201", "l202"]
    pages = spark.createDataFrame([(int(k[1:]), f"https://{k}.example.org/", f"<p>{texts[k]}</p>") for k in asked], "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in page_language.identify_languages(pages, docs).collect()}
    assert got == {int(k[1:]): k for k in asked}


def test_empty_tables(spark, corpus):
    none = corpus((1, "x")).where("false")
    ids = spark.createDataFrame([], "doc_id long")
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (
        quality.rate_quality(none, ids), near_duplicates.without_near_copies(none), repeated_text.without_repeats(none),
        decontaminate.without_leaks(none, items), secrets.without_secrets(none), mixing.mix_sources(none), licences.find_licences(none),
    ):
        assert frame.count() == 0
