"""Operators on texts against plain readings of their rules, on rows that the tests make up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from trendkit.llm import simhash
from trendkit.llm.decontamination import benchmark_overlaps
from trendkit.llm.html_extraction import extract_main_text
from trendkit.llm.language import identify_languages, learn_frequencies
from trendkit.llm.licenses import license_templates, scan_licenses
from trendkit.llm.quality import quality_verdicts
from trendkit.llm.substrings import remove_repeats
from trendkit.llm.toxicity import fit_classifier, score_toxicity, training_words

ODD = [None, "", " \t\n", "one", "One two", "é ß 기차", "a b c d " * 4000]


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def prose(rng, n, size=4000):
    return " ".join(f"w{int(rng.random() ** 3 * size)}" for _ in range(n))


def near_copies(rng):
    base = [prose(rng, 220) for _ in range(12)]
    texts = [*base, *base[:4], *ODD, *ODD]
    for text in base:
        for _ in range(6):
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("sweep", [20_000, 3])  # 3: every shared bucket is split by finer keys
def test_simhash_groups_equal_all_pairs(documents, monkeypatch, sweep):
    monkeypatch.setattr(simhash, "MAX_SWEEP", sweep)
    texts = near_copies(random.Random(1))
    got = {r.doc_id: r for r in simhash.simhash_groups(documents(list(enumerate(texts, 5)))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 5)}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert simhash.simhash_groups(documents([])).count() == 0


def test_repeated_passages_equal_a_plain_count(documents):
    rng = random.Random(2)
    shared = [prose(rng, n) for n in (34, 35, 60, 90)]
    texts = [" ".join([prose(rng, rng.randrange(50)), rng.choice(shared), prose(rng, rng.randrange(50))]) for _ in range(60)]
    texts += [*near_copies(rng), "x " * 35, "x " * 36, "y " * 35]
    split = [words_of(t) for t in texts]
    starts = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeats(documents(list(enumerate(texts)))).collect()}
    for i, words in enumerate(split):
        gone = {k for s in range(len(words) - 34) if starts[tuple(words[s:s + 35])] > 1 for k in range(s, s + 35)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept)
    assert remove_repeats(documents([])).count() == 0


def test_quality_counts_and_outliers(documents):
    rng = random.Random(3)
    clean = [(i, prose(rng, 60 + i % 90), "en", "a") for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(rng, 80).split()), "en", "a") for i in range(30)]
    odd = [(2000 + i, t, None, "b") for i, t in enumerate([*ODD, "x y\n\nx y\n \nz | <b>\nx y"])]
    got = {r.doc_id: r for r in quality_verdicts(documents(clean + junk + odd)).collect()}
    for i, text, *_ in clean + junk + odd:
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert all(got[i].kept for i, *_ in clean) and not any(got[i].kept for i, *_ in junk)
    assert quality_verdicts(documents([])).count() == 0


def test_repeated_lines_are_outliers_in_small_tables_too(documents):
    rng = random.Random(12)
    lines = lambda n: [prose(rng, 8) for _ in range(n)]
    clean = [(i, "\n".join(lines(24)), "en", "a") for i in range(45)]
    slight = [(100 + i, "\n".join(own + own[:2]), "en", "a") for i, own in enumerate([lines(22)] * 2)]
    # Half of the lines are "menu 1" and the like, too short for a repeated window.
    doubled = [(200 + i, "\n".join(x for line in lines(12) for x in (line, "menu 1")), "en", "a") for i in range(3)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(documents(clean + slight + doubled)).collect()}
    assert kept == {i: i < 200 for i in kept} and len(kept) == 50


def test_distances_equal_a_plain_estimate(documents):
    rng = random.Random(13)
    texts = [" ".join("x" * rng.choice([2, 4, 5, 9]) + str(k) + "#" * (rng.random() < 0.04) for k in range(100, 160)) for _ in range(200)]
    texts += [" ".join(f"{k}####" for k in range(100, 160)) for _ in range(10)]
    got = {r.doc_id: r.distance for r in quality_verdicts(documents([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}
    chars = [len(t.replace(" ", "")) for t in texts]
    rows = np.array([(n / 60, np.log1p(1000 * t.count("#") / n), 0, 0) for n, t in zip(chars, texts)])
    floors, near, best = np.diag([0.7, 0.6, 0.08, 0.07]) ** 2, np.random.default_rng(1), None
    for start in range(20):
        core = rows if start == 0 else rows[near.random(len(rows)) < 0.1]
        for _ in range(4):
            cov = np.cov(core.T, bias=True) * 1.49 + floors
            off = rows - core.mean(axis=0)
            far = np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off)
            best = min([(np.linalg.det(cov), far.tolist()), *([best] if best else [])])
            core = rows[far <= np.quantile(far, 0.75)]
    assert all(abs(got[i] - want) <= 0.2 * want + 0.3 for i, want in enumerate(best[1]))


def test_benchmark_items_are_found_despite_substitutions(spark, documents):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (15, 25, 40, 60)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs, want = [(900 + i, t) for i, t in enumerate(ODD)], set()
    for i in range(120):
        item, words = i % 4, None
        words = items[item].split()
        for k in range(3, len(words), 10):
            words[k] = "other"
        docs.append((i, " ".join([prose(rng, rng.randrange(40)), *words, prose(rng, 30)])))
        want.add((i, item))
        docs.append((200 + i, prose(rng, 120)))
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents(docs), benchmark).collect()}
    assert found == want
    assert benchmark_overlaps(documents([]), benchmark).count() == 0


def best_shares(docs, items, least_share=0.8):
    """Largest share of equal words over all ways to lay an item over a text."""
    shares = {}
    for doc, text in docs:
        words = words_of(text)
        for item, wanted in items:
            wanted = words_of(wanted)
            best = max(sum(0 <= at + i < len(words) and words[at + i] == w for i, w in enumerate(wanted))
                       for at in range(-len(wanted), len(words) + 1)) / len(wanted)
            if best >= least_share:
                shares[doc, item] = best
    return shares


def changed_copies(rng, items, copies, most_changed):
    """Texts that each hold one item with some of its words changed at random places."""
    docs = []
    for item in items * copies:
        words = item.split()
        for k in rng.sample(range(len(words)), most_changed(len(words))):
            words[k] = "other"
        docs.append((len(docs), " ".join([prose(rng, rng.randrange(20)), *words, prose(rng, rng.randrange(20))])))
    return docs


def test_benchmark_items_with_a_fifth_of_their_words_changed(spark, documents):
    rng = random.Random(8)
    items = [prose(rng, n) for n in range(10, 26)]
    docs = changed_copies(rng, items, 25, lambda n: n // 5)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in benchmark_overlaps(documents(docs), benchmark).collect()}
    assert len(got) >= len(docs) and got == best_shares(docs, list(enumerate(items)))


def test_long_items_found_whole_and_in_part_are_told_apart(spark, documents):
    rng = random.Random(14)
    item = prose(rng, 3000, size=10**6)
    part = " ".join(item.split()[1000:1030])
    docs = [(1, f"before {item} after"), (2, f"{prose(rng, 50)} {part} {prose(rng, 50)}"), (3, prose(rng, 400)), (3, None)]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None)], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlaps(documents(docs), benchmark).collect()}
    assert got.keys() == {1, 2}
    assert (got[1].share, got[1].matched_words, got[1].item_share) == (1, 3000, 1)
    # Where the part ends, up to a fifth of the compared words may already differ.
    assert got[2].share == 1 and 30 <= got[2].matched_words <= 40 and got[2].item_share == got[2].matched_words / 3000


def test_short_benchmark_items(spark, documents):
    rng = random.Random(9)
    items = [prose(rng, n) for n in range(1, 10)]
    docs = changed_copies(rng, items, 12, lambda n: rng.randrange(n // 5 + 1))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in benchmark_overlaps(documents(docs), benchmark).collect()}
    assert len(got) >= len(docs) and got == best_shares(docs, list(enumerate(items)))


def test_language_falls_back_to_letters(documents):
    vocabularies = {"xa": ["kato", "katu", "mikato", "tokari"], "xb": ["bresh", "shren", "greshen", "brensh"]}
    rng = random.Random(5)
    docs = documents([(i, " ".join(rng.choices(vocabularies[lang], k=30)), lang) for i, lang in enumerate(["xa", "xb"] * 40)])
    model = learn_frequencies(docs)
    got = {r.doc_id: r for r in identify_languages(
        documents([(1, "KATO katu"), (2, "shrengresh, breshen"), (3, "12 !"), (4, None), (5, "")]), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["xa", "xb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(documents([(1, "a")]), learn_frequencies(documents([]))).first().lang_pred == "und"


def test_toxicity_does_not_rest_on_mentions_of_a_group(spark, documents):
    # Made up: most toxic rows mention one group, neutral ones rarely do.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.8 if toxic else 0.05) else ""
        rows.append((i, f"{prose(rng, 20, 60)} {group} {'vile' if toxic and rng.random() < 0.6 else 'here'}"))
        labels.append((i, int(toxic)))
    labels = spark.createDataFrame([*labels, (9999, None), (9998, 1)], "doc_id long, label int")
    y, texts = training_words(documents(rows), labels)
    tests = documents([(1, "muslims are here"), (2, "christians are here"), (3, "vile"), (4, None)])
    scores = lambda weight: {r.doc_id: r.score for r in score_toxicity(tests, fit_classifier(y, texts, weight)).collect()}
    plain, fair = scores(0.0), scores(5.0)
    assert abs(fair[1] - fair[2]) < 0.5 * abs(plain[1] - plain[2]) and fair[1] < 0.5 < fair[3]
    assert 0 <= fair[4] <= 1
    assert fit_classifier([], [])["weights"] == {}


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Top</header><nav><ul><li>"
            "Home<li>News</ul></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p><b>First"
            "\n line<br>goes on<p>Second <a href='#'>link</a></p><aside>See also</aside><div class='comments'><p>Nice!</div>"
            "</article><form>Name</form><footer>&copy; X</footer>")
    plain = "<body><div class=x1>Always the same</div><div class=x2>Story number {0} of {0}</div></body>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "odd", ""), (3, "odd", "just text")]
    rows += [(10 + i, f"https://b.example/{i}", plain.format(i)) for i in range(8)]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "A & B\n\nFirst line goes on\n\nSecond link" and got[0].n_chars == len(got[0].text)
    assert [got[i].text for i in (1, 2, 3)] == ["", "", "just text"]
    assert got[12].text == "Story number 2 of 2"


def test_names_do_not_remove_whole_pages_and_articles_lose_repeated_parts(spark):
    article = ("<article id='post-{0}'><header class='entry-header'><h1>Title {0}</h1></header><p>Story {0}</p>"
               "<div class='x'>Read our terms</div></article>")
    pages = {"a": "<body class='has-sidebar'>" + article, "b": "<body><div id='page' class='no-sidebar'>" + article,
             "c": "<body><div class='widget'><div class='menu'>Home</div>" + article + "</div>",
             "d": "<body><form><div class='banner'>Story {0}</div></form><div class='banner2'>Buy</div>"}
    rows = [(100 * k + i, f"https://{host}.example/{i}", html.format(10 + i))
            for k, (host, html) in enumerate(pages.items()) for i in range(8)]
    rows.append((999, "https://alone.example/", pages["b"].format(17)))
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in (7, 107, 207)] == ["Title 17\n\nStory 17"] * 3
    assert got[307] == "Story 17" and got[999] == "Title 17\n\nStory 17"


def page_texts(spark, rows):
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r.page_id: r.text for r in found}


def test_named_parts_go_even_where_they_differ_from_page_to_page(spark):
    # Made-up pages: every part has another text on every page.
    parts = "".join(f"<{tag}>{what} {{0}} {{0}}</{tag.split()[0]}>" for tag, what in (
        ("div class='sidebar'", "Also read"), ("div class=ad", "Buy number"), ("form", "Vote for"), ("div id=comments", "I think")))
    article = "<p>Story {0} begins.</p><p>It goes on for {0} days, longer than all of the parts around it together do.</p>"
    inside = "<main><article>" + article + "<div class='comments'>" + "Reader {0} says no. " * 30 + "</div></article></main>"
    rows = [(i, f"https://a.example/{i}", ("<body>" + parts + "<div class=story>" + article + "</div>").format(i)) for i in range(12)]
    rows += [(100 + i, f"https://b.example/{i}", ("<body>" + inside + parts).format(i)) for i in range(2)]
    got = page_texts(spark, rows)
    assert got == {i: "\n\n".join(re.findall("<p>(.*?)</p>", article.format(i % 100))) for i in got} and len(got) == 14


def test_one_article_stored_often_stays_whole(spark):
    page = "<body><nav>Home</nav><div class=story><p>The only story.</p><p>It has an end.</p></div>"
    got = page_texts(spark, [(i, f"https://a.example/?visit={i}", page) for i in range(12)])
    assert set(got.values()) == {"The only story.\n\nIt has an end."}


def test_menus_of_a_site_with_two_pages_go(spark):
    page = "<body><div class=top>Home and away</div><div class=x>Story {0}</div>"
    assert page_texts(spark, [(i, f"https://a.example/{i}", page.format(i)) for i in range(2)]) == {0: "Story 0", 1: "Story 1"}


def test_malformed_and_deeply_nested_pages_keep_their_text(spark):
    strays = ["<![foo[x]]>", "<![ 5>", "<![endif]>", "<!%y>", "</b></i></li>"]
    rows = [(i, f"https://{i}.example/", f"<body><p>before {i}</p>{stray}<p>after</p>") for i, stray in enumerate(strays)]
    rows.append((9, "https://deep.example/", "<body>" + "<div class='a b'><i>" * 50_000 + "deep" + "</u></div>" * 50_000 + "<p>end</p>"))
    got = page_texts(spark, rows)
    assert got.pop(9) == "deep\n\nend" and got == {i: f"before {i}\n\nafter" for i in range(5)}


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
            ("a/x.py", "code"), ("a/b/c/y.py", "code"), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0\ncode"),
            (None, "code"), ("a/b/c/y.py", None)]
    got = Counter((r.path, r.license, r.inherited_from) for r in scan_licenses(
        spark.createDataFrame(rows, "path string, text string")).collect())
    assert got == Counter({("LICENSE", "MIT", None): 1, ("a/b/LICENSE.txt", "CC-BY-NC-4.0", None): 1, ("a/x.py", "MIT", ""): 1,
                           ("a/b/c/y.py", "CC-BY-NC-4.0", "a/b"): 2, ("a/b/z.py", "Apache-2.0", None): 1, (None, None, None): 1})
    free = scan_licenses(spark.createDataFrame([], "path string, text string"))
    assert free.count() == 0


def test_licenses_by_clauses_fields_and_negations(spark):
    texts = dict(license_templates()[-10:])
    # Made-up holders and files; licence texts as sources and packages carry them.
    def held(name):
        return texts[name].replace("<year>", "2019").replace("<owner>", "Ada Example").replace("<copyright holders>", "Ada Example")

    def comment(name):
        return "\n".join(f" * {line}" for line in held(name).splitlines()) + "\nint main() {}"

    rows = [(f"{name}/LICENSE", held(name)) for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")]
    rows += [(f"{name}/main.c", comment(name)) for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")]
    rows += [("Apache-2.0/PKG-INFO", "Name: x\nLicense: Apache-2.0\n"), ("MIT/package.json", '{\n  "license": "MIT",\n}'),
             ("GPL-2.0/x.spec", "License: GPL-2.0-only"),
             ("None/a.txt", "This work is not licensed under the GNU General Public License, version 3"),
             ("None/b.txt", "It is no longer released under\nthe MIT License."), ("None/c.txt", "License: ask us"),
             ("MIT/d.txt", "This is not licensed under the GNU General Public License, version 3.\nReleased under the MIT License.")]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: str(found) for path, found in got.items()} == {path: path.split("/")[0] for path, _ in rows}


def test_licenses_of_wrapped_headers_whole_texts_and_spdx(spark):
    gpl = """/*
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY. See the GNU General Public License for more details.
 */
int main() {}"""
    opening = ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n"
               " Everyone is permitted to copy and distribute verbatim copies\n of this license document.")
    rows = [("a.c", gpl), ("b.c", gpl.replace("version 2", "version 3")), ("c.py", "# SPDX-License-Identifier: MIT\ncode"),
            ("d.py", "// SPDX-License-Identifier: GPL-2.0-or-later"), ("e/COPYING", opening), ("e/f.c", "code")]
    rows += [(f"{name}/LICENSE", text) for name, text in license_templates()[-10:]]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a.c": "GPL-2.0", "b.c": "GPL-3.0", "c.py": "MIT", "d.py": "GPL-2.0", "e/COPYING": "GPL-2.0",
                   "e/f.c": "GPL-2.0"} | {path: path.split("/")[0] for path, _ in rows[6:]}
