"""Quality scores, decontamination, addresses, mixing and licences."""

import zlib

import numpy as np

from tests.llm import plain
from tickerlake.llm.boosting import fit
from tickerlake.llm.decontamination import Items, contaminated
from tickerlake.llm.licenses import license_scan
from tickerlake.llm.mixing import apportion, mix_sources
from tickerlake.llm.quality import fit_quality, quality_scores
from tickerlake.llm.queries import URL_RULES, run_quality_scores, run_source_mix, run_url_verdicts
from tickerlake.llm.url_filter import best_threshold, url_verdicts
from tickerlake.sources.tables import read_table


def test_quality_of_held_out_documents(spark, sf01):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf01, "labels").collect()}
    got = run_quality_scores(spark, sf01).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    own = [(labels[r.doc_id], r.score, r.predicted) for r in got if r.held_out and r.doc_id in labels]
    good, bad = [s for q, s, _ in own if q == 1], [s for q, s, _ in own if q == 0]
    ahead = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert ahead > 0.95, ahead
    assert np.mean([p == q for q, _, p in own]) > 0.95


def test_quality_without_labels_and_with_odd_rows(spark, odd):
    docs, labels = read_table(spark, odd, "documents"), read_table(spark, odd, "labels")
    scores = quality_scores(docs, fit_quality(docs, labels), ["doc_id"])
    assert scores.where("score between 0 and 1").count() == docs.count()
    alone = quality_scores(docs, fit_quality(docs, labels.limit(0)), ["doc_id"])
    assert {r.score for r in alone.collect()} == {0.5}
    assert quality_scores(docs.limit(0), fit_quality(docs.limit(0), labels), ["doc_id"]).count() == 0


def test_trees_learn_a_pattern_no_single_feature_shows():
    x = np.random.RandomState(0).uniform(-1, 1, (3000, 4))
    y = (x[:, 0] * x[:, 2] + 0.1 * x[:, 1] > 0).astype(float)
    assert ((fit(x[:2000], y[:2000]).score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93


def test_items_are_found_wherever_they_stand(spark):
    item = " ".join(f"word{i}" for i in range(30))
    other = " ".join(f"prose{i}" for i in range(90))
    changed = item.replace("word29", "new")
    docs = [(1, f"{other} {item.upper().replace(' ', '!! ')} {other}"), (2, item), (3, f"{other} {changed}"), (4, other), (5, " ".join(item.split()[:20])), (6, None), (7, ""), (8, " ".join(item.split()[3:])), (9, f"{other} " * 3000 + item), (10, "word1 word2 word3 word4 word5 word6"), (None, item)]
    docs = spark.createDataFrame([(i, t, None) for i, t in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(5, item), (6, "far too short"), (7, None), (None, item), (8, other[:200])], "item_id long, text string")
    got = {r.doc_id: [m.item_id for m in r.matches] for r in contaminated(docs, items, ["doc_id"]).collect()}
    assert got == {1: [5, 8], 2: [5], 3: [5, 8], 4: [8], 5: [], 6: [], 7: [], 8: [5], 9: [5, 8], 10: [], None: [5]}
    assert all(r.matches == [] for r in contaminated(docs, items.limit(0), ["doc_id"]).collect())


def test_windows_are_fingerprinted_in_steps(monkeypatch):
    item = " ".join(f"word{i}" for i in range(30)).encode()
    items, text = Items([(5, item)], 5, 0.8), b" ".join([item] * 40)
    whole = items.matches(text, 5)
    monkeypatch.setattr("tickerlake.llm.decontamination.WINDOW_SHINGLES", 64)
    assert items.matches(text, 5) == whole == {5: 1.0}


def test_a_large_benchmark_takes_several_passes(spark, monkeypatch):
    texts = [" ".join(f"w{k}x{i}" for i in range(12)) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate([" ".join(texts), texts[3], "none"])), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    monkeypatch.setattr("tickerlake.llm.decontamination.PASS_WORDS", 20)
    got = {r.doc_id: [m.item_id for m in r.matches] for r in contaminated(docs, items, ["doc_id"]).collect()}
    assert got == {0: [0, 1, 2, 3, 4], 1: [3], 2: []}


def verdict_by_rule(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest[: min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host) :]
    path, host = path[: min([path.index(c) for c in "?#" if c in path], default=len(path))], host.translate(plain.LOWER)
    fits = [r for r in URL_RULES for h, p in [r.split("/", 1)] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


def test_addresses_follow_rules_and_the_model(spark, sf001, odd):
    for data in (sf001, odd):
        urls = sorted((str(r.page_id), *verdict_by_rule(r.url)) for r in read_table(spark, data, "pages").collect())
        got = run_url_verdicts(spark, data).collect()
        assert sorted((str(r.page_id), r.host, r.path, r.rule) for r in got) == urls or sorted(map(str, urls)) == sorted(str((str(r.page_id), r.host, r.path, r.rule)) for r in got)
        assert all(r.verdict == URL_RULES[r.rule] if r.rule else r.verdict in ("allow", "block") for r in got)


def test_the_model_tells_addresses_apart_that_no_rule_decides(spark):
    names = ["garden", "kitchen", "history", "science"], ["casino", "jackpot", "poker", "betting"]
    rules = {"good.test/": "allow", "bad.test/": "block"}
    urls = [f"http://{n}{i}.{'good' if k == 0 else 'bad'}.test/{n}/{i}" for k in (0, 1) for n in names[k] for i in range(60)]
    new = [f"https://{n}.other.org/{n}" for k in (0, 1) for n in names[k]] + [None, "no address", "HTTP://Sub.GOOD.test?x", "x://good.test/a#b"]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls + new)], "page_id long, url string, verdict string")
    got = {r.page_id - len(urls): r for r in url_verdicts(pages, rules).collect()}
    assert [got[i].verdict for i in range(12)] == ["allow"] * 4 + ["block"] * 6 + ["allow", "allow"]
    assert (got[10].host, got[10].path, got[10].rule, got[11].path) == ("sub.good.test", "", None, "/a")
    assert url_verdicts(pages.limit(0), rules).count() == 0
    assert best_threshold([(-5, 0, 4), (3, 4, 0)]) == -0.01


def test_words_that_differ_only_in_long_contexts_are_told_apart(spark):
    # All runs of four characters are as frequent in allowed as in blocked words.
    good, bad = ["redgardmnopstone", "bluhotelmnopriver"], ["redgardmnopriver", "bluhotelmnopstone"]
    urls = [f"http://{k}.test/{word}/{i}" for k, words in (("good", good), ("bad", bad)) for word in words for i in range(60)]
    pages = spark.createDataFrame(list(enumerate([*urls, *[f"http://other.org/{word}" for word in good + bad]])), "page_id long, url string")
    got = {r.page_id - len(urls): r.score for r in url_verdicts(pages, {"good.test/": "allow", "bad.test/": "block"}).collect()}
    assert min(got[0], got[1]) > max(got[2], got[3]) + 0.1, [got[i] for i in range(4)]


def test_blocks_go_to_the_highest_quotients(spark):
    random = np.random.RandomState(5)
    for n, blocks in ((1, 7), (4, 0), (6, 1), (9, 50), (30, 1000)):
        weights = [float(w) for w in random.randint(1, 1000, n) ** 2]
        got, seats = apportion(spark.createDataFrame([(i, w, blocks) for i, w in enumerate(weights)], "i int, w double, b long"), "w", "b", ["i"], []).collect(), [0] * n
        for _ in range(blocks):
            seats[max(range(n), key=lambda i: (weights[i] / (2 * seats[i] + 1), -i))] += 1
        assert [r.quota for r in sorted(got, key=lambda r: r.i)] == seats


def test_a_mix_reaches_its_targets(spark, sf001, odd):
    for data in (sf001, odd):
        got = run_source_mix(spark, data).collect()
        docs, sizes = read_table(spark, data, "documents").collect(), {}
        for r in docs:
            sizes[r.source] = sizes.get(r.source, 0) + len(plain.WORD.findall(r.text or ""))
        expected = sorted(plain.targets(sizes).values())
        assert len(got) == len(docs) and np.allclose(sorted({round(r.target, 6) for r in got}), sorted({round(t, 6) for t in expected}))
        taken = {}
        for r in got:
            assert 0 <= r.taken <= 3 * r.size
            taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
        assert all(abs(n - target) <= 64 for (_, target), n in taken.items())
        assert sorted(map(str, got)) == sorted(map(str, run_source_mix(spark, data).collect()))


def test_mixing_small_odd_tables(spark):
    rows = [(1, "a b", "x"), (2, None, "x"), (3, "", None), (None, "c", None), (4, "w " * 5000, "y"), (4, "w " * 5000, "y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, target int")
    got = mix_sources(docs, shard=3000).collect()
    assert len(got) == 6 and all(r.taken <= 3 * r.size for r in got) and abs(sum(r.taken for r in got if r.size > 100) - 9994) < 64
    assert mix_sources(docs.limit(0)).count() == 0


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/x.txt", "prose of no kind"), ("a/b/c/y.txt", None),
        ("a/b/z.txt", "long prose\nRELEASED!! UNDER!! THE!! MIT!! LICENSE.!!\nmore"), ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("q/x.txt", "a driver's license is needed for this"), ("top.txt", ""), (None, "Released under the MIT License."), ("c/cc.txt", "x " * 50_000 + "\nLicensed under CC BY-NC 4.0"),
    ]
    data = spark.createDataFrame([(*f, "own") for f in files], "path string, text string, license string")
    got = {r.path: (r.license, r.found_in) for r in license_scan(data).collect()}
    assert got == {
        "a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/x.txt": ("Apache-2.0", "a"), "a/b/c/y.txt": ("GPL-3.0", "a/b/c"), "a/b/z.txt": ("MIT", "a/b/z.txt"), "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"),
        "q/x.txt": (None, None), "top.txt": (None, None), None: (None, None), "c/cc.txt": ("CC-BY-NC-4.0", "c/cc.txt"),
    }
    assert license_scan(data.limit(0)).count() == 0
