"""Operators over whole documents against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimflow.llm import decontamination, language, lines, linking, mixing, quality, shards, similarity

SCHEMA = "doc_id long, text string, lang string, source string, shard string, kept string"
WORDS = "the of and river stone light green morning window garden paper market winter summer bridge".split()


def _docs(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(7)
    made = [" ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(r.randrange(1, 120))) for _ in range(60)]
    changed = [t.replace(t.split()[0], "other", 1) for t in made[:20]]
    return made + changed + made[:5] + ["", " \n\t ", "one", "ONE", "two words", "é\x0b" * 3000]


def _shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def test_components_equal_those_of_all_pairs(spark, texts):
    docs = _docs(spark, texts)
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)} | {None: (0, None)}
    kept = [r.doc_id for r in similarity.one_per_component(docs).collect()]
    assert sorted(kept, key=str) == sorted([i for i in range(len(texts)) if root[i] == i] + [None], key=str)


def test_different_texts_under_one_id_or_none_all_stay(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcde")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, d), (None, c), (3, e), (None, None), (1, "")]
    kept = similarity.one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (1, c), (1, d), (3, e), (None, None), (1, "")])


def test_columns_of_any_name_come_back_as_they_were(spark):
    names = ["node", "kept", "_id", "_kept", "_rows", "doc", "id", "open", "a.b"]
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(i, text, *range(len(names))) for i in range(3)], ["doc_id", "text", *names])
    kept = similarity.one_per_component(docs)
    assert kept.columns == docs.columns and kept.collect() == [(0, text, *range(len(names)))]


def test_the_pipeline_drops_copies_with_a_few_changed_words(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 88 % of three-word runs, 81 % of five
    docs = _docs(spark, [" ".join(words), " ".join(changed)])
    assert {r.doc_id for r in corpus_pipeline.deduplicated(spark, docs, "").collect()} == {0, None}


def test_short_copies_and_excerpts_link_as_all_pairs_do(spark):
    r, texts, expected = random.Random(2), [], {}
    for _ in range(1500):
        words = [f"{r.choice(WORDS)}{r.randrange(10 ** 6)}" for _ in range(r.randrange(14, 31))]
        cuts = {(r.randrange(4), len(words) - r.randrange(4)) for _ in range(4)}
        made = [words[a:b] for a, b in sorted(cuts)]
        sets, root = [_shingles(" ".join(w)) for w in made], list(range(len(texts), len(texts) + len(made)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 90 * len(a | b):
                    root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
        expected |= dict(zip(range(len(texts), len(texts) + len(made)), root))
        texts += [" ".join(w) for w in made]
    got = {d.doc_id: d.component_id for d in similarity.near_duplicates(_docs(spark, texts)).collect()}
    assert {i: (got[i], c) for i, c in expected.items() if got[i] != c} == {}


def test_texts_with_alike_hashes_do_not_link(spark):
    seen, alike = {}, []
    for i in range(400_000):  # one-word texts, made up so that some of their hashes begin alike
        start = int(similarity.shingle_hashes(similarity.word_hashes(f"w{i}"), 3)[0]) >> 32
        if start in seen:
            alike += [seen[start], f"w{i}"]
        seen[start] = f"w{i}"
    got = similarity.near_duplicates(_docs(spark, alike)).collect()
    assert len(alike) >= 2 and all(r.n_links == 0 and r.component_id == r.doc_id for r in got)


@pytest.mark.parametrize("percent", [80, 90])
def test_class_counts_tell_large_unlike_sets_apart_and_keep_links(percent):
    r, sets = np.random.default_rng(6), []
    for size in (30, 1000, 1030, 2040, 9000):  # made up; like sets of about 1024 and 2048 differ in their number of classes
        made = r.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        sets += [np.sort(x) for x in (made, made[size // 50:], np.append(made, r.integers(0, 1 << 63, size // 50, dtype=np.uint64) * np.uint64(2)))]
    spread, n = [similarity.spread_of(x) for x in sets], np.array([len(x) for x in sets])
    links = np.array([[100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) for b in sets] for a in sets])
    for left, right in ((len(sets), 0), (7, 7)):
        near = np.ones((left, len(sets) - right), dtype=bool)
        similarity.far_apart(np.concatenate(spread), np.array([len(x) for x in spread]), near, right, n[:left, None] + n[None, right:], percent)
        assert (near == links[:left, right:]).all()


def test_every_link_counts_in_groups_of_any_size(spark, monkeypatch):
    r, made = random.Random(3), []
    for _ in range(4):
        words = [f"{r.choice(WORDS)}{r.randrange(10 ** 6)}" for _ in range(90)]
        made += [[f"x{r.randrange(10 ** 6)}" if i in changed else w for i, w in enumerate(words)]
                 for changed in ({r.randrange(90) for _ in range(r.randrange(3))} for _ in range(25))]
    texts = [" ".join(words) for words in made]
    sets = {frozenset(_shingles(t)) for t in texts}
    expected = [sum(100 * len(a & b) >= 90 * len(a | b) for b in sets) - 1 for a in map(_shingles, texts)]
    for nodes in (2048, 7):
        monkeypatch.setattr(linking, "BLOCK_NODES", nodes)
        got = {r.doc_id: r.n_links for r in similarity.near_duplicates(_docs(spark, texts)).collect()}
        assert [got[i] for i in range(len(texts))] == expected


def test_benchmark_items_are_found_with_edits_and_clean_texts_stay(spark, texts):
    item = "Which bridge crosses the winter river near the old market garden, and who built it first?"
    edited = item.replace("winter", "wInter").replace("market", "markot").replace(" ", "  ", 3)
    docs = _docs(spark, [*texts, f"so {item} yes", edited, "x" * 2_000_000 + item])
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "the"), (5, item)], "item_id long, text string")
    found = {r.doc_id: [(m.item_id, m.edits) for m in r.matches] for r in decontamination.contaminated(docs, bench).collect()}
    n = len(texts)
    assert found == {n: [(1, 0)], n + 1: [(1, 1)], n + 2: [(1, 0)]}
    assert decontamination.decontaminate(docs, bench).count() == n + 1
    assert decontamination.decontaminate(docs, bench.limit(0)).count() == docs.count()


def test_benchmark_search_equals_all_alignments():
    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    r, hits = random.Random(1), 0
    for _ in range(40):
        letters, items, text = r.choice(["ab", "_ab", "abcdefghij"]), [], ""
        for i in range(3):
            made = "".join(r.choice(letters) for _ in range(r.randrange(20, 90)))
            items.append((i, made[:10] + "_" * r.choice([0, 30, 60]) + made[10:]))
        for _ in range(4):
            part = list(r.choice(items)[1])
            for _ in range(r.randrange(5)):
                at = r.randrange(len(part) + 1)
                part[at:at + r.randrange(2)] = r.choice(["", "_", "z"])
            text += "".join(part) + "_" * r.choice([0, 80])
        found = {i: fewest_edits(x, text) for i, x in items}
        expected = {i: found[i] for i, x in items if found[i] <= decontamination.edit_budget(len(x))}
        assert dict(decontamination.Index(items).search(text)) == expected
        hits += len(expected)
    assert hits > 40


def test_long_rules_of_one_character_are_searched_in_seconds():
    items = [(i, f"question {i}: name the answer {'_' * 60} and sign here {i * 7919}") for i in range(20)]
    index, start = decontamination.Index(items), time.monotonic()
    assert (3, 0) in index.search("_" * 1_000_000 + items[3][1])  # the others are near copies of it
    assert time.monotonic() - start < 60


def test_a_large_benchmark_is_searched_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    items = [(i, f"Which of the {i} bridges was built in the year {i * 37}?") for i in range(8)]
    docs = _docs(spark, ["clean", *[f"so: {t}" for _, t in items]]).withColumn("found", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(docs, bench).select("doc_id", F.explode("matches.item_id").alias("i")).collect()
    assert {(i + 1, i) for i in range(8)} <= {tuple(r) for r in found}
    assert {tuple(r) for r in decontamination.decontaminate(docs, bench).select("doc_id", "found").collect()} == {(0, 1), (None, 1)}


def test_extra_columns_of_any_name_come_through(spark, texts):
    names = ["key", "_key", "copies", "grp", "found", "measures", "ruling", "a.b"]
    docs = _docs(spark, texts[:20]).drop("shard", "kept").withColumns({c: F.lit(c) for c in names})
    said = lambda df: {tuple(r) for r in df.select(*[f"`{c}`" for c in names]).collect()}
    assert said(mixing.mix(docs)) == said(shards.assign_shards(docs, 3)) == said(quality.judge(docs)) == {tuple(names)}
    assert mixing.mix(docs).columns == docs.columns and shards.assign_shards(docs, 3).columns == [*docs.columns, "shard"]


def test_sources_meet_their_targets_and_reruns_agree(spark, texts):
    docs = _docs(spark, texts[:-1] * 6)  # of up to 120 words
    sized = docs.select("source", mixing.row_key(docs).alias("key"), mixing.word_count(F.col("text")).alias("size"))
    targets = {r.source: r for r in mixing.source_targets(sized).collect()}
    total = sum(r.source_size for r in targets.values())
    assert sum(r.target for r in targets.values()) == pytest.approx(total)
    assert [targets[s].target / total for s in ("a", "b", None)] == pytest.approx([5 / 8, 2 / 8, 1 / 8])
    mixed = [mixing.mix(docs.repartition(n)).collect() for n in (1, 5)]
    assert Counter(mixed[0]) == Counter(mixed[1])
    taken = Counter()
    for r in mixed[0]:
        taken[r.source] += len((r.text or "").encode().split())
    assert all(abs(taken[s] - targets[s].target) <= 120 for s in targets)
    assert max(Counter(r.doc_id for r in mixed[0]).values()) <= 3
    assert mixing.mix(docs.limit(0)).count() == 0


def test_smallest_capacity_is_the_least_that_fits():
    r = random.Random(1)
    for _ in range(200):
        sizes, k = np.array([r.randrange(1, 30) for _ in range(r.randrange(1, 9))]), r.randrange(1, 5)

        def fits(capacity):
            used, left = 1, capacity
            for s in sizes:
                used, left = (used, left - s) if s <= left else (used + 1, capacity - s)
            return used <= k

        assert shards.smallest_capacity(sizes, k) == next(c for c in range(sizes.max(), sizes.sum() + 1) if fits(c))
        assert set(shards.cut(sizes, k)) <= set(range(k))


def test_equal_texts_share_a_shard(spark, texts):
    rows = shards.assign_shards(_docs(spark, texts * 2), 4).collect()
    where = {}
    assert all(where.setdefault(r.text, r.shard) == r.shard and 0 <= r.shard < 4 for r in rows) and len(rows) == 2 * len(texts) + 1
    assert shards.assign_shards(_docs(spark, texts).limit(0), 4).count() == 0


def test_languages_are_told_apart_and_other_scripts_rejected(spark):
    r = random.Random(3)
    voc = {"en": "the house was there with this thing and they went".split(), "de": "der haus ist nicht schön und wir gehen über straße".split()}
    made = [(i, " ".join(r.choice(voc[lang]) for _ in range(30)), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    train = spark.createDataFrame([*made, (99, None, "en"), (98, "text", None)], "doc_id long, text string, lang string")
    model = language.fit(train, clusters=2)
    new = spark.createDataFrame([(1, "they went there with the thing"), (2, "wir gehen nicht über der straße"), (3, None), (4, "12 !"), (5, "Ωκεανός ψυχή")], "score long, text string")
    got = {r.text: (r.lang_pred, r.rejected) for r in language.identify(new, model).collect()}
    assert list(got.values()) == [("en", False), ("de", False), ("und", True), ("und", True), (got["Ωκεανός ψυχή"][0], True)]
    assert language.identify(new, language.fit(train.limit(0))).filter("rejected").count() == 5


def test_unlearned_languages_are_rejected_and_numbers_are_no_letters(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_on_documents(docs)
    unlearned = ["Eilen illalla kävelimme joen rantaan katsomaan auringonlaskua, mutta taivas oli pilvinen ja palasimme kotiin hyvin väsyneinä.",
                 "Dün akşam gün batımını izlemek için nehrin kıyısına yürüdük ama gökyüzü bulutluydu ve eve çok yorgun ama mutlu döndük."]
    new = spark.createDataFrame([(t, "x") for t in [*unlearned, "½ ²³ Ⅷ ①", "", "xq " * 700_000]], "text string, found string")
    got = language.identify(new, model).collect()
    assert all(r.rejected and r.found == "x" for r in got) and [r.lang_pred for r in got[2:4]] == ["und", "und"]
    held = language.identify(docs.filter(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull()), model)
    right, kept = held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).first()
    assert right > 0.97 and kept > 0.99


def test_quality_counts_equal_direct_counts(spark, texts):
    odd = ["a b c d e " * 4, "x\nx\n\nx y\n", "#1 *2*", *texts]
    for r, text in zip(quality.judge(_docs(spark, odd)).orderBy(F.col("doc_id").asc_nulls_last()).collect(), odd):
        w = [x.decode() for x in text.encode().split()]
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) for k in range(5) if windows[tuple(w[i:i + 5])] > 1}
        filled = [line for line in text.split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(filled) - len(set(filled)), len(covered))


def test_lines_within_the_edits_form_classes(spark):
    line = "A line of more than forty characters that many pages repeat."
    docs = _docs(spark, [f"{line}\nshort", f"{line}!\n\nshort", f"x{line[1:]}\nshorT", line[3:], f"{line} and more"])
    got = {(r.doc_id, r.line_no): (r.class_id, r.first) for r in lines.line_classes(docs).collect()}
    assert set(got) == {(0, 0), (1, 0), (2, 0), (0, 1), (1, 2)}
    assert len({got[k][0] for k in [(0, 0), (1, 0), (2, 0)]}) == 1 and {k for k, v in got.items() if v[1]} == {(0, 0), (0, 1)}


@pytest.mark.parametrize("edits", [1, 2])
def test_banded_edit_distance_equals_the_full_one(spark, edits):
    r, pairs = random.Random(5), []
    for _ in range(600):
        a = [r.choice("abé") for _ in range(r.randrange(30))]
        b = list(a)
        for _ in range(r.randrange(4)):
            at = r.randrange(len(b) + 1)
            b[at:at + r.randrange(2)] = r.choice(["", "a", "x"])
        pairs.append(("".join(a), "".join(b)))
    table = spark.createDataFrame(pairs, "a string, b string")
    assert table.filter(lines.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_lines_of_one_pattern_form_the_classes_that_all_pairs_give(spark):
    texts = [f"Order {i * 7919 % 4096:04x} was sent from the warehouse on day {i * 31 % 300} of this year" for i in range(400)]
    texts += [texts[0] + ".", texts[1][1:], texts[2].replace("warehouse", "ware house"), texts[3].replace("sent", "send")]
    found = lines.line_classes(_docs(spark, texts)).select("doc_id", "class_id")
    table = spark.createDataFrame(list(enumerate(texts)), "id int, line string")
    close = table.alias("x").join(table.alias("y"), F.expr("x.id < y.id and levenshtein(x.line, y.line) <= 1")).select("x.id", "y.id").collect()
    root = list(range(len(texts)))
    for a, b in close:
        root = [root[a] if r == root[b] else r for r in root]
    expected, got = {}, {}
    for i, r in enumerate(root):
        expected.setdefault(r, set()).add(i)
    for r in found.collect():
        got.setdefault(r.class_id, set()).add(r.doc_id)
    assert sorted(map(sorted, got.values())) == sorted(sorted(c) for c in expected.values() if len(c) > 1)
