"""Training-text operators against brute force, on small rows that are made up here."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from quarry.llm import (
    batches, byte_pairs, decontamination, fingerprints, licences, main_text, near_copies,
    private_data, repeats, toxicity, url_rules)
from quarry.llm.suffix_order import suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RNG = random.Random(3)
VOCABULARY = ["the", "River", "rose", "été", "42", "fields", "über", "in", "night", "a", "漢字", "boats"]


def sentence(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


LONG = sentence(400)
#: Odd rows included: null, empty, blank, one word, exact and near copies, a very long text.
TEXTS = [None, "", " \n", "River", LONG, LONG, LONG + " boats", LONG.replace("été", "hiver", 1), sentence(60),
         "x. " + LONG[200:900], "aaaa" * 200, "aaaa" * 200, sentence(30_000), sentence(13), "𝒳 é\u0301 \u2028 end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "en", i, b"x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, bands int, signature binary")


def words_of(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def test_searching_in_parts_finds_the_same(monkeypatch):
    data, offsets = batches.text_bytes(pa.array(TEXTS[:10]))
    words, _ = batches.word_hashes(data, offsets)
    index = [x.astype(t) for x, t in zip(decontamination.invert(words, np.arange(len(words))), (np.uint64, int, int))]
    windows = decontamination.item_windows(pa.array([LONG[300:700], "River", None, "", sentence(20)]))
    found = lambda: sorted(match for part in decontamination.search_segment(*index, windows, 13, 2)
                           for match in zip(*(x.tolist() for x in part)))
    whole = found()
    monkeypatch.setattr(decontamination, "PHRASES", 7)
    monkeypatch.setattr(decontamination, "CANDIDATES", 5)
    assert whole and found() == whole


def test_contamination_equals_brute_force(spark, docs):
    items = [("1", LONG[300:700]), ("1", LONG[300:700]), ("2", "River"), ("10", None), ("3", ""), (None, LONG),
             ("4", " ".join(words_of(TEXTS[8])[5:16])), ("5", sentence(20))]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.search_index(decontamination.build_index(docs), table).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, hit, names = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            for start in range(max(len(item) - 12, min(len(item), 1))):
                window = item[start:start + 13]
                for at in range(len(own) - len(window) + 1):
                    if name and own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(name)
        row = found[i * 3]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
        assert set(row["items"]) <= set(row.near_items)


def test_contaminated_documents_go(spark, docs):
    items = spark.createDataFrame([(1, LONG[:400])], "item_id int, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id // 3 for r in kept.collect()} == set(range(len(TEXTS))) - {4, 5, 6, 7, 9}


def test_near_copies_equal_brute_force(spark, docs):
    sets = []
    for text in TEXTS:
        own = words_of(text)
        sets.append({tuple(own[i:i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))})
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b) > 0
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min(classes[j] for j, b in enumerate(sets) if i == j or alike(a, b)) for i, a in enumerate(sets)]
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id // 3 for r in kept.collect()} == set(classes)


def test_edited_copies_stay_in_one_class(spark):
    # made-up texts: copies are like their original, which has a middle id, but less so one another
    original = [f"w{i}" for i in range(204)]
    texts = []
    for i in range(400):
        text = list(original)
        for at in RNG.sample(range(5, 199), 4) if i != 200 else ():
            text[at] = f"edit{i}"
        texts.append(text)
    runs = [{tuple(text[i:i + 5]) for i in range(200)} for text in texts]
    alike = {i for i, own in enumerate(runs) if len(own & runs[200]) >= 0.8 * len(own | runs[200])}
    assert len(alike) > 300
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    classes = {r.id: r.class_id for r in near_copies.groups(*near_copies.similar_pairs(docs)).collect()}
    assert len({classes[i] for i in alike}) == 1


@pytest.mark.parametrize("part_bytes", [1 << 22, 20_000])
def test_every_link_of_a_large_group_is_counted(spark, monkeypatch, part_bytes):
    # made-up texts: edited copies of one text, many of them also alike to one another
    monkeypatch.setattr(near_copies, "GROUP_PART_BYTES", part_bytes)
    random, texts = np.random.default_rng(3), []
    for i in range(120):
        text = [f"w{j}" for j in range(204)]
        for at in random.choice(np.arange(5, 199), i % 5, replace=False):
            text[at] = f"edit{i}"
        texts.append(text)
    runs = {i: {tuple(text[j:j + 5]) for j in range(200)} for i, text in enumerate(texts) if i == 0 or i % 5}
    want = {a: sum(len(own & other) >= 0.8 * len(own | other) for other in runs.values()) - 1 for a, own in runs.items()}
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = near_copies.similar_pairs(docs)[0].collect()
    assert sum(want.values()) > 2000 and {r.class_id for r in found} == {0}
    assert {r.id: r.n_links for r in found} == {i: want[i if i % 5 else 0] for i in range(len(texts))}


def test_all_groups_with_a_similar_pair_are_joined():
    # a chain: each set is similar to its neighbours only
    sets = [np.arange(10 * i, 10 * i + 100, dtype=np.uint64) for i in range(30)] + [np.arange(9000, 9050, dtype=np.uint64)]
    ids = np.arange(31)
    for roots in (ids, ids // 3 * 3, np.where(ids < 20, 0, ids)):
        links = near_copies.joining_links(ids, roots, sets, 0.8)
        assert len(links) == len(set(roots.tolist())) - 2
        assert all(a - b == 1 and abs(similarity - 90 / 110) < 1e-9 for a, b, similarity in links)


def test_no_documents(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert near_copies.keep_one_of_each(none).count() == 0
    assert decontamination.drop_contaminated(none, items.where("false")).count() == 0
    assert private_data.mask_private_data(none).count() == 0
    assert fingerprints.edited_likeness(none).count() == 0
    assert repeats.repeated_spans(none).count() == 0


def test_repeated_bytes_equal_brute_force(docs):
    found = {r.id: repeats.merged([(s["first"], s["end"]) for s in r.spans]) for r in repeats.repeated_spans(docs).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        data, spans = (text or "").encode(), []
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                spans.append((at, at + 100))
            seen.add(string)
        assert found.get(i * 3, []) == repeats.merged(spans)


def test_suffix_order_equals_sorting():
    for _ in range(500):
        text = [RNG.randrange(3) for _ in range(RNG.randrange(40))]
        assert suffix_order(np.array(text, int)).tolist() == sorted(
            range(len(text)), key=lambda i: text[i:])


def test_fingerprints_follow_edits(docs):
    rows = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    texts = [text or "" for text in TEXTS]
    assert len(rows) == len(texts)
    for i, (text, after) in enumerate(zip(texts, texts[1:] + texts[:1])):
        row, changed = rows[i * 3], fingerprints.edited(text, after)
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= row.near_next <= 1 and (row.near_next == 1 or text != after)
    assert rows[12].fingerprint == rows[15].fingerprint


def test_tokens_equal_another_encoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    other = tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=byte_pairs.read_ranks(path))
    rows = byte_pairs.decoded(byte_pairs.with_tokens(docs, path), path).collect()
    for row in rows:
        text = row.text or ""
        assert bytes(row.token_ids) == b"".join(i.to_bytes(4, "little") for i in other.encode_ordinary(text))
        assert bytes(row.decoded) == text.encode()


def test_edits_keep_encodings_exact():
    vocabulary = byte_pairs.Vocabulary(byte_pairs.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)))
    encoding = byte_pairs.PrefixEncoding(vocabulary, b"information and nation " * 20)
    assert encoding.replace(100, 101, b"z") < 100
    encoding.append(b"ation")
    assert encoding.last == byte_pairs.PrefixEncoding(vocabulary, encoding.data).last


def test_private_data_is_found_and_masked(spark):
    # All addresses, numbers and keys are made up.
    text = ("Mail jo@mail.example.com or +1 (377) 555-0271 4539578763621486, from 10.0.0.1 not 999.1.1.1; "
            "password=e3b3ed3cc8548923d6 and version 4.0 of 1998")
    row = private_data.mask_private_data(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")) \
        .orderBy("doc_id").collect()
    assert row[0].text == ("Mail <EMAIL> or <PHONE> <CARD>, from <IP> not 999.1.1.1; "
                           "password=<SECRET> and version 4.0 of 1998")
    assert row[1].text is None


def test_main_text_leaves_the_rest_out():
    page = ("<html><body><nav><a href=/>Home</a></nav><article><h1>Rain &amp; wind</h1><p>It  rained<br>all day in "
            "the <b>hi</b>lls.<p>Then it stopped.<aside>Read on</aside></article><div class=comments><p>Nice "
            "article, thank you very much for it.</p></div><footer>&copy; us</footer><script>x('<p>')</script>")
    model = main_text.train()
    assert model.main_text(page) == "Rain & wind\nIt rained all day in the hills.\nThen it stopped."
    assert [model.main_text(x) for x in ("", "<", "<p", "</p></p>")] == ["", "", "", ""]
    named = page.replace("<nav>", '<nav aria-label="Main menu" main-text="x">').replace(
        "<aside>", "<select><option label=x>One</select><aside label='7' main-text=\"1\">")
    assert model.main_text(named).startswith("Rain & wind\nIt rained all day in the hills.\nThen it stopped.")
    assert all(e.label is None for e in main_text.parse(named)[0])


def test_longest_url_rule_decides(spark):
    cases = {"http://a.example.com/en/1": ("example.com/en/", "block"), "x://WWW.example.com/en/": ("www.example.com/en/", "allow"),
             "https://b.org/fr/": (None, "allow"), "https://b.net/fr/?q": ("net/fr/", "block"), "http://b.com": (None, "allow"),
             "http://badexample.com/en/": ("com/", "allow"), None: (None, "allow"), "no url": (None, "allow"),
             "http://casino-win.example.org/": (None, "block")}
    pages = spark.createDataFrame([(url, "x") for url in cases], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judged(pages).collect()} == cases


def test_licences_are_recognised(spark):
    texts = [licences.TEMPLATES[2][1], "A tale.\nReleased under the MIT license\nThe end", "A license to drive", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        licences.licence_matches(licences.F.col("text")).alias("found")).collect()
    assert [{m.licence for m in r.found or ()} for r in rows] == [{"MIT"}, {"MIT"}, set(), set(), set()]


def test_licences_inside_longer_lines_and_with_repeated_pairs(spark):
    tale = "the river rose in the night and by morning the lower fields were under water"
    texts = [f"{tale} Licensed under the Apache License, Version 2.0, {tale}",
             f"{tale}, {licences.TEMPLATES[2][1]} {tale}", licences.TEMPLATES[2][1], f"{tale} software license"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        licences.licence_matches(licences.F.col("text")).alias("found")).collect()
    assert [{m.licence for m in r.found or ()} for r in rows] == [{"Apache-2.0"}, {"MIT"}, {"MIT"}, set()]
    assert [max(r.found).score for r in rows[:3]] == [1, 1, 1]


def test_toxicity_on_held_out_rows(spark, data_root, docs):
    folder = os.path.join(data_root, "sf0.1")
    rows = toxicity.toxicity_scores(spark, folder).join(
        spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    assert right >= 0.95 * len(rows)
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == len(TEXTS)  # nothing to learn from: all stay


def test_batches_are_handed_on_in_slices_of_bounded_text(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abc", None, "", "x" * 50, "defghi", "jklm", "n"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts)], names=["doc_id", "text"])
    slices = list(batches.text_slices(batch, 1))
    assert [t for s in slices for t in s.column("text").to_pylist()] == texts
    assert [s.num_rows for s in slices] == [3, 1, 2, 1]
    assert list(batches.text_slices(batch.slice(0, 0), 1)) == []


def test_fingerprints_link_texts_across_partitions(spark):
    """Every text meets its follower, the last one the first, however the documents are spread."""
    texts = {i * 7: f"text {i} " * (i % 5) for i in range(40)}
    order = sorted(texts)
    expected = {i: hashlib.sha256(fingerprints.edited(texts[i], texts[after]).encode()).hexdigest()
                for i, after in zip(order, [*order[1:], order[0]])}
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    try:
        for merge in ("false", "true"):
            spark.conf.set(name, merge)
            docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
            assert {r.doc_id: r.edited_sha256 for r in fingerprints.edited_likeness(docs).collect()} == expected
    finally:
        spark.conf.set(name, before)
