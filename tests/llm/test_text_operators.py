"""The text operators on small made-up documents, against plain Python versions."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmetrics.llm.decontamination import EditSearch, Matcher, find_items, without_items
from reelmetrics.llm.encoding import Encoder, read_definition
from reelmetrics.llm.fingerprints import compare_with_next, edited, near_duplicates
from reelmetrics.llm.jaccard_join import linked_documents
from reelmetrics.llm.labelled import training_sample
from reelmetrics.llm.packing import first_fit_decreasing, pack_documents
from reelmetrics.llm.quality import fit_quality, score_quality
from reelmetrics.llm.repeated_strings import remove_repeated
from reelmetrics.llm.sharding import permuted, shard_rows
from reelmetrics.llm.token_counts import TokenCounter, count_tokens
from reelmetrics.llm.token_files import TokenFileReader, read_token_files, write_token_files
from reelmetrics.llm.toxicity import fit_on_labels, fit_toxicity, score_toxicity

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = ("doc_id bigint, text string, node bigint, label string, part int, start bigint, "
          "key bigint, score double")
ITEMS = "item_id bigint, text string"


def made_up_texts():
    """Prose of random words with near copies, shared passages, blanks in a row and a loop."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeilmnorst") for _ in range(r.randint(2, 8)))
    texts = [" ".join(word() for _ in range(r.randint(60, 220))) for _ in range(30)]
    passage = " ".join(word() for _ in range(75))
    texts += [" ".join(t.split()[:40]) + " " + passage + " " + texts[i] for i, t in enumerate(texts[:5])]
    for i in range(6):
        copy = texts[0].split()
        copy[r.randrange(len(copy))] = word()
        texts.append(" ".join(copy) + " tail" * (i % 2))
    texts += [texts[3], texts[3], "again " * 200, "a  b   c\n\n d\té ", "One", "one  TWO\nthree four",
              "Ünïcode, “quotes” 日本語 <|endoftext|> don't " * 3, "x" * 3000]
    return texts + ["", " \n", None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "l", 2, 3, 4, 0.5) for i, t in enumerate(made_up_texts())]
    rows.append(rows[5])
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def pairs(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_empty_tables_give_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], ITEMS)
    results = [shard_rows(none, 3), count_tokens(none, WORDS), pack_documents(none, BYTES),
               compare_with_next(none), linked_documents(none), remove_repeated(none),
               find_items(none, items), without_items(none, items),
               read_token_files(write_token_files(none, BYTES, str(tmp_path)), str(tmp_path))]
    assert [df.count() for df in results] == [0] * len(results)


def test_encoder_equals_the_library():
    r = random.Random(2)
    odd = ["".join(r.choice([*" \n\ta b'sé.", "<|endoftext|>", "Word.\n", " the", "Ärger, ", "  "])
                   for _ in range(30)) for _ in range(500)] + [t or "" for t in made_up_texts()]
    for path in (BYTES, WORDS):
        encoder = Encoder(read_definition(path))
        want = encoder._tokenizer.encode_batch(odd, add_special_tokens=False)
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.ids(odd)] == [e.ids for e in want]


def test_shards_are_a_reproducible_permutation(spark, docs, pairs):
    rows = shard_rows(docs, 4).collect()
    again = shard_rows(docs.repartition(7), 4).collect()
    assert sorted(rows) == sorted(again)
    assert sorted((r.doc_id, r.text_crc32) for r in rows) == sorted(
        (i, zlib.crc32(t.encode())) for i, t in pairs)
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for n in (1, 2, 3, 10, 101):
        places = spark.range(n).select(permuted(F.col("id"), n, 9)).collect()
        assert sorted(p[0] for p in places) == list(range(n))


def test_token_counts(docs, pairs):
    encoder = Encoder(read_definition(WORDS))
    got = sorted(tuple(r) for r in count_tokens(docs, WORDS).collect())
    assert got == sorted((i, len(t.encode()), len(encoder.whole(t)) // 4) for i, t in pairs)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_long_texts_are_cut_where_no_token_changes(path):
    r = random.Random(4)
    parts = ["word", "Caf\u00e9", "e\u0301a", " ", "  ", "\n", "\t ", "it's", "12,5", "...", "<|endoftext|>", "\u4e2d\u6587", "\u00a0"]
    texts = ["".join(r.choice(parts) + r.choice(["", " ", " "]) for _ in range(r.randint(0, 300))) for _ in range(60)]
    texts += ["", "x" * 5000, " " * 5000]
    definition = read_definition(path)
    encoder, counter = Encoder(definition), TokenCounter(definition, piece=40)
    assert counter.counts(texts) == [len(encoder.whole(t)) // 4 for t in texts]
    assert all("".join(counter.pieces(t)) == t for t in texts)
    assert max(len(list(counter.pieces(t))) for t in texts) > 10


def test_packing_places_every_token_once(docs, pairs):
    encoder = Encoder(read_definition(BYTES))
    rows = pack_documents(docs, BYTES, capacity=256, group_pieces=40).collect()
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 256
    whole = {i: encoder.whole(t) + b"\x01\0\0\0" for i, t in pairs}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][4 * r.start:4 * (r.start + r.length)])
    assert sum(r.length for r in rows) == sum(len(whole[i]) // 4 for i, _ in pairs)


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 400)
    bins, offsets = first_fit_decreasing(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((k for k, free in enumerate(room) if free >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= lengths[i]


def test_token_files_round_trip(docs, pairs, tmp_path):
    encoder = Encoder(read_definition(BYTES))
    files = write_token_files(docs, BYTES, str(tmp_path), end_id=0)
    rows = sorted(read_token_files(files, str(tmp_path)).collect(), key=lambda r: r.start)
    start = 0
    for r, (i, t) in zip(rows, pairs, strict=True):
        ids = encoder.whole(t) + bytes(4)
        assert tuple(r) == (i, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    one = pa.OSFile(str(tmp_path / files.first().file))
    reader = TokenFileReader(one)
    last = len(reader) - 1
    text = dict(pairs)[reader.doc_ids[last].as_py()]
    assert reader.document(last) == encoder.whole(text) + bytes(4)


def test_fingerprints_follow_the_next_document(docs, pairs):
    rows = by_id(compare_with_next(docs))
    order = sorted(dict(pairs).items(), reverse=True)
    for k, (i, text) in enumerate(order):
        if i == 5:
            continue  # occurs twice
        changed = edited(text, order[(k + 1) % len(order)][1])
        assert rows[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
    copies = [i for i, t in pairs if t == made_up_texts()[3]]
    assert len({rows[i].fingerprint for i in copies}) == 1


def test_near_duplicates_are_verified(docs, pairs):
    found = near_duplicates(docs.where("doc_id != 5")).collect()
    assert found and all(r.similarity >= 0.8 for r in found)
    assert {r.doc_id for r in found} >= {i for i, t in pairs if t == made_up_texts()[3]} - {3}


def edited_copies():
    """Copies of one text: 100 with a fifth of it changed, which are alike to none, then ten with
    few changes."""
    r = random.Random(12)
    new = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    words, texts = new(300), []
    for n in [60] * 100 + [8] * 10:
        at = r.randrange(len(words) - n)
        texts.append(" ".join(words[:at] + new(n) + words[at + n:]))
    return texts


def test_near_duplicates_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr("reelmetrics.llm.fingerprints.BAND_PART", 7)
    texts = edited_copies()
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    pairs = {(b, a) for b in range(len(sets)) for a in range(b)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.near_id) for r in near_duplicates(docs).collect()}

    def classes(links):
        label = list(range(len(texts)))
        for a, b in links:
            label = [label[b] if v == label[a] else v for v in label]
        return {frozenset(i for i, v in enumerate(label) if v == k) for k in label}

    assert found <= pairs and classes(found) == classes(pairs)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_linked_documents_equal_all_pairs(docs, pairs, size, percent):
    sets = {}
    for i, t in pairs:
        w = t.lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, s in sets.items():
            for b, t in sets.items():
                if s and t and 100 * len(s & t) >= percent * len(s | t) and parent[b] < parent[a]:
                    parent[a], changed = parent[b], True
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in
           linked_documents(docs, size, percent).collect()}
    assert got == {(i, len(s), parent[i]) for i, s in sets.items()}
    assert len(set(parent.values())) < len(parent)


def test_repeated_strings_equal_a_plain_search(docs, pairs):
    length, seen = 400, Counter()
    for _, t in pairs:
        data = t.encode()
        seen.update(data[p:p + length] for p in range(len(data) - length + 1))
    rows = by_id(remove_repeated(docs, length))
    removed = 0
    for i, t in pairs:
        data = t.encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if seen[data[p:p + length]] > 1:
                gone[p:p + length] = True
        rest = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert tuple(rows[i])[1:5] == (len(data), gone.sum(), spans, hashlib.sha256(rest).hexdigest())
        removed += gone.sum()
    assert removed


def test_edit_search_equals_the_distance_table():
    r = random.Random(3)
    for _ in range(200):
        pattern, text = ("".join(r.choice("abc") for _ in range(n)) for n in (r.randint(1, 70), 90))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            previous, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (c != d)))
        assert EditSearch(pattern).best(text) == (min(row), row.index(min(row)))


def test_items_are_found_with_edits(spark, docs):
    item = " ".join(made_up_texts()[1].split()[10:45])
    changed = item[:50] + "#" + item[51:100] + item[101:]
    items = spark.createDataFrame([(1, item.upper()), (2, changed), (3, None), (None, "x"), (4, "")], ITEMS)
    found = {(r.doc_id, r.item_id): r.errors for r in find_items(docs, items, block_chars=10).collect()}
    assert found[1, 1] == 0 and found[1, 2] == 2
    kept = without_items(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.select("doc_id").collect()} - {
        r.doc_id for r in kept.select("doc_id").collect()} == {d for d, _ in found}
    assert not list(Matcher([(1, "some words that are elsewhere")], 0.05).find("nothing here"))


def test_classifiers_learn_from_made_up_labels(spark):
    # The marked words and the labels are invented for this test.
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeilmnorst") for _ in range(r.randint(3, 8)))
    common = [word() for _ in range(400)]
    rows = []
    for i in range(600):
        words = [r.choice(common) for _ in range(80)]
        if i % 3 == 0:
            words[10:12] = r.choices(["vexatious", "grumblefish", "snarkwort"], k=2)
        rows.append((i, " ".join(words), i % 3 == 0))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label boolean")
    sample = table.where("doc_id < 450").toPandas().astype({"label": int})
    scores = by_id(score_toxicity(table.select("doc_id", "text"), fit_toxicity(sample)))
    right = [(scores[i].score >= 0.5) == label for i, _, label in rows[450:]]
    assert sum(right) / len(right) > 0.95
    looped = table.select("doc_id", F.when(F.col("label"), F.repeat(F.lit("same word "), 40))
                          .otherwise(F.col("text")).alias("text"), "label")
    model = fit_quality(looped.where("doc_id < 450").toPandas().astype({"label": int}))
    scores = by_id(score_quality(looped, model))
    assert all((scores[i].score >= 0.5) == label for i, _, label in rows[450:])


@pytest.fixture(scope="module")
def weakly_labelled(spark):
    """Texts of which one in nine has label 1; a made-up word only hints at it."""
    r = random.Random(6)
    rows = []
    for i in range(1800):
        label = i % 9 == 0
        words = [f"w{r.randrange(300)}" for _ in range(40)]
        if r.random() < (0.7 if label else 0.1):
            words[5] = "grumblefish"
        rows.append((i, " ".join(words), int(label)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").cache()


def test_toxicity_scores_keep_their_meaning_in_a_capped_sample(weakly_labelled):
    docs, labels = weakly_labelled.select("doc_id", "text"), weakly_labelled.select("doc_id", "toxic")
    _, shift = training_sample(docs, labels, "toxic", F.lit(True), 100)
    assert shift == pytest.approx(np.log(200 / 1600))
    means = [score_toxicity(docs, fit_on_labels(docs, labels, n)).agg(F.avg("score")).first()[0]
             for n in (5000, 120)]
    assert means == pytest.approx([1 / 9, 1 / 9], abs=0.05)


def test_quality_scores_keep_their_meaning_in_a_capped_sample(weakly_labelled):
    docs, labels = weakly_labelled.select("doc_id", "text"), weakly_labelled.select("doc_id", "toxic")
    means = [score_quality(docs, fit_quality(*training_sample(docs, labels, "toxic", F.lit(True), n)))
             .agg(F.avg("score")).first()[0] for n in (5000, 150)]
    assert means == pytest.approx([1 / 9, 1 / 9], abs=0.05)


def test_classifiers_without_labels_or_text(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, text string, label int").toPandas()
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        assert {round(r.score, 6) for r in score(docs, fit(none)).collect()} == {0.5}
