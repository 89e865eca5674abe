"""Corpus operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import (embedding_duplicates, fingerprints, language, line_templates, mixing, near_duplicates, packing,
                        repeats, substring_index, textarrays, token_files, transform_merge)
from rillet.llm.components import connected_components
from rillet.llm.elias_fano import EliasFano
from rillet.llm.tokens import PieceTokenizer, tokenizer_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long, kept string"
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, periodic, empty, null and long ones."""
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdeéß"), 5)) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary, n))

    base, passage, line = prose(120), prose(70), prose(12)
    near = [re.sub(r"^\S+", word, base) for word in ("one", "two", "three")]
    texts = [base, *near, base, base.upper(), None, "", "   ", "a b", "A  b\n", "a b c d e", "x" * 5000, "ab " * 900,
             prose(3000), f"{prose(30)} {passage} {prose(40)}", f"{passage}\n{prose(9)}", f"{prose(5)}\t{passage}",
             *[f"{prose(20)}\n{line} {i}\n{prose(15)}" for i in range(14)], line, "日本 語   テスト   ok"]
    rows = [(i * 3 + 1, t, None if i % 5 == 0 else "xx", None if i % 7 == 0 else f"s{i % 3}", None, 7, "clash")
            for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows, two texts under one id and a row without an id."""
    rows = made_up_rows()
    return spark.createDataFrame([*rows, *rows[:6], (rows[0][0], "other text under a used id", *rows[0][2:]),
                                  (None, rows[0][1], *rows[0][2:])], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_union_find(spark):
    rng = np.random.default_rng(0)
    links = [*map(tuple, rng.integers(0, 300, (200, 2)).tolist()), *[(i, i + 1) for i in range(400, 460)]]
    label = {x: x for link in links for x in link}
    for _ in range(len(label)):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: label[x] for x in linked}


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    label = {i: i for i in sets}
    for _ in range(5):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if label[i] == i}


@pytest.mark.parametrize("most_texts", [4000, 1])
def test_repeated_passages_match_brute_force(docs, monkeypatch, most_texts):
    monkeypatch.setattr(repeats, "MOST_TEXTS", most_texts)
    first, want = {}, {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        words = WORD.findall(r.text or "")
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), r.doc_id) < r.doc_id:
                gone.update(range(i, i + 50))
        want[r.doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    got = {r.doc_id: tuple(r)[1:] for r in substring_index.remove_repeated_passages(docs).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 300


@pytest.mark.parametrize("most_texts", [4000, 1])
def test_repeated_strings_match_brute_force(docs, monkeypatch, most_texts):
    monkeypatch.setattr(repeats, "MOST_TEXTS", most_texts)
    seen, want = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[r.doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                          bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in transform_merge.remove_repeated_strings(docs).collect()}
    assert got == want


def test_index_gets_each_window_of_a_crowded_anchor_once(docs, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_TEXTS", 1)

    def index(symbols, offsets, doc, start, length):
        windows = symbols.reshape(-1, length)
        assert len(np.unique(windows, axis=0)) == len(windows)
        return substring_index.passages_by_search(symbols, offsets, doc, start, length)

    spans = repeats.with_repeated_spans(docs, substring_index.PASSAGE, index, within_document=False)
    assert spans.where("spans is not null").count() == 6


def test_merge_holds_whole_strings_only(monkeypatch):
    rng = np.random.default_rng(3)
    data = np.tile(rng.integers(97, 100, 700, dtype=np.uint8), 2)
    offsets = np.array([0, 100, 240, 700, 800, 940, 1400])
    windows = [(t, p) for t in range(6) for p in range(offsets[t + 1] - offsets[t] - 99)]
    merge = transform_merge.merge_transforms

    def counted(transforms, *rest):
        assert sum(len(column) for shard in transforms for column in shard) == 4 * len(windows)
        return merge(transforms, *rest)

    monkeypatch.setattr(transform_merge, "merge_transforms", counted)
    doc, start = np.array([5, 4, 3, 2, 6, 1]), np.array([0, 7, 0, 9, 0, 0])
    first_doc, first_place = transform_merge.strings_by_merge(data, offsets, doc, start, 100)
    first = {}
    for t, p in windows:
        text, place = data[offsets[t] + p:][:100].tobytes(), (doc[t], start[t] + p)
        first[text] = min(first.get(text, place), place)
    assert [*zip(first_doc, first_place)] == [first[data[offsets[t] + p:][:100].tobytes()] for t, p in windows]


def test_hashes_with_equal_upper_bits_get_different_numbers():
    hashes = np.array([5 << 40, 9, (5 << 40) + 1, 9, 5 << 40, 1 << 63], np.uint64)
    assert textarrays.equal_numbers(hashes).tolist() == [1, 0, 2, 0, 1, 3]
    assert textarrays.equal_numbers(hashes[[0, 1, 5, 1]]).tolist() == [1, 0, 2, 0]


def test_many_rows_without_an_id_keep_their_own_words(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, passage), *[(None, f"{passage} {i}") for i in range(1000)],
            *[(None, " ".join(f"w{i}-{j}" for j in range(60))) for i in range(1000)]]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_index.remove_repeated_passages(frame).groupBy("n_words", "n_removed").count().collect()
    assert sorted(map(tuple, got)) == [(50, 0, 1), (51, 50, 1000), (60, 0, 1000)]


def test_lines_recurring_across_documents_stay_once(docs):
    cleaned = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    rows = {r.doc_id: r.text for r in docs.collect()}
    changed = [i for i in sorted(rows) if cleaned[i].text != rows[i]]
    holders = [i for i in sorted(rows) if rows[i] and rows[i].count("\n") == 2]
    # Variants differ in a number and share a template; one text is a copy of the first.
    copies = [i for i in sorted(rows) if i > 1 and rows[i] == rows[1]]
    assert changed == copies + holders[1:] and len(copies) == 1 and cleaned[copies[0]].text == ""
    assert all(cleaned[i].text == "\n".join(rows[i].split("\n")[::2]) and cleaned[i].n_dropped == 1 for i in holders[1:])
    assert all(cleaned[i].n_lines == len(t.split("\n")) for i, t in rows.items() if t is not None)


def test_long_lines_go_from_their_second_document_on(spark):
    long, numbered, short = "one line that two documents share", "part 7 of 9 in this row", "not so long"
    rows = [(1, f"a\n{long}\n{short}"), (2, f"{numbered}\nb"), (3, f"{short}\n{long}\n{long}"), (4, f"c\n{numbered}"),
            (5, "part 8 of 9 in this row"), (None, f"{long}\nd")]
    cleaned = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in cleaned} == {**dict(rows), 3: short, 4: "c", None: "d"}


def test_lines_match_brute_force(spark):
    rng = np.random.default_rng(8)
    short = ["How to make a " + w for w in ("cake", "kite", "boat", "desk", "lamp", "ring", "sock", "vest", "coat", "tent", "fort", "toy")]
    log = "job 12 of batch 7 ended in 35 ms with no errors at all"
    general = "this page was written by {} for all the readers of our little paper"
    names = ["ann", "bob", "cat", "dan", "eve", "fay", "gus", "hal", "ida", "joe", "kim", "lou"]
    rows = []
    for i in range(12):
        own = [" ".join(f"{w:x}" for w in rng.integers(1 << 30, 1 << 31, 14)) + "x" for _ in range(2)]
        own = [re.sub(r"\d", "q", line) for line in own]  # no digits, so nothing varies
        lines = [own[0], short[i], "return result", log.replace("35", str(i * 9)), general.format(names[i]), own[1], "", f"seen {i} times"]
        rows.append((i, "\n".join(lines), i, "clash"))
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int, n_dropped string"))

    def recurs(line, other):
        a, b = ([re.sub(r".*\d.*", "*", w) for w in WORD.findall(x)] for x in (line, other))
        same = sum(x == y for x, y in zip(a, b))
        return len(a) == len(b) > 0 and (a == b or (len(a) >= 12 and a[:4] == b[:4] and same >= 0.75 * len(a)))

    for r in found.collect():
        kept = [line for line in rows[r.doc_id][1].split("\n")
                if r.doc_id == 0 or sum(any(recurs(line, x) for x in t.split("\n")) for _, t, *_ in rows) < 10]
        assert r.text == "\n".join(kept) and r.n_lines == 8 and r.n_dropped == 8 - len(kept)
        assert short[r.doc_id] in kept


def test_mix_takes_a_part_of_rows_without_an_id(spark):
    words = " ".join("abcdefgh" * 10)
    for texts in ([f"{words} {i}" for i in range(400)], [words] * 400):
        frame = spark.createDataFrame([(None, t, "s") for t in texts], "doc_id long, text string, source string")
        assert 60 < mixing.repeat_to_weights(frame, share=0.3).count() < 180


def test_mix_reaches_targets(docs):
    mixed = mixing.mix_sources(docs).collect()
    size = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    total, weights = defaultdict(int), {"s0": 3, "s1": 1, "s2": 2, None: 3}
    for i, n in size.items():
        total[source[i]] += n
    target, free, left = {}, dict(weights), 1.5 * sum(size.values())
    while True:
        full = [s for s in free if left * free[s] / sum(free.values()) > 2 * total[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * total[s]
        left -= sum(target[s] for s in full)
        free = {s: w for s, w in free.items() if s not in full}
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    taken = defaultdict(int)
    for r in mixed:
        assert r.size == size[r.doc_id] and r.source_size == total[source[r.doc_id]] and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)
    assert sorted(mixed) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_highest_quotients_match_seat_by_seat(spark):
    rng = np.random.default_rng(3)
    several = [(seats, rng.exponential(5, 9).tolist()) for seats in (0, 1, 7, 50, 333)]
    for seats, weight in [*several, (220, [110.0, *[1.1] * 100]), (90, [110.0, *[0.9] * 100]), (150, rng.exponential(5, 101).tolist())]:
        won = [0] * len(weight)
        for _ in range(seats):
            best = max(range(len(weight)), key=lambda i: weight[i] / (2 * won[i] + 1))
            won[best] += 1
        parties = spark.createDataFrame([(i, w, seats) for i, w in enumerate(weight)], "party int, weight double, seats long")
        got = mixing.highest_quotients(parties, [], ["party"], "weight", "seats", "won").orderBy("party").collect()
        assert [r.won for r in got] == won


def test_fingerprints_follow_edits(docs):
    rows = sorted(docs.collect(), key=lambda r: -r.doc_id)
    texts = [r.text or "" for r in rows]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for r, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert got[r.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[r.doc_id].n_chars == len(text)
    assert len({got[r.doc_id].fingerprint for r in rows if r.text == rows[-1].text}) == 1


def word_triples(text: str) -> Counter:
    """How often each run of three words occurs within a line; a shorter line counts as one run."""
    lines = [WORD.findall(line) for line in text.split("\n")]
    return Counter(tuple(line[i:i + 3]) for line in lines if line for i in range(max(1, len(line) - 2)))


def test_likeness_is_close_to_the_angle_between_word_triples(docs):
    rows = sorted(docs.collect(), key=lambda r: -r.doc_id)
    texts = [r.text or "" for r in rows]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs.repartition(11)).collect()}
    errors = []
    for r, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        for value, other in ((got[r.doc_id].near_edited, text[:len(text) - cut] + after[:cut]), (got[r.doc_id].near_next, after)):
            a, b = word_triples(text), word_triples(other)
            norm = math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))
            exact = 1.0 if a == b else sum(n * b[t] for t, n in a.items()) / norm if norm else 0.0
            errors.append(abs(value - exact))
    # 128 lanes estimate an angle with a standard error of at most 1 / sqrt(128).
    assert max(errors) < 5 / math.sqrt(128) and sum(errors) / len(errors) < 1 / math.sqrt(128)


def test_fingerprints_add_up():
    one, other, both, turned = (fingerprints.fingerprints(pa.array([t])) for t in (
        "a b c d\ne f g", "h i j k", "a b c d\ne f g\nh i j k", "h i j k\na b c d\ne f g"))
    for x, y in ((fingerprints.add(one, other), both), (fingerprints.add(both, other, -1), one), (both, turned)):
        assert fingerprints.as_text(x) == fingerprints.as_text(y)


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 24))
    rows = [(centres[i % 40] + rng.normal(size=24) * 0.02 * (i % 9)).astype(np.float32) for i in range(300)]
    values = [r.tolist() for r in rows] + [rows[0].tolist(), (rows[1] * 3).tolist(), None, [], [0.0] * 24,
                                           [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    unit = np.stack([np.array(v, np.float64) / np.linalg.norm(v) for v in values[:302]])
    linked = unit @ unit.T >= 0.9
    label = np.arange(302)
    for _ in range(10):
        label = np.where(linked, label[None, :], 999).min(axis=1)
    got = [tuple(r) for r in embedding_duplicates.near_vectors(frame).orderBy("vec_id").collect()]
    want = [(i, int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(302)]
    assert got == want + [(i, 0, i, True) for i in range(302, len(values))]


def test_language_model_learns_held_out_texts(spark):
    rng = np.random.default_rng(2)
    letters = {"aa": "abcde ", "bb": "klmnoß ", "cc": "uvwxyz "}  # made-up languages
    rows = [(i, "".join(rng.choice(list(letters[lang]), 40 + i)), lang)
            for i, lang in enumerate(np.resize(list(letters), 240).tolist())]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "bb"), (902, "abc", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_languages(frame).collect()}
    held = [(i, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(got[i].held_out for i, _ in held) and np.mean([got[i].lang_pred == lang for i, lang in held]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())


def test_language_sample_takes_copies_once(spark, monkeypatch):
    sampled = []
    monkeypatch.setattr(language, "train", lambda windows, labels: sampled.extend(labels))
    frame = spark.createDataFrame([("aa", "one text")] * 300 + [("aa", f"text {i}") for i in range(20)], "lang string, text string")
    language.fit(frame, F.lit(True))
    assert len(sampled) == 21 * language.TRAIN_WINDOWS


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 5, 5], np.sort(rng.integers(0, 10**9, 3000)), np.arange(1000), [0] * 200 + [10**12]):
        coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
        assert coded.take(np.arange(len(values))).tolist() == list(values)


@needs_tokenizer
def test_piece_ids_equal_whole_text_ids():
    tokenizer = PieceTokenizer(tokenizer_definition(), max_pieces=50)
    texts = [r[1] for r in made_up_rows()] + ["don't  x's\n\n 12ab<|endoftext|>   b",
                                              "<|endoftext|>", "a  <|endoftext|>\n<|endoftext|>b "]
    whole = Tokenizer.from_str(tokenizer_definition())
    ids, offsets = tokenizer.encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == (whole.encode(text, add_special_tokens=False).ids if text else [])


@needs_tokenizer
def test_packing_and_token_files_hold_every_id(docs):
    tokenizer, rows = PieceTokenizer(tokenizer_definition()), sorted(docs.collect(), key=lambda r: r.doc_id)
    ids, offsets = token_files.with_end_ids(*tokenizer.encode(pa.array([r.text for r in rows])))
    want = {r.doc_id: ids[a:b].astype("<u4").tobytes() for r, a, b in zip(rows, offsets, offsets[1:])}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: b"".join(x for _, x in sorted(p)) for i, p in pieces.items()} == want
    for content in sequences.values():
        content.sort()
        assert [o for o, _ in content] == [sum(n for _, n in content[:k]) for k in range(len(content))]
        assert sum(n for _, n in content) <= packing.WINDOW
    read = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_offsets(docs).collect()}
    assert read == {r.doc_id: (a, b - a, zlib.crc32(want[r.doc_id])) for r, a, b in zip(rows, offsets.tolist(), offsets[1:].tolist())}


OPERATORS = [language.predict_languages, language.keep_identified, mixing.mix_sources, mixing.repeat_to_weights,
             near_duplicates.near_duplicates, near_duplicates.keep_one_of_each, fingerprints.compare_with_edits,
             line_templates.drop_recurring_lines, line_templates.without_recurring_lines,
             substring_index.remove_repeated_passages, transform_merge.remove_repeated_strings,
             *([packing.packing_plan, token_files.token_offsets] if "TOKENIZER_DIR" in os.environ else [])]
ONE_ROW_EACH = {language.predict_languages, mixing.mix_sources, near_duplicates.near_duplicates, fingerprints.compare_with_edits,
                line_templates.drop_recurring_lines, substring_index.remove_repeated_passages,
                transform_merge.remove_repeated_strings, token_files.token_offsets}


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_odd_rows_and_empty_tables(operator, odd_docs, no_docs):
    rows = operator(odd_docs).collect()
    assert len(rows) == odd_docs.count() if operator in ONE_ROW_EACH else rows
    assert operator(no_docs).collect() == []


def test_empty_embeddings(spark):
    assert embedding_duplicates.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
