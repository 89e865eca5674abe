"""Vector codes, language-model scores and token alignment against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rillet.llm import language_model, token_alignment, vector_codes
from test_corpus import SCHEMA, made_up_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id long, embedding array<float>, label int, code string, error long"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


# ---------------------------------------------------------------- vector codes

def made_up_vectors() -> list[tuple]:
    """Invented vectors: clusters, copies of one vector, unusable ones and other lengths."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [[i, (centres[i % 12] + 0.2 * rng.normal(size=8)).tolist(), i % 5 if i % 7 else None] for i in range(500)]
    for i in range(300, 450):
        rows[i][1] = rows[300][1]
    rows[3][1], rows[4][1], rows[5][1] = None, [1.0, None, *[0.0] * 6], [float("nan"), *[0.0] * 7]
    rows[6][1], rows[7][1], rows[8][1], rows[9][1] = [float("inf"), *[0.0] * 7], [], [1.0] * 4, [0.0] * 8
    return [(*row, "clash", 1) for row in [*rows, rows[20]]]


def brute_force_codes(rows: list[tuple]) -> list[tuple]:
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    parts = np.floor(1024 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(int).reshape(len(kept), 4, 2)
    books = parts[:256].copy()

    def distances(position):
        return ((parts[:, None, position] - books[None, :, position]) ** 2).sum(axis=2)

    for _ in range(4):
        nearest = [distances(p).argmin(axis=1) for p in range(4)]
        for p in range(4):
            for entry in set(nearest[p]):
                books[entry, p] = parts[nearest[p] == entry, p].sum(axis=0) // (nearest[p] == entry).sum()
    found = [distances(p) for p in range(4)]
    errors = sum(d.min(axis=1) for d in found).tolist()
    of_label = defaultdict(int)
    for row, error in zip(kept, errors):
        of_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    return sorted((row[0], "".join(f"{d[i].argmin():02x}" for d in found), errors[i], of_label[row[2]], digest)
                  for i, row in enumerate(kept))


@pytest.mark.parametrize("partitions", [1, 5])
def test_vector_codes_match_brute_force(spark, partitions):
    rows = made_up_vectors()
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(partitions))
    assert sorted(map(tuple, found.collect())) == brute_force_codes(rows)


def test_parts_migrate_between_a_fixed_number_of_partitions(spark):
    books = np.array([[[0], [10]]] * 4)
    members = np.array([(p, 0, s, [10 * (s % 2)]) for p in range(4) for s in range(6)], vector_codes._member_type(1))
    start = spark.sparkContext.parallelize(list(vector_codes._grouped(members, vector_codes._owners(members) % 3)))
    moved, _ = vector_codes._migrate(start.partitionBy(3, vector_codes._as_partition), books)
    assert moved.getNumPartitions() == 3
    for own, groups in enumerate(moved.glom().collect()):
        for _, group in groups:
            assert (group["entry"] == group["salt"] % 2).all() and (vector_codes._owners(group) % 3 == own).all()
    assert sum(len(group) for _, group in moved.collect()) == len(members)


def test_nearest_entries_are_exact_for_large_numbers():
    rng = np.random.default_rng(0)
    parts, entries = rng.integers(-1 << 23, 1 << 23, (40, 300)), rng.integers(-1 << 23, 1 << 23, (9, 300))
    chosen, distance = vector_codes.nearest_entries(parts, entries)
    exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e)) for e in entries] for p in parts]
    assert distance.tolist() == [min(d) for d in exact] and chosen.tolist() == [d.index(min(d)) for d in exact]


def test_vector_codes_of_few_and_no_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "", 0)], VECTORS)).collect() == []
    alone = vector_codes.compress_vectors(spark.createDataFrame([(None, [1.5] * 4, None, "", 0)], VECTORS)).collect()
    assert [tuple(r)[:4] for r in alone] == [(None, "00000000", 0, 0)]


# ---------------------------------------------------------------- language model

def words_and_end(text: str | None) -> list[str | None]:
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def exact_scores(rows: list[tuple]) -> list[tuple]:
    single, pairs = Counter(), Counter()
    for doc_id, text, *_ in rows:
        if zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 7 != 2:
            words = words_and_end(text)
            single.update(words)
            pairs.update(zip([None, *words], words))
    size, strength = single.total() + len(single) + 1, language_model.STRENGTH
    result = []
    for doc_id, text, *_ in rows:
        words = words_and_end(text)
        result.append((doc_id, zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 7 == 2, len(words),
                       sum(single[w] > 0 for w in words), single.total(), sum(math.log10((single[w] + 1) / size) for w in words),
                       sum(math.log10((pairs[h, w] + strength * (single[w] + 1) / size) / (single[h] + strength))
                           for h, w in zip([None, *words], words))))
    return sorted(result, key=str)


@pytest.mark.parametrize("most_broadcast", [1 << 20, 10_000])
def test_scores_match_exact_counts(spark, most_broadcast):
    rows = [*made_up_rows(), *made_up_rows()[:4], (None, "a b c", *made_up_rows()[0][2:]), (9999, "Tree " * 200_000, *made_up_rows()[0][2:])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = language_model.score_texts(docs, most_broadcast=most_broadcast, segment_text=1 << 18)
    got, want = sorted(map(tuple, found.collect()), key=str), exact_scores(rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    np.testing.assert_allclose([g[5] for g in got], [w[5] for w in want], rtol=1e-9)
    # The filter rounds counts and now and then finds a pair that is not there.
    np.testing.assert_allclose([g[6] / g[2] for g in got], [w[6] / w[2] for w in want], atol=0.25)


def test_large_filters_do_not_read_texts_more_often(spark):
    rows, read = made_up_rows(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text").mapInArrow(counted, "doc_id long, text string")
    found = language_model.score_texts(docs, most_broadcast=1, segment_text=1 << 12)
    assert len(found.collect()) == len(rows) and read.value <= 4 * len(rows)


def test_common_and_rare_words_add_up(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr("rillet.llm.corpus_counts.MOST_COMMON", 200)
    got = sorted(map(tuple, language_model.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    want = exact_scores(rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    np.testing.assert_allclose([g[5] for g in got], [w[5] for w in want], rtol=1e-9)


def test_model_predicts_unseen_text_better_than_unigrams(spark):
    rng = np.random.default_rng(3)
    follows = {w: [f"w{x}" for x in rng.integers(0, 300, 4)] for w in [f"w{i}" for i in range(300)]}
    rows = []
    for i in range(300):
        words = ["w1"]
        for _ in range(150):
            words.append(follows[words[-1]][rng.integers(0, 4)])
        rows.append((i, " ".join(words)))
    unseen = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert len(unseen) > 20 and all(r.score > r.base_score for r in unseen)


def test_scores_of_no_documents(spark):
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).collect() == []


# ---------------------------------------------------------------- token alignment

def test_overlaps_match_plain_merging():
    rng = np.random.default_rng(1)
    for steps in (1, 3, 64):
        for _ in range(60):
            end = int(rng.integers(1, 60))
            a = np.array(sorted({*rng.integers(1, end + 1, rng.integers(0, 40)).tolist(), end}))
            b = np.array(sorted({*rng.integers(1, end + 1, rng.integers(0, 40)).tolist(), end}))
            at_a, at_b, closes = token_alignment.overlaps(a, b, steps)
            starts_a, starts_b = [0, *a[:-1].tolist()], [0, *b[:-1].tolist()]
            plain = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
            assert list(zip(at_a.tolist(), at_b.tolist())) == plain
            assert closes.tolist() == [bool(a[i] == b[j]) for i, j in plain]


def token_ends(pieces: list[bytes]) -> list[int]:
    return np.cumsum([len(p) for p in pieces]).tolist()


def brute_force_alignment(texts: list[tuple]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, documents = [], Counter()
    for doc_id, text in texts:
        links, groups, ids_a, ids_b = [], [], [], []
        if text:
            encoded = byte_level.encode(f" {text}", add_special_tokens=False)
            whole = f" {text}".encode()
            # Offsets count characters; a character cut into several tokens needs the byte alphabet.
            visible = [c for c in range(256) if chr(c).isprintable() and c != 0x20 and c != 0xAD]
            value = {chr(c): c for c in visible} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in visible)}
            a = [bytes(value[c] for c in token) for token in encoded.tokens]
            b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                 for i in model.encode(text)]
            if b"".join(a) == whole == b"".join(b):
                ids_a, ids_b = encoded.ids, model.encode(text)
                ends_a, ends_b = token_ends(a), token_ends(b)
                shared = sorted(set(ends_a) & set(ends_b))
                for start, end in zip([0, *shared], shared):
                    in_a = [i for i, e in enumerate(ends_a) if start < e <= end]
                    in_b = [j for j, e in enumerate(ends_b) if start < e <= end]
                    groups.append(",".join(str(ids_a[i]) for i in in_a) + "|" + ",".join(str(ids_b[j]) for j in in_b))
                    links += [(ids_a[i], ids_b[j]) for i in in_a for j in in_b
                              if ends_a[i] - len(a[i]) < ends_b[j] and ends_b[j] - len(b[j]) < ends_a[i]]
        documents.update(set(links))
        found.append((doc_id, len(ids_a), len(ids_b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (a, _), count in documents.items():
        best[a] = max(best[a], count)
    return sorted(((i, a, b, g, len(links), text, sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links))
                   for i, a, b, g, links, text in found), key=str)


@needs_tokenizers
@pytest.mark.parametrize("most_common", [1_000_000, 30])
def test_alignment_matches_brute_force(spark, monkeypatch, most_common):
    monkeypatch.setattr("rillet.llm.corpus_counts.MOST_COMMON", most_common)
    texts = [row[1] for row in made_up_rows() if len(row[1] or "") < 3000]
    texts += ["<|endoftext|> a<|endoftext|>", " ", "  \n\t ", "x ▁y", "a\x00b )\r\n{\r", "é①\xa0 b　c ", "\n\nx", "<0x0A> <s> </s> <unk>", "a b d"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame([(*row, 5, "clash") for row in rows], "doc_id long, text string, n_a int, links string")
    found = token_alignment.with_pair_counts(token_alignment.align_tokenizers(docs)).collect()
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found]
    assert sorted(got, key=str) == brute_force_alignment(rows)


@needs_tokenizers
def test_alignment_of_long_texts_and_none(spark):
    text = "ab cde " * 400_000
    got = token_alignment.align_tokenizers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    ids = [pair.split("|") for pair in got.groups.split(";")]
    assert got.n_groups == len(ids) and got.n_a + got.n_b - got.n_groups == got.n_links == sum(link.n for link in got.links)
    assert token_alignment.with_pair_counts(token_alignment.align_tokenizers(spark.createDataFrame([], SCHEMA))).collect() == []
