"""Phrase mining, the Merkle manifest and chunked encoding against plain single-machine versions, on small made-up rows."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from opslake.llm import chunked_bpe, merkle_manifest, phrase_mining

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, leaf string, n string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang); three more columns have names that results use too."""
    return spark.createDataFrame([(i, t, lang, "web", None if t is None else len(t), "x", "x", "x") for i, t, lang in rows], DOCUMENT)


# ---------------------------------------------------------------------------
# Phrases.


def phrases_by_hand(rows, least, listed):
    found, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: a for p, a in found.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[1 + i:1 + i + k]) for p, a in often.items() for k in range(2, len(p) - 1) for i in range(len(p) - k)
             if a >= often[(p[0], *p[1 + i:1 + i + k])]}
    ranked = {}
    for (lang, *words), a in often.items():
        if (lang, *words) not in inner:
            count = lambda part: found[(lang, *part)]
            score, k = min((1000 * a * total[lang] // (count(words[:k]) * count(words[k:])), k) for k in range(1, len(words)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), (a, count(words[:k]), count(words[k:]), total[lang], score)))
    return {(lang, place, phrase.decode(), *rest) for lang, all_of_it in ranked.items()
            for place, (_, _, phrase, rest) in enumerate(sorted(all_of_it)[:listed], 1)}


def made_up_texts(seed, texts=150):
    rng = random.Random(seed)
    words = ["New", "york", "the", "The", "of", "straße", "a-b", "x\x1cy", "zz"]
    sentence = lambda: " ".join(rng.choices(words, [5, 5, 9, 3, 5, 2, 1, 1, 1], k=rng.randrange(12)))
    return [(i, rng.choice([". ", "\n", "  ", "\t", ","]).join(sentence() for _ in range(rng.randrange(4))), rng.choice(["en", "de", None])) for i in range(texts)]


@pytest.mark.parametrize("listed", [7, 2000])
def test_phrases_equal_plain_counts(spark, listed):
    rows = made_up_texts(3) + [(900, None, "en"), (None, "the of the of the of", "en"), (5, "new york new york", None)] * 4
    got = phrase_mining.mine_phrases(documents(spark, rows), least=6, listed=listed).collect()
    assert len(got) > 3 * min(listed, 20) - 3
    assert set(map(tuple, got)) == phrases_by_hand(rows, 6, listed)


def test_one_text_may_hold_most_of_all_words(spark):
    rows = [(1, "red fox " * 30_000, "en"), (2, "red fox. red hen", "en")]
    got = phrase_mining.mine_phrases(documents(spark, rows)).collect()
    assert set(map(tuple, got)) == phrases_by_hand(rows, 100, 2000)


def test_no_phrases_in_empty_tables(spark):
    assert phrase_mining.mine_phrases(documents(spark, [])).count() == 0
    assert phrase_mining.mine_phrases(documents(spark, [(1, None, None), (2, "", "en")])).count() == 0


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("entries", [1, 7, 5000])
def test_filters_lose_nothing(size, entries):
    rng = np.random.default_rng(size * entries)
    part_bits, part = 6, 37
    lanes = [rng.integers(0, 2**63, entries, np.uint64) * np.uint64(2) for _ in range(size)]
    lanes[0] = np.sort(lanes[0] >> np.uint64(part_bits) | np.uint64(part << 64 - part_bits))
    n = rng.integers(1, 70_000, entries)
    back, counts = phrase_mining.unpack_filter(size, part, part_bits, *phrase_mining.pack_filter(lanes, n, part_bits))
    assert all((a == b).all() for a, b in zip(lanes, back)) and (counts == n).all()


def test_phrases_with_equal_sums_stay_apart():
    first = np.array([5, 5, 5, 9], np.uint64)
    second = np.array([2, 1, 2, 2], np.uint64)
    (_, later), n = phrase_mining._combined([first, second], np.array([1, 10, 100, 1000]))
    assert later.tolist() == [1, 2, 2] and n.tolist() == [10, 101, 1000]


# ---------------------------------------------------------------------------
# Manifest.


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(leaves):
    levels = [list(leaves)]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    proof = lambda at: [levels[h][at >> h ^ 1] for h in range(len(levels) - 1) if at >> h ^ 1 < len(levels[h])]
    return levels[-1][0], [proof(at) for at in range(len(leaves))]


def manifest_by_hand(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for i, text, lang in sorted(rows, key=lambda r: r[0]):
        leaves.setdefault(lang, {})[i] = digest(*map(field, (i, "web", lang, None if text is None else len(text), text)))
    langs = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree_by_hand(leaves[lang].values()) for lang in langs}
    root, above = tree_by_hand([trees[lang][0] for lang in langs])
    return {i: (leaf, trees[lang][0], root, digest(*proof, *up)) for lang, up in zip(langs, above)
            for (i, leaf), proof in zip(leaves[lang].items(), trees[lang][1])}


@pytest.mark.parametrize("slot_bits", [2, 12])
def test_manifest_equals_plain_trees(spark, slot_bits):
    ids = [-2**63, -70, -1, 0, 1, 63, 64, 65, 1000, 5_000_000, 2**62, 2**63 - 1, *range(200, 240)]
    rows = [(i, f"text {i}" if i % 5 else None, [None, "", "de", "é"][k % 4]) for k, i in enumerate(ids)] + [(77, "alone", "zz")]
    docs = documents(spark, rows)
    checked = merkle_manifest.verify_documents(docs, merkle_manifest.build_manifest(docs, slot_bits)).collect()
    assert all(r.verified and r.folded_root == r.root for r in checked)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in checked} == manifest_by_hand(rows)


def test_manifest_finds_changed_and_unknown_documents(spark):
    rows = [(i, f"text {i}", "en") for i in range(20)]
    manifest = merkle_manifest.build_manifest(documents(spark, rows))
    given = [(3, "text 4", "en"), (4, "text 4", "en"), (5, "text 5", "de"), (99, "text 99", "en"), (None, "text", "en"), (6, None, "en")]
    checked = merkle_manifest.verify_documents(documents(spark, given), manifest).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.verified, r.leaf is None) for r in checked) == [
        (False, 3, False, False), (False, 4, True, False), (False, 5, False, True), (False, 6, False, False), (False, 99, False, True), (True, 0, False, True)]


def test_manifest_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", "en"), (1, "a", "en"), (2, "b", "en"), (2, "other", "en"), (None, "c", None)]
    docs = documents(spark, rows)
    checked = merkle_manifest.verify_documents(docs, merkle_manifest.build_manifest(docs)).collect()
    assert len(checked) == 5
    assert [r.verified for r in checked if r.doc_id == 1] == [True, True]
    assert sorted(r.verified for r in checked if r.doc_id == 2) == [False, True]
    assert merkle_manifest.build_manifest(docs.limit(0)).count() == 0


# ---------------------------------------------------------------------------
# Encoding.


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_whole_texts(spark, tokenizer):
    shared = "A passage that several documents hold, word for word, with its 1,234 numbers and names. " * 20
    texts = [None, "", " ", "One", shared, "Before it. " + shared, shared + " After it.", "x" * 50_000, "ab1" * 20_000, "漢字，" * 5000,
             " \n\t  spaces 　 and more  \n", "<|endoftext|>" * 900, "it's we'll", "\U00031350\U0001F600 é"]
    rows = {r.doc_id: r for r in chunked_bpe.encode_documents(documents(spark, [(i, t, "en") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")
    assert chunked_bpe.encode_documents(documents(spark, [])).count() == 0
    assert chunked_bpe.encode_documents(documents(spark, [(None, "a b", None), (1, "a b", None), (1, "a b", None)])).count() == 3


def test_cuts_inside_words_are_repaired(tokenizer, monkeypatch):
    monkeypatch.setattr(chunked_bpe, "LONGEST_CHUNK", 48)
    encoder = chunked_bpe.ChunkEncoder(os.environ["TOKENIZER_DIR"])
    rng = random.Random(5)
    parts = ["  ", "\n", " ", "a", "'ll", "<|endoftext|>", "漢字", "，", "12", "...", "　", "\U00031350", "é", "x" * 30, "'", "l"]
    inside = 0
    for i in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(200))).replace(" ", "" if i % 3 else " ")
        inside += bool(chunked_bpe.cuts(text)[1])
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert inside > 1000


def test_shared_passages_are_encoded_once():
    encoder = chunked_bpe.ChunkEncoder(os.environ["TOKENIZER_DIR"])
    rng = random.Random(1)
    passage = " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "epsilon"]) + str(rng.randrange(99)) for _ in range(2000))
    encoder.encode(passage)
    before = len(encoder.chunks)
    encoder.encode("Something else first. " + passage)
    assert before > 30 and len(encoder.chunks) <= before + 2
