"""Text operators against brute force, on small texts made up here, with nulls, repeats and clashing columns."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer, models

from geotally.llm import packing, pieces, repeats, sharding, simhash, token_counts, toxicity
from geotally.llm.components import components, smallest_reachable
from geotally.llm.text import WordTable, join_spread

SCHEMA = "doc_id long, text string, part string, shard string, score string, ids string, rest string"


def corpus(n: int = 60) -> list[tuple[int, str | None]]:
    """Made-up prose with copies, near copies, shared passages, odd white space and empty texts."""
    rng = random.Random(4)
    words = ["ab", "Cd,", "éf", "straße", "x'll", "日本語", "12.5", "<|endoftext|>", "it's", "▁a", " b", "a　b", "q" * 70]
    say = lambda k: " ".join(rng.choice(words) + str(rng.randrange(30)) * rng.randrange(2) for _ in range(k))
    shared = say(25)
    texts = [None, "", " \n", "one", say(3000), *(say(rng.randrange(5, 90)) for _ in range(n))]
    texts += [texts[9], texts[9], texts[4] + " end", f"{say(7)}\t{shared}\n{say(3)}", f"{shared} {say(30)} {shared}", None]
    return list(enumerate(texts, 3))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "p", "s", "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)


def test_simhash_groups(spark):
    docs = corpus()
    prints = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[j:j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame(spark, docs)).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


@pytest.mark.parametrize("blocks", [1, 3])
def test_split_shards_link_the_same(spark, blocks):
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 2**63, 400).astype(np.int64))
    prints = np.unique(np.r_[prints, *(prints[::3] ^ (1 << int(b)) for b in (3, 17, 60)), prints[::5] ^ 0x1001001001])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in prints], "fingerprint long").repartition(4), 4, blocks)
    group = smallest_reachable(len(prints), *np.nonzero(near))
    want = {int(prints[i]): int(prints[group == group[i]].min()) for i in range(len(prints)) if (group == group[i]).sum() > 1}
    got = {r.node: r.root for r in components(links).collect()}
    assert {**{r: r for r in got.values()}, **got} == want


def test_hot_keys_join_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(4000)] + [(i, 0) for i in range(2, 3000)] + [(None, 7)], "key long, n long")
    keyed = spark.createDataFrame([(i, -i) for i in range(2500)], "key long, value long")
    joined = join_spread(rows, keyed, "key")
    assert sorted(joined.collect()) == sorted(rows.join(keyed, "key").collect())


def test_near_links_find_every_pair():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 300, np.uint64)
    for bits in range(1, 7):
        masks = [sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in range(60)]
        prints = np.r_[prints, prints[:60] ^ np.array(masks, np.uint64)]
    found, levels = set(), list(range(8))
    for pairs in simhash.linked(prints, prints, levels, 4, 4):
        found |= set(map(tuple, pairs.T.tolist()))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert found == {(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near)) if prints[i] != prints[j]}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 100)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("least", [20, 7])
def test_repeated_passages_go(spark, least):
    docs, seen, want = corpus(), set(), {}
    for i, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - least + 1):
            window = tuple(words[at:at + least])
            if window in seen:
                gone |= set(range(at, at + least))
            seen.add(window)
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        want[i] = (len(words), len(gone), kept if gone else text)
    out = repeats.drop_repeats(frame(spark, docs), min_words=least)
    assert out.columns == [*frame(spark, docs).columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()} == want


def test_packing_keeps_every_id(spark):
    docs, path = corpus(), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, window = Tokenizer.from_file(path), 256
    rows = packing.pack_documents(frame(spark, docs), window=window).collect()
    for i, text in docs:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= window and len(ends) <= 1.1 * sum(ends.values()) / window + 1


def test_words_get_the_ids_they_have_in_the_text():
    """Letters whose lower case ends in a mark, marks alone and joined letters, among punctuation."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode, rng = packing.WordEncoder(tokenizer), random.Random(5)
    letters = "aZ9,.!'-_(İıŞşßǅﬁ한가日é\u0301\u0307\u0327²½Ωςـا్क"
    texts = ["DENİZLİ, var", "İ", "İ.", ".İ.", *("".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(20_000))]
    words = [text.encode().split() for text in texts]
    known = encode({w for own in words for w in own})
    for text, own in zip(texts, words, strict=True):
        ids = np.frombuffer(b"".join(map(known.__getitem__, own)), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_small_letters_are_not_joined_with_marks_of_capitals():
    """A capital T with two dots has no joined form, a small one has; a special token counts as one in small letters only."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["T\u0308", "(aT\u0308b)", "H\u0331a,", "t\u0308", "<|ENDOFTEXT|>", "a<|ENDOFTEXT|>b", "a<|endoftext|>b.", " ", "", "..", " Plain, words\n"]
    encode = packing.WordEncoder(tokenizer)
    for text, ids in zip(texts, packing.document_ids(pa.array(texts), encode), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_plain_words_need_no_preparation(monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode, prepared = packing.WordEncoder(tokenizer), []
    ids = encode.ids
    monkeypatch.setattr(encode, "ids", lambda text: prepared.append(text) or ids(text))
    encode({b"Harbour", b"(harbour)", b"harbours,", b"HARBOUR,"})
    assert not any("arbour" in text for text in prepared)


def test_long_words_are_not_kept():
    table = WordTable(lambda words: {w: len(w) for w in words}, most=5)
    table.learn({"a" * 500, "b"})
    assert table == {"a" * 500: 500, "b": 1}
    table.learn({"c", "b"})
    assert table == {"b": 1, "c": 1}
    table.learn(set("defgh"))
    assert table == dict.fromkeys("defgh", 1)


def test_plan_uses_every_piece():
    lengths = np.random.default_rng(3).lognormal(4, 1, 50_000).astype(int) % 299 + 1
    histogram = np.bincount(lengths, minlength=300)
    packs, used = packing.plan_packs(histogram, 300), np.zeros(300, int)
    for times, lengths in packs:
        assert sum(lengths) <= 300
        np.add.at(used, lengths, times)
    assert (used == histogram).all()
    assert sum(t for t, _ in packs) * 300 < 1.01 * (histogram * np.arange(300)).sum()


def test_pieces_match_a_unigram_model_and_decode(spark):
    model, docs = pieces.load_pieces(), corpus()
    vocabulary = [(f"\0{i}", -1000.0) for i in range(len(model.texts))]
    for piece, i in model.ids.items():
        vocabulary[i] = piece, model.scores[piece]
    for value, i in enumerate(model.byte_ids):
        vocabulary[i] = f"<0x{value:02X}>", -1000.0
    expected = Tokenizer(models.Unigram(vocabulary, 0, True))
    out = pieces.decode_texts(pieces.encode_texts(frame(spark, docs), model), model)
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame(spark, docs), model).collect()}
    texts = dict(docs)
    for r in out.collect():
        words = pieces.pre_tokens((texts[r.doc_id] or "").encode())
        assert r.ids == [i for w in words for i in expected.encode(w, add_special_tokens=False).ids]
        assert r.decoded == (texts[r.doc_id] or "") and counted[r.doc_id] == len(r.ids)


def test_indented_text_takes_as_many_pieces_as_merges_make(spark):
    code = "def f(x):\n    if x:\n        return x + 1\n    return 0"
    texts = [code, code.replace("\n", ";\r\n"), "a  b", "  a", "a  ", f"a{' ' * 20}b", " " * 40, "a   \n\n  b", "\r\n \r\r\n"]
    merges = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model, docs = pieces.load_pieces(), frame(spark, list(enumerate(texts)))
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()}
    assert counted == {i: len(merges.encode(x)) for i, x in enumerate(texts)}
    for r in pieces.decode_texts(pieces.encode_texts(docs, model), model).collect():
        assert r.decoded == texts[r.doc_id] and len(r.ids) == counted[r.doc_id]


@pytest.mark.parametrize("copies", [0, 400])
def test_shards_are_even_and_gapless(spark, copies):
    docs = [*corpus(200), *((1000 + i, "the same text") for i in range(copies))]
    rows = sharding.shard_by_bytes(frame(spark, docs), 5).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i, t or "") for i, t in docs)
    sizes = [sum(len((r.text or "").encode()) + 16 for r in rows if r.shard == s) for s in range(5)]
    largest = max(len((t or "").encode()) + 16 for _, t in docs)
    assert max(sizes) - min(sizes) <= 2 * largest
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_segments_are_maximal():
    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-3, -2, -1, 1, 2, 3]) for _ in range(rng.randrange(1, 14))]

        def split(a, b):  # the best segment, shortest first, then what lies beside it
            best = max(((sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            return [] if best[0] <= 0 else split(a, best[2]) + [(best[2], best[3], best[0])] + split(best[3], b)

        assert toxicity.segments(scores) == split(0, len(scores))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)
    say = lambda bad: " ".join("vile" if bad and rng.random() < 0.1 else f"w{chr(97 + rng.randrange(26))}" for _ in range(80))
    rows = [(i, say(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    labelled = spark.createDataFrame([(t, y) for i, t, y in rows if i < 400] + [(None, 0), ("vile", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    docs = frame(spark, [(i, t) for i, t, _ in rows if i >= 400] + [(-1, None), (-2, "")])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 400)
    assert right >= 195 and scores[-1] == scores[-2] == min(scores.values())


@pytest.mark.parametrize("labels", [300, 12_000])
def test_toxicity_with_few_and_many_labels(spark, labels):
    """Topics lean faintly towards toxic texts here, which many labels make significant."""
    rng = random.Random(11)
    common = [f"{a}{b}er" for a in "bcdfgklmn" for b in "aeiou"]

    def say(bad):
        words = [rng.choice(common[:30] if rng.random() < (0.55 if bad else 0.45) else common) for _ in range(40)]
        return " ".join(words[:20] + (["vile", "scum", "vermin"][:rng.randrange(2, 4)] if bad else []) + words[20:])

    rows = [(i, say(i % 8 == 0), int(i % 8 == 0)) for i in range(labels + 400)]
    model = toxicity.fit_toxicity(spark.createDataFrame([x[1:] for x in rows[:labels]], "text string, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, [x[:2] for x in rows[labels:]]), model).collect()}
    assert [i for i, _, y in rows[labels:] if (scores[i] >= 0.5) != bool(y)] == []


def test_clean_text_that_scores_above_zero_is_refused():
    with pytest.raises(ValueError, match="above zero"):
        toxicity.chance_decay(np.array([3.0]), np.array([0.5]), -0.3)


def test_empty_tables(spark):
    none, model = frame(spark, []), pieces.load_pieces()
    for out in (simhash.near_duplicates(none), repeats.drop_repeats(none), packing.pack_documents(none),
                sharding.shard_by_bytes(none, 4), pieces.encode_texts(none, model), token_counts.count_tokens(none, model),
                toxicity.score_toxicity(none, toxicity.fit_toxicity(none.selectExpr("text", "1 AS toxic")))):
        assert out.count() == 0
    assert toxicity.ToxicityModel().probability(np.zeros(1)) < 0.5
