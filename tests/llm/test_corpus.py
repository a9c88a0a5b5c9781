"""Corpus operators against brute-force versions, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tickwright.llm import byte_pairs, packing, personal, piecewise, preference, quality, repeats, simhash, toxicity, wavelet
from tickwright.llm.byte_pairs import SPLIT_PATTERN
from tickwright.llm.word_tokens import WordEncoder

DOCS = "doc_id long, text string, lang string"
ODD_TEXTS = [None, "", " ", "a" * 900, "ab" * 400, "ä" * 300, "x\x1c y\x85z　漢字 it's \U0001f600", "One two, three.\n" * 60]


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghé") for _ in range(draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    own = [_words(i, 120) for i in range(12)]
    near = [own[1].replace("a", "b", 1), own[2][:300] + _words(99, 40), own[3], own[3]]
    return [*own, *near, *ODD_TEXTS]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def ids(word_tokenizer, texts) -> list[np.ndarray]:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(word_tokenizer)
    whole.encode_special_tokens = True
    return [np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for t in texts]


def test_repeated_strings_are_removed_as_by_brute_force(docs, texts):
    seen, want = set(), {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[doc] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), len(re.findall(b"\1+", gone)))
    rows = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == want
    assert rows[0].lang == "en"


def test_repeated_rows_and_rows_without_id_keep_their_text(spark):
    text = _words(5, 60)
    docs = spark.createDataFrame([(1, text, ""), (1, text, ""), (None, text, ""), (2, text, "")], DOCS)
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, len(text.encode()))]


def test_columns_of_the_input_survive_whatever_their_names(spark):
    text = _words(5, 60)
    names = ["windows", "cut", "found", "_found", "row", "kind"]
    docs = spark.createDataFrame([(i, text, *names) for i in range(2)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    cut = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [r.n_removed for r in cut] == [0, len(text.encode())] and all(r[n] == n for r in cut for n in names)
    tagged = personal.personal_data(docs, personal.SpanTagger()).collect()
    assert all(r[n] == n and r.spans == [] for r in tagged for n in names)


def test_operators_take_empty_tables(spark, word_tokenizer):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert repeats.remove_repeats(none).count() == simhash.near_duplicates(none).count() == 0
    assert packing.packed_documents(none, word_tokenizer).count() == toxicity.score_toxicity(none, labels).count() == 0
    assert piecewise.edit_fingerprints(none).count() == personal.personal_data(none, personal.train_on_rules(none)).count() == 0
    assert byte_pairs.encode(none, {bytes([b]): b for b in range(256)} | {b"ab": 256}).count() == 0


def test_simhash_groups_match_all_pairs(spark, docs, texts):
    draw = np.random.default_rng(2)
    values = list(draw.integers(0, 2**63, 300, dtype=np.uint64))
    for _ in range(400):
        values.append(values[draw.integers(len(values))] ^ (np.uint64(1) << np.uint64(draw.integers(60))) ^ (np.uint64(1) << np.uint64(draw.integers(60))))
    values = np.unique(np.array(values))
    prints = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "id long, fingerprint long")
    label = np.arange(len(values))
    i, j = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)
    while (label != (nearer := np.minimum(label, np.minimum.reduceat(label[j], np.searchsorted(i, label * 0 + np.arange(len(label))))))).any():
        label = nearer
    found = {r.vertex: r.component for r in simhash.connected_components(simhash.near_links(prints)).collect()}
    assert [found.get(k, k) for k in range(len(values))] == label.tolist()
    groups = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert groups[14].component_id == groups[15].component_id == 3
    assert groups[16].fingerprint == 0 and groups[18].component_id == 16


def test_word_encoder_gives_the_ids_of_whole_texts(word_tokenizer, texts, ids):
    found = list(WordEncoder(word_tokenizer).encode(pa.array(texts)))
    assert all((a == b).all() for a, b in zip(found, ids, strict=True))


def test_token_shards_read_back(spark, docs, word_tokenizer, ids, tmp_path):
    wavelet.write_shards(docs, word_tokenizer, str(tmp_path / "shards"))
    rows = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in wavelet.read_documents(spark, str(tmp_path / "shards")).collect()}
    starts = np.cumsum([0, *map(len, ids)])
    assert rows == {i: (starts[i], len(t), zlib.crc32(t)) for i, t in enumerate(ids)}


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 300, 3000)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.of(ids).to_bytes())
    assert (matrix.ids() == ids).all() and [matrix[i] for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 7, 299, 300, 5000):
        assert (matrix.find(token) == np.flatnonzero(ids == token)).all()
        assert matrix.count(token, 1700) == (ids[:1700] == token).sum()


def test_packing_fills_sequences_without_gaps(docs, word_tokenizer, ids):
    rows = packing.packed_documents(docs, word_tokenizer, capacity=256).collect()
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32 and r.start == 256 * r.piece
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and sum(ends.values()) == sum(map(len, ids))
    assert sorted(ends) == list(range(len(ends)))


def test_patterns_hold_every_piece_in_few_sequences():
    lengths, counts = np.unique(np.random.default_rng(3).integers(1, 900, 4000), return_counts=True)
    patterns = packing.solve_patterns(lengths, counts, 1024)
    held = {int(n): 0 for n in lengths}
    for times, uses in patterns:
        assert sum(n * k for n, k in uses.items()) <= 1024
        for n, k in uses.items():
            held[n] += times * k
    assert list(held.values()) == counts.tolist()
    assert sum(times for times, _ in patterns) <= 1.005 * (lengths @ counts) / 1024 + 1


def test_byte_pairs_match_tiktoken(docs, texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as f:
        ranks = byte_pairs.read_ranks(f.read())
    whole = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: r for r in byte_pairs.encode(docs, ranks, frequent=50).collect()}
    for doc, text in enumerate(texts):
        want = np.array(whole.encode_ordinary(text or ""), "<u4").tobytes()
        assert rows[doc].ids_sha256 == hashlib.sha256(want).hexdigest()
        assert rows[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_the_commonest_words_are_about_as_many_as_asked_for(spark):
    words = spark.range(3000).selectExpr("cast(id as string) word", "if(id < 100, 1000 + id, 2) n")
    found = [int(r.word) for r in byte_pairs._commonest(words, 1000).collect()]
    assert set(range(100)) <= set(found) and 800 < len(found) < 1200
    assert byte_pairs._commonest(words, 3000).count() == 3000


def test_words_are_cut_as_by_the_pattern():
    draw = random.Random(21)
    parts = ["a", "s", "re", "'", "'", "'ll", " ", " ", "\n", "\r\n", "1", "²", "é", "漢", "?!", "\x85", "\u2028", "\U0001f600"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(5000))]
    of, code, words = byte_pairs.split_words(pa.array(texts))
    found: list[list[str]] = [[] for _ in texts]
    for text, word in zip(of.tolist(), words.take(pa.array(code)).to_pylist()):
        found[text].append(word)
    assert found == [regex.findall(SPLIT_PATTERN, t or "") for t in texts]


def test_a_word_of_a_million_letters_is_merged_like_any_other():
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as f:
        ranks = byte_pairs.read_ranks(f.read())
    whole = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(22)
    for letters, size in (("abcdefghij", 3000), ("ab", 3000), ("é漢a", 2000), ("a", 2001)):
        word = "".join(draw.choices(letters, k=size))
        assert byte_pairs.merge_long_word(word.encode(), ranks) == whole.encode_ordinary(word)
    assert len(byte_pairs.merge_long_word(b"ab" * 500_000, ranks)) > 1000


def test_rules_take_numbers_of_any_length():
    # Made-up addresses whose last part has more zeros than a number may have digits.
    assert personal.rule_spans("1.2.3." + "0" * 5000)[0] == ("ip", 0, 5006)
    assert [s for s in personal.rule_spans("1.2.3.256 and 1.2.3." + "9" * 5000) if s[0] == "ip"] == []


def test_fingerprints_tell_edited_texts_from_others(docs, texts):
    prints = piecewise.edit_fingerprints(docs).withColumn("near", piecewise.likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
    rows = {r.doc_id: r for r in prints.withColumn("next", piecewise.likeness(F.col("fingerprint"), F.col("next_fingerprint"))).collect()}
    for doc, text in enumerate(texts):
        text, after = text or "", texts[doc - 1] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert all(rows[i].near > 0.2 and rows[i].next == 0 for i in range(1, 12)) and rows[15].next == 1


def test_fingerprints_of_repeated_lines_tell_edits_too(spark):
    # Made-up long texts: one line over and over, each followed by an ordinary text or by another line's.
    texts = [_words(i, 4000) if i % 3 == 0 else (_words(i, 40)[: 60 + 5 * i] + "\n") * (200 if i % 3 == 1 else 1500) for i in range(30)]
    prints = piecewise.edit_fingerprints(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS))
    near, after = (piecewise.likeness(F.col("fingerprint"), F.col(c)) for c in ("edited_fingerprint", "next_fingerprint"))
    rows = prints.select("doc_id", "fingerprint", near.alias("near"), after.alias("next")).collect()
    assert all(len(r.fingerprint) > 32 and r.next == 0 for r in rows)
    assert all(r.near > 0.2 for r in rows)


def test_toxicity_learns_invented_markers(spark):
    texts = [_words(i, 40) + (" zork vlimp zork" if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([*((i, t, "en") for i, t in enumerate(texts)), (400, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 401) if i < 400) and scores[400] < 0.5
    assert len({r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()}) == 1


def test_toxicity_learns_many_rare_markers(spark):
    # Made-up markers: each of 1300 words is in 15 of 1950 toxic examples and in no clean one.
    markers = [f"{zlib.crc32(b'%d' % i):08x}z" for i in range(1300)]
    texts = [" ".join(random.Random(i).choices(_words(7, 200).split(), k=15)) for i in range(3200)]
    for i in range(1950):
        texts[i] += " " + " ".join(markers[(i * 10 + k) % 1300] for k in range(10))
    for i in range(3000, 3100):
        texts[i] += " " + markers[(i - 3000) * 13]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 1950)) for i in range(3000)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum(scores[i] >= 0.5 for i in range(3000, 3100)) >= 95
    assert sum(scores[i] >= 0.5 for i in range(3100, 3200)) <= 5


def test_calibrated_votes_are_probabilities():
    draw = np.random.default_rng(9)
    votes = draw.random(4000)
    toxic = draw.random(4000) < 1 / (1 + np.exp(6 - 8 * votes))
    curve = toxicity.Calibration(votes, toxic, np.ones(4000))
    for low in np.arange(0, 1, 0.25):
        own = (votes >= low) & (votes < low + 0.25)
        assert abs(curve(votes[own]).mean() - toxic[own].mean()) < 0.03
    apart = toxicity.Calibration(np.array([0.0] * 9 + [1.0]), np.arange(10) == 9, np.ones(10))
    assert apart(np.array([0.0]))[0] < 0.2 < 0.5 < apart(np.array([1.0]))[0]
    assert toxicity.Calibration(votes, votes < 0, votes)(votes) is votes


def test_nearest_examples_are_those_of_brute_force():
    import pandas as pd

    draw = np.random.default_rng(4)
    vectors = pd.DataFrame({"doc_id": range(500), "terms": [draw.choice(40, 5, False) for _ in range(500)], "counts": [draw.integers(1, 9, 5) for _ in range(500)]})
    index = toxicity.ExampleIndex(vectors, draw.random(500) < 0.5, draw.random(40) + 1)
    weights = np.zeros((500, 40))
    for row, (terms, counts) in enumerate(zip(vectors["terms"], vectors["counts"])):
        weights[row, terms] = index._weigh(terms, counts)
    for terms, counts in zip(vectors["terms"][:50], vectors["counts"]):
        every = weights[:, terms] @ index._weigh(terms, counts).astype(np.float32)
        assert np.allclose(index.nearest(terms, counts)[1], np.sort(every)[::-1][:15], atol=1e-5)


def test_usual_range_and_limit_count_every_labelled_document(spark):
    # Invented statistics: 30,000 plain documents, and 60 at either end that a sample could lack.
    words = F.when(F.col("id") < 60, 300).when(F.col("id") >= 30_060, 900).otherwise(600)
    counts = spark.range(30_120).select(F.lit(100).cast("long").alias("n_words"), words.cast("long").alias("word_chars"), *[F.lit(0).cast("long").alias(c) for c in quality.COUNTS[2:]])
    found = quality.usual_range(counts)
    assert (found.low[0], found.high[0]) == (3.0, 9.0)
    assert quality.calibrate(np.array([0.4, 0.5, 0.6]), np.array([980, 15, 5]), np.array([1, 0, 9])) == 0.5


def test_quality_statistics_and_odd_tables(spark, docs):
    assert quality.measure("a b c\na b c\n# d")[:5] == (8, 8, 1, 1, 6)
    assert quality.measure(None)[:5] == (0, 0, 0, 0, 0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert rows[0].kept and rows[16].base_failed and not rows[16].kept
    assert quality.judge_quality(docs.limit(0), labels).count() == 0


def test_texts_abnormal_in_any_direction_are_rejected(spark):
    # Made-up junk: labelled examples are full of symbols; the others have only single letters, or very few words.
    draw = random.Random(8)
    good = [_words(i, 120) for i in range(600)]
    marked = [_words(i, 80) + " #$%" * 40 + _words(i + 1000, 20) for i in range(60)]
    letters = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=100)) for _ in range(40)]
    few = [" ".join(draw.choices(["ab", "cd", "ef", "gh", "ij", "kl", "mn", "op", "qr", "st", "uv", "wx"], k=80)) for _ in range(40)]
    rows = [*good, *marked, *letters, *few]
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(100, 660)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], DOCS), labels).collect()}
    assert sum(kept[i] for i in range(600)) >= 590
    assert not any(kept[i] for i in range(600, len(rows)))


def test_personal_data_rules_match_plain_patterns():
    draw = random.Random(6)
    for _ in range(5000):
        text = "".join(draw.choice("aé@@..+ -(01234567%") for _ in range(draw.randrange(50)))
        found = [s[1:] for s in personal.rule_spans(text) if s[0] == "email"]
        assert found == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]


def test_tagger_finds_held_out_spans(spark):
    draw = random.Random(7)  # invented numbers

    def phone() -> str:
        return f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"

    texts = [f"{_words(i, 8)} {phone()} {_words(i + 1000, 8)}" for i in range(300)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts[:250])], DOCS)
    tagger = personal.train_on_rules(docs)
    found = personal.model_spans(tagger, texts[250:])
    assert sum(f == personal.rule_spans(t) for f, t in zip(found, texts[250:])) >= 45
    clean = personal.redact(docs.limit(1).unionByName(spark.createDataFrame([(9, None, None)], DOCS)), tagger).collect()
    assert "<phone>" in clean[0].text and clean[1].text is None


def test_preferences_share_their_longest_prompt(spark):
    rows = [  # invented chat turns
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "yes"), (1, "chosen", 1, "assistant", "yes"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "no"), (2, "chosen", 0, "user", None),
    ]
    found = preference.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string"))
    one, two = found.orderBy("pair_id").collect()
    assert one.prompt == "<|im_start|>user\nhi<|im_end|>\n" and one.prompt_turns == 1
    assert [(p.text, p.train) for p in one.rejected] == [("<|im_start|>assistant\n", False), ("no<|im_end|>\n", True)]
    assert two.prompt == "" and len(two.chosen) == 2 and two.rejected == []
