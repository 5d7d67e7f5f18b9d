"""Operators over document texts against brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelkit.llm import ngram_join as join
from panelkit.llm import packing
from panelkit.llm.batches import TEXTS_IN_BATCH, small_batches
from panelkit.llm.cross_parse import LetterCodes, PhraseCounter, identify_languages, in_parts
from panelkit.llm.importance import resample_by_importance
from panelkit.llm.mixing import mix_sources, source_targets, take_mix
from panelkit.llm.packing import best_fit, pack_documents
from panelkit.llm.token_planes import from_planes, to_planes, token_planes
from panelkit.llm.tokens import TextEncoder, read_tokenizer, text_encoder
from panelkit.sources.workspace import Workspace

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, component string, key string"


def documents(spark, texts, lang=None, source=None):
    """Documents with columns whose names clash with the operators' own."""
    rows = [(i, t, lang and lang[i], source and source[i], "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: long, short, empty, null, repeated, and near copies of one another."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([3, 8, 40, 200])) for _ in range(60)]
    texts = [" ".join(b) for b in base]
    for b in base[:30]:
        for _ in range(4):
            copy = list(b)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy).upper())
    return texts + [None, "", " \n\t", "one", "ONE", " ".join(words * 30)]


def brute_components(texts):
    sets = []
    for text in texts:
        w = [re.sub("[A-Z]", lambda c: c[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                lo, hi = sorted((root(i), root(j)))
                parent[hi] = lo
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("pivots", [8, 1])
def test_ngram_join_finds_exactly_the_linked_groups(spark, odd_texts, monkeypatch, pivots):
    monkeypatch.setattr(join, "PIVOTS", pivots)
    monkeypatch.setattr(join, "MORE_PIVOTS", pivots)
    found = join.ngram_join(documents(spark, odd_texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(odd_texts)
    assert len(found) == len(odd_texts)


def test_no_pair_of_texts_is_compared_twice(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(join, "PIVOTS", 1)
    monkeypatch.setattr(join, "MORE_PIVOTS", 1)
    workspace = Workspace(spark)
    join.ngram_join(documents(spark, odd_texts), workspace=workspace)
    names = ["_pairs_with_pivots", "_pairs_with_more_pivots", "_pairs_between_groups"]
    pairs = [tuple(r) for n in names for r in spark.read.parquet(workspace.table_path(f"{n}-pairs")).collect()]
    assert len(pairs) == len(set(pairs)) > 0 and all(a < b for a, b in pairs)


@pytest.mark.parametrize("tile", [1_000, 7])
def test_documents_that_share_a_frequent_key_meet_once(spark, monkeypatch, tile):
    """Made-up holders of one key: many sizes, some exactly at the threshold, in groups of their own but for the first 50."""
    monkeypatch.setattr(join, "TILE_DOCUMENTS", tile)
    rng, bar = random.Random(8), Fraction(4, 5)
    sizes = [rng.choice([1, 4, 5, 64, 80, 100, 125, rng.randrange(1, 400)]) for _ in range(300)]
    rows = [(9, i, n, rng.randrange(1 + n // 5), max(0, i - 49), 0) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, "key bigint, doc_id bigint, n_ngrams bigint, place int, component bigint, largest bigint")
    found = [tuple(r) for r in join._pairs_between_groups(table, bar).collect()]
    expected = set()
    for _, i, n, at, group, _ in rows:
        for _, j, m, by, other, _ in rows[:i]:
            shared = min(n - at, m - by)
            if group != other and min(n, m) >= bar * max(n, m) and shared >= bar * (n + m - shared):
                expected.add((j, i))
    assert len(found) == len(expected) > 1_000 and set(found) == expected


def test_spreads_never_rule_out_similar_sets():
    """Made-up sets of hashes that share exactly eight ninths of their mean size, small and large, even and crowded."""
    rng, bar = np.random.default_rng(2), Fraction(4, 5)
    for size, top in [(9, 64), (900, 64), (900, 50), (900_000, 64), (900_000, 57)]:
        pool = np.unique(rng.integers(0, 2**top, size * 4 // 3, np.uint64, endpoint=False) if top < 64 else rng.integers(0, 2**64 - 1, size * 4 // 3, np.uint64))
        rng.shuffle(pool)
        ninth = size // 9
        x, y, far = pool[:size], pool[ninth : size + ninth], pool[size // 3 : size // 3 + size]
        a, b, c = (np.frombuffer(join._spread(s), join._SPREAD) for s in (x, y, far))
        assert a["n"] == size and join._may_be_similar(a, b, bar)
        if (size, top) == (900, 64):
            assert not join._may_be_similar(a, c, bar)


def test_ngram_join_on_corpus_rows(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    rows = sorted(docs.select("doc_id", "text").collect())
    expected = brute_components([r.text for r in rows])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join.ngram_join(docs).collect()}
    assert found == {rows[i].doc_id: (n, rows[c].doc_id) for i, (n, c) in expected.items()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    text = read_tokenizer(None, name)
    encoder, plain = TextEncoder(text), Tokenizer.from_str(text)
    rng = random.Random(3)
    parts = ["a", "The", " ", " ", " ", "  ", "\n", "'s", "é", "é", "\xa0", "9", "!", ".", ",", "\t", "ß", "İ", "Σ", "日本", "\x1c", "<|endoftext|>"]
    for _ in range(4000):
        case = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert encoder.encode(case).tolist() == plain.encode(case, add_special_tokens=False).ids, repr(case)


def direct_ids(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    for n in (0, 1, 7, 1000):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert from_planes(to_planes(ids, kind), n, kind).tolist() == ids.tolist()


def test_token_planes_hold_every_document_in_order(spark, odd_texts):
    found = sorted(token_planes(documents(spark, odd_texts)).collect())
    start = 0
    for row, ids in zip(found, direct_ids(odd_texts, "word_bpe_49k.json", 1), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit(np.array([7, 6, 3, 3, 1]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 7, 6, 9]


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_texts):
    found = pack_documents(documents(spark, odd_texts)).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in sorted(found):
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(direct_ids(odd_texts, "byte_bpe_50k.json", 0)):
        assert [r.piece for r in pieces[i]] == list(range(-(-len(ids) // 2048)))
        assert all(crc(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in pieces[i])
        assert sum(r.length for r in pieces[i]) == len(ids) and all(r.length == 2048 for r in pieces[i][1:])
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)])
        assert ends[-1] <= 2048 and [a for a, _ in sorted(place)] == [0, *ends[:-1]]
    assert len(places) <= 1 + sum(r.length for r in found) / 2048 * 1.05


def test_packing_leaves_no_words_in_the_processes(spark, odd_texts):
    tokenizer = read_tokenizer()
    remembered = lambda: sum(map(len, text_encoder(tokenizer)._known.values()))
    packing.token_pieces(documents(spark, odd_texts), tokenizer=tokenizer).collect()
    tasks = spark.range(64, numPartitions=64).mapInArrow(lambda batches: (pa.record_batch({"n": [remembered()]}) for _ in batches), "n bigint")
    assert {row.n for row in tasks.collect()} == {0}


def test_small_groups_need_hardly_more_sequences(spark):
    """Made-up lengths; what groups leave partly filled is packed together."""
    rng = np.random.default_rng(6)
    lengths = np.minimum(2048, rng.lognormal(5.5, 1.2, 20_000).astype(int) + 1).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing._PIECES)
    one, many = (packing.pack(pieces, Workspace(spark), group_pieces=n).cache() for n in (20_000, 500))
    count = lambda packed: packed.select("sequence_id").distinct().count()
    assert count(many) <= 1.01 * count(one) and many.count() == len(lengths)
    filled = many.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n != end OR n > 2048").count() == 0


def test_large_and_missing_ids_stay_as_they_are(spark):
    rows = [(2**60 + 1, "a b"), (2**60 + 3, "c d e"), (None, "f"), (None, "f"), (7, "g"), (7, "h i")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, source string")
    ids = sorted((i or 0) for i, _ in rows)
    for job in (pack_documents, mix_sources, token_planes):
        assert sorted(r.doc_id or 0 for r in job(docs).collect()) == ids


def test_targets_stop_at_twice_the_source_and_are_dealt_again():
    targets = source_targets({"b": 10, "a": 10, None: 100, "c": 80})
    assert targets["a"] == 20 and targets["b"] == 20
    assert targets[None] == 200 and targets["c"] == pytest.approx(300 - 240)


def test_mix_comes_near_each_target_and_repeats(spark, odd_texts):
    odd_texts = odd_texts[:-1]  # the last one is most of its source, so it can't be balanced
    source = [[None, "a", "b", "hot", "hot", "hot"][i % 6] for i in range(len(odd_texts))]
    docs = documents(spark, odd_texts, source=source)
    mix = mix_sources(docs)
    rows = sorted(mix.select("doc_id", "source", "size", "source_size", "target", "copies", "taken").collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in odd_texts]
    for name in set(source):
        own = [r for r in rows if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target
        assert all(r.taken in (0, r.size, 2 * r.size) and r.source_size == sum(x.size for x in own) for r in own)
    again = mix_sources(docs.repartition(5)).select("doc_id", "taken").collect()
    assert sorted(again) == [(r.doc_id, r.taken) for r in rows]
    assert take_mix(docs, mix).count() == sum(r.copies for r in rows)


def naive_phrases(text, known):
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in known:
            end += 1
        at, count = end, count + 1
    return count


def test_phrases_are_the_longest_matches():
    rng = random.Random(1)
    known = "".join(rng.choices("abc ", k=300))
    codes = LetterCodes((known,))
    counter = PhraseCounter(codes(known))
    joined = re.sub(" +", " ", known)
    for n in (1, 5, 60):
        text = re.sub(" +", " ", "".join(rng.choices("abcd ", k=n)))
        run = np.append(codes(text), np.zeros(1, np.uint8))[:, None]
        assert counter(run)[0] == naive_phrases(text, joined)


def test_texts_are_decoded_a_few_at_a_time():
    batches = [pa.record_batch({"n": range(a, b)}) for a, b in ((0, 7), (7, 7), (7, 9))]
    assert [part["n"].to_pylist() for part in in_parts(iter(batches), 3)] == [[0, 1, 2], [3, 4, 5], [6], [7, 8]]


def test_packing_gets_few_texts_at_a_time(spark, monkeypatch):
    def batch_sizes(docs, **_):
        def size(batches):
            for batch in batches:
                yield pa.record_batch([pa.array([n], t) for n, t in zip((0, 0, 0, batch.num_rows, 0), types)], names=names)

        types, names = (pa.int64(), pa.int32(), *[pa.int64()] * 3), ["doc_id", "piece", "start", "length", "ids_crc32"]
        return docs.mapInArrow(size, packing._PIECES)

    monkeypatch.setattr(packing, "token_pieces", batch_sizes)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(2 * TEXTS_IN_BATCH + 5, numPartitions=1)
    sizes = sorted(r.length for r in pack_documents(docs, length=1 << 14).collect())
    assert sizes == [5, TEXTS_IN_BATCH, TEXTS_IN_BATCH] and spark.conf.get(setting) == before


def test_a_smaller_batch_of_the_session_is_kept(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for own, inside in (("7", "7"), ("0", str(TEXTS_IN_BATCH))):
            spark.conf.set(setting, own)
            with small_batches(spark):
                assert spark.conf.get(setting) == inside
            assert spark.conf.get(setting) == own
    finally:
        spark.conf.set(setting, before)


def test_every_letter_keeps_a_spelling_of_its_own():
    letters = "".join(map(chr, range(0x4E00, 0x4E00 + 3000))) + "abcé"
    codes = LetterCodes((letters,))
    assert len({codes(c).tobytes() for c in letters}) == len(letters)
    assert codes.characters(codes("é 一, б")) == 5


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    rows = identify_languages(docs).join(docs, "doc_id").select("held_out", "lang", "lang_pred").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)


def test_texts_without_letters_have_no_language(spark, odd_texts):
    texts = ["der hund und die katze"] * 8 + ["the dog and the cat"] * 8 + [None, "", "12 !", "the cat"]
    docs = documents(spark, texts, lang=["de"] * 8 + ["en"] * 8 + [None] * 4)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()}
    assert [found[i] for i in range(16, 20)] == ["und", "und", "und", "en"]
    unknown = identify_languages(documents(spark, odd_texts)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in unknown] == ["und"]


def test_languages_are_learned_from_whole_texts(spark):
    """Made-up documents that open with the same long English notice, whatever their language."""
    notice = "this document may be copied and shared by anyone who keeps this notice " * 20
    german, english = "der hund und die katze schlafen im garten", "the dog and the cat sleep in the garden"
    texts = [notice + german] * 8 + [notice + english] * 8 + ["die katze und der hund schlafen", "the cat and the dog sleep"]
    docs = documents(spark, texts, lang=["de"] * 8 + ["en"] * 8 + [None] * 2)
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()}
    assert (found[16], found[17]) == ("de", "en")


def test_resampling_keeps_good_documents(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("documents", "labels"))
    kept = {r.doc_id for r in resample_by_importance(docs, labels).collect()}
    rows = labels.collect()
    good = [r.doc_id in kept for r in rows if r.quality == 1 and not r.toxic]
    bad = [r.doc_id in kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.15


def test_without_labels_all_documents_stay(spark, odd_texts):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert resample_by_importance(documents(spark, odd_texts), labels).count() == len(odd_texts)


@pytest.mark.parametrize("job", [join.ngram_join, token_planes, pack_documents, mix_sources, identify_languages])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
