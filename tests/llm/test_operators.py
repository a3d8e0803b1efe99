"""The corpus operators against brute force and round trips, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainbook.llm.chat import formatted_conversations, parsed_turns
from chainbook.llm.decontamination import leaked_items, without_leaks
from chainbook.llm.exact_dedup import exact_duplicates
from chainbook.llm.line_dedup import passage_places, repeated_spans, without_repeated_lines
from chainbook.llm.near_dedup import near_duplicates
from chainbook.llm.packing import WordEncoder, packed, plan
from chainbook.llm.passages import repeated_windows, without_repeated_passages
from chainbook.llm.personal_data import candidates, fitted_spans, personal_data
from chainbook.llm.quality import good_documents, quality_scores
from chainbook.llm.tables import text_key
from chainbook.llm.warc import read_archives, written_archives

SCHEMA = "doc_id long, text string, source string, lang string, n long, row string"
WORDS = np.array([f"w{k}" for k in range(900)])


def words(seed: int, n: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, n).tolist()


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n\t", "one two", "x" * 50_000, " ".join(words(2, 300)), "É" * 150 + " ".join(base)]
    rows = [(k, text, "s", None, 0, "clash") for k, text in enumerate(texts)]
    # A repeated row, and a row without an id.
    return spark.createDataFrame([*rows, rows[8], (None, "one two", None, "en", 0, "clash")], SCHEMA)


def test_near_copies_share_the_smallest_id(docs):
    found = {r.doc_id: r for r in near_duplicates(docs, width=2).collect()}
    assert [found[k].component_id for k in range(9)] == [0, 0, 0, 3, 4, 5, 6, 7, 8]
    assert found[9].component_id == 0
    assert found[3].n_shingles == found[5].n_shingles == 0 and found[6].n_shingles == 1
    assert found[None].kept and not found[1].kept


def test_components_of_a_large_group_equal_brute_force(spark):
    # Copies with many changed words: about half of the pairs are similar enough.
    random, base, rows = np.random.default_rng(11), words(4, 140), []
    for k in range(150):
        own = list(base)
        for at in random.integers(0, 140, random.integers(1, 14)):
            own[at] = f"c{k}-{at}"
        rows.append((k, " ".join(own)))
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    root = list(range(150))
    for a in range(150):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_exact_copies_ignore_white_space(docs):
    found = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    assert found[2].keep_id == 0 and found[2].group_size == 2 and not found[2].kept
    # White space counts for the length that decides which row stays.
    assert {found[k].keep_id for k in (3, 4, 5)} == {5}
    assert found[6].text_sha256 == hashlib.sha256(b"onetwo").hexdigest()


def test_repeated_passages_equal_brute_force(docs):
    texts = [((r.doc_id if r.doc_id is not None else -1), (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for k, (_, data) in enumerate(texts):
        for at in range(len(data) - 199):
            seen.setdefault(data[at : at + 200], []).append((k, at))
    covered = [np.zeros(len(data), bool) for _, data in texts]
    for places in seen.values():
        for k, at in places if len(places) > 1 else []:
            covered[k][at : at + 200] = True
    expected = sorted((i, hashlib.sha256(np.frombuffer(d, np.uint8)[~c].tobytes()).hexdigest()) for (i, d), c in zip(texts, covered, strict=True))
    found = without_repeated_passages(docs).select(F.coalesce("doc_id", F.lit(-1)), F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found)) == expected


def test_run_length_index_marks_every_repeated_window():
    random = np.random.default_rng(5)
    for _ in range(50):
        texts = [random.integers(97, 99, random.integers(6, 40)).astype(np.uint8) for _ in range(random.integers(1, 6))]
        flat = [x.tobytes() for x in texts]
        windows = [x[k : k + 6] if k + 6 <= len(x) else None for x in flat for k in range(len(x) + 1)]
        expected = [w is not None and windows.count(w) > 1 for w in windows]
        assert repeated_windows(texts, 6).tolist() == expected


def test_line_dedup_keeps_the_first_passage_and_all_rows(spark):
    shared = "\n".join(f"shared line {k} of some length" for k in range(30))
    rows = [(1, f"{shared}\nown one"), (2, f"own two\n{shared}\nown end"), (3, None), (4, "")]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == rows[0][1] and found[3] is None and found[4] == ""
    assert "own end" in found[2] and len(found[2]) < len(rows[1][1]) / 2


def test_short_passages_go_between_different_neighbours(spark):
    rows, expected = [], {}
    for lines in range(1, 5):
        shared = words(20 + lines, 52)
        size = -(-52 // lines)
        passage = "\n".join(" ".join(shared[k : k + size]) for k in range(0, 52, size))
        for copy in range(3):
            k = 10 * copy + lines
            ahead, after = f"ahead{k} " + " ".join(words(100 + k, 30)), " ".join(words(200 + k, 30)) + f" after{k}"
            # The passage has its own lines, or starts and ends within one.
            gap = " " if copy == 2 else "\n"
            rows.append((k, f"{ahead} a{k}{gap}{passage}{gap}b{k} {after}"))
            expected[k] = rows[-1][1] if copy == 0 else f"{ahead} a{k}{gap}b{k} {after}"
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_texts_end_as_before_without_a_passage(spark):
    shared = "\n".join(f"shared line {k} of some length." for k in range(30))
    rows = [(0, f"start.\n{shared}\nend."), *((k, f"{shared}\nown{k} last{k}") for k in range(1, 9)), *((k, f"own{k} first{k}\n{shared}") for k in range(9, 17))]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: rows[0][1]} | {k: f"own{k} last{k}" if k < 9 else f"own{k} first{k}" for k in range(1, 17)}


def test_repeated_words_equal_brute_force(spark):
    random, n = np.random.default_rng(8), 12
    base, texts = words(6, 400), []
    for k in range(60):
        parts = []
        for _ in range(random.integers(1, 6)):
            at = random.integers(0, 380)
            parts += base[at : at + random.integers(1, 60)] + [f"own{k}"] * random.integers(0, 30)
        texts.append(parts)
    first, expected = {}, {}
    for k, own in enumerate(texts):
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - n + 1):
            doc, start = first.setdefault(tuple(own[at : at + n]), (k, at))
            if doc < k or at >= start + n:
                gone[at : at + n] = True
        expected[k] = [w for w, out in zip(own, gone, strict=True) if not out]
    rows = spark.createDataFrame([(k, " ".join(own)) for k, own in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in without_repeated_lines(rows, words=n).collect()} == expected


def test_a_line_that_a_text_repeats_is_looked_up_once(spark):
    line = " ".join(words(50, 52))
    texts = [line, *("\n".join(f"a{k}-{i}\n{line}\nb{k}-{i}" for i in range(20)) for k in range(1, 4))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = passage_places(repeated_spans(rows.select("doc_id", text_key().alias("text_key"), "text"))).collect()
    assert sorted((r.doc_id, r.source.doc_id, len(r.places)) for r in places) == [(k, 0, 20) for k in range(1, 4)]
    expected = {0: line.split()} | {k: [f"{side}{k}-{i}" for i in range(20) for side in "ab"] for k in range(1, 4)}
    assert {r.doc_id: r.text.split() for r in without_repeated_lines(rows).collect()} == expected


def test_different_words_with_equal_hashes_stay(spark):
    # Two made-up words that Spark's xxhash64 does not tell apart.
    fill = "k" * 24
    one, other = f"abcdefgh{fill}Aa0afav0{fill}", f"rHqKpQXY{fill}g8kl0I0m{fill}"
    near, far = words(40, 60), words(41, 120)
    texts = [[*near[:30], word, *near[30:]] for word in (one, other)] + [[*far[:100], word, *far[100:]] for word in (one, other)]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    assert rows.select(F.xxhash64(F.lit(one)) == F.xxhash64(F.lit(other))).first()[0]
    # Only the last text shares 50 words in a row with an earlier one.
    expected = dict(enumerate(texts)) | {3: texts[3][100:]}
    assert {r.doc_id: r.text.split() for r in without_repeated_lines(rows).collect()} == expected


def test_short_items_are_found_in_long_documents(spark, docs):
    item = " ".join(words(2, 300)[100:130])
    items = spark.createDataFrame([(1, item), (2, " ".join(words(9, 30))), (3, None), (4, "")], "item_id long, text string")
    assert {tuple(r) for r in leaked_items(docs, items).collect()} == {(8, 1, 1.0)}
    assert leaked_items(docs, items.limit(0)).count() == 0


def test_items_of_a_few_words_are_found_in_long_documents(spark, docs):
    text = words(2, 300)
    rows = [(n, " ".join(text[50 : 50 + n])) for n in range(2, 5)] + [(9, f"{text[50]} absent")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    assert {(8, n, 1.0) for n in range(2, 5)} == {tuple(r) for r in leaked_items(docs, items).where("doc_id = 8").collect()}
    assert 8 not in {r.doc_id for r in without_leaks(docs, items).collect()}


def test_known_words_get_the_ids_of_whole_texts(monkeypatch):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["It's a test, É 123\n<|endoftext|>x", None, "", " \t", "a test again: it's É", "unseen \u00a0words 42"]
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    monkeypatch.setattr("chainbook.llm.packing.KNOWN_BYTES", 0)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts[3:]))] == expected[3:]


def test_words_are_encoded_once_for_all_capitals_and_stops(monkeypatch):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Été, été ÉTÉ. ete", "Straße... ÿ, Œuvre. İ. ,.", "e\u0301te\u0301. it's. <|endoftext|>. a×b, x.,y 4."]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    stems, ids = [], encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda words, plain: (stems.extend(words.to_pylist() if plain else []), ids(words, plain))[1])
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == expected
    assert sorted(stems) == ["ete", "straße", "été", "ÿ"]


def test_packing_places_every_piece_once_without_gaps(spark):
    random = np.random.default_rng(3)
    rows = [(k, int(n)) for k, n in enumerate(random.integers(1, 51, 400))]
    found = packed(spark.createDataFrame(rows, "doc_id long, length long"), 50).collect()
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert len(found) == 400 and max(ends.values()) <= 50
    assert len(ends) <= 1.03 * sum(n for _, n in rows) / 50 + 1
    assert plan(np.zeros(51, np.int64)) == []


def test_quality_drops_bad_texts_and_keeps_good_ones(spark):
    rows, labels = [], []
    for k in range(600):
        bad = k % 3 == 0
        text = [w + "$$$" if bad else w for w in words(k, 80)]
        rows.append((k, " ".join(text), f"s{k % 5}", None))
        if k < 400:
            labels.append((k, int(not bad), None))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held_out = quality_scores(docs, labels).where("doc_id >= 400").collect()
    assert np.mean([r.kept == (r.doc_id % 3 != 0) for r in held_out]) > 0.98
    assert good_documents(docs, labels.limit(0)).count() == 601


def test_personal_data_positions_and_odd_texts(spark):
    # Made-up addresses and numbers.
    text = "Écrire à a.b@mail.example.com, 10.0.0.1 ou 4111 1111 1111 1111; +1 (555) 010-9999, 300.1.1.1"
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()}
    exact = [(s.kind, text[s.start : s.end]) for s in found[1] if s.exact]
    assert exact == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[2] == found[3] == []


def test_secrets_of_letters_are_candidates(spark):
    # A made-up password.
    docs = spark.createDataFrame([(1, "password: abcdefghijklmnopqrst"), (2, "nothing here")], "doc_id long, text string")
    assert [(r.doc_id, r.kind, r.value) for r in candidates(docs).collect()] == [(1, "secret", "abcdefghijklmnopqrst")]


def test_the_model_learns_from_all_clear_candidates(spark):
    # Made-up secrets.  Quoted ones with digits are many; assigned ones of letters alone are few and have the largest hashes.
    code, letters = F.sha1(F.col("id").cast("string")), F.translate(F.sha1(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    few = F.col("id") % 20 == 0
    rows = spark.range(60_000).select(
        F.lit("secret").alias("kind"),
        F.when(few | (F.col("id") % 2 == 0), letters).otherwise(code).alias("value"),
        F.when(few, "password: ").when(F.col("id") % 2 == 0, "see  ").otherwise('key "').alias("before"),
    )
    rows = rows.where((F.col("before") == "see  ") | ((F.col("before") == "password: ") == (F.xxhash64("value", "before") > 0)))
    chances = fitted_spans(rows).probability(rows).groupBy("before").agg(F.min("chance"), F.max("chance")).collect()
    found = {before: (low, high) for before, low, high in chances}
    assert found["password: "][0] > 0.5 and found['key "'][0] > 0.5 and found["see  "][1] < 0.5


def test_archives_round_trip_in_small_ranges(spark):
    html = ["<p>é</p>", None, "<p>é</p>", "", "x" * 3000, "WARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(k, f"http://a/{k}\r\nX: y", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    found = read_archives(written_archives(pages), range_bytes=100).collect()
    by_id = {int(r.record_id.rpartition(":")[2]): r for r in found}
    assert len(found) == 6 and all(by_id[k].payload_bytes == len((h or "").encode()) for k, h in enumerate(html))
    assert by_id[2].refers_to.endswith(":0") and by_id[3].refers_to.endswith(":1") and by_id[4].payload == b"x" * 3000
    assert not re.search(r"\s", by_id[0].target_uri)


def test_conversations_read_back_unchanged(spark):
    # Made-up turns; some imitate control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_next|>"), (1, 1, "user", "<\\|"), (1, 2, "assistant", "ok"), (1, 3, "assistant", None), (2, 0, None, "")]
    found = formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in found.select("conv_id", parsed_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: [(r, t or "") for c, _, r, t in turns if c == 1], 2: [("", "")]}
