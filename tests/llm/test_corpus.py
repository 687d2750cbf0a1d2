"""Text-corpus operators against brute force, round trips and held-out rows.

All texts are made up by the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logsift.llm import exact_dedup, fingerprint, language, license_scan, mixing, near_dup, packing, passages, quality, url_filter
from logsift.llm.words import ALPHANUMERIC, SPACED, hash_words, shingles
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu".split()


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def _docs(spark, texts, **columns):
    """Documents with odd rows: texts as given, a clashing extra column."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'x' as score")


@pytest.fixture(scope="module")
def odd(spark):
    base = _prose(1, 120)
    edited = base.split()
    edited[60] = "changed"
    long = _prose(2, 30_000)
    return _docs(spark, [base, None, "", base, " ".join(edited), "one two", "one  two", long, "...", _prose(3, 80), base])


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def test_words_and_runs_match_plain_python():
    texts = ["a b  c", "", None, "\té ü\nb", _prose(4, 20_000), "x" * 70_000 + " y"]
    words = hash_words(pa.array(texts), SPACED)
    split = [(t or "").split() for t in texts]
    assert np.diff(words.bounds).tolist() == [len(s) for s in split]
    seen = {}
    for own, hashes in ((s, words.of(i)) for i, s in enumerate(split)):
        assert all(seen.setdefault(w, h) == h for w, h in zip(own, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)
    assert np.diff(shingles(words, 5).bounds).tolist() == [1, 0, 0, 1, 19_996, 1]


def test_packing_fills_sequences_and_keeps_every_token(spark, odd, empty):
    vocabulary = packing.default_vocabulary()
    packed = packing.pack(packing.token_pieces(odd, vocabulary))
    rows = packed.orderBy("sequence_id", "offset").collect()
    at = Counter()
    for r in rows:
        assert r.offset == at[r.sequence_id] and r.length * 4 == len(r.tokens)
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 2048 and len(at) <= -(-sum(at.values()) // 2048) + 1
    encode = packing.encoder(vocabulary)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for doc_id, text in texts.items():
        tokens = b"".join(r.tokens for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start))
        assert tokens == np.append(encode(text), 0).astype("<u4").tobytes()
    assert packing.pack(packing.token_pieces(empty, vocabulary)).count() == 0


def test_fast_token_ids_equal_the_reference_tokenizer():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.default_vocabulary())
    encode = packing.encoder(packing.default_vocabulary())
    for text in ["", "It's  3 €\n\n ok\t", "日本語 text…  ", _prose(5, 300)]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_cuckoo_index_inserts_deletes_and_grows():
    index, keys = exact_dedup.CuckooIndex(size=4), [random.Random(i).randbytes(32) for i in range(3000)]
    for i, key in enumerate(keys):
        index.put(key, i)
    assert len(index) == 3000 and [index.get(k) for k in keys] == list(range(3000))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [index.get(k) for k in keys[:4]] == [None, 1, None, 3]


def test_exact_copies_match_sql(spark, odd, empty):
    con = duckdb.connect()
    con.sql(f"create view documents as select * from read_parquet('{data_dir('odd')}/documents.parquet')")
    want = con.sql(exact_dedup.FIND_EXACT_COPIES_SQL).fetchall()
    got = exact_dedup.find_exact_copies(spark, data_dir("odd")).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert {r.doc_id for r in exact_dedup.without_copies(odd).collect()} == {0, 1, 4, 5, 7, 8, 9}
    assert exact_dedup.without_copies(odd.union(odd)).count() == 7
    shared_ids = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (2, "b", "y"), (2, "c", "z"), (None, "d", "v"), (None, "e", "w")], "doc_id long, text string, digest string")
    assert sorted(r.text for r in exact_dedup.without_copies(shared_ids).collect()) == ["a", "b", "c", "d", "e"]
    assert exact_dedup.exact_copies(empty).count() == 0


def test_live_index_follows_additions_and_removals(spark):
    rows = lambda *keys: spark.createDataFrame([(bytearray(k),) for k in keys], "digest binary")
    live = exact_dedup.update_live(rows().selectExpr("digest", "1L as copies"), rows(b"a" * 32, b"a" * 32, b"b" * 32), rows(b"c" * 32))
    live = exact_dedup.update_live(live, rows(), rows(b"a" * 32, b"b" * 32))
    assert [(bytes(r.digest), r.copies) for r in live.collect()] == [(b"a" * 32, 1)]


def _runs_of_five(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_similarity_join_finds_exactly_the_pairs_of_brute_force(spark, odd, empty, monkeypatch):
    rng, texts = random.Random(8), [None, "", "a b", "a b"]
    for group in range(12):
        base = _prose(100 + group, 90).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(90)] = "other"
            texts.append(" ".join(copy))
    sets = [_runs_of_five(t) for t in texts]
    alike = lambda i, j: (texts[i] or "") == (texts[j] or "") or (sets[i] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8)
    want = {i: sum(bool(alike(i, j)) for j in range(len(texts)) if j != i) for i in range(len(texts))}
    for block in (1000, 3):
        monkeypatch.setattr(near_dup, "BLOCK_TEXTS", block)
        assert {r.doc_id: r.n_links for r in near_dup.similar_documents(_docs(spark, texts)).collect()} == want
    assert near_dup.similar_documents(empty).count() == 0
    assert {r.doc_id for r in near_dup.one_per_class(odd).collect()} == {0, 1, 5, 7, 8, 9}


def test_different_texts_under_one_id_are_compared_each_on_its_own(spark):
    one, two, other = _prose(20, 90), _prose(20, 90) + " more", _prose(21, 90)
    docs = spark.createDataFrame([(1, one), (2, two), (2, other), (3, other + " more"), (4, "a b c"), (4, one + " end")], "doc_id long, text string")
    assert Counter(map(tuple, near_dup.similar_documents(docs).select("doc_id", "class_id", "n_links").collect())) == Counter(
        [(1, 1, 2), (2, 1, 2), (2, 2, 1), (3, 2, 1), (4, 4, 0), (4, 1, 2)]
    )
    assert Counter(map(tuple, near_dup.one_per_class(docs).collect())) == Counter([(1, one), (2, other), (4, "a b c")])


def test_shared_passages_are_found_where_they_stand(spark, odd, empty):
    shared = _prose(50, 60)
    edited = shared.replace(shared.split()[30], "edited", 1)
    texts = [_prose(51, 200), f"{_prose(52, 40)} {shared} {_prose(53, 30)}", _prose(54, 90), f"{_prose(55, 7)} {edited} {_prose(56, 100)}", None, "", "a b"]
    found = passages.repeated_passages(_docs(spark, texts)).collect()
    assert [(r.doc_id, r.first_word, r.source_id, r.source_first_word) for r in found] == [(3, 7, 1, 40)]
    assert found[0].n_words == 60 and found[0].agreeing_words >= 58
    assert {(r.doc_id, r.source_id) for r in passages.repeated_passages(odd).collect()} == {(3, 0), (4, 0), (10, 0)}
    assert passages.repeated_passages(empty).count() == 0


def _edited(text: str, every: int, first: int = 0) -> str:
    """``text`` with one word changed in every so many."""
    return " ".join(f"x{i}" if i % every == first else w for i, w in enumerate(text.split()))


def _inserted(text: str, *places: int) -> str:
    words = text.split()
    for n, i in enumerate(places):
        words.insert(i + n, "inserted")
    return " ".join(words)


def _found(spark, texts):
    return {(r.doc_id, r.source_id) for r in passages.repeated_passages(_docs(spark, texts)).collect()}


def test_passages_of_everyday_phrases_are_found(spark):
    copies = 40
    shared = [_prose(1000 + i, 60) for i in range(copies)]
    phrases = [" ".join(s.split()[i : i + 6]) for s in shared for i in range(0, 55, 2)]
    random.Random(1).shuffle(phrases)
    earlier = [f"{_prose(2000 + i, 30)} {p} {_prose(3000 + i, 30)}" for i, p in enumerate(phrases)]
    texts = earlier + [f"{_prose(4000 + i % copies + i, 40)} {s} {_prose(5000 + i, 40)}" for i, s in enumerate(shared * 2)]
    n = len(earlier)
    assert _found(spark, texts) == {(n + copies + i, n + i) for i in range(copies)}


@pytest.mark.parametrize(("every", "least"), [(10, 60), (7, 59), (5, 57)])
def test_passages_with_spread_edits_are_found(spark, every, least):
    shared = [_prose(6000 + i, 60) for i in range(60)]
    texts = [f"{_prose(7000 + i, 40)} {s} {_prose(7100 + i, 40)}" for i, s in enumerate(shared)]
    texts += [f"{_prose(7200 + i, 40)} {_edited(s, every, every - 1)} {_prose(7300 + i, 40)}" for i, s in enumerate(shared)]
    found = _found(spark, texts)
    assert found <= {(60 + i, i) for i in range(60)} and len(found) >= least


def test_passages_with_inserted_and_missing_words_near_their_ends_are_found(spark):
    shared = [_prose(8000 + i, 55) for i in range(80)]
    places = [(12,), (43,), (4, 50), (12, 13, 40)]
    longer = [_inserted(s, *places[i % 4]) for i, s in enumerate(shared)]
    texts = [f"{_prose(8100 + i, 40)} {s if i % 2 else t} {_prose(8200 + i, 40)}" for i, (s, t) in enumerate(zip(shared, longer, strict=True))]
    texts += [f"{_prose(8300 + i, 40)} {t if i % 2 else s} {_prose(8400 + i, 40)}" for i, (s, t) in enumerate(zip(shared, longer, strict=True))]
    assert _found(spark, texts) == {(80 + i, i) for i in range(80)}


def test_texts_that_repeat_themselves_are_covered_by_few_rows(spark):
    texts = [f"{_prose(95, 40)} {'so on ' * 40}{_prose(96, 40)}", f"{_prose(97, 33)} {'so on ' * 200}{_prose(98, 40)}"]
    found = passages.repeated_passages(_docs(spark, texts)).collect()
    covered = {w for r in found for w in range(r.first_word, r.first_word + r.n_words)}
    assert set(range(33, 408)) <= covered <= set(range(33, 433)) and len(found) <= 2 * 400 // 25 + 2


def test_passages_of_different_texts_under_one_id_are_found(spark):
    one, two = _prose(90, 70), _prose(91, 70)
    rows = [(1, f"{_prose(92, 30)} {one}"), (1, two), (2, f"{two} {_prose(93, 9)}"), (2, f"{_prose(94, 300)} {one}"), (2, two)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.source_id, r.source_first_word) for r in found} == {(2, 0, 1, 0), (2, 300, 1, 30)}


def test_mix_meets_targets_and_repeats_itself(spark, empty):
    docs = _docs(spark, [_prose(i, 20 + i % 50) for i in range(800)])
    plan = {r.source: r for r in mixing.source_targets(docs.selectExpr("source", "size(split(text, ' ')) as size")).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in plan.values())
    mixed = mixing.mix(docs).collect()
    words = Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    assert all(abs(words[s] - r.target) < 20 for s, r in plan.items())
    assert max(Counter(r.doc_id for r in mixed).values()) <= 2
    assert Counter(r.doc_id for r in mixed) == Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert mixing.mix(empty).count() == 0


def test_mix_takes_documents_by_their_odds(spark):
    sizes = spark.range(40_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', null) as source", "case id % 5 when 0 then 0 else pow(4, id % 5)  end as words")
    sized = sizes.selectExpr("doc_id", "source", "cast(words as long) as size").withColumn("weight", mixing.length_weight())
    plan = mixing.cuts(sized, mixing.source_targets(sized, share=0.9)).cache()
    classes = {(r.source, r.weight): r for r in plan.collect()}
    taken = mixing.copies_taken(sized, plan).where("size > 0").groupBy("source", "weight", "target").agg(
        F.avg("copies").alias("copies"), F.max("copies").alias("most"), F.sum(F.col("copies") * F.col("size")).alias("words")
    ).collect()
    assert len(taken) == 8
    for source in ("a", None):
        rows = sorted((r for r in taken if r.source == source), key=lambda r: r.weight)
        assert abs(sum(r.words for r in rows) - rows[0].target) <= 256
        expected = [classes[source, r.weight].whole + classes[source, r.weight].inclusion for r in rows]
        assert expected == sorted(expected) and expected[0] < expected[-1] <= 2 and max(r.most for r in rows) <= 2
        assert all(abs(r.copies - e) < 0.03 for r, e in zip(rows, expected, strict=True))
        free = [(r.weight, e) for r, e in zip(rows, expected, strict=True) if e < 2]
        assert all(e / w == pytest.approx(free[0][1] / free[0][0]) for w, e in free)


def test_mix_by_a_given_weight_leaves_out_what_has_none(spark):
    docs = _docs(spark, [_prose(i, 30) for i in range(600)])
    mixed = mixing.mix(docs, share=0.5, weight=F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3)).collect()
    taken = Counter(r.doc_id % 3 for r in mixed)
    assert taken[0] == 0 and taken[2] == pytest.approx(2 * taken[1], rel=0.25)


def test_language_of_held_out_texts(spark):
    rows = language.identify_languages(spark, data_dir("sf0.01")).join(
        spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    held = [r for r in rows.collect() if r.held_out]
    assert all((zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in held)
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.97


def test_languages_are_learned_from_whole_texts(spark):
    notice = _prose(400, 1200)
    assert len(notice) > 16 * language.WINDOW
    body = {"aa": lambda i, n: _prose(i, n).replace("k", "z"), "bb": lambda i, n: _prose(i, n).replace("l", "w").replace("d", "v")}
    rows = [(f"{notice} {make(500 + i, 6000)}", lang) for lang, make in body.items() for i in range(40)]
    net = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(make(600 + i, 300), lang) for lang, make in body.items() for i in range(20)], "text string, lang string")
    found = new.select("lang", language.language(net).alias("found")).collect()
    assert sum(r.lang == r.found.lang_pred for r in found) >= 38


def test_texts_without_letters_have_no_language(odd, empty):
    net = language.train(["the cat and the dog"] * 5 + ["der hund und die katze"] * 5, ["en"] * 5 + ["de"] * 5, steps=20)
    kept = language.in_known_language(odd, net, 0.0)
    assert {r.doc_id for r in kept.collect()} == {0, 3, 4, 5, 6, 7, 9, 10} and kept.columns == odd.columns
    assert language.in_known_language(empty, net).count() == 0


def test_quality_of_held_out_documents(spark, odd, empty):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").select("doc_id", "quality")
    held = [r for r in quality.score_quality(spark, data_dir("sf0.1")).join(labels, "doc_id").collect() if r.held_out]
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.97
    assert quality.with_statistics(odd).count() == odd.count() and quality.with_statistics(empty).count() == 0


def test_fingerprints_survive_edits_only(spark):
    texts = [_prose(i, 150) for i in range(200)]
    terms = fingerprint.lexicon(_docs(spark, texts), rarest=0.01, commonest=0.5)
    counts = Counter(w for t in texts for w in set(t.split()))
    assert len(terms) == sum(2 <= n <= 100 for n in counts.values())
    edited = [" ".join([*t.split()[:130], "some", "other", "words"]) for t in texts]
    a, b = fingerprint.fingerprints(pa.array(texts), terms), fingerprint.fingerprints(pa.array(edited), terms)
    like = fingerprint._alike
    assert np.median([like(x, y) for x, y in zip(a, b, strict=True)]) > 0.5
    assert np.median([like(x, y) for x, y in zip(a, a[1:], strict=False)]) < 0.2
    assert fingerprint.fingerprints(pa.array([None, "", "..."]), terms) == ["", "", ""] and like("", "") == 1 and like(None, "") == 0


def test_one_lexicon_term_never_decides_a_fingerprint():
    known, others = [f"known{i}" for i in range(150)], [f"other{i}" for i in range(400)]
    terms = np.sort(hash_words(pa.array([" ".join(known)]), ALPHANUMERIC).hashes)
    marks = fingerprint.fingerprints(pa.array([" ".join([*known[:n], *others]) for n in range(150)]), terms)
    steps = [fingerprint._alike(a, b) for a, b in zip(marks, marks[1:], strict=False)]
    assert min(steps) > 0.4 and np.median(steps) > 0.8


def test_url_rules_and_trust(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://good.org/fr/1", '<a href="http://mid.io/x">'), (2, "http://mid.io/a?b", None), (4, "http://spam.io/", '<a href="https://BAD.net/x">'),
            (5, "http://bad.NET/", ""), (6, None, None), (7, "no url", "x"), (8, "http://www.example.net/en/1#x", ""), (8, "http://www.example.net/en/1#x", ""),
        ],
        "page_id long, url string, html string",
    )
    got = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert got == {
        (1, "good.org", "/fr/1", "org/fr/", "allow"), (2, "mid.io", "/a", None, "allow"), (4, "spam.io", "/", None, "block"), (5, "bad.net", "/", "net/", "block"),
        (6, "", "", None, "allow"), (7, "", "", None, "allow"), (8, "www.example.net", "/en/1", "example.net/en/", "allow"),
    }
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_license_phrases_match_plain_search(spark, odd, empty):
    texts = ["Released under the MIT License.", "the GNU General\nPublic License, GNU general public licence", "cc by-nc 4.0 mit license mit license", None, "gnu general public"]
    found = license_scan.scan(_docs(spark, [*texts, "Licensed under the Apache License, Version 2.0."])).orderBy("doc_id").collect()
    base = [sorted((f.label, f.first_word) for f in r.found if f.base) for r in found]
    assert base == [[("mit", 3)], [("gpl", 1)], [("cc-by", 0), ("mit", 5), ("mit", 7)], [], [], [("apache", 3)]]
    assert "apache-2.0" in {f.label for f in found[5].found}
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert [r.n_words for r in found[:5]] == [len(words.findall((t or "").lower())) for t in texts]
    assert license_scan.scan(empty).count() == 0


def test_notices_cut_off_by_a_text_end_are_read_within_their_text():
    rarity = {int(w): 1.0 for n in license_scan.NOTICES for w in license_scan._hashes(n.words)}
    texts = ["under cc by 4 0", "licensed under", "cc by 4 0", "licensed under cc by 4", "licensed under"]
    n_words, found = license_scan.matches(pa.array(texts), license_scan.NOTICES, rarity)
    labels = [{license_scan.NOTICES[k].label for text, k, *_ in found if text == i} for i in range(len(texts))]
    assert n_words.tolist() == [5, 2, 4, 5, 2]
    assert labels == [{"cc-by", "cc-by-4.0"}, set(), {"cc-by"}, {"cc-by", "cc-by-4.0"}, set()]


def test_pipeline_stages_keep_columns(spark, odd):
    docs = odd.selectExpr("*", "1 as copies", "2 as cut", "'t' as target", "0.5 as inclusion", "1L as _copy", "'w' as whole")
    columns, schema = docs.columns, docs.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), schema)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count() > 0


def test_pipeline_and_models_take_empty_tables(spark, empty, tmp_path):
    for name, table in (("documents", empty), ("labels", spark.createDataFrame([], "doc_id long, quality int, toxic int"))):
        table.write.parquet(str(tmp_path / name))
    for query in (corpus_pipeline.run, quality.score_quality, language.identify_languages, passages.find_repeated_passages):
        assert query(spark, str(tmp_path)).count() == 0


def test_unlabelled_texts_get_no_verdict(spark, odd):
    unlabelled = odd.selectExpr("doc_id", "text", "cast(null as string) as lang", "cast(null as int) as quality")
    net = language.fit(unlabelled.select("text", "lang"))
    assert {tuple(r[0]) for r in odd.select(language.language(net)).collect()} == {("und", 0.0)}
    assert language.in_known_language(odd, net).count() == odd.count()
    measured = quality.with_statistics(odd)
    assert {r.score for r in quality.scored(measured, quality.fit(measured, unlabelled)).collect()} == {0.5}
