"""Corpus operators against brute force, round trips and the tokenizers library.

All texts, identifiers and secrets in these rows are made up for the tests.
"""

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import bpe, encoding, near_dups, ngram_lm, packing, pii, quality, token_files, toxicity, vectors, warc
from tidemark.llm.encoding import FileEncoder
from tidemark.llm.storage import shared_folder, stored
from tidemark.llm.words import word_hashes

DOCS = "doc_id long, text string, lang string, source string"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = [" ", " ", "a", "The", "\n", "\t", "'s", "12", "é", ".", "<|endoftext|>", "\r", "中", "\xa0", "word"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def texts(n, seed=1):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 8, 60, 200]))) for _ in range(n)]
    for i in range(0, n - 1, 5):  # near copies
        words = made[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        made[i + 1] = " ".join(words)
    return [None, "", " \n\t ", *made, made[0], made[0].upper()]


def test_word_hashes_follow_the_words():
    rows = [*texts(40), "A a\x00 é É", "x" * 5000]
    hashes, offsets = word_hashes(pa.array(rows))
    words = [words_of(t) for t in rows]
    assert np.diff(offsets).tolist() == [len(w) for w in words]
    assert len(set(hashes.tolist())) == len({w for ws in words for w in ws})


def test_quality_features_and_limits(spark):
    good = [(i, " ".join(f"word{i}x{j}" for j in range(60)), "en", "a") for i in range(30)]
    noisy = [(100, " ".join(f"w{j} ### | |" for j in range(60)), "en", "a"), (101, "same old words " * 40, None, None), (102, None, "en", "a"), (103, "l a b\nl a b\n \n c", "en", None)]
    docs = spark.createDataFrame(good + noisy, DOCS).withColumn("kept", F.lit("clash"))
    out = {r.doc_id: r for r in quality.judge(stored(quality.text_features(docs), "features")).collect()}
    assert all(out[i].kept for i in range(30))
    assert not any(out[i].kept for i in range(100, 104))
    assert (out[102].n_words, out[101].n_repeat_words, out[103].n_dup_lines, out[103].n_repeat_words) == (0, 120, 1, 6)
    assert quality.judge(stored(quality.text_features(docs.limit(0)), "features")).count() == 0


def test_a_line_repeated_through_a_third_of_a_text_is_rejected(spark):
    lines = lambda i, n, k: "\n".join("always the same line here" if j < k else " ".join(f"w{i}x{j}x{m}" for m in range(12)) for j in range(n))
    rows = [(i, lines(i, 12, 1), "en", "a") for i in range(30)] + [(100, lines(100, 90, 30), "en", "a"), (101, lines(101, 6, 2), "en", "a")]
    out = {r.doc_id: r.kept for r in quality.judge(stored(quality.text_features(spark.createDataFrame(rows, DOCS)), "features")).collect()}
    assert not out.pop(100) and all(out.values())  # a single repeated line of a short text is no reason


def test_limits_follow_the_size_of_a_source_without_a_jump(spark):
    def high(n):
        rows = [("en", "own", "word_length", 120, n), ("en", None, "word_length", 80, 5000), (None, "own", "word_length", 80, 9)]
        limits = quality.group_limits(spark.createDataFrame(rows, "lang string, source string, feature string, bucket int, n long")).collect()
        assert len(limits) == 3
        return next(r.word_length.high for r in limits if (r.lang, r.source) == ("en", "own"))

    few, before, after, many = map(high, (1, 199, 200, 4000))
    assert few < before < after < many and after - before < 0.01 * (many - few)


def test_packing_is_gapless_and_tight(spark):
    lengths = [1, 1, 10, 10, 7, 3, 5, 5, 6, 4, 9, 2, 8, 10]
    pieces = stored(spark.createDataFrame([(i, 0, x) for i, x in enumerate(lengths)], "doc_id long, piece int, length long"), "pieces")
    rows = packing.place(pieces, capacity=10).orderBy("sequence_id", "offset").collect()
    filled = collections.Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    assert max(filled.values()) <= 10 and len(filled) == -(-sum(lengths) // 10)
    assert packing.place(stored(pieces.limit(0), "pieces")).count() == 0


def test_placing_leaves_the_ids_where_they_are(spark, capsys):
    rows = [(i % 50, 0, 1 + i % 3, bytearray(4 * (1 + i % 3))) for i in range(400)]
    pieces = stored(spark.createDataFrame(rows, "doc_id long, piece int, length long, ids binary").repartition(7), "pieces")
    placed = packing.place(pieces, capacity=7)
    slots = sorted((r.sequence_id, r.offset, r.length, len(r.ids)) for r in placed.collect())
    assert collections.Counter(n for _, _, n, _ in slots) == collections.Counter(r[2] for r in rows)
    assert all(size == 4 * n for _, _, n, size in slots)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(slots, slots[1:]))
    assert len({s for s, *_ in slots}) == -(-sum(r[2] for r in rows) // 7)
    placed.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert exchanges and not [x for x in exchanges if "ids#" in x]


def test_long_documents_are_cut_into_full_pieces(spark):
    ids = np.arange(25, dtype="<u4").tobytes()
    df = spark.createDataFrame([(1, bytearray(ids)), (2, bytearray(ids[:8])), (3, None), (4, bytearray())], "doc_id long, ids binary")
    cut = df.select("doc_id", F.explode(packing.cut(F.col("ids"), 10)).alias("p")).select("doc_id", "p.*").orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in cut] == [(1, 0, 0, 5), (1, 1, 5, 10), (1, 2, 15, 10), (2, 0, 0, 2)]
    assert b"".join(bytes(r.ids) for r in cut[:3]) == ids


def test_documents_are_read_back_from_packed_sequences(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(BYTE_BPE))
    rows = dict(enumerate(["", "short", *texts(30)[3:], " ".join(texts(40)[3:])]))
    sequences = corpus_pipeline.pack(spark, spark.createDataFrame(list(rows.items()), "doc_id long, text string"), "").collect()
    found, encoder = collections.defaultdict(dict), FileEncoder(BYTE_BPE)
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u4").tolist()
        assert sum(p.length for p in s.parts) == len(ids) <= 1024
        for p in s.parts:
            found[p.doc_id][p.start] = ids[p.offset : p.offset + p.length]
    assert max(map(len, found.values())) > 1  # one document is longer than a sequence
    assert {i: sum((x[k] for k in sorted(x)), []) for i, x in found.items()} == {i: [*encoder.ids(t).tolist(), 2] for i, t in rows.items()}


def test_encoders_agree_with_the_library():
    rng, plain, words = random.Random(3), FileEncoder(BYTE_BPE), bpe.WordEncoder(WORD_BPE)
    library = [tokenizers.Tokenizer.from_file(p) for p in (BYTE_BPE, WORD_BPE)]
    for text in ["", "ab" * 700, *("".join(rng.choices(PIECES, k=rng.randrange(15))) for _ in range(3000))]:
        assert plain.ids(text).tolist() == library[0].encode(text, add_special_tokens=False).ids
        ids = library[1].encode(text, add_special_tokens=False).ids
        assert words.encode(pa.array([text])).to_pylist() == [ids]
        assert words.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [library[1].decode(ids, skip_special_tokens=False)]


def test_many_texts_are_encoded_together(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 2000)  # what is remembered is given up again and again
    rng = random.Random(7)
    rows = [None, "", *("".join(rng.choices([*PIECES, "\u3000", "\x85", "\x0b"], k=rng.randrange(12))) for _ in range(3000))]
    for path, encoder in ((BYTE_BPE, FileEncoder(BYTE_BPE)), (WORD_BPE, FileEncoder(WORD_BPE)), (WORD_BPE, bpe.WordEncoder(WORD_BPE))):
        library = tokenizers.Tokenizer.from_file(path)
        for at in range(0, len(rows), 500):
            part = rows[at : at + 500]
            found = [np.frombuffer(x, "<u4").tolist() if isinstance(x, bytes) else x for x in encoder.encode(pa.array(part, pa.string())).to_pylist()]
            assert found == [library.encode(t or "", add_special_tokens=False).ids for t in part]


def test_texts_are_decoded_in_spark(spark):
    library = tokenizers.Tokenizer.from_file(WORD_BPE)
    rows = [None, "", "Some words, 12", "", "more"]
    ids = spark.createDataFrame(list(enumerate(rows)), "i long, text string").coalesce(1).select("i", bpe.encode(F.col("text"), WORD_BPE).alias("ids"))
    ids = ids.union(spark.sql("select 9L, cast(null as array<int>)"))
    out = {r[0]: r[1] for r in ids.select("i", bpe.decode(F.col("ids"), WORD_BPE)).collect()}
    expected = [library.decode(library.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for t in rows]
    assert out == dict(enumerate(expected)) | {9: None}


def test_token_files_round_trip(spark):
    rows = [(i * 7 % 50, t) for i, t in enumerate(texts(40))] + [(None, "no id")]
    folder = shared_folder(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, BYTE_BPE, end_id=0, shard_bytes=2000)
    read = token_files.read_token_files(spark, folder).orderBy("start").collect()
    encoder, start, expected = FileEncoder(BYTE_BPE), 0, dict(rows)
    assert [r.doc_id for r in read] == sorted(expected, key=lambda i: (i is not None, i))
    for r in read:
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == [*encoder.ids(expected[r.doc_id]).tolist(), 0]
        start += r.n_tokens


def test_toxicity_learns_pairs_of_terms():
    rng = np.random.default_rng(0)
    has = rng.integers(0, 2, (2000, 2)).astype(bool)
    rows = [np.array([10, *(np.array([20, 30])[x])]) for x in has]
    labels = has.all(1)  # toxic only together
    machine = toxicity.fit(rows, labels)
    place = np.searchsorted(machine.terms, [20, 30])
    raw, _ = toxicity._raw(machine, np.array([0, 1, 2, 2]), place[[0, 1, 0, 1]], 3)
    assert raw[2] > 0 > max(raw[:2])
    assert 0 < 1 / (1 + np.exp(-toxicity.fit([], np.array([])).intercept)) < 1


def test_toxicity_scores_all_rows(spark):
    rows = [(i, f"you {'fool' if i % 3 == 0 else 'friend'} w{i}") for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100)] + [(5000, 1), (7, None)], "doc_id long, label int")
    out = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(F.col("text"), toxicity.fit_labelled(docs, labels))).collect()}
    assert all((out[i] > 0.5) == (i % 3 == 0) for i in range(200)) and 0 <= out[900] == out[901] <= 1


def test_personal_data_matches_plain_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and pii.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    rng = random.Random(5)
    for _ in range(20000):
        text = "".join(rng.choices("0123456789....  --++@@@a.b()é", k=rng.randrange(45)))
        plain = [(k, *m.span()) for k, (p, valid) in patterns.items() for m in re.finditer(p, text) if valid(m.group())]
        assert [s for s in pii.find_spans(text) if s[0] in patterns] == plain


def test_personal_data_is_masked(spark):
    rows = [(1, 'write to a.b@c.org, password="hunter2hunter2" or http://me:pw@host/'), (2, None), (3, "nothing")]
    masked = [r.text for r in pii.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert masked[0] == 'write to [EMAIL], password="[SECRET]" or http://[LOGIN]@host/' and masked[1:] == [None, "nothing"]


def test_long_secrets_and_logins_are_masked_to_their_end():
    for size in (300, 700, 6000):  # made-up values
        token, user, word = "eyJ0.x-_" * (size // 8) + "end1", "u" * size, "p:w" * size
        text = f"token={token} then https://{user}:{word}@host/ and {user}:{word}"
        assert pii.masked(text, pii.find_spans(text)) == f"token=[SECRET] then https://[LOGIN]@host/ and {user}:{word}"


def brute_components(rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("chunk", [2000, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_dups, "CHUNK", chunk)
    chain = [" ".join(f"c{j}" for j in range(i, i + 60)) for i in range(0, 60, 4)]  # neighbours are alike, the ends are not
    rows = list(enumerate([*texts(60), *chain]))
    out = near_dups.find_near_duplicates(spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out if r.doc_id is not None} == brute_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out) and len(out) == len(rows) + 1


def plain_katz(training, rows):
    """Scores of texts, counted and evaluated word by word."""
    tokens = [[*words_of(t), ">"] for t in training]
    words = collections.Counter(w for ts in tokens for w in ts)
    pairs = collections.Counter(p for ts in tokens for p in zip(["<", *ts], ts))
    factor = lambda counts: collections.defaultdict(lambda: 1.0, ngram_lm.discounts(collections.Counter(counts.values())))
    of_words, of_pairs = factor(words), factor(pairs)
    mass, tokens_seen = sum(n * of_words[n] for n in words.values()), sum(words.values())
    whole = max(tokens_seen, mass + 0.5)
    unigram = lambda w: words[w] * of_words[words[w]] / whole if w in words else (whole - mass) / whole
    after = collections.defaultdict(list)
    for h, w in pairs:
        after[h].append(w)

    def probability(h, w):
        if h not in after:
            return unigram(w)
        less = sum(pairs[h, x] * of_pairs[pairs[h, x]] for x in after[h])
        total = max(len(training) if h == "<" else words[h], less + 0.5)
        if (h, w) in pairs:
            return pairs[h, w] * of_pairs[pairs[h, w]] / total
        return unigram(w) * (1 - less / total) / (1 - sum(map(unigram, after[h])))

    for h in list(after)[:20]:
        assert sum(probability(h, w) for w in [*words, "never seen"]) == pytest.approx(1)
    return [sum(np.log10(probability(h, w)) for h, w in zip(["<", *ts], ts)) for ts in ([*words_of(t), ">"] for t in rows)]


@pytest.mark.parametrize("bucket_tokens", [2_000_000, 300])
def test_language_model_matches_plain_katz(spark, monkeypatch, bucket_tokens):
    monkeypatch.setattr(ngram_lm, "BUCKET_TOKENS", bucket_tokens)
    training = [*texts(60), *["the same opening"] * 40]
    rows = [*training, *training, "unknown words w1 w2", "w1 w1 w1", None, "x" * 100_000]  # more than in training: finer buckets
    docs = lambda ts: spark.createDataFrame(list(enumerate(ts)), "doc_id long, text string").withColumn("bucket", F.lit("clash"))
    model = ngram_lm.train(docs(training))
    out = sorted(ngram_lm.score(docs(rows), model).collect())
    assert [r.score for r in out] == pytest.approx(plain_katz(training, rows))
    counts = collections.Counter(w for t in training for w in [*words_of(t), ">"])
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts))
    for r, text in zip(out, rows, strict=True):
        words = [*words_of(text), ">"]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (model.tokens + model.types + 1)) for w in words))


def test_language_model_of_few_or_no_texts(spark):
    docs = lambda *ts: spark.createDataFrame(list(enumerate(ts)), "doc_id long, text string")
    scores = lambda model, *ts: [r.score for r in sorted(ngram_lm.score(docs(*ts), model).collect())]
    model = ngram_lm.train(docs("one two three", "two one", "one two", None))
    known, reversed_ = scores(model, "two three", "three two")
    assert known > reversed_  # the same words, but only the first order occurs in training, a single time
    assert scores(model) == []
    assert scores(ngram_lm.train(docs()), "any", None) == [0.0, 0.0]


def test_archives_reject_records_quoted_in_pages(spark):
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "u", f"a{quoted}b"), (2, None, None), (3, "x", ""), (4, "line\r\nbreak", quoted * 2), (5, "é", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n"), (6, "u", f"a{quoted}b")]
    folder = shared_folder(spark, "warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    read = {r.page_id: r for r in warc.page_records(warc.read_warc(spark, folder)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in read.items()} == {1: ("revisit", 6), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert all(read[i].html == html for i, _, html in pages if read[i].record_type == "response")
    assert all(read[i].payload_bytes == len((html or "").encode()) for i, _, html in pages)


def test_nearest_vectors_have_high_recall(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8)).astype("float32")
    points[100:160] = points[100]  # many copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, 2.0]), (1004, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in vectors.nearest(df, df.where("vec_id % 20 = 0 or vec_id > 999")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    right = 0
    for i in range(0, 600, 20):
        far = np.sqrt(((points.astype(float) - points[i].astype(float)) ** 2).sum(1))
        best = sorted((d, j) for j, d in enumerate(far) if j != i)[:10]
        right += len({j for _, j in best} & {j for _, j in found[i]})
        assert len(found[i]) == 10
    assert right >= 0.9 * 300 and set(found) == set(range(0, 600, 20))


def test_repeated_vectors_and_queries_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 30)]
    df = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>")
    found = vectors.nearest(df, df.where("vec_id = 9")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(i + 1, v) for i, v in enumerate([8, 10, 7, 11, 6, 12, 5, 13, 4, 14])]
    assert vectors.nearest(df.limit(0), df.limit(0)).count() == 0


def test_queries_stream_past_shards_that_are_sent_once(spark):
    points = np.random.default_rng(2).normal(size=(300, 4))
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + [(300, [1.0, 2.0])], "node long, embedding array<double>")
    queries = nodes.withColumnRenamed("node", "vec_id")
    found = vectors.search_index(vectors.build_index(nodes, 3), 3, queries, 2)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    near = collections.defaultdict(set)
    for r in found.collect():
        near[r.query_id].add((r.node, r.score))
    assert near.pop(300) == {(300, 0.0)} and len(near) == 300
    for i, found in near.items():
        far = np.sqrt(((points - points[i]) ** 2).sum(1))
        assert {n for n, _ in found} == {int(n) for s in range(3) for n in s + 3 * np.argsort(far[s::3])[:2]}


def test_hash_of_ids_is_little_endian(spark):
    assert spark.sql("select crc32(X'01000000')").head()[0] == zlib.crc32(np.array([1], "<u4").tobytes())
