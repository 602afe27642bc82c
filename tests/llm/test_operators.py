"""The corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import bpe, language_model, mixing, near_duplicates, neighbours, quality, secrets, token_files, toxicity, web_archive
from tidewater.llm.components import connected_components

ODD = [None, "", "  \n ", "a", "A  b\n\nc　 d", "don't STOP 12 now's", "<|endoftext|> x", "日本語 é İ", "word " * 3000, "x" * 2000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def rows_of(texts, first=0):
    return [(first + k, t, "en", f"s{k % 4}" if k % 9 else None, len(t or "")) for k, t in enumerate(texts)]


def prose(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" + "." * (pick.random() < 0.1) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, prose, copies of it, a repeated row and columns that have names of results."""
    rows = rows_of(ODD + [prose(k, 80) for k in range(20)] + [prose(k, 80) + " more" for k in range(5)])
    return spark.createDataFrame([*rows, rows[12]], SCHEMA).withColumn("kept", F.lit("own")).withColumn("size", F.lit("own"))


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_lines_that_fail_are_cut_and_poor_documents_rejected(spark, documents, empty):
    good = "\n".join(prose(k, 30) for k in range(3))
    menu = "home | shop | news | about | help | log in"
    frame = spark.createDataFrame(rows_of([good + "\n" + menu, "\n".join([menu] * 10), good + "\nAll rights reserved.", None]), SCHEMA)
    found = {r.doc_id: r for r in quality.clean_documents(frame, with_text=True).collect()}
    assert [found[k].kept for k in range(4)] == [True, False, True, False]
    assert found[0].text.rstrip("\n") == found[2].text.rstrip("\n") == good
    assert quality.clean_documents(documents).count() == documents.count()
    assert quality.clean_documents(empty).count() == 0


def test_encoding_equals_the_library_and_decodes_back(documents, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in bpe.encode_documents(documents).collect():
        assert r.token_ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]
    assert bpe.encode_documents(empty).count() == 0


def test_greedy_guesses_are_checked_like_exact_merging():
    codec = bpe.ByteBpe(bpe.read_definition(None, "byte_bpe_50k.json"))
    pick = random.Random(3)
    words = ["".join(pick.choices("etaoinshrdlu", k=pick.randrange(1, 14))).encode() for _ in range(3000)]
    ids, count = codec.encode_pieces(words)
    ends = np.cumsum(count)
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [codec.merge(w) for w in words]
    assert codec.merge_all(words) == [codec.merge(w) for w in words]


def test_token_files_give_back_all_ids(spark, documents, empty, scratch_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    token_files.write_token_file(documents, f"{scratch_dir}/tokens")
    start = 0
    texts = sorted((r.doc_id, r.text or "") for r in documents.collect())
    for (doc_id, text), r in zip(texts, token_files.read_token_file(spark, f"{scratch_dir}/tokens").orderBy("start").collect(), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.doc_id, r.start, r.token_ids) == (doc_id, start, ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_file(empty, f"{scratch_dir}/none")
    assert token_files.read_token_file(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_any_run_of_packed_ids_can_be_read(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 500, dtype=np.uint32)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-500 * width // 8)
    for first, last in ((0, 500), (3, 4), (77, 401), (500, 500)):
        assert token_files.unpack(packed, width, first, last).tolist() == ids[first:last].tolist()


def test_nearest_neighbours_equal_brute_force(spark):
    random_rows = np.random.default_rng(2).normal(size=(300, 16)).round(2).tolist()
    rows = [(k, v) for k, v in enumerate(random_rows)] + [(300 + k, random_rows[0]) for k in range(9)]
    sound = {k: np.array(v) for k, v in rows}
    rows += [(400, None), (401, [0.0] * 16), (402, [1.0] * 3), (403, [None] * 16), (404, [float("nan")] * 16), (None, random_rows[1]), rows[5]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0).collect()}
    want = {}
    for q in (k for k in sound if k % 10 == 0):
        score = lambda k: round(float(sound[q] @ sound[k] / np.linalg.norm(sound[q]) / np.linalg.norm(sound[k])), 9)
        for place, k in enumerate(sorted((k for k in sound if k != q), key=lambda k: (-score(k), k))[:5]):
            want[q, place + 1] = k
    assert got == want
    assert neighbours.nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0


def test_a_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.indices((8, 8, 8)).reshape(3, -1).T
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_each_source_meets_its_target(spark, documents, empty):
    frame = spark.createDataFrame([(k, prose(k, 5 + k % 90), "en", None if k < 9 else f"s{k % 3 if k % 50 else 7}", 0) for k in range(600)], SCHEMA)
    plan = mixing.plan_mixture(frame).collect()
    by_source = {}
    for r in plan:
        by_source.setdefault(r.source, []).append(r)
        # Documents are taken whole, so a source misses its target by half a document at most.
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows) / 2 + 1
    assert abs(sum(rows[0].target for rows in by_source.values()) - sum(r.size for r in plan)) < 1
    mixed = mixing.mix_documents(frame).select(F.regexp_count("text", F.lit(r"\S+")).alias("n")).agg(F.sum("n")).first()[0]
    assert mixed == sum(r.taken for r in plan)
    assert mixing.plan_mixture(documents).count() == documents.count()
    assert mixing.plan_mixture(empty).count() == 0


def test_near_duplicates_equal_brute_force(spark, documents, empty):
    pick, texts = random.Random(5), []
    for k in range(40):
        words = prose(k, 60, 5000).split()
        texts.append(" ".join(words))
        for _ in range(k % 7):
            changed = list(words)
            for _ in range(pick.randrange(3)):
                changed[pick.randrange(60)] = f"new{pick.random()}"
            texts.append(" ".join(changed))
    frame = spark.createDataFrame(rows_of([*texts, *ODD]), SCHEMA)
    sets = {}
    for k, t in enumerate([*texts, *ODD]):
        words = (t or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    got = near_duplicates.group_near_duplicates(frame).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    assert near_duplicates.group_near_duplicates(documents).count() == documents.count()
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_many_half_similar_documents_do_not_pair_up(spark):
    """Documents of one template with a fifth of shingles of their own, and a few similar pairs among them."""
    pick = random.Random(11)
    sets = [set(range(200)) - set(pick.sample(range(200), 40)) | {1000 * k + i for i in range(40)} for k in range(1, 301)]
    sets += [s - {min(s)} for s in sets[:20]] + [set(pick.sample(range(5000, 5030), pick.randrange(3, 12))) for _ in range(200)]
    rows = [(k, sorted(s), k) for k, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "doc_id long, shingles array<long>, component long")
    found = {(r.a, r.b) for r in near_duplicates.rarest_shingle_pairs(frame).collect()}
    similar = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    assert similar and similar <= found
    assert len([pair for pair in found if pair[1] < 320]) < 1000


def test_phrases_of_pages_do_not_reach_from_one_text_into_the_next(spark):
    texts = [prose(3, 60) + "\nall rights ", "reserved " + prose(4, 60), prose(5, 60) + "\nAll rights reserved"]
    frame = spark.createDataFrame(rows_of(texts), SCHEMA).coalesce(1)
    assert [r.n_lost_words for r in quality.clean_documents(frame).orderBy("doc_id").collect()] == [0, 0, 3]


def test_near_duplicates_among_many_documents_with_one_template(spark):
    template, texts = prose(1, 75, 5000), []
    for k in range(600):
        own = [f"own{k}x{j}" for j in range(25)]
        texts += [" ".join([template, *own]), " ".join([template, *own[:12], *(f"other{k}x{j}" for j in range(13))])]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k - k % 2 for k in range(1200)}


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 200), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {k: 0 for k in range(61)} | {100: 100, 200: 100}


def test_archived_records_come_back_whole(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a\nb", "<p>x"), (2, None, "<p>x"), (3, "u", None), (4, "u", "é" * 9)], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch_dir}/archive", min_revisit_bytes=1)
    records = {r.page_id: bytes(r.record) for r in web_archive.read_records(spark, f"{scratch_dir}/archive").collect()}
    header, _, payload = records[4].partition(b"\r\n\r\n")
    assert payload == ("é" * 9).encode() + b"\r\n\r\n" and b"Content-Length: 18" in header
    assert b"WARC-Type: revisit" in records[1] and b"a%0Ab" in records[1]
    facts = {r.page_id: r for r in web_archive.read_payload_facts(spark, f"{scratch_dir}/archive").collect()}
    assert [facts[k].refers_to for k in (1, 2, 3, 4)] == [2, None, None, None]
    assert facts[1].payload_bytes == 4


def test_secrets_of_new_form_are_tagged_and_hidden(spark, documents, empty):
    # Credentials made up for this test.
    key = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    known = [f'{prose(k, 40)} token = "{key(k)}" {prose(-k, 40)}' for k in range(120)]
    new = f'{prose(1, 40)} phrase = "{key("new")[:30]}" {prose(2, 40)}'
    tagger = secrets.learn_tagger(spark.createDataFrame(rows_of(known + [prose(900 + k, 80) for k in range(120)]), SCHEMA))
    frame = spark.createDataFrame(rows_of([known[0], new, prose(5, 80), None]), SCHEMA)
    found = {r.doc_id: r for r in secrets.find_secrets(frame, tagger, redact=True).collect()}
    assert [s.kind for s in found[0].secrets] == ["assign", "hex"] and key(0) not in found[0].text
    assert found[2].secrets == [] and found[2].text == prose(5, 80) and found[3].text is None
    assert [s.kind for s in found[1].secrets] == ["tagged"] and key("new")[:30] not in found[1].text
    assert secrets.find_secrets(documents, tagger).count() == documents.count()
    assert secrets.find_secrets(empty, secrets.learn_tagger(empty)).count() == 0


def test_scores_are_probabilities_of_a_model_of_the_other_texts(spark, documents, empty):
    texts = [" ".join(["the cat sat", "on the mat", "a dog ran"][(k * j) % 3] for j in range(20)) for k in range(200)]
    frame = spark.createDataFrame(rows_of([*texts, *ODD]), SCHEMA)
    rows = language_model.score_documents(frame, F.col("doc_id") % 10 == 0).collect()
    held_out = [r for r in rows if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    trained = [(r[1] or "").lower().split() + [None] for r in rows_of([*texts, *ODD]) if r[0] % 10]
    n = Counter(tuple(t[k : k + size]) for t in trained for size in (1, 2, 3) for k in range(len(t) - size + 1))
    total, prior = sum(map(len, trained)), language_model.PRIOR
    words = [run[0] for run in n if len(run) == 1]

    @cache
    def probability(before, word):
        if not before:
            return 10 ** float(language_model.unigram_weight(np.array([n[word,]]), total, len(words))[0])
        return (n[*before, word] + prior * probability(before[1:], word)) / (n[before] + prior)

    for before in [(), *(run for run in list(n) if len(run) < 3 and run[-1] is not None)]:
        assert abs(sum(probability(before, w) for w in [*words, "never seen"]) - 1) < 1e-9
    for r in rows:
        if r.doc_id < 200:
            t = [*texts[r.doc_id].split(), None]
            assert abs(r.score - sum(np.log10(probability(tuple(t[max(0, k - 2) : k]), w)) for k, w in enumerate(t))) < 1e-6
    assert language_model.score_documents(documents, F.lit(False)).count() == documents.count()
    assert language_model.score_documents(empty, F.lit(False)).count() == 0


def test_a_run_seen_once_counts_in_a_large_corpus(spark):
    filler = [(k, prose(k, 5000), False) for k in range(1, 61)]
    frame = spark.createDataFrame([*filler, (100, "alpha beta gamma", False), (101, "alpha beta gamma", True)], "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in language_model.score_documents(frame, F.col("held")).collect()}[101]
    vocabulary = len({w for _, text, _ in filler for w in text.split()}) + 4
    # Every word of the short text occurs once, as does each run that leads to it; the end occurs in all 61 texts.
    score, prior = 0, language_model.PRIOR
    for n, words_before in ((1, 0), (1, 1), (1, 2), (61, 2)):
        probability = 10 ** float(language_model.unigram_weight(np.array([n]), found.train_tokens, vocabulary)[0])
        for _ in range(words_before):
            probability = (1 + prior * probability) / (1 + prior)
        score += np.log10(probability)
    assert abs(found.score - score) < 1e-9


def test_misspelled_terms_are_found_and_quoted_ones_count_less(spark, documents, empty):
    # Insults made up for this test.
    toxic = [prose(k, 30) + f" you {'blockhead' if k % 2 else 'numbskull'} " + prose(-k, 30) for k in range(60)]
    clean = [prose(1000 + k, 60) + " you" for k in range(300)]
    frame = spark.createDataFrame(rows_of(toxic + clean), SCHEMA)
    model = toxicity.learn_toxicity(frame, frame.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("toxic")))
    tries = ["you blockhead", "you blockhaed blockhed", "he wrote “you blockhead” to me", prose(7, 50), "", None]
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows_of(tries), SCHEMA), model).collect()}
    assert scored[0] >= 0.5 and scored[1] >= 0.5
    assert max(scored[k] for k in (2, 3, 4, 5)) < 0.5
    assert toxicity.score_toxicity(documents, model).count() == documents.count()
    nothing = toxicity.learn_toxicity(empty, empty.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(documents, nothing).where("predicted = 1").count() == 0


def test_the_pipeline_keeps_clean_documents_and_the_columns(spark, scratch_dir):
    texts = [prose(k, 120, 5000) for k in range(30)]
    frame = spark.createDataFrame(rows_of([*texts, texts[3], *ODD]), SCHEMA)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, frame, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        frame = spark.read.parquet(f"{scratch_dir}/{number}")
        if number < 3:
            assert {r.doc_id for r in frame.collect()} == set(range(31 if number == 0 else 30))
        if number < 4:
            assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert frame.where("n_tokens > 0").count() == frame.count() > 0


def test_the_pipeline_returns_columns_named_like_results_unchanged(spark, scratch_dir):
    rows = [(k, prose(k, 80), "a", k * 7, f"kept {k}", "x.y") for k in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, kept string, secrets string")
    frame.write.parquet(f"{scratch_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {(r.doc_id, r.size, r.kept, r.secrets) for r in result} == {(k, k * 7, f"kept {k}", "x.y") for k in range(40)}
