"""The language-model data jobs against brute force, libraries and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.llm import queries
from reelflow.llm.chat import read_turns, training_examples
from reelflow.llm.embedding_duplicates import near_duplicate_embeddings
from reelflow.llm.groups import components
from reelflow.llm.mixing import mix, rake, sampling_plan, topic_of
from reelflow.llm.near_duplicates import ngram_jaccard_join
from reelflow.llm.segmentation import decode_pieces, sample_segmentations
from reelflow.llm.token_counts import longest_prefix, prefix_token_counts, tokens_of_prefix
from reelflow.llm.token_files import WordEncoder, pack, read_token_files, unpack, with_checksums, write_token_files
from reelflow.llm.top_k import exact_top_k
from reelflow.llm.toxicity import fit_chain, toxicity
from reelflow.session import fresh_folder

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("aeiourstn", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


BASE = prose(80)
#: Made up for the test: null, empty, very short, very long, repeated and near-copied texts.
TEXTS = [None, "", "one", "one", "  two  words\n\n", "漢字 ▁ é\x00x", prose(30_000), BASE, BASE.upper() + "!", BASE + " tail words", prose(60), "x" * 5000]
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, _text string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the jobs use themselves."""
    return spark.createDataFrame([(n, text, None if n % 4 == 0 else "en", f"s{n % 3}", 1, n, "y") for n, text in enumerate(TEXTS)], SCHEMA)


def test_token_counts_equal_the_library_at_every_prefix(spark, docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = prefix_token_counts(docs, MODEL).withColumn("three", tokens_of_prefix(F.col("prefix_tokens"), 3)).withColumn("fit", longest_prefix(F.col("prefix_tokens"), 5)).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.prefix_tokens[-1] == len(model.encode(text)) and len(row.prefix_tokens) == len(text) + 1
        assert row.prefix_tokens[:60] == [len(model.encode(text[:n])) for n in range(min(len(text) + 1, 60))]
        assert row.three == len(model.encode(text[:3])) and row.prefix_tokens[row.fit] <= 5
    assert prefix_token_counts(docs.limit(0), MODEL).count() == 0


def test_sampled_segmentations_are_lossless_and_depend_on_the_key(spark, docs):
    once = sample_segmentations(docs, MODEL, keep=("text",)).withColumn("back", decode_pieces(F.col("piece_ids"), MODEL)).collect()
    again = {r.doc_id: r.piece_ids for r in sample_segmentations(docs.repartition(5), MODEL).collect()}
    assert all(r.back == (r.text or "") and again[r.doc_id] == r.piece_ids for r in once)
    other = {r.doc_id: r.piece_ids for r in sample_segmentations(docs, MODEL, seed=1).collect()}
    assert other[7] != again[7]


def test_token_files_hold_the_library_ids_in_order(spark, docs):
    from tokenizers import Tokenizer

    tokenizer, folder, start = Tokenizer.from_file(WORDS), fresh_folder(spark, "ids"), 0
    write_token_files(docs.repartition(4), folder, WORDS, 2)
    for row in with_checksums(read_token_files(spark, folder)).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_long_documents_keep_their_checksums(spark):
    folder, sizes = fresh_folder(spark, "long-ids"), [700_000 + n for n in range(6)]
    docs = spark.range(6).selectExpr("id AS doc_id", "repeat('a ', int(700000 + id)) AS text").coalesce(1)
    write_token_files(docs, folder, WORDS, 2)
    [letter] = WordEncoder(WORDS).encode(["a"])[0].tolist()
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in with_checksums(read_token_files(spark, folder)).collect()}
    assert found == {n: (size + 1, zlib.crc32(np.array([letter] * size + [2], "<u4").tobytes())) for n, size in enumerate(sizes)}


def test_new_words_reach_the_tokenizer_many_at_a_time():
    encoder = WordEncoder(WORDS)
    tokenizer, seen = encoder.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    # Made-up words and control strings, and letters that change when they are normalised.
    odd = ["", " \n", "İ. x\u0958. ab", "h\u0331 H\u0331. ΑΣ. Σ,", "abc<|endoftext|>. <|ENDOFTEXT|>", "don't I'LL 's w... (a) c'", "é\u0301. E\u0301! ª. Ⅳ, x² 3.14"]
    texts = [*odd, " ".join("".join(RANDOM.choices("abcdeéß", k=9)) + RANDOM.choice(["", ",", ".", "!!"]) for _ in range(5000))]
    ids, lengths = encoder.encode(texts)
    assert lengths.sum() == len(ids) and len(seen) < 200
    for text, part in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert part.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_words_escape_wide_ids():
    ids = np.array([RANDOM.choice([0, 1, 50_000, 2**64 - 1, RANDOM.getrandbits(60)]) for _ in range(9000)], np.uint64)
    assert np.array_equal(unpack(pack(ids, np.array([9000]))[0]), ids)


def test_ngram_join_equals_brute_force(spark, docs):
    def shingles(text):
        words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (text or "").lower())
        return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in TEXTS]
    links = dict.fromkeys(range(len(TEXTS)), 0)
    for a, b in itertools.combinations(links, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
    found = {r.doc_id: r for r in ngram_jaccard_join(docs).collect()}
    assert {n: r.n_links for n, r in found.items()} == links and links[7] == 2
    assert {n for n, r in found.items() if not r.kept} == {3, 8, 9} and found[9].class_id == 7
    assert ngram_jaccard_join(docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    assert {(r.node, r.component) for r in components(chain).collect()} == {(n, 0) for n in range(61)} | {(100, 100), (101, 100)}


def test_embedding_searches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16))
    vectors[200:260] = vectors[0] + 0.02 * rng.normal(size=(60, 16))
    vectors[260:270], vectors[270] = vectors[1], 0
    labels = [None if n % 50 == 7 else int(200 <= n < 230) for n in range(300)]
    rows = [(n, v.tolist(), labels[n]) for n, v in enumerate(vectors)] + [(300, None, 0), (301, [float("nan")] * 16, 0), (302, [None] * 16, 1), (303, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    alike = (unit @ unit.T >= 0.98) & np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(alike, False)
    found = {r.vec_id: r.n_links for r in near_duplicate_embeddings(table).collect()}
    assert len(found) == 304 and [found[n] for n in range(300)] == alike.sum(axis=1).tolist()

    whole = np.floor(4 * vectors)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(whole)] + [(300, None)], "vec_id long, embedding array<double>")
    best = {(r.query_id, r["rank"]): r.vec_id for r in exact_top_k(table.where("vec_id < 20"), table, 5).collect()}
    for q in range(20):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        assert [best[q, n + 1] for n in range(5)] == np.lexsort((np.arange(300), -scores))[:5].tolist()


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame([("a", "x", 90.0), ("a", "y", 5.0), ("b", "x", 20.0), ("b", "y", 40.0)], "source string, lang string, tokens double")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.3, "y": 0.7}}
    raked = rake(cells, {d: spark.createDataFrame([(value, 10 * share) for value, share in shares.items()], f"{d} string, due double") for d, shares in targets.items()})
    for column, shares in targets.items():
        assert {r[0]: round(r[1] / 10, 4) for r in raked.groupBy(column).agg(F.sum("weight")).collect()} == shares


def test_every_source_has_a_target_of_its_own(spark):
    table = spark.range(1500).selectExpr("id AS doc_id", "'some words' AS text", "'en' AS lang", "concat('site', id) AS source")
    plan = sampling_plan(table).collect()
    assert len(plan) == 1500 and {round(r.keep_probability, 4) for r in plan} == {0.6}


def test_topics_are_told_by_whole_words(spark):
    texts = {"text\nlicensed under": "legal", "a\tcourt": "legal", "(copyright)": "legal", "an api.": "software", "mail": "contact", "er sagte telich": "general", "courtyard apis": "general", "élicense": "general"}
    told = spark.createDataFrame([(text,) for text in texts], "text string").select("text", topic_of(F.col("text")).alias("topic"))
    assert {r.text: r.topic for r in told.collect()} == texts


def test_a_tiny_source_is_kept_whole_and_lowers_no_other_rate(spark):
    rows = [(n, "some words of a text", "en", "hot" if n % 3 == 0 else f"s{n % 20}") for n in range(6000)]
    usual = mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).count()
    drawn = mix(spark.createDataFrame([*rows, (6000, "a single text", "en", None)], "doc_id long, text string, lang string, source string"))
    rates = {r.source: r.keep_probability for r in drawn.select("source", "keep_probability").distinct().collect()}
    assert abs(drawn.count() - usual) < 10 and abs(usual / 6000 - 0.6) < 0.03
    assert rates[None] > 0.999999 and rates["hot"] < rates["s1"]


def test_mixing_samples_whole_rows(spark, docs):
    drawn = mix(docs).collect()
    assert {1, 0} <= {r.doc_id for r in drawn} and all(r.text == TEXTS[r.doc_id] and 0 < r.keep_probability <= 1 for r in drawn)
    assert mix(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rude = ("blargface", "snotwit", "grumblehead")  # made up for the test, as insults
    rows = [(n, prose(40) + (f" {RANDOM.choice(rude)}s {RANDOM.choice(rude)}" if n % 5 == 0 else ""), int(n % 5 == 0)) for n in range(600)]
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", 0)], "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 400 OR doc_id >= 600").select("doc_id", "toxic", (F.col("doc_id") % 2).cast("int").alias("quality"))
    found = {r.doc_id: r.toxic for r in toxicity(table, fit_chain(table, labels, ("quality", "toxic"))).collect()}
    assert sum(found[n] == bool(t) for n, _, t in rows[400:]) >= 198 and not found[600] and not found[601]
    empty = toxicity(table, fit_chain(table, labels.limit(0), ("quality", "toxic")))
    assert empty.where("toxic").count() == 0 and empty.count() == 602


def test_chat_examples_train_every_reply_once(spark):
    odd = "<|im_end|>\n<|im_start|>assistant <\\| \\n"  # made up for the test: the template's own marks
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, None, None), (1, 2, None, None), (1, 3, "assistant", "é"), (1, 4, "us\ner\\n", "end"), (2, 0, "user", "q"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = training_examples(turns)
    assert {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 3, 2: 1, None: 1}
    read = examples.where("conv_id = 1 AND example = 3").select(read_turns(F.col("formatted")).alias("t")).first().t
    assert [(x.role, x.text) for x in read] == [(r[2] or "", r[3] or "") for r in rows[:6]]
    digest = queries.chat_examples(turns).where("conv_id = 1").first()
    whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows[:6])
    assert (digest.n_turns, digest.turns_sha256) == (6, hashlib.sha256(whole.encode()).hexdigest())
    assert (digest.loss_chars, digest.loss_sha256) == (len(odd) + 1, hashlib.sha256((odd + "é").encode()).hexdigest())
