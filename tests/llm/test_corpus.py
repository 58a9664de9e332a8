"""Operators that compare rows with each other, against brute force on small made-up rows."""

import hashlib
import math
import random
import time
import tracemalloc
from collections import Counter

import numpy as np

from tarmac.llm.archive import archived_payloads, read_archive, write_archive
from tarmac.llm.contamination import find_benchmark_items
from tarmac.llm.language_model import CONTEXTS, GROUP_BYTES, ByteCode, MixedModel, blocks, coded, pick, score_texts
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.neighbours import best_pairs, nearest
from tarmac.llm.repeated_lines import delete_repeated_lines
from tarmac.session import new_work_path

TEXTS = "doc_id bigint, text string"


def prose(draw, size, start="w"):
    return [f"{start}{draw.randint(0, 5000)}" for _ in range(size)]


def test_archive_gives_back_every_payload(spark):
    long = "<p>é</p>" * 40
    rows = [(3, "u", long), (1, "http://a/b c\r\nd", long), (2, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
            (7, "u", long), (7, "u", long), (None, "u", "lost"),
            (8, "http://a/" + "x" * 80_000, "far")]
    folder = new_work_path(spark, "test-archive")
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    found = sorted(archived_payloads(spark, folder).collect(), key=str)
    payloads = {number: (html or "").encode() for number, _, html in rows}
    assert len(found) == len(rows)
    for row in found:
        payload = payloads[row["page_id"]]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["refers_to"] == (1 if row["page_id"] in (3, 7) else None)
        assert row["record_type"] == ("revisit" if row["page_id"] in (3, 7) else "response")
    assert {row["page_id"]: row["payload"] for row in read_archive(spark, folder).where("page_id = 1").collect()} == {1: long.encode()}


def runs_seen_before(docs, least):
    """What is left of each text once every line in an earlier run of ``least`` words is gone."""
    full = {number: [line for line in text.split("\n") if line.strip()] for number, text in docs}
    first, left = {}, {}
    for number, lines in sorted(full.items()):
        cut = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[start:end]) >= least:
                    if first.setdefault(tuple(lines[start:end]), (number, start)) != (number, start):
                        cut |= set(range(start, end))
        left[number] = [line for place, line in enumerate(lines) if place not in cut]
    return left


def test_repeated_lines_equal_brute_force(spark):
    draw = random.Random(3)
    pool = ["a b", "c", "d e f", "", "g h i j", "k", " "]
    docs = [(number, "\n".join(draw.choice(pool) for _ in range(draw.randint(0, 12)))) for number in range(40)]
    frame = spark.createDataFrame([*docs, (None, None), (100, None)], TEXTS)
    found = {row["doc_id"]: row["text"] for row in delete_repeated_lines(frame, 6).collect()}
    assert found[100] is None
    assert {number: [line for line in found[number].split("\n") if line.strip()] for number, _ in docs} == runs_seen_before(docs, 6)
    assert delete_repeated_lines(frame.limit(0), 6).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(8)
    docs = []
    for group in range(12):
        base = prose(draw, 120)
        for _ in range(draw.randint(1, 9)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(120)] = "changed"
            docs.append((len(docs), " ".join(copy)))
    docs += [(200, "a b"), (201, "A  b"), (202, ""), (203, None), (204, " ")]
    sets = {number: {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
            for number, text in docs for words in [(text or "").lower().split()]}
    group = {number: number for number in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(docs, TEXTS)).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == group


def test_near_duplicates_within_a_family_of_one_template(spark):
    draw = random.Random(4)
    template, docs = prose(draw, 240, "t"), []
    for pair in range(150):
        own = prose(draw, 4, f"p{pair}w")
        # Two texts of a pair have a similarity of 0.81, those of different pairs one of 0.79.
        docs += [(2 * pair + copy, " ".join(template + own + prose(draw, 28, f"c{copy}w"))) for copy in (0, 1)]
    found = near_duplicates(spark.createDataFrame(docs, TEXTS)).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == {number: number // 2 * 2 for number, _ in docs}


def test_near_duplicates_that_differ_in_repetitions(spark):
    draw = random.Random(9)
    articles = [" ".join(prose(draw, 204)) for _ in range(10)]
    docs = [*enumerate(articles), *((10 + number, text + " again" * 1000) for number, text in enumerate(articles))]
    found = near_duplicates(spark.createDataFrame(docs, TEXTS)).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == {number: number % 10 for number in range(20)}


def test_benchmark_items_copied_and_reworded(spark):
    draw = random.Random(5)
    items = [(number, " ".join(prose(draw, 30, "q")) + ". The answer is " + " ".join(prose(draw, 4, "a")) + ".") for number in range(20)]
    docs = [(number, " ".join(prose(draw, 200))) for number in range(100)]
    reworded = items[4][1].split()
    reworded[3:5], reworded[12] = ["other"], "word"
    docs += [(100, docs[0][1] + " " + items[3][1].upper() + " " + docs[1][1]), (101, " ".join(reworded)), (102, None), (103, "")]
    found = find_benchmark_items(spark.createDataFrame(docs, TEXTS),
                                 spark.createDataFrame([*items, (99, None), (98, " ")], "item_id bigint, text string"))
    assert {row["doc_id"]: [item["item_id"] for item in row["items"]] for row in found.collect() if row["items"]} == {100: [3], 101: [4]}


def test_short_benchmark_items_match_nothing(spark):
    docs = spark.createDataFrame([(1, "Paris is the capital of France", 7)], "doc_id bigint, text string, items int")
    found = find_benchmark_items(docs, spark.createDataFrame([(1, "Paris"), (2, "is the capital")], "item_id bigint, text string"))
    assert [row["items"] for row in found.collect()] == [[]]
    found = find_benchmark_items(docs, spark.createDataFrame([(1, "Paris"), (2, "is the capital of France")], "item_id bigint, text string"))
    assert [[item["item_id"] for item in row["items"]] for row in found.collect()] == [[2]]
    assert find_benchmark_items(docs.limit(0), spark.createDataFrame([(2, "is the capital of France")], "item_id bigint, text string")).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 8))
    vectors[300:340] = vectors[0]
    rows = [(number, vector) for number, vector in enumerate(vectors.tolist())]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    found = nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    norms, hits = np.linalg.norm(vectors, axis=1), 0
    for query in range(0, 400, 50):
        scores = vectors @ vectors[query] / norms / norms[query]
        scores[query] = -2
        best = np.lexsort((np.arange(400), -scores.round(12)))[:5].tolist()
        own = [row["vec_id"] for row in sorted(found, key=lambda row: row["rank"]) if row["query_id"] == query]
        assert len(own) == 5
        hits += len(set(own) & set(best))
    assert hits >= 0.9 * 40


def test_queries_of_a_cell_are_compared_together():
    draw = np.random.default_rng(8)
    vectors = draw.integers(-9, 10, (200, 16)) + 0.5
    ids, asked = np.arange(200), np.arange(5000) % 200
    start = time.process_time()
    found = best_pairs(ids, vectors, asked[:200], vectors, np.full(200, -1.0), 5)
    for _ in range(25):
        best_pairs(ids, vectors, asked, vectors[asked], np.full(5000, 0.99), 5)
    # 125,000 queries; building a table for each takes many times as long.
    assert time.process_time() - start < 12
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units @ units.T - 9 * np.eye(200)
    assert found["vec_id"].to_numpy().reshape(200, 5).tolist() == np.argsort(-cosines, kind="stable")[:, :5].tolist()


def test_nearest_vectors_outside_the_sample(spark):
    vectors = np.random.default_rng(7).normal(size=(6000, 16))
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = {(row["query_id"], row["vec_id"]) for row in nearest(frame, frame.where("vec_id % 100 = 0"), sample_size=300).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = {(query, int(near)) for query in range(0, 6000, 100) for near in np.argsort(-(units @ units[query]))[1:6]}
    recall = len(found & best) / len(best)
    assert recall >= 0.9, recall


def test_text_scores_add_up_word_frequencies(spark):
    rows = [(1, "The cat\nsat", True), (2, "the dog", True), (3, "THE bird É", False), (4, None, True), (4, None, True)]
    found = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, training boolean")).collect()
    counts = Counter({"the": 2, "cat": 1, "sat": 1, "dog": 1, "end": 4})
    total = sum(counts.values())
    assert len(found) == 5
    row = next(row for row in found if row["doc_id"] == 3)
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (4, 2, total)
    expected = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))) for word in ("the", "bird", "É", "end"))
    assert abs(row["base_score"] - expected) < 1e-9 and row["score"] < 0


def test_text_scores_depend_on_the_order_of_words(spark):
    draw = random.Random(2)
    names, verbs, things = (prose(draw, 12, start) for start in "nvt")
    sentence = lambda: [draw.choice(names), draw.choice(verbs), draw.choice(things)]
    rows = [(number, " ".join(word for _ in range(20) for word in sentence()), True) for number in range(200)]
    asked = [word for _ in range(20) for word in sentence()]
    rows += [(500, " ".join(asked), False), (501, " ".join(draw.sample(asked, len(asked))), False)]
    found = {row["doc_id"]: row for row in score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, training boolean")).collect()}
    assert abs(found[500]["base_score"] - found[501]["base_score"]) < 1e-9
    assert found[500]["score"] > found[501]["score"] + 5


def test_scoring_a_group_of_texts_takes_little_memory():
    draw = random.Random(10)
    text = coded(" ".join(prose(draw, GROUP_BYTES // 5)))[:GROUP_BYTES]
    model = MixedModel(np.zeros(CONTEXTS << 16, np.int8), 16)
    tracemalloc.start()
    model.log10([text])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 180 * GROUP_BYTES, most / GROUP_BYTES


def random_model(seed, text):
    """A model with arbitrary predictions and a code that suits a text."""
    table = np.random.default_rng(seed).integers(-60, 60, CONTEXTS << 16).astype(np.int8).reshape(-1, 16)
    table[:, 0] = 1
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return MixedModel(table.ravel(), 16, ByteCode(np.argsort(-counts, kind="stable")))


def test_frequent_bytes_need_few_predictions():
    text = coded("the cat sat on the mat and then the rat ate the hat that the man had " * 20)
    found = blocks([(0, text, 0)], 16, random_model(1, text).code)
    assert len(found[0][0]) == len(text) and sum(len(each[0]) for each in found) < 1.3 * len(text)


def test_probabilities_of_the_next_byte_add_up_to_one():
    text = b"the cat sat on the m"
    for seed in range(3):
        model = random_model(seed, text)
        logs = model.log10([text + bytes([byte]) for byte in range(256)]) - model.log10([text])
        assert 0.3 < (10 ** logs).sum() < 1.001


def test_scores_do_not_depend_on_the_texts_beside():
    draw = random.Random(12)
    texts = [coded(" ".join(prose(draw, size))) for size in (0, 1, 30, 400, 3000)]
    model = random_model(5, b"".join(texts))
    assert np.allclose(model.log10(texts), [model.log10([text])[0] for text in texts], rtol=1e-5)


def test_values_are_picked_as_by_checked_lookups():
    draw = np.random.default_rng(12)
    values = draw.integers(-100, 100, (6, 50)).astype(np.int8)
    for axis, size in ((None, 300), (0, 6), (1, 50)):
        places = draw.integers(0, size, 40)
        assert np.array_equal(pick(values, places, axis), values.take(places, axis))
