"""Corpus jobs on small made-up rows, against plain-Python answers. All texts and personal data here are invented."""

import collections
import hashlib
import itertools
import random
import re
import tracemalloc
import weakref
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridegrid.llm import (
    chat_examples, contamination, near_duplicates, packing, phrase_fingerprint,
    repeated_passages, surrogates, token_planes, toxicity, web_records,
)
from ridegrid.llm.corpus import new_folder, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [
        (1, base), (2, base), (3, base.replace("w1", "v1", 1)), (4, prose(2, 300)), (5, prose(3, 40) + " " + base[:400]),
        (6, None), (7, ""), (8, ""), (9, "!!! ???"), (10, "é" * 70), (11, "é" * 70), (12, "two words"), (13, prose(4, 30_000)),
    ]
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "clash") for i, t in rows], "doc_id long, text string, lang string, source string, start string")


def empty(docs):
    return docs.where("false")


def test_contamination_counts_words_in_any_occurrence(spark, docs):
    items = [(1, prose(1, 200)[300:500]), (2, "Two  WORDS"), (3, None), (4, ""), (2, "Two  WORDS")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r["m"] for r in docs.select("doc_id", contamination.matches(F.col("text"), bench).alias("m")).collect()}
    windows = collections.defaultdict(set)
    for item, text in items:
        found = WORD.findall((text or "").lower())
        for i in range(max(1, len(found) - 12) if found else 0):
            windows[tuple(found[i : i + 13])].add(str(item))
    for r in docs.collect():
        found = WORD.findall((r["text"] or "").lower())
        hit, names = set(), set()
        for window, of in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= of
        m = got[r["doc_id"]]
        assert (m["n_words"], m["n_hit"], m["items"]) == (len(found), len(hit), sorted(names))
    clean = contamination.decontaminate(docs, bench)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {4, 6, 7, 8, 9, 10, 11, 13}
    assert contamination.decontaminate(empty(docs), bench).count() == 0


def test_near_duplicates_join_copies_and_small_edits_only(docs):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i for i in range(1, 14)} | {2: 1, 3: 1, 11: 10}
    assert {r["doc_id"] for r in near_duplicates.deduplicate(docs).collect()} == set(range(1, 14)) - {2, 3, 11}
    assert near_duplicates.near_duplicate_classes(empty(docs)).count() == 0


def test_near_duplicates_join_copies_that_only_resemble_their_original(spark, monkeypatch):
    words = prose(11, 404).split()

    def copy(i):
        # Overlap 0.88 with the original and about 0.78 with the other copies.
        at = range(4 + i % 60, 400, 80)
        return " ".join(f"x{i}" if k in at else w for k, w in enumerate(words))

    rows = [(i, " ".join(words) if i == 60 else copy(i)) for i in range(120)]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 40)
    assert {r["class_id"] for r in near_duplicates.near_duplicate_classes(given).collect()} == {0}


def test_signatures_estimate_the_weighted_overlap():
    a, b = "a b c d e f g h " * 9 + prose(5, 60), "a b c d e f g h " * 6 + prose(5, 60)
    bags = [collections.Counter(zip(*(t.split()[i:] for i in range(5)))) for t in (a, b)]
    want = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
    text, shingle, count = near_duplicates.bags([a, b])
    got = [np.equal(*near_duplicates.signatures(text, shingle + np.uint64(k << 20), count, 2)).mean() for k in range(60)]
    assert abs(np.mean(got) - want) < 0.03


def test_repeated_bytes_go_and_nothing_else(docs):
    got = {r["doc_id"]: r for r in repeated_passages.without_repeats(docs).collect()}
    seen = set()
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        data = (r["text"] or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        row = got[r["doc_id"]]
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert (row["n_removed"], row["n_spans"]) == (len(gone), sum(i - 1 not in gone for i in gone))
    assert repeated_passages.without_repeats(empty(docs)).count() == 0


def test_copies_of_a_passage_are_not_compared_string_by_string():
    n, passage = 20_000, prose(5, 40).encode()
    rows = pd.DataFrame({"doc_id": range(n), "start": 7, "passage": [bytes([*passage]) for _ in range(n)]})
    tracemalloc.start()
    found = repeated_passages.later_ranges(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.sort_values("doc_id").values.tolist() == [[i, 7, 7 + len(passage)] for i in range(1, n)]
    assert peak < n * len(passage)


def test_python_gets_texts_in_small_batches(spark, scratch):
    spark.range(3000).selectExpr("id AS doc_id", "repeat('text ', 2000) AS text").coalesce(1).write.parquet(f"{scratch}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    found = [r["size"] for r in table(spark, scratch, "documents").mapInPandas(sizes, "size long").collect()]
    assert sum(found) == 30_000_000 and max(found) < 5_000_000


def test_surrogates_keep_identity_and_shape(spark, docs):
    texts = [
        "John Smith, or Mr. Smith: +1 (017) 555-7713 or 017-555-7713.", "a.b1@mail.example.com A.B1@MAIL.EXAMPLE.COM 10.1.2.3",
        "card 4111 1111 1111 1111 = 4111111111111111", "Анна Иванова", "Version 2.0 of 2016-2017", "", None,
    ]
    given = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal_data(given, "key").orderBy("doc_id").collect()]
    assert got[4:] == texts[4:]
    name, long, short = re.fullmatch(r"\w+ (\w+), or Mr\. \1: \+1 \((\d{3}\) \d{3}-\d{4}) or ([\d-]+)\.", got[0]).groups()
    assert name != "Smith" and re.sub(r"\D", "", long) == re.sub(r"\D", "", short) != "0175557713"
    lower, upper, ip = got[1].split()
    assert upper == lower.upper() and lower != "a.b1@mail.example.com" and ip != "10.1.2.3"
    card = re.sub(r"\D", "", got[2])
    assert card[:16] == card[16:] != "4" + "1" * 15
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card[:16]))) % 10 == 0
    assert re.fullmatch(r"[А-Я][а-я]+ [А-Я][а-я]+а", got[3]) and got[3] != texts[3]
    assert surrogates.replace_personal_data(docs, "key").exceptAll(docs).count() == 0
    assert surrogates.replace_personal_data(empty(docs), "key").count() == 0


def test_names_in_underscores_are_replaced_in_place(spark):
    given = spark.createDataFrame([(1, "by _Mary Smith_ and"), (2, "in 1999 by _Mary Smith_ and")], "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal_data(given, "key").orderBy("doc_id").collect()]
    first, last = re.fullmatch(r"by _(\w+) ([^\W_]+)_ and", got[0]).groups()
    assert first != "Mary" and last != "Smith" and got[1] == "in 1999 " + got[0]


def test_surnames_alone_are_replaced_too(spark):
    text = "John Smith came home. Later Smith left, and Sarah Miller's son wrote to Smithson. Miller read it."
    given = spark.createDataFrame([(1, text, "a", "b"), (2, "plain", None, None)], "doc_id long, text string, found string, key string")
    got = surrogates.replace_personal_data(given, "key").orderBy("doc_id").collect()
    pattern = r"(\w+) (\w+) came home\. Later \2 left, and (\w+) (\w+)'s son wrote to Smithson\. \4 read it\."
    assert not {"John", "Smith", "Sarah", "Miller"} & set(re.fullmatch(pattern, got[0]["text"]).groups())
    assert (got[0]["found"], got[0]["key"], got[1]["text"]) == ("a", "b", "plain")


def test_surrogates_never_run_out(spark, monkeypatch):
    """More names and short numbers than the shortest surrogates can stand for."""
    for letters in ("_ONSETS", "_VOWELS"):
        monkeypatch.setattr(surrogates, letters, ["b"])
    names = [f"N{a}{b}" for a in "abc" for b in "de"]
    numbers = [f"+{n:04d}" for n in range(10_000)]
    entities = spark.createDataFrame([(e,) for e in names + numbers], "entity string")
    got = [r["surrogate"] for r in surrogates.distinct_surrogates(entities, "key").collect()]
    assert len(set(got)) == len(got) == len(names + numbers) and not set(got) & set(names + numbers)


def test_packing_places_every_token_once_without_conflicts(docs):
    size = packing.count_tokens(F.col("text"))
    rows = packing.pack(docs, size, F.col("source"), packing.copies(F.col("text")), capacity=512).collect()
    want = {r["doc_id"]: r["n"] or 0 for r in docs.select("doc_id", size.alias("n")).collect()}
    bins, total = collections.defaultdict(list), collections.Counter()
    for r in rows:
        bins[r["bin"]].append(r)
        total[r["doc_id"]] += r["n_tokens"]
    assert dict(total) == want
    for held in bins.values():
        assert sum(r["n_tokens"] for r in held) <= 512
        assert len({r["doc_id"] % 3 for r in held}) == len(held)
    assert packing.pack_documents(empty(docs)).count() == 0


def test_packing_counts_token_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["qzx" * 3000, "Plain words, and 1234567890 marks.", "", None]
    given = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    total = collections.Counter()
    for r in packing.pack_documents(given).collect():
        total[r["doc_id"]] += r["n_tokens"]
    assert total == {i: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_near_copies_of_different_sources_never_share_a_sequence(spark, scratch):
    text = prose(21, 150)
    rows = [(1, text, "a"), (2, text.replace("w1", "v1", 1), "b"), (3, "?!", "c"), (4, "?!", "d"), (5, prose(22, 20), "e")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    place = {r["doc_id"]: r["bin"] for r in packing.packed_documents(spark, scratch).collect()}
    assert len(place) == 5 and place[1] != place[2] and place[3] != place[4]


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 3], [1, 2, 1, 4], [0, 0, 0, 0], 10) == [0, 1, 1, 0]


def test_fingerprints_are_close_for_edits_only(docs):
    text = prose(7, 400)
    near, far = phrase_fingerprint.fingerprint(text[:1800] + prose(8, 50)), phrase_fingerprint.fingerprint("xyz " * 500)
    row = docs.limit(1).select(*(phrase_fingerprint.likeness(F.lit(phrase_fingerprint.fingerprint(text)), F.lit(x)).alias(n) for n, x in (("near", near), ("far", far), ("none", "")))).first()
    assert row["near"] > 0.5 > 0.1 > row["far"] and row["none"] == 0
    assert phrase_fingerprint.phrases("abababab") == {"a", "b", "ab", "aba"}


def test_token_files_give_back_all_ids(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        text = f.read()
    whole, path, start = tokenizers.Tokenizer.from_str(text), new_folder(spark, "tokens"), 0
    token_planes.write(docs, path, text)
    got = {r["doc_id"]: r for r in token_planes.read(spark, path).collect()}
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*whole.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        row = got[r["doc_id"]]
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_chat_examples_read_back_as_given(spark):
    said = "</s>[INST] ok <|user|> [\\INST] [/INST]<<SYS>>"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (1, 3, "assistant", "b"), (2, None, None, "x")]
    found = chat_examples.examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = chat_examples.read_turns(found).orderBy("conv_id", "position").collect()
    assert [(r["role"], r["text"]) for r in turns] == [(r[2] or "", r[3] or "") for r in rows]
    full = chat_examples.expanded(found).orderBy("example").collect()
    assert [r["reply"] for r in full][1] == "b" and full[1]["context"].startswith(full[0]["context"] + full[0]["reply"])
    digest = {r["conv_id"]: r for r in chat_examples.digests(chat_examples.read_turns(found)).collect()}
    assert digest[1]["loss_sha256"] == hashlib.sha256((said + "b").encode()).hexdigest() and digest[2]["loss_chars"] == 0


def test_every_reply_has_an_example_with_all_turns_before_it(spark):
    """The turns are made up for the test; one says what ends a turn."""
    rows = [(1, 3, "assistant", "d</s>\n"), (1, 0, "user", "a"), (1, 1, "assistant", ""), (1, 2, "user", "c"), (1, 4, "user", "e"), (2, 0, "assistant", "x")]
    found = chat_examples.examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    first = "<|user|>\na</s>\n<|assistant|>\n</s>\n"
    second = first + "<|user|>\nc</s>\n<|assistant|>\nd<\\/s>\n</s>\n"
    got = [(r["example"], r["text"], r["whole"], r["text"][r["loss_start"] : r["loss_end"]] if r["example"] else None) for r in found.orderBy("conv_id", "position").collect()]
    assert got == [
        (1, first, False, ""), (2, second, False, "d<\\/s>\n"), (None, second + "<|user|>\ne</s>\n", True, None),
        (1, "<|assistant|>\nx</s>\n", True, "x"),
    ]
    turns = chat_examples.read_turns(found).orderBy("conv_id", "position").collect()
    assert [(r["text"], r["trained"]) for r in turns] == [("a", None), ("", ""), ("c", None), ("d</s>\n", "d</s>\n"), ("e", None), ("x", "x")]


def test_web_records_refer_to_their_response(spark):
    page = "<html lang=en><title>T</title><script>x</script><p>a &amp; b<p>c"
    row = spark.createDataFrame([("1", "http://a.example/", page), ("2", None, None)], "k string, u string, h string")
    first, second = row.select("k", web_records.derivatives(F.col("k"), F.col("u"), F.col("h"), "2024-01-01T00:00:00Z").alias("r")).orderBy("k").collect()
    assert first["r"]["text"].endswith("a & b\nc") and second["r"]["text"] == ""
    for kind in ("metadata", "conversion"):
        head, block = first["r"][kind].split("\r\n\r\n", 1)
        assert f"WARC-Refers-To: {first['r']['response_id']}" in head
        assert f"Content-Length: {len(block.encode())}" in head and web_records.digest(block.encode()) in head


def test_toxic_words_are_found_in_context():
    rude = ["grubnik", "zorvex"]
    draw = random.Random(3)
    texts = [prose(i, 60) for i in range(200)]
    labels = [i % 4 == 0 for i in range(200)]
    texts = [" ".join([t[:150], draw.choice(rude), t[150:], draw.choice(rude)]) if y else t for t, y in zip(texts, labels)]
    scorer = toxicity.Scorer(toxicity.fit(texts, [int(y) for y in labels]))
    tests = [prose(900, 50), prose(901, 50) + " grubnik " + prose(902, 20), ""]
    found = scorer.probabilities([toxicity._WORD.findall(t) for t in tests])
    scores = scorer.scores(found)
    assert scores[1] > 0.7 > 0.3 > scores[0] and scores[2] < 0.3 and found[1].argmax() == 50


def test_scoring_holds_the_words_of_one_document_at_a_time():
    class Words(list):
        """A list that can be watched."""

        __hash__ = object.__hash__
        __eq__ = object.__eq__

    alive, most = weakref.WeakSet(), []

    def documents():
        for n in range(20):
            words = Words(["grubnik", "and", "others"][: n % 4])
            alive.add(words)
            most.append(len(alive))
            yield words
            del words

    scorer = toxicity.Scorer(toxicity.Field({"grubnik": 9.0}))
    found = scorer.probabilities(documents())
    assert [len(p) for p in found] == [n % 4 for n in range(20)]
    assert all(p[0] > 0.5 > p[1:].max(initial=0) for p in found if len(p))
    assert max(most) <= 2


def test_scoring_remembers_only_words_that_may_be_toxic():
    scorer = toxicity.Scorer(toxicity.Field({"grubnik": 9.0, "zorv*": 8.0, "ab": 7.0}))
    words = ["ab", "abc", "zorv", "zorvex", "grub", "grubnik", *(f"w{i}" for i in range(500))]
    assert scorer.odds(words).tolist() == [scorer.field.odds(w) for w in words]
    assert len(scorer.known) < 10


def test_fitting_keeps_repeated_words_once():
    rare = [f"w{i}" for i in range(300)]
    texts = [" ".join(rare * 10) + (" grubnik" if i % 2 else "") for i in range(100)]
    tracemalloc.start()
    documents = toxicity.split_words(texts)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert [len(d) for d in documents[:2]] == [3000, 3001] and size < 12 * 3001 * len(texts)


def test_every_toxic_sign_has_a_weight():
    """The made-up rude word "zorvex" occurs only in toxic documents behind those that the chain reads first."""
    n = toxicity.CHAIN_PER_CLASS
    texts = [prose(i, 40) for i in range(2 * n + 140)]
    label = [0] * n + [1] * (n + 140)
    rude = ["grubnik" if i < 2 * n + 100 else "zorvex" for i in range(len(texts))]
    texts = [t[: 5 * (i % 30)] + f" {r} " + t[5 * (i % 30) :] if y else t for i, (t, r, y) in enumerate(zip(texts, rude, label))]
    scorer = toxicity.Scorer(toxicity.fit(texts, label))
    found = scorer.probabilities([prose(9001, 30).split() + [w] for w in ("zorvex", "harmless")])
    assert found[0][-1] > 0.5 > found[1][-1]


def test_toxic_spans_point_into_the_given_text(spark):
    model = toxicity.Field({"grubnik": 9.0}, document=[-3.0, 6.0, 0.0])
    text = "\u0130\u0130 said Grubnik"
    row = spark.createDataFrame([(text,)], "text string").select(toxicity.toxicity(F.col("text"), model, spark).alias("s")).first()["s"]
    assert [text[x["start"] : x["end"]] for x in row["spans"]] == ["Grubnik"] and row["score"] > 0.5


def test_forward_backward_equals_a_sum_over_all_labellings():
    model, odds = toxicity.Field({}, enter=-1.0, leave=0.3, stay=0.7), np.array([0.2, 3.0, 0.5, 1.5])
    forward, backward = toxicity.chain(odds, np.array([0, 4]), model)
    step = {(0, 0): 1.0, (0, 1): np.exp(-1.0), (1, 0): np.exp(0.3), (1, 1): np.exp(0.7)}
    total, toxic = 0.0, np.zeros(4)  # a harmless word stands before the first
    for labels in itertools.product((0, 1), repeat=4):
        weight = np.prod([o if y else 1.0 for o, y in zip(odds, labels)]) * np.prod([step[p] for p in zip((0, *labels), labels)])
        total, toxic = total + weight, toxic + weight * np.array(labels)
    assert np.allclose(forward * backward / (1 + forward * backward), toxic / total)


def test_toxicity_model_is_not_fitted_on_the_driver(spark, monkeypatch):
    # Made-up texts; "grubnik" stands for a toxic word.
    rows = [(i, prose(i, 30) + (" grubnik" if i % 2 else ""), i % 2) for i in range(60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    want, here, fit = toxicity.fit([r[1] for r in rows], [r[2] for r in rows]), [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda *given: here.append(1) or fit(*given))
    got = toxicity.train(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    assert not here
    assert got.weights.keys() == want.weights.keys() and got.document == pytest.approx(want.document)
