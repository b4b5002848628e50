"""Text operators on small rows built here, with empty, NULL, repeated and very long texts among them."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockledger.llm import bpe, chat, language_id, line_dedup, minhash, mixing, token_counts, toxicity
from stockledger.llm.chat_template import compile_template, escape, unescape
from stockledger.llm.vocabulary import load_vocabulary

LETTERS = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\0", "!", "'s", "é", "中", "1", "<|endoftext|>", " ", "the", "👍🏽", "\r\n", "<|"]


def some_texts(n: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    made = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(25))) for _ in range(n)]
    return [None, "", " ", "a" * 30_000, " " * 3_000 + "x", *made]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return load_vocabulary("byte_bpe_50k.json")


def test_tokens_equal_the_library(spark, vocabulary):
    texts = some_texts(800)
    library = Tokenizer.from_str(vocabulary)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = bpe.encode(F.col("text"), vocabulary)
    rows = df.select("doc_id", token_counts.count_tokens(F.col("text"), vocabulary).alias("n"), ids.alias("ids"))
    rows = rows.withColumn("back", bpe.decode(F.col("ids"), vocabulary)).collect()
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n == len(want)
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == want
        assert r.back == (texts[r.doc_id] or "")


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two"]
    for _ in range(12):
        base = words(rng, rng.choice([8, 60, 300]))
        for changes in (0, 0, 1, 3, 12):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    df = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id - 5: r for r in minhash.near_duplicates(df, words=2).collect()}
    sets = [set(minhash.shingles(t, 2).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    assert [got[i].component_id - 5 for i in range(len(texts))] == root
    assert all(got[i].kept == (root[i] == i) and got[i].n_shingles == len(sets[i]) for i in got)


def test_near_duplicates_among_many_families_of_one_template(spark):
    rng = random.Random(6)
    families = 60

    def changed(text: list[str], n: int) -> list[str]:
        copy = list(text)
        for at in rng.sample(range(len(text)), n):
            copy[at] = words(rng, 1)[0]
        return copy

    template = words(rng, 400)
    bases = [changed(template, 5) for _ in range(families)]
    texts = [changed(base, 10) for base in bases * 2]  # 82 % alike within a family, about 74 % otherwise
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(df, words=2).collect()}
    assert got == {i: i % families for i in range(len(texts))}


def test_near_duplicates_of_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(9)
    sentence = lambda: " ".join(words(rng, 8)).capitalize() + ". "
    own = lambda: "".join(sentence() for _ in range(6))
    passage = "".join(sentence() for _ in range(9))
    texts = [own() + passage + own() for _ in range(8)] + [own() for _ in range(8)] + [None, "", "Short. ", "Short. "]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(df).collect()}
    middle = passage[len(passage) // 3 : -len(passage) // 3]
    assert middle in got[0].text and got[0].removed_lines == 0
    for i in range(1, 8):
        before, after = texts[i].split(passage)
        assert middle not in got[i].text
        assert got[i].text.startswith(before) and got[i].text.endswith(after)
    for i in range(8, len(texts)):
        assert got[i].text == texts[i] and got[i].removed_lines == 0 and got[i].start == i


def test_short_passages_go_to_their_ends(spark):
    rng = random.Random(10)
    sentence = lambda n: " ".join(words(rng, n)).capitalize() + ". "
    cases = []
    for lengths in [(60,), (10, 11), (12, 3, 12), (3, 20, 2), (2,) * 12, (5, 60, 4)] * 4:
        passage = "".join(map(sentence, lengths))
        cases += [(sentence(9), passage, sentence(9)) for _ in range(4)]
    df = spark.createDataFrame([(i, "".join(c)) for i, c in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == {i: a + p * (i % 4 == 0) + b for i, (a, p, b) in enumerate(cases)}


def test_repeated_lines_equal_brute_force(spark):
    """Every run of equal lines with 100 letters goes from all texts but the first that has it."""
    rng = random.Random(12)
    sentence = lambda: " ".join(words(rng, rng.randrange(2, 15))).capitalize() + ". "
    shared = [[sentence() for _ in range(rng.randrange(4, 12))] for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.4 else [sentence()] for _ in range(rng.randrange(12))]
        texts.append([line for part in parts for line in part])
    texts.append([sentence() for _ in range(4000)] + shared[0])
    df = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    places = {}
    for i, text in enumerate(texts):
        gone = set()
        for at, line in enumerate(text):
            for j, k in places.get(line, []):
                n = 0
                while at + n < len(text) and k + n < len(texts[j]) and text[at + n] == texts[j][k + n]:
                    n += 1
                if sum(len(x.rstrip()) for x in text[at : at + n]) >= 100:
                    gone.update(range(at, at + n))
            places.setdefault(line, []).append((i, at))
        assert got[i] == "".join(x for at, x in enumerate(text) if at not in gone)


def test_passages_of_paragraphs_go_with_the_blank_lines_between(spark):
    rng = random.Random(11)
    paragraph = lambda n: " ".join(words(rng, n)) + "\n\n"
    passage = "".join(map(paragraph, (20, 25, 6, 30, 7, 8, 22, 40)))
    ends = [(paragraph(9), paragraph(9)) for _ in range(6)]
    df = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(ends)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == {i: a + (passage if i == 0 else "\n") + b for i, (a, b) in enumerate(ends)}


def test_line_dedup_leaves_equal_ids_and_no_rows_alone(spark):
    text = "One two three four five six seven. " * 3 + "Eight nine ten eleven twelve thirteen fourteen. "
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    first = [r.text for r in line_dedup.remove_repeated_lines(df).collect()]
    assert len(first) == 3 and first[0].endswith("fourteen. ")
    assert line_dedup.remove_repeated_lines(df.limit(0)).count() == 0


def test_targets_share_what_capped_sources_leave():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.targets([], []) == []
    assert sum(mixing.targets([10, 1000, 7, 0], [5, 2, 1, 5])) == pytest.approx(1.5 * 1017)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randrange(1, 60), "kept") for i in range(3000)]
    df = spark.createDataFrame([*rows, (None, "b", None, None)], "doc_id long, source string, text string, target string")
    mixed = mixing.mix(df)
    by_source = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("t"))
    for r in by_source.collect():
        assert abs(r.taken - r.t) <= 60
    assert mixed.filter("copies > 2").count() == 0
    assert mixing.mixed_documents(df).columns == df.columns
    assert sorted(map(str, mixing.mix(df).collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix(df.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    """The marked word is made up for the test."""
    rng = random.Random(8)
    lexicon = words(rng, 300)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        text = [rng.choice(lexicon) for _ in range(40)] + ["grumblefoo"] * toxic
        rows.append((i, " ".join(rng.sample(text, len(text))), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.filter("doc_id < 450"), df.filter("doc_id % 2 = 0").select("doc_id", "toxic"))
    scored = df.filter("doc_id >= 450").withColumn("s", toxicity.score(F.col("text"), model)).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) for r in scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.score(F.col("text"), model).alias("s"))
    assert all(0 <= r.s < 0.5 for r in odd.collect())


def test_toxicity_of_few_examples(spark):
    """The marked word is made up for the test."""
    rng = random.Random(5)
    text = lambda toxic: " ".join([*words(rng, 30), *["grumblefoo"] * toxic, *words(rng, 5)])
    rows = [(i, text(i < 6), int(i < 6)) for i in range(120)] + [(None, "no id", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = df.filter("doc_id is not null").select("doc_id", "toxic")
    scored = df.withColumn("s", toxicity.score(F.col("text"), toxicity.train(df, labels))).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) for r in scored)
    assert toxicity.clean_documents(df.limit(0), labels.limit(0)).count() == 0


def test_copies_of_a_toxic_text_are_learned_once():
    rows = [np.arange(n, n + 20, dtype=np.uint32) for n in (0, 100, 0, 200)] + [np.append(np.arange(20), 999).astype(np.uint32)]
    assert [r[0] for r in toxicity._without_copies(rows)] == [0, 100, 200]


def test_languages_of_signs_and_without_labels(spark):
    df = spark.createDataFrame([(1, "der Hund", "de"), (2, "½ ² Ⅷ ①", None)], "doc_id long, text string, lang string")
    label = language_id.LanguageSpans(language_id.train(df)).label
    assert label("½ ² Ⅷ ①")[0] == "und" and label("½ Hund")[0] == "de"
    unlabelled = language_id.train(df.filter("lang is null"))
    assert [r.f.lang for r in df.select(language_id.identify(F.col("text"), unlabelled).alias("f")).collect()] == ["und", "und"]
    assert language_id.train(df.limit(0)).languages == ()


def test_word_counts_equal_the_pattern(spark):
    import re

    texts = ["", " ", "a \u0085", "a\n", "\x0b\x1c b", "one two\u2028", *filter(None, some_texts(300, 4))]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.word_count(F.col("text")).alias("n"))
    assert all(r.n == len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in df.collect())


def test_languages_and_spans(spark):
    english, german = "the cat sat on the mat with the hat ", "der hund und die katze schlafen auf dem sofa "
    rows = [(i, english * 3 if i % 2 else german * 3, "en" if i % 2 else "de") for i in range(40)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    label = language_id.LanguageSpans(model).label
    assert label(None)[0] == label("12 !?")[0] == "und"
    assert label(english)[:2] == ("en", 1.0)
    lang, score, spans = label(english * 4 + german * 8)
    assert lang == "de" and 0.5 < score < 1
    assert [s[2] for s in spans] == ["en", "de"] and spans[0][1] == len(english) * 4


def test_best_path_equals_brute_force():
    from itertools import product

    rng = np.random.default_rng(2)
    for _ in range(200):
        s = rng.normal(size=(6, 3)) * 3
        value = lambda p: sum(s[i, x] for i, x in enumerate(p)) - 4.0 * sum(a != b for a, b in zip(p, p[1:]))
        assert value(language_id.best_path(s, 4.0)) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_template_language():
    run = lambda source, *messages: list(compile_template(source)(messages))
    assert run("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% elif 'y' %}d{% else %}z{% endif %}") == [("abc", False), ("d", False)]
    source = "{% for m in messages %}{% if loop.first %}>{% endif %}{% generation %}{{ m.t | upper }}{% endgeneration %}{% endfor %}"
    assert run(source, {"t": "q"}, {"t": None}) == [(">", False), ("Q", True), ("", True)]
    for faulty in ("{% for m in messages %}", "{{ a | system }}", "{{ (a }}", "{% endif %}", "{% import os %}"):
        with pytest.raises(SyntaxError):
            compile_template(faulty)


def test_escape_is_reversible():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice("<|>\\a") for _ in range(rng.randrange(12)))
        assert "<|" not in escape(text) and "|>" not in escape(text) and unescape(escape(text)) == text


def test_conversations_read_back(spark):
    """The turns are made up for the test."""
    turns = [(1, 1, "assistant", "<|end|> no"), (1, 0, "user", "hi |>"), (1, 1, "assistant", "<|end|> no"), (2, 0, None, None)]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].n_turns == 3 and got[1].loss_sha256 == digest("<|end|> no" * 2)
    assert got[1].turns_sha256 == digest("user\nhi |>\n" + "assistant\n<|end|> no\n" * 2)
    assert got[2].n_turns == 1 and got[2].turns_sha256 == digest("\n\n") and got[2].loss_chars == 0
    assert chat.read_back(chat.format_conversations(df.limit(0))).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(200)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
    (_, last), vocabulary = corpus_pipeline.STAGES[-1], load_vocabulary("byte_bpe_50k.json")
    encoded = last(spark, docs, folder).select("text", "ids").limit(50).collect()
    library = Tokenizer.from_str(vocabulary)
    assert encoded
    for r in encoded:
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids


def test_pipeline_drops_copies_that_leave_only_blanks(spark):
    import corpus_pipeline

    text = "".join(f"This is line {i} of a text that is sent more than once. " for i in range(4)) + "\n\n"
    df = spark.createDataFrame([(i, text, len(text)) for i in range(3)], "doc_id long, text string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, df, "").collect()] == [0]
