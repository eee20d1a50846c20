import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postlens.llm import language, quality
from postlens.llm.textblocks import text_blocks
from tests.llm.rows import ODD, prose, table

SOUNDS = {"aa": ["tra", "vel", "mon", "ti"], "bb": ["ksch", "ung", "zu", "pf"], "cc": ["ño", "cio", "ara", "lle"]}


def spoken(lang, seed, n=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(n))


def test_suffix_automaton_knows_exactly_the_substrings():
    text = [1, 2, 1, 1, 3, 2, 1, 2, 1]
    moves = language.suffix_automaton(text)
    known, front = set(), [((), 0)]
    while front:
        word, state = front.pop()
        known.add(word)
        front += [((*word, c), t) for c, t in moves[state].items()]
    assert known == {tuple(text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1)}


def test_held_out_texts_get_their_language(spark):
    rows = [(i, lang, spoken(lang, i)) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    fresh = [(lang, spoken(lang, 1000 + i).upper()) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    found = language.identify_languages(table(spark, [t for _, t in fresh]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == [lang for lang, _ in fresh]
    odd = language.identify_languages(table(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)


def test_language_with_one_long_document(spark):
    """Its opening is boilerplate of another language; the others have many documents."""
    rows = [(i, lang, spoken(lang, i, 200)) for i, lang in enumerate(["aa", "bb"] * 40)]
    rows.append((999, "cc", spoken("aa", 5000, 80) + " " + spoken("cc", 1, 2000)))
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    fresh = [(lang, spoken(lang, 2000 + i)) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    assert model.predict([t for _, t in fresh])[0] == [lang for lang, _ in fresh]


def test_tiny_sample_wins_only_its_own_texts():
    samples = {"aa": spoken("aa", 0, 2000), "bb": spoken("bb", 0, 3)}
    model = language.LanguageModel({lang: [language._letters(text)] for lang, text in samples.items()})
    assert model.predict([spoken("aa", 7), spoken("bb", 0, 3)])[0] == ["aa", "bb"]


def test_phrases_are_longest_matches():
    sample = language._letters("abracadabra")
    model = language.LanguageModel({"x": [sample]})
    text = "abrabracadcab"
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in "abracadabra":
            end += 1
        phrases, at = phrases + 1, end
    assert model.phrases([language._letters(text)])[0, 0] == phrases


def test_rare_scripts_keep_their_letters():
    # words of made-up languages; the first two use up the places of a small alphabet
    scripts = {"aa": (0x61, 26), "bb": (0x430, 32), "cc": (0x4E00, 300), "dd": (0x4F00 + 100, 300), "ee": (0xAC00, 300), "ff": (0xAC00 + 400, 300)}

    def text(lang, seed, n):
        start, size = scripts[lang]
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(chr(start + rng.randrange(size)) for _ in range(3)) for _ in range(n))

    model = language.LanguageModel({x: [language._letters(text(x, 0, 3000 if x in ("aa", "bb") else 500))] for x in scripts})
    fresh = [(x, text(x, seed, 20)) for x in scripts for seed in range(1, 6)]
    assert model.predict([t for _, t in fresh])[0] == [x for x, _ in fresh]


def test_model_without_labels_names_nothing(spark):
    model = language.fit_languages(spark.createDataFrame([(1, None, "abc")], "doc_id long, lang string, text string"))
    assert language.identify_languages(table(spark, ["abc"]), model).first().lang_pred == "und"


def test_quality_ranks_held_out_documents(spark):
    def junk(seed):
        return " ".join(w.upper() + "!!$$" for w in prose(seed, 10).split() * 5)

    texts = [junk(i) if i % 4 == 0 else prose(i, 30 + i).capitalize() + "." for i in range(160)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)], "doc_id long, good int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[i] >= quality.CUT) == (i % 4 != 0) for i in range(100, 160))
    good = quality.good_documents(docs, model)
    assert good.columns == docs.columns and good.count() == 120
    odd = quality.score_quality(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.quality_score <= 1 for r in odd)
    assert quality.good_documents(docs.limit(0), model).count() == 0


def test_quality_without_both_kinds(spark):
    docs = table(spark, ["a b", None])
    model = quality.fit_quality(docs, spark.createDataFrame([(0, 1)], "doc_id long, good int"))
    assert np.allclose([r.quality_score for r in quality.score_quality(docs, model).collect()], quality.CUT)


def test_quality_learns_from_every_label(spark):
    # made-up labels: only the last of many documents in hash order are bad
    ids = [r.id for r in spark.range(21_000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "AB!! $$ " * (at % 5 + 1), 0) if at >= 20_500 else (i, "good words " * (at % 7 + 1), 1) for at, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality.fit_quality(docs, docs)
    bad, good = (r.quality_score for r in quality.score_quality(docs.where(F.col("doc_id").isin(ids[0], ids[-1])), model)
                 .orderBy("good").collect())
    assert bad < quality.CUT <= good


def test_quality_weights_fit_all_pairs(spark):
    # made-up labels that the texts only partly explain
    rng = random.Random(4)
    texts = [prose(i, rng.randrange(5, 60)) + "!" * rng.randrange(9) + " 12 AB" * rng.randrange(5) for i in range(300)]
    good = np.array([rng.random() < (0.9 if t.count("!") < 4 else 0.5) for t in texts])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, good int")
    weights = quality.fit_quality(table(spark, texts), labels).weights
    found = np.concatenate([quality.measures(block) for _, block in text_blocks(pa.array(texts))])
    ahead = found[good][:, None] - found[~good][None, :]
    slope = -(ahead / (1 + np.exp(ahead @ weights))[:, :, None]).mean(axis=(0, 1))
    assert np.abs(slope).max() < 1e-3
