"""Language identification against a plain version, and what the model keeps."""

import math
import random
from collections import Counter

import pytest

from aerolens.llm import language


def rows_of(rng, lang, letters, n_texts, n_words):
    word = lambda: "".join(rng.choices(letters, k=rng.randint(1, 9)))
    return [(lang, " ".join(word() for _ in range(n_words))) for _ in range(n_texts)]


def plain_score(rows, text):
    """Probability of each language, from dictionaries of counts."""
    langs = sorted({lang for lang, _ in rows})
    words, groups = Counter(), Counter()
    for lang, known in rows:
        for w in language.WORD.findall(known.lower()):
            words[w, lang] += 1
            for g in language.letter_groups(w):
                groups[g, lang] += 1

    def weight(counts, entry, lang):
        entries = {e for e, _ in counts}
        total = sum(n for (_, k), n in counts.items() if k == lang) + 0.5 * len(entries)
        return math.log((counts[entry, lang] + 0.5) / total)

    known_words, known_groups = {w for w, _ in words}, {g for g, _ in groups}
    sums = dict.fromkeys(langs, 0.0)
    for w in language.WORD.findall(text.lower()):
        if w in known_words:
            parts, counts = [w], words
        else:
            parts, counts, marked, at = [], groups, f"^{w}$", 0
            while at < len(marked):
                size = next((k for k in (4, 3, 2, 1) if marked[at:at + k] in known_groups), 1)
                parts += [marked[at:at + size]] if marked[at:at + size] in known_groups else []
                at += size
        for lang in langs:
            sums[lang] += sum(weight(counts, p, lang) for p in parts) / max(len(parts), 1)
    top = max(sums.values())
    odds = {k: math.exp(v - top) for k, v in sums.items()}
    return {k: v / sum(odds.values()) for k, v in odds.items()}


def test_scores_equal_a_plain_version(spark):
    rng = random.Random(3)
    rows = rows_of(rng, "one", "abcdefg", 6, 12) + rows_of(rng, "two", "defghij", 4, 12) + rows_of(rng, "3 `x`", "aehéß", 2, 9)
    model = language.learn_languages(spark.createDataFrame(rows * 2, "lang string, text string"))
    texts = [t for _, t in rows_of(rng, "", "abdefghijéz", 40, 3)] + [rows[0][1], "zzz", "a", "Éa, ß!"]
    for text, (lang, score) in zip(texts, model.predict(iter(texts)), strict=True):
        want = plain_score(rows, text)
        assert score == pytest.approx(max(want.values()))
        assert want[lang] == pytest.approx(score)


def test_small_languages_keep_all_their_words(spark):
    rng = random.Random(5)
    large = rows_of(rng, "large", "abcdefghijklmnopqrstuvwxyz", 300, 400)
    small = [("small", "Quixotryl vombat"), ("small", "zephyrnak")]
    model = language.learn_languages(spark.createDataFrame(large + small, "lang string, text string"))
    assert len(model.words) > 50_000 and {"quixotryl", "vombat", "zephyrnak"} <= set(model.words)
    assert [x[0] for x in model.predict(iter(["zephyrnak", large[0][1]]))] == ["small", "large"]


def test_copies_of_a_text_count_once(spark):
    rows = [("en", "the same text")] * 500 + [("en", "another one"), ("fr", "un texte")]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"), docs_per_language=10**6)
    line = model.starts[model.words["same"]]
    assert model.gains[line] == pytest.approx(math.log(3))
