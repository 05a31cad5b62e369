"""License texts with words added, changed or missing, and phrases by brute force. Texts around them are made up."""

import random

import pytest

from etlforge.llm import licenses

AROUND = ["of", "the", "license", "version", "public", "2", "software", "word", "general", "copy", "mit", "under", "apache", "cc", "by", "nc"]


@pytest.fixture(scope="module")
def index():
    return licenses.RareWordIndex(licenses.all_templates(), {b"the": 90, b"of": 80, b"license": 9})


@pytest.mark.parametrize("label,text", [(t[0], t[1]) for t in licenses.TEMPLATES])
def test_one_more_word_anywhere_keeps_the_license(index, label, text):
    words = text.split()
    for at in range(len(words) + 1):
        found = [(t.label, s) for t, _, s in index.matches(licenses.words_of(" ".join(["Some", "text"] + words[:at] + ["verily"] + words[at:] + ["more"])))]
        assert [name for name, _ in found] == [label] and found[0][1] > 0.8
    assert [t.label for t, _, _ in index.matches(licenses.words_of(" ".join(words[len(words) // 3:])))] == []


def test_phrases_equal_brute_force(index):
    rng = random.Random(5)
    phrases = {tuple(p.encode().split()): label for p, label in licenses.PHRASES.items()}
    for _ in range(4000):
        words = [w.encode() for w in rng.choices(AROUND, k=rng.randrange(30))]
        for phrase in rng.sample(list(phrases), rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = phrase
        want = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase)
        assert sorted((start, t.label) for t, start, _ in index.matches(words) if t.exact) == want


def test_two_licenses_in_one_text(index):
    texts = {label: text for label, text, _ in licenses.TEMPLATES}
    both = f"{texts['mit']} filler {texts['lgpl-3']} filler {texts['mit']}"
    assert sorted(t.label for t, _, _ in index.matches(licenses.words_of(both))) == ["lgpl-3", "mit", "mit"]
