"""Tests for toxicity filtering and deobfuscation, using synthetic insults and obfuscations."""

import itertools
import random

import numpy as np
import pytest

from lakeworks.llm import deobfuscation
from lakeworks.llm.queries import toxicity_scores
from lakeworks.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_stored_rows
from tests.support import assert_rows, data_folder, rows, table

LABELS_SCHEMA = "doc_id bigint, label int"
BENIGN_WORDS = "a i the good week will see letter little idea lost most steps moon stop café".split()
INSULTS = ["idiot", "loser", "moron", "stupid", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i.d.i.o.t!": "idiot!",
    "l0$3r": "loser",
    "looooser": "loser",
    "m-0-r-0-n": "moron",
    "m 0 r 0 n,": "moron,",
    "5tuuup!d": "stupid",
    "stuppid": "stupid",
    "w0rth1e$$": "worthless",
    "goooood": "good",
    "stu pid": "stupid",
    "id iot": "idiot",
    "mo ron": "moron",
    "wor th\nle ss": "worthless",
    "57 upid": "stupid",
    "i . d . i . o . t": "idiot",
    "(i d i o t)": "(idiot)",
    "m/o/r/o/n": "moron",
    "sstupid": "stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    corpus = []
    for doc_id in range(600):
        words = rng.choices(BENIGN_WORDS, k=40) + rng.choices(
            INSULTS, k=doc_id % 4 == 0
        )
        corpus.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = table(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in corpus]
    )
    return fit_toxicity_model(documents(spark, corpus), labels)


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    decoder = deobfuscation.Decoder(model.character_model)
    plain = ["i see a good letter!", "the moon, 2024: 3.14 + 7", "little-lost café", ""]
    texts = [f"the {obfuscated} will".encode() for obfuscated in OBFUSCATIONS] + [
        *map(str.encode, plain)
    ]
    restored = [text.decode() for text in decoder.restore(texts)]
    assert restored == [f"the {word} will" for word in OBFUSCATIONS.values()] + plain


def test_doubled_letter_is_dropped_when_it_lowers_decoding_cost(spark):
    words = ["trash", "stupid", "scum", "pathetic"]
    corpus = documents(
        spark, [(1, " ".join((BENIGN_WORDS + words) * 3 + ["aardvark", "less"]))]
    )
    decoder = deobfuscation.Decoder(deobfuscation.fit_character_model(corpus))
    doubled = [(w[: i + 1] + w[i:]).encode() for w in words for i in range(len(w))]
    assert decoder.restore(doubled) == [decoder.decode(text) for text in doubled]
    assert decoder.restore([b"traash sstupid sscum paathetic"]) == [
        " ".join(words).encode()
    ]


@pytest.mark.parametrize("sharpness", [1.0, 0.5])
def test_restore_matches_full_text_decoding(model, sharpness):
    decoder = deobfuscation.Decoder(model.character_model * sharpness)
    rng = random.Random(12)
    parts = [
        *BENIGN_WORDS,
        *INSULTS,
        *OBFUSCATIONS,
        *"aeiostdé語014@$!|+.-_*,()\n\0",
        *" " * 30,
    ]
    texts = ["".join(rng.choices(parts, k=n % 60)).encode() for n in range(1500)]
    assert decoder.restore(texts) == [decoder.decode(text) for text in texts]
    assert decoder.restore([]) == [] and decoder.restore([b"", b"idea"]) == [
        b"",
        b"idea",
    ]


def test_viterbi_finds_minimum_cost_path(model):
    def path_cost(path):
        symbols = deobfuscation._encode_symbols(
            b"".join(plain for plain, _ in path) + b" "
        )
        ngrams = np.lib.stride_tricks.sliding_window_view(
            symbols, deobfuscation.NGRAM_ORDER
        ).T
        return model.character_model[deobfuscation._cells(ngrams)].sum() + sum(
            c for _, c in path
        )

    decoder = deobfuscation.Decoder(model.character_model)
    rng = random.Random(11)
    for _ in range(60):
        span = bytes(rng.choices(b"oo1d0t$!e", k=6))
        paths = list(itertools.product(*deobfuscation._build_lattice(span)))
        decoded = decoder.decode(span)
        matches = [
            path for path in paths if b"".join(plain for plain, _ in path) == decoded
        ]
        assert min(map(path_cost, matches)) == pytest.approx(
            min(map(path_cost, paths)), abs=1e-3
        )


def test_drops_documents_with_obfuscated_insults_even_in_long_text(spark, model):
    toxic = [
        f"the {obfuscated}"
        for obfuscated, word in OBFUSCATIONS.items()
        if word != "good"
    ]
    toxic.append("a good week " * 100_000 + "you 1d10t")
    clean = [
        (-n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "a g00d idea", "1" * 9999], 1)
    ]
    assert_rows(drop_toxic(documents(spark, [*enumerate(toxic), *clean]), model), clean)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, None), (None, 1), (99, 1)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    corpus = documents(spark, [(1, "you idiot"), (2, None)])
    assert (
        drop_toxic(
            corpus, fit_toxicity_model(corpus, table(spark, LABELS_SCHEMA, labels))
        ).count()
        == 2
    )


def test_learns_rare_insult_among_many_stronger_features(spark):
    rng = random.Random(13)
    toxic_terms = ",".join("".join(rng.sample("bcfghjkpqvwxz", 8)) for _ in range(6000))
    texts = [f"{word},{toxic_terms}" for word in BENIGN_WORDS[:8]]
    texts += [f"{word}, numbskull" for word in BENIGN_WORDS[:4]]
    texts += map(", ".join, itertools.product(BENIGN_WORDS, repeat=2))
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id < 12)) for doc_id in range(len(texts))],
    )
    fitted_model = fit_toxicity_model(documents(spark, list(enumerate(texts))), labels)
    held_out_df = documents(spark, [(1, "you numbskull"), (2, "a good week")])
    assert rows(drop_toxic(held_out_df, fitted_model).select("doc_id")) == [(2,)]


def test_held_out_accuracy(spark):
    data_dir = data_folder("sf0.01")
    scored_df = toxicity_scores(spark, data_dir).filter("held_out")
    predicted = dict(rows(scored_df.select("doc_id", "predicted")))
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    positives, negatives = (
        [predicted[n] for n, t in labels if t == k and n in predicted] for k in (1, 0)
    )
    assert np.mean(positives) > 0.8 and np.mean(negatives) < 0.03
