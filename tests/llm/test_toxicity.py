"""Test deobfuscation and toxicity scoring. The obfuscated insults are synthetic test data."""

from itertools import product
from statistics import mean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import deobfuscation, queries, toxicity
from tests.llm.corpus import make_documents_df, generate_text, collect_dicts
from tests.support import read_input_rows, make_df

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup1d!": "stupid!",
    "s t u p i d": "stupid",
    "l.0.s.e.r": "loser",
    "looooserrr": "loser",
    "STUUUP1D": "STUPiD",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"doc_id": doc_id, "text": generate_text(doc_id, 60)} for doc_id in range(200)
    ]
    for row in rows[:45]:
        row["text"] += f" {INSULTS[row['doc_id'] % 3]}" * 2
    labels = [{"doc_id": doc_id, "toxic": int(doc_id < 45)} for doc_id in range(200)]
    labels += [{"doc_id": 0, "toxic": 0}, {"doc_id": 50}, {"toxic": 1}]
    labels = make_df(spark, "doc_id long, toxic int", labels)
    return toxicity.fit_toxicity(make_documents_df(spark, rows), labels)


def test_deobfuscates_words_before_scoring(spark, model):
    clean_text = generate_text(500, 2000)
    rows = [{"text": f"{clean_text} {word}\n"} for word in OBFUSCATED_INSULTS]
    actual = collect_dicts(
        toxicity.score_toxicity(make_documents_df(spark, rows), model)
    )
    assert [row["restored_text"].split()[-1] for row in actual] == list(
        OBFUSCATED_INSULTS.values()
    )
    assert min(row["score"] for row in actual) > 0.7


def test_deobfuscates_doubled_letters_and_trailing_symbols_before_scoring(spark, model):
    words = {
        "iddiot": "idiot",
        "iiddiioott": "idiot",
        "stuupid": "stupid",
        "idio+": "idiot",
    }
    rows = [{"text": f"{generate_text(500, 200)} {word}"} for word in words]
    actual = collect_dicts(
        toxicity.score_toxicity(make_documents_df(spark, rows), model)
    )
    assert [row["restored_text"].split()[-1] for row in actual] == list(words.values())
    assert min(row["score"] for row in actual) > 0.7


def test_rejoins_words_split_by_one_separator_before_scoring(spark, model):
    words = {
        "st.upid": "stupid",
        "Stu-pid,": "Stupid,",
        "id iot": "idiot",
        "é lo_ser": "é loser",
    }
    rows = [{"text": f"{generate_text(500, 200)} {word} then"} for word in words]
    actual = collect_dicts(
        toxicity.score_toxicity(make_documents_df(spark, rows), model)
    )
    expected = [f"{generate_text(500, 200)} {word} then" for word in words.values()]
    assert [row["restored_text"] for row in actual] == expected
    assert min(row["score"] for row in actual) > 0.7


def test_preserves_valid_words_with_digits_and_symbols(spark):
    valid_text = "mp3 4th 1st john@site.com well-known a part"
    corpus = [{"text": "ath ist johnasite com well known a part apart " * 50}]
    assert (
        deobfuscation.fit_character_model(make_documents_df(spark, corpus)).restorer()(
            valid_text
        )
        == valid_text
    )


@pytest.mark.parametrize("word", [*OBFUSCATED_INSULTS, "iiddiioott", "1+1 1!"])
def test_decoder_finds_minimum_cost_path(model, word):
    char_model = model.characters
    lattice = list(char_model._readings(word, spaced=True))

    def compute_path_cost(path: tuple) -> float:
        total = sum(cost for _, cost in path)
        context = [0] * deobfuscation.ORDER
        for char in "".join(candidate for candidate, _ in path) + " ":
            context = [*context[1:], deobfuscation._encode_char(char)]
            total += char_model.costs[
                np.ravel_multi_index(context, [32] * len(context))
            ]
            context = context if context[-1] else [0] * len(context)
        return total

    best_path = min(product(*lattice), key=compute_path_cost)
    assert char_model._cheapest(lattice)[0] == pytest.approx(
        compute_path_cost(best_path), rel=1e-5
    )


def test_space_removal_decisions_match_lattice_decoder(model):
    words = f"{generate_text(9, 300)} id iot a lo ser st upid".split()
    space_candidates = [
        (" ", 0.0),
        ("", deobfuscation.JOIN_COST + deobfuscation.AMBIGUITY_PENALTY),
    ]
    pairs = map(" ".join, zip(words, words[1:]))
    lattices = (
        [space_candidates if char == " " else [(char, 0.0)] for char in pair]
        for pair in pairs
    )
    should_join = [
        " " not in model.characters._cheapest(lattice)[1] for lattice in lattices
    ]
    code_points = deobfuscation.to_letter_code_points(" ".join(words))
    space_positions = np.flatnonzero(code_points == ord(" "))[1:-1]
    assert (
        any(should_join)
        and model.characters._cheaper_closed(code_points, space_positions).tolist()
        == should_join
    )


def test_preserves_valid_double_letters_and_symbols_next_to_obfuscated_words(spark):
    valid_text = "too off ass looser A+ stop! a$$$"
    corpus = [
        {"text": "to of as loser a at stop idiota " * 500},
        {"text": f"{valid_text} " * 20},
    ]
    restore = deobfuscation.fit_character_model(
        make_documents_df(spark, corpus)
    ).restorer()
    assert restore(f"{valid_text} idiot@ iddiota") == f"{valid_text} idiota idiota"
    assert restore("an unseen bookkeeper") == "an unseen bookkeeper"


def test_clean_and_empty_texts_are_unchanged(spark, model):
    texts = [generate_text(501, 300), "the 1999 then 25% $$$", "", None]
    docs = make_documents_df(spark, [{"text": text} for text in texts])
    actual = collect_dicts(toxicity.score_toxicity(docs, model))
    assert [row["restored_text"] for row in actual] == texts
    assert max(row["score"] for row in actual) < 0.1


def test_held_out_precision_and_recall(spark, large_dir):
    scores = collect_dicts(queries.toxicity_scores(spark, large_dir))
    predicted = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    labels = [
        row
        for row in read_input_rows(large_dir, "labels")
        if row["doc_id"] in predicted
    ]
    assert mean(row["toxic"] for row in labels if predicted[row["doc_id"]]) >= 0.95
    # Some garbled texts are labelled toxic even though they contain no toxic words.
    toxic_rows = [row for row in labels if row["toxic"]]
    assert (
        mean(predicted[row["doc_id"]] for row in toxic_rows if row["quality"]) >= 0.95
    )
    assert mean(predicted[row["doc_id"]] for row in toxic_rows) >= 0.9


@settings(max_examples=3000, deadline=None)
@given(st.text("aAbiİıςΣσéß½Ⅷⅷ²٣12@$!  .-_*'(,\n\x1c\xa0\u3000字🎵\u0301", max_size=24))
def test_prefiltered_suspect_word_search_matches_full_regex_scan(text):
    expected = deobfuscation._SUSPECT_WORD_RE.finditer(text)
    actual = deobfuscation.find_suspect_words(text)
    assert [match.regs for match in actual] == [match.regs for match in expected]
