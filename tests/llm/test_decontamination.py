from itertools import product

from playmart.llm import decontamination, queries
from playmart.session import Scratch
from tests.llm.corpus import make_documents_df, generate_text, collect_dicts
from tests.support import get_executed_plan, read_input_rows, make_df

# The benchmark questions are synthetic.
QUESTION_TEMPLATE = (
    "{0} buys {2} kilograms of apples at the market and then gives {3} of them to {1} on the way "
    "home. How many apples does {4} still have after {5} walks away with them?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 12, "three", "Alice", "Bob"
)
BENCHMARK_ITEMS = [
    ORIGINAL_QUESTION,
    "why is the sky blue",
    "1 2 3 4 5",
    None,
    ORIGINAL_QUESTION,
]


def run_contamination_check(
    spark, texts: list[str | None], questions: list[str | None] = BENCHMARK_ITEMS
) -> list[dict]:
    items = [
        {"item_id": item_id, "text": text} for item_id, text in enumerate(questions)
    ]
    benchmark_df = make_df(spark, "item_id long, text string", items)
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )
    result_df = decontamination.find_contamination(docs_df, benchmark_df)
    return sorted(collect_dicts(result_df), key=lambda row: row["doc_id"])


def test_flags_copies_and_slot_substitutions_but_not_near_misses(spark):
    variant = QUESTION_TEMPLATE.format("Zoë", "Ravi", "7.5", 2, "Zoë", "Ravi").replace(
        "kilograms", "lbs"
    )
    cases = [
        (f"{generate_text(1, 50)} {ORIGINAL_QUESTION} {generate_text(2, 50)}", 0, 0),
        (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), 0, 0),
        (variant, 0, 5),
        (" ".join(ORIGINAL_QUESTION.split()[3:17]), 0, 0),
        ("Tell me: why is the sky blue?", 1, 0),
        (QUESTION_TEMPLATE.format("Zoë", "Ravi", 7, 2, "Mia", "Tom"), None, 0),
        (" ".join(ORIGINAL_QUESTION.split()[:9]), None, 0),
        ("9 8 7 6 5", None, 0),
        (generate_text(3, 300), None, 0),
        ("", None, 0),
        (None, None, 0),
    ]
    results = run_contamination_check(spark, [text for text, *_ in cases])
    assert [(row["item_id"], row["changed_slots"]) for row in results] == [
        case[1:] for case in cases
    ]
    assert [row["contaminated"] for row in results] == [
        case[1] is not None for case in cases
    ]
    assert results[0]["n_items"] == 2


def test_flags_copies_of_mostly_numeric_items(spark):
    mean_question = "Find the mean of 12, 15, 18, 20, 22, 25, 31 and 40"
    questions = ["What is 15% of 240?", mean_question, "17 × 23 = 391", "?"]
    cases = [
        (f"{generate_text(1, 30)} {questions[0]} {generate_text(2, 30)}", 0, 6),
        ("WHAT IS 15 % OF 240", 0, 6),
        (f"{generate_text(3, 30)} {mean_question}.", 1, 13),
        ("So 17 × 23 = 391.", 2, 3),
        ("What is 20% of 360?", None, 0),
        ("Find the mean of 1, 2, 3, 4, 5, 6, 7 and 8", None, 0),
        ("12, 15, 18, 20, 22, 25, 31 and 40", None, 0),
        ("So 11 × 12 = 132?", None, 0),
    ]
    results = run_contamination_check(spark, [text for text, *_ in cases], questions)
    assert [(row["item_id"], row["matched_tokens"]) for row in results] == [
        c[1:] for c in cases
    ]
    assert not any(row["changed_slots"] for row in results)


def test_flags_embedded_copy_in_script_without_spaces(spark):
    item = "小明有五个苹果，他给了小红两个，请问小明还剩下几个苹果"
    texts = [
        f"老师今天问我们{item}大家都答对了",
        f"他说{item[:16]}然后就回家了",
        "今天天气很好",
    ]
    assert [
        row["contaminated"] for row in run_contamination_check(spark, texts, [item])
    ] == [True, False, False]


def test_one_or_two_word_items_must_match_entire_text(spark):
    expected_by_text = {
        "well yes it rains": None,
        "yes it rains": None,
        " YES!": 0,
        "it rains": 1,
        "it": None,
    }
    results = run_contamination_check(
        spark, list(expected_by_text), ["Yes", "It rains."]
    )
    assert [row["item_id"] for row in results] == list(expected_by_text.values())


def test_matches_all_item_lengths_in_single_pass(spark):
    words = "some red fox may jump over that lazy old dog".split()
    questions = [
        " ".join([f"item{'s' * size}", *words[: size - 1]]) for size in range(3, 10)
    ]
    results = run_contamination_check(
        spark,
        [f"{generate_text(1, 9)} {question}" for question in questions],
        questions,
    )
    assert [(row["item_id"], row["matched_tokens"]) for row in results] == [
        *enumerate(range(3, 10))
    ]

    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        [{"text": question} for question in questions],
    )
    with Scratch(spark) as scratch:
        docs_df = scratch.store(benchmark_df)
        hits_df = decontamination._find_window_hits(
            docs_df, benchmark_df, decontamination.MatchConfig(), scratch
        )
        assert get_executed_plan(hits_df).count("regexp_extract_all") == 1


def test_slot_substitutions_match_reference_consistency_check(spark):
    template = "then {} gave the old red ball to {} but later on {} took it back from {} at last"
    original = ("Ann", "Bo", "Ann", "Bo")
    variants = list(product(["Ann", "Bo", "Cy"], repeat=4))
    results = run_contamination_check(
        spark,
        [template.format(*variant) for variant in variants],
        [template.format(*original)],
    )
    for variant, row in zip(variants, results):
        is_consistent = variant[0] == variant[2] or variant[1] == variant[3]
        substitutions = {
            (old, new) for old, new in zip(original, variant) if old != new
        }
        assert row["contaminated"] == is_consistent, variant
        assert row["changed_slots"] == (
            len(substitutions) if is_consistent else 0
        ), variant


def test_results_are_unchanged_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    texts = [ORIGINAL_QUESTION, generate_text(1, 40)]
    broadcast_results = run_contamination_check(spark, texts)
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert run_contamination_check(spark, texts) == broadcast_results


def test_flagged_sample_documents_agree_with_naive_ngram_overlap(spark, sample_dir):
    def get_ngrams(text: str, size: int) -> set[tuple]:
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return set(zip(*(words[offset:] for offset in range(size))))

    def find_overlapping_doc_ids(size: int) -> set[int]:
        docs, items = (
            read_input_rows(sample_dir, name) for name in ("documents", "benchmark")
        )
        benchmark_ngrams = set().union(
            *(get_ngrams(item["text"], size) for item in items)
        )
        return {
            row["doc_id"]
            for row in docs
            if benchmark_ngrams & get_ngrams(row["text"], size)
        }

    result_df = queries.benchmark_contamination(spark, sample_dir)
    flagged_ids = {
        row["doc_id"] for row in collect_dicts(result_df) if row["contaminated"]
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(8)
    )
    assert "Python" not in get_executed_plan(result_df)
