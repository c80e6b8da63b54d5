"""Compare the filter audit with applying the filters sequentially in every order."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.errors import SparkRuntimeException

from playmart.llm import queries
from playmart.llm.definitions import FILTER_INTERACTIONS_SQL
from playmart.llm.filter_audit import audit_filters, flag_duplicates, rank_filter_orders
from tests.llm.corpus import make_edge_case_rows, run_corpus_sql, write_input_tables
from tests.support import assert_tables_equal, make_df

# These names deliberately collide with the audit's intermediate columns.
FILTER_NAMES = ("mask", "rows", "step", "kept")


def compute_expected_audit(group: str | None, rows: list[dict]) -> list[tuple]:
    steps, shapley = [], Counter()
    for order in permutations(FILTER_NAMES):
        remaining, already_removed = rows, []
        for step, name in enumerate(order, 1):
            removed = [row for row in remaining if row[name]]
            remaining = [row for row in remaining if not row[name]]
            num_redundant = sum(bool(row[name]) for row in already_removed)
            num_exclusive = sum(
                [filter_name for filter_name in FILTER_NAMES if row[filter_name]]
                == [name]
                for row in rows
            )
            counts = len(remaining), len(removed), num_redundant, num_exclusive
            num_good_removed = sum(bool(row["good"]) for row in removed)
            steps.append(
                (group, ",".join(order), step, *counts, num_good_removed, name)
            )
            already_removed += removed
            shapley[name] += len(removed)
    return [(*step[:-1], shapley[step[-1]], step[-1]) for step in steps]


def test_audit_matches_sequential_filtering_in_every_order(spark):
    rng = random.Random(5)
    groups = ["web"] * 5 + ["books", "", None]
    flags = (*FILTER_NAMES, "good")
    rows = [
        {"origin": rng.choice(groups)}
        | {name: rng.choice([True, False, None]) for name in flags}
        for _ in range(300)
    ]
    rows.append(dict.fromkeys(flags, False) | {"origin": "clean"})
    df = make_df(
        spark, ", ".join(["origin string", *(f"{n} boolean" for n in flags)]), rows
    )
    audit_df = audit_filters(df, FILTER_NAMES, ["good"], "origin")
    assert Counter(map(tuple, audit_df.collect())) == Counter(
        step
        for group in {*groups, "clean"}
        for step in compute_expected_audit(
            group, [row for row in rows if row["origin"] == group]
        )
    )


@pytest.mark.parametrize("filters", ["", "AA", "ABCDEFGH"])
def test_rejects_invalid_filter_lists(spark, filters):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1), list(filters))


def test_flags_duplicate_only_when_smaller_id_has_same_key(spark):
    rows = [
        (2, "a", False),
        (2, "a", False),
        (3, "a", True),
        (None, "a", False),
        (1, "b", False),
    ]
    rows += [(4, None, False), (5, None, False)]
    df = spark.createDataFrame(rows, "doc_id long, key string, _first boolean")
    results = flag_duplicates(df, "key", "copy").collect()
    assert len(results) == len(rows) and all(
        row["copy"] == row["_first"] for row in results
    )


def test_filter_interactions_matches_reference_sql(spark, sample_dir, tmp_path):
    words = [f"w{i}" for i in range(200)]
    boundary_texts = [
        " ".join(words),
        " ".join(words[1:]),
        " ".join(words[:100] * 2),
        " ".join(words[:100] * 2 + ["w0"]),
        "A" + "é" * 49,
        "A" + "😀" * 48,
        "É|",
        None,
    ]
    rows = [
        {"doc_id": 60 + n, "text": text, "source": f"s{n}"}
        for n, text in enumerate(boundary_texts)
    ]
    for data_dir in (
        sample_dir,
        write_input_tables(tmp_path, make_edge_case_rows() + rows),
    ):
        expected = run_corpus_sql(data_dir, FILTER_INTERACTIONS_SQL)
        assert_tables_equal(queries.filter_interactions(spark, data_dir), expected)


def test_ranks_filter_orders_by_total_evaluation_cost(spark):
    rng = random.Random(1)
    costs = {"A": 1, "B": 2.5, "C": 8}
    rows = [{name: rng.random() < 0.3 for name in costs} for _ in range(200)]
    expected = []
    for order in permutations(costs):
        remaining, cost = rows, 0
        for name in order:
            cost += costs[name] * len(remaining)
            remaining = [row for row in remaining if not row[name]]
        expected.append((cost, "".join(order)))

    df = make_df(spark, "part string, A boolean, B boolean, C boolean", rows)
    audit_df = audit_filters(df, list(costs))
    ranked = rank_filter_orders(audit_df, costs).orderBy("position").collect()
    assert [(row.cost, row.filter_order) for row in ranked] == sorted(expected)
    with pytest.raises(SparkRuntimeException, match="no cost is given for filter C"):
        rank_filter_orders(audit_df, {"A": 1, "B": 1}).collect()
