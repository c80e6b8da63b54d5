import pytest

from tests.llm.corpus import make_edge_case_rows, generate_text, write_input_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        make_edge_case_rows(),
        [generate_text(6, 20), None, ""],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty_corpus"), [])
