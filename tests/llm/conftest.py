import os
from pathlib import Path

import pytest

from tests.llm.corpus import make_edge_case_rows, generate_prose, write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (13, 1),
        (13, 1),
        (50, 1),
        (12, 0),
        (0, 0),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    benchmark_items = [
        (1, generate_prose(2, 20)),
        (1, generate_prose(2, 20)),
        (10, "Two, words!"),
        (2, "la " * 15),
        (3, None),
        (4, ""),
        (5, "?"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        make_edge_case_rows(),
        labels,
        benchmark_items,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(scope="session", params=["supplied_data", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
