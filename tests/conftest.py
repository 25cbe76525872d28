import os

import pytest

from shiprisk.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.generated_data import generate_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data():
    if not os.path.isdir(get_test_data_dir("odd")):
        pytest.skip(
            "TEST_DATA_DIR has no folder 'odd', the sample with more nulls and repeats."
        )
    return get_test_data_dir("odd")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def generated_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("generated"), **generate_tables())
