import os
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from lendlake.plans.datasets import Datasets
from lendlake.session import create_local_session
from lendlake.sources.inputs import Inputs
from lendlake.sources.schemas import SCHEMAS
from tests.awkward import EdgeCaseDataBuilder
from tests.build import RawDataBuilder, make_arrow_table


@pytest.fixture(scope="session")
def spark():
    # Tests are too short for the JVM's optimising compiler to pay off.
    os.environ.setdefault("JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1")
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return EdgeCaseDataBuilder(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize tests over the realistic sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data(spark, data_dir):
    return Datasets.open(spark, data_dir)


@pytest.fixture
def world():
    return RawDataBuilder()


@pytest.fixture
def make_job(spark, world, tmp_path):
    """Add one market to `world` and return a factory for streaming jobs that use its tables."""
    world.market()
    return lambda job_class: job_class(
        spark, f"{tmp_path}/job", Datasets.open(spark, world.write(tmp_path / "static"))
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands one file per table and runs the job as a new streaming query."""
    landing_dir = tmp_path / "landing"
    for name in SCHEMAS:
        (landing_dir / name).mkdir(parents=True)

    def land_and_run(job, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows),
                landing_dir / name / f"{uuid4()}.parquet",
            )
        job.catch_up(Inputs.from_landing(spark, str(landing_dir)))

    return land_and_run
