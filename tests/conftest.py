import os
import uuid
from dataclasses import replace

import pytest

from staytrail.features.splits import ShuffledClasses
from staytrail.models import recipes
from staytrail.models.learners import BoostedTrees
from staytrail.models.publishing import load_model, train_and_publish
from staytrail.session import create_local_session
from staytrail.sources.store import TableStore
from tests.builders import (
    make_edge_case_tables,
    from_pandas,
    make_labelled_visitors,
    write_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Allow a task retry, as on a cluster, and use a time zone far from UTC to expose time-zone-dependent results.
    # Limit JIT compilation, which speeds up short test runs.
    settings = {
        "spark.master": "local[8,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_local_session(8, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Simulate large inputs by adding shuffle partitions and disabling coalescing and automatic broadcast joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def database_options(spark):
    """Return JDBC options for a new embedded, in-memory Derby database."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Return a folder containing the smallest sample dataset plus edge-case rows."""
    smallest_sample = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return write_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(smallest_sample)
    )


@pytest.fixture(scope="session")
def learnable(spark):
    """Return labelled visitors whose conversion can be predicted from their features."""
    return ShuffledClasses.of(
        from_pandas(spark, make_labelled_visitors(2000)), "conversion"
    )


@pytest.fixture(scope="session")
def model_store(spark, learnable, tmp_path_factory):
    """Return a store with a small boosted-tree conversion model published to it."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("model")))
    train_and_publish(
        store,
        learnable,
        replace(recipes.PRODUCTION, learner=BoostedTrees(trees=4, depth=4)),
    )
    return store


@pytest.fixture(scope="session")
def model(model_store):
    return load_model(model_store.current())
