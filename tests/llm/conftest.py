import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import awkward_corpus, write_corpus
from tillslip.operators import skew


@pytest.fixture(scope="session")
def chopped(spark: SparkSession) -> SparkSession:
    """Session that forces large-data code paths: multiple partitions, tiny Arrow batches, salting, no broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set(skew.BROADCAST_BYTES_CONF, "0")
    session.conf.set(skew.HOT_KEY_ROWS_CONF, "2")
    return session


@pytest.fixture(scope="session")
def corpus_dirs(
    spark: SparkSession, data_root, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    return {
        "ordinary": str(data_root / "sf0.01"),
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward_corpus"), **awkward_corpus()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def corpus(
    request, spark: SparkSession, chopped: SparkSession, corpus_dirs
) -> tuple[SparkSession, str]:
    """Session and data directory for running a query against each test corpus."""
    return chopped if request.param == "awkward" else spark, corpus_dirs[request.param]
