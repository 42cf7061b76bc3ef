import pytest

from tallybook.plans.ingest import run_incremental_load
from tallybook.session import session_builder
from tallybook.sinks.archive import Archive
from tallybook.sinks.totals import ParquetTotals
from tests.odd_tables import generate_edge_case_tables
from tests.support import rows, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has a DST transition within the test data. Results must not be affected."""
    return (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


class Site:
    """Test environment for the scheduled job, with its own landing, archive and totals folders."""

    def __init__(self, spark, root):
        self.spark = spark
        self.landing = root / "landing"
        self.archive_folder = root / "archive"
        self.landing.mkdir()
        self.archive = Archive(spark, str(self.archive_folder))
        self.totals = ParquetTotals(spark, str(root / "totals"))

    def run(self, **options):
        return run_incremental_load(
            self.spark,
            str(self.landing),
            str(self.archive_folder),
            self.totals,
            **options
        )

    def counts(self):
        return rows(self.totals.read(), "search_term", "max_position", "count_event")


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)
