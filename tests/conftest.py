import pytest

from tests.support import HEADER, create_local_session
from tillroll.sources.csv_export import read_export

# A synthetic export with one example for each cleaning rule.
SMALL_EXPORT = f"""{HEADER}
1001,A1,MUG,2,2024-01-07 09:00:00,2.5,1.0,UK
1001,A1,MUG,2,2024-01-07 09:00:00,2.5,1.0,UK
1001,A1,MUG,2,2024-01-07 09:00:00,2.5,1.0,UK
1001,A1," MUG ",2,2024-01-07 09:00:00,2.5,1.0,UK
1002,A1,"MUG, RED",4,2024-01-07 09:00:00,2.5,2.0,UK
1003,B2,TEA TIN,1,2024-01-07 15:00:00,8.0,2.0,UK
1004,B2,TEA BOX,3,2024-03-31 23:59:00,8.0,3.0,France
1005,C3,,5,2024-04-01 00:01:00,0.0,4.0,France
C1006,A1,MUG,-2,2024-04-02 10:00:00,2.5,1.0,UK
1007,A1,MUG,0,2024-04-02 10:00:00,2.5,1.0,UK
1008,D4,LAMP,1,2024-04-03 10:00:00,30.0,,UK
,D4,LAMP,1,2024-04-03 10:00:00,30.0,5.0,UK
"""


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def cluster(spark):
    """A session that mimics large-scale plans: no auto-broadcast joins or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_export(tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "invoices.csv"
    path.write_text(SMALL_EXPORT)
    return str(path)


@pytest.fixture(scope="session")
def small_bronze(spark, small_export):
    return read_export(spark, small_export)
