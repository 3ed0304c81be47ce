from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strikebook.llm import cli
from tests.frames import UNSCALABLE_PLAN_PATTERN, PlanLog, configured, stored

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.usefixtures("spark")
def test_writes_result_as_parquet(sample_dir, output):
    cli.main(["page_texts", "--input", sample_dir, "--output", output])
    assert pq.read_table(output).num_rows == len(stored(sample_dir, "pages"))


@pytest.mark.parametrize("query", cli.QUERIES)
def test_query_plans_have_no_unscalable_operators(spark, data_dir, tmp_path, query):
    log = PlanLog(spark, tmp_path)
    with configured(spark, {**NO_BROADCAST_CONF, PlanLog.LABEL: "query"}):
        assert query(spark, f"{data_dir}/sf0.001").collect()
    plans = "\n".join(log.plans()["query"])
    assert not UNSCALABLE_PLAN_PATTERN.search(plans)
    if query.__name__ == "source_mix":
        assert not any(keyword in plans for keyword in ("Python", "Pandas", "Arrow"))


def test_readme_documents_every_query():
    readme = Path(cli.__file__).with_name("README.md").read_text()
    assert [query for query in cli.QUERIES if f"`{query.__name__}`" not in readme] == []
