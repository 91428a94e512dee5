"""Physical plan shape of the scoring path."""

from navscore.plans import queries
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_plan(spark):
    folder = f"{data_dir()}/sf0.001"
    text = plan_text(queries.score_clients(spark, folder))
    # One shuffle on the cell side (by row key), one to build the map; the
    # per-client aggregations reuse the row-key partitioning.
    assert text.count("Exchange hashpartitioning(row_key") == 1
    assert "hashpartitioning(client_id" not in text
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "EvalPython" not in text
    # Heat is computed below the unnesting of views, never per view row.
    generate = text.index("Generate inline")
    assert "filter(dates" in text[generate:]
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,navi)" in text


def test_top_k_limits_before_shuffle(spark):
    folder = f"{data_dir()}/sf0.001"
    text = plan_text(queries.top_clients_per_category(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text
