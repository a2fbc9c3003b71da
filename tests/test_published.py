"""Reading the published refined result as the dashboard does."""

from meteolake.plans import zones as plans
from meteolake.queries import zones
from meteolake.schema import refined_columns


def test_last_file_is_the_tail_of_the_published_days(spark, sf_small):
    whole = [r["fecha"] for r in zones.read_latest_result(spark, sf_small).collect()]
    last = [r["fecha"] for r in zones.last_file_rows(spark, sf_small).collect()]
    assert 0 < len(last) < len(whole)
    assert sorted(last) == sorted(whole)[-len(last):]


def test_missing_folder_reads_as_empty_refined_table(spark, scratch):
    df = plans.read_latest_result(spark, f"{scratch}/nothing-published")
    assert df.columns == refined_columns() and df.count() == 0
    assert plans.last_file_rows(spark, f"{scratch}/nothing-published").count() == 0
