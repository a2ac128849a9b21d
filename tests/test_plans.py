"""Physical plans: native expressions, pruning and partition filters."""

from textpulse.operators.enrich import enrich_tweets
from textpulse.tables import Tables


def _plan(df) -> str:
    # cached tables from other tests would show their own plans inside this one
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_without_python(spark, small):
    t = Tables(spark, small)
    plan = _plan(enrich_tweets(t.tweet_rows, t.lexicon()))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # de-duplication is a partial and a final aggregate around one shuffle
    assert plan.count("HashAggregate") >= 2


def test_reports_prune_derived_columns(spark, small):
    t = Tables(spark, small)
    per_day = enrich_tweets(t.tweet_rows, t.lexicon()).groupBy("date").count()
    plan = _plan(per_day)
    assert "regexp_extract_all" not in plan and "regexp_replace" not in plan
