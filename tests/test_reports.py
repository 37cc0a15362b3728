"""Dashboard panels over a time range."""

from transitwx.plans import reports


def test_panels_take_a_time_range(spark, sf001):
    hours = {r.group_value: r.value for r in reports.dashboard_export_panels(spark, sf001).where("panel_index = 3 AND measure = 'rows'").collect()}
    known = sorted(h for h in hours if h is not None)
    start, end = known[len(known) // 3], known[len(known) // 2]
    panels = reports.dashboard_export_panels(spark, sf001, start, end)
    got = {r.group_value: r.value for r in panels.where("panel_index = 3 AND measure = 'rows'").collect()}
    assert got == {h: hours[h] for h in known if start <= h < end}
    assert "GreaterThanOrEqual(timestamp_unix" in panels._jdf.queryExecution().toString()


def test_terms_are_counted_by_row_and_by_occurrence(spark):
    rows = spark.createDataFrame([("1", ["a", "b", "a"]), ("1", ["a"]), (None, ["b", "b"]), ("2", [])], "line string, terms array<string>")
    got = {(r.line, r.term): (r.occurrences, r.rows) for r in reports.term_counts(rows).collect()}
    assert got == {("1", "a"): (3, 2), ("1", "b"): (1, 1), (None, "b"): (2, 1)}


def test_terms_are_not_grouped_by_feed_time(spark, sf001):
    plan = reports.delay_cause_terms(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [line" in plan and not [p for p in plan.splitlines() if "Aggregate [line" in p and "timestamp_unix" in p]
