"""Laws the KPIs obey: repeated or reordered records change nothing, and counts are ordered."""

from pyspark.sql import functions as F

from canteenwatch import jobs
from canteenwatch.plans import checks, deliveries, samples
from canteenwatch.sources.tables import Tables


def doubled_and_shuffled(df):
    return df.unionByName(df).orderBy(F.rand(5)).repartition(3)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_and_reordered_records_change_nothing(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    dims = jobs.Dimensions(t)
    org, staff_org, school_staff, hc = dims.canteen_org(), dims.staff_org(), dims.school_headcount(), dims.headcount()
    normal, abnormal = t.topic("normal_check_cdc"), t.topic("abnormal_check_cdc")
    once = checks.check_kpi_facts(normal, abnormal)
    twice = checks.check_kpi_facts(doubled_and_shuffled(normal), doubled_and_shuffled(abnormal))
    assert rows(checks.check_by_school(once, org, school_staff)) == rows(checks.check_by_school(twice, org, school_staff))
    assert rows(checks.check_summary(once, hc, org)) == rows(checks.check_summary(twice, hc, org))
    s1 = samples.sample_facts(t.topic("sample_cdc"))
    s2 = samples.sample_facts(doubled_and_shuffled(t.topic("sample_cdc")))
    assert rows(samples.sample_by_school(s1, staff_org)) == rows(samples.sample_by_school(s2, staff_org))
    h1, l1 = deliveries.delivery_etl(t.topic("delivery_cdc")), deliveries.delivery_line_clean(t.topic("delivery_line_cdc"))
    h2 = deliveries.delivery_etl(doubled_and_shuffled(t.topic("delivery_cdc")))
    l2 = deliveries.delivery_line_clean(doubled_and_shuffled(t.topic("delivery_line_cdc")))
    assert rows(deliveries.delivery_by_school(h1, l1, org)) == rows(deliveries.delivery_by_school(h2, l2, org))


def test_counts_are_ordered(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    org = jobs.Dimensions(t).canteen_org()
    facts = checks.check_kpi_facts(t.topic("normal_check_cdc"), t.topic("abnormal_check_cdc"))
    school_rows = checks.check_by_school_all(facts, org, jobs.Dimensions(t).school_headcount())
    assert school_rows.where(F.col("noPassNum") < 0).count() == 0
    _, goods = deliveries.goods_by_group(deliveries.delivery_etl(t.topic("delivery_cdc")),
                                         deliveries.delivery_line_clean(t.topic("delivery_line_cdc")), org,
                                         ["biz_date"], deliveries.numeric_full())
    assert goods.where(F.col("full") & ~F.col("passed")).count() == 0


def test_board_holds_exactly_the_days_school_rows(spark, data_root):
    base = f"{data_root}/sf0.01"
    school_rows = jobs.check_by_school(spark, base)
    per_day = {r["biz_date"]: r["n"] for r in school_rows.groupBy("biz_date").agg(F.count("*").alias("n")).collect()}
    boards = {r["biz_date"]: r["schools"] for r in checks.check_board(school_rows).collect()}
    assert boards == per_day
