"""Sessions, market baskets, column profiles and repeated uploads."""

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import baskets, baskets_sql, profiles, sessions, trip_duplicates, trips_sql
from lakeshore.sources.files import read_table_file
from tests.oracle import check_against_sql

CASES = [(baskets.bought_together_job, baskets_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
         (trip_duplicates.deduplicate_job, trips_sql.TRIPS_DEDUPLICATED_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, scale):
    check_against_sql(job(spark, f"{data_root}/{scale}"), sql, f"{data_root}/{scale}", rel=1e-9)


def plain_sessions(rows, gap):
    out = []
    for user, time in sorted(r for r in rows if None not in r):
        if out and out[-1][0] == user and time - out[-1][2] <= gap:
            out[-1][2:] = [time, out[-1][3] + 1]
        else:
            out.append([user, time, time, 1])
    return sorted(map(tuple, out))


def test_sessions_of_a_user_with_most_events(spark):
    """Gaps of exactly half an hour hold a session together, one second more does not."""
    rows = [(1, 1800 * i) for i in range(50)] + [(1, 90_001 + 7 * i) for i in range(400)] + [(1, 0), (1, 200_000)]
    rows += [(2, -5), (2, 1795), (2, 3596), (3, None), (None, 4), (4, 10), (4, 1811)]
    found = sessions.sessions(spark.createDataFrame(rows, "user_id long, time long"))
    got = found.select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events").collect()
    assert sorted(map(tuple, got)) == plain_sessions(rows, 1800)
    summed = found._jdf.queryExecution().executedPlan().toString()
    assert summed.index("Window") < summed.index("partial_count")


def test_huge_basket_is_cut_into_parts(spark):
    """One basket holds most rows; every pair still comes once."""
    rows = [(1, f"i{i:03}") for i in range(90)] + [(2, "i001"), (2, "i002"), (3, "x")]
    pairs = baskets.item_pairs(spark.createDataFrame(rows, "basket long, item string"), per_part=10)
    assert pairs.count() == 90 * 89 // 2 + 1 and pairs.distinct().count() == 90 * 89 // 2


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_profile_of_every_feed(spark, data_root, scale):
    rows = {(r.table_name, r.column_name): r for r in profiles.feed_profile_job(spark, f"{data_root}/{scale}").collect()}
    for name in profiles.FEEDS:
        table = read_table_file(spark, f"{data_root}/{scale}", name)
        exact = table.agg(F.count(F.lit(1)), *[x for f in table.schema.fields for x in (
            F.count(f.name), F.count(F.when(F.col(f.name) == "\\N", 1)) if f.dataType.typeName() == "string" else F.lit(0),
            F.count_distinct(F.when(F.col(f.name).isNotNull(), F.struct(f.name))))]).first()
        for i, column in enumerate(table.columns):
            got, (known, missing, distinct) = rows.pop((name, column)), exact[1 + 3 * i:4 + 3 * i]
            assert (got.rows, got.nulls, got.missing_text) == (exact[0], exact[0] - known, missing)
            assert abs(got.distinct_values - distinct) <= max(1, 0.05 * distinct), (name, column)
    assert not rows


def test_profiles_of_deliveries_merge(spark):
    first, second = (profiles.profile(spark.range(a, b).selectExpr("id", "if(id = 5, '\\\\N', null) as t"), "t")
                     for a, b in ((0, 3000), (2000, 4000)))
    rows = {r.column_name: r for r in profiles.report(profiles.merge_profiles(first.union(second))).collect()}
    assert rows["id"].rows == 5000 and abs(rows["id"].distinct_values - 4000) < 80
    assert (rows["t"].nulls, rows["t"].missing_text, rows["t"].distinct_values) == (4999, 1, 1)


def test_removed_uploads_name_the_row_that_stays(spark, data_root, scratch):
    trips = read_table_file(spark, f"{data_root}/sf0.01", "trips")
    kept = trip_duplicates.deduplicate(trips, f"{scratch}/first")
    removed = spark.read.parquet(f"{scratch}/first/removed")
    assert removed.count() > 0 and kept.agg(F.sum("uploads")).first()[0] == trips.count() == kept.count() + removed.count()
    assert removed.join(kept, removed.kept_as == kept.tripID).count() == removed.count()
    again = trip_duplicates.deduplicate(kept.drop("uploads"), f"{scratch}/second")
    assert again.count() == kept.count()
