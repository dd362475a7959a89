from pyspark.sql import functions as F

from parapet.llm.frames import top_n_per_group
from tests.compare import assert_rows_equal


def test_top_n_per_group_matches_full_sort_when_most_rows_tie(spark):
    df = spark.range(0, 30_000, 1, 7).selectExpr(
        "id", "least(id div 5, id % 2 + 1) AS team", "id div 29900 AS grade"
    )
    hashed_rows = df.select(
        "*", F.xxhash64("id", "team", "grade").alias("hash")
    ).collect()
    sorted_rows = [
        tuple(row)[:3]
        for row in sorted(hashed_rows, key=lambda row: (-row.grade, row.hash))
    ]
    limits = [20, 30, 400]
    expected = [
        row
        for team, limit in enumerate(limits)
        for row in [r for r in sorted_rows if r[1] == team][:limit]
    ]
    limit = F.lit(limits)[F.col("team").cast("int")]
    assert_rows_equal(top_n_per_group(df.union(df), ["team"], "grade", limit), expected)
    assert_rows_equal(top_n_per_group(df.where("id < 0"), ["team"], "grade", limit), [])
