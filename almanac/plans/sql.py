"""DuckDB SQL fragments shared by the SQL statements of the archive jobs' results.

Each job that can state its result in plain SQL keeps that SQL as a top-level
constant beside its code; tests run it in DuckDB over the same Parquet tables,
registered as views under their table names, and compare it with the Spark job.
"""

from __future__ import annotations

# posts with the record date parsed: ``d`` is the local timestamp, NULL when the
# text is the zero date or not a real ``yyyy-MM-dd HH:mm:ss`` date-time.
PARSED_POSTS = """
SELECT *,
       CASE WHEN regexp_full_match(post_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(post_date AS TIMESTAMP) END AS d
FROM posts
"""

# Archive week number of ``d`` for Monday starts and a four-day first week: the ISO
# week, except that days of the previous ISO year are week 0 and days of the next
# ISO year are week 53 of their own calendar year.
WEEK_OF_D = (
    "CAST(CASE WHEN isoyear(d) < year(d) THEN 0 "
    "WHEN isoyear(d) > year(d) THEN 53 ELSE week(d) END AS INT)"
)
