"""Counts along the tree of categories: a category also counts what its subcategories hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.filters import published
from almanac.plans.sql import PARSED_POSTS
from almanac.settings import DEFAULT, Settings
from almanac.sources.posts import load_posts
from almanac.sources.storage import ensure_checkpoint_dir
from almanac.sources.tables import read_table


def covered_terms(terms: DataFrame, taxonomy: str = "category") -> DataFrame:
    """``term_id`` and every ``covered`` term of the taxonomy: itself and all below it.

    A parent that is 0 or no term of the taxonomy ends the way up, and terms in a circle cover
    each other.  Every turn joins the known ways with each other, which doubles their length,
    until no new pair appears; a tree of depth ``n`` takes about log2(n) turns.
    """
    ensure_checkpoint_dir(terms.sparkSession)
    mine = terms.where(F.col("taxonomy") == taxonomy).select("term_id", "parent")
    own = mine.select("term_id", F.col("term_id").alias("covered"))
    above = mine.select(F.col("parent").alias("term_id"), F.col("term_id").alias("covered")).join(mine.select("term_id"), "term_id", "left_semi")
    pairs = own.union(above).distinct().checkpoint(eager=True)
    known, n = 0, pairs.count()
    while n > known:
        further = pairs.select(F.col("covered").alias("via"), "term_id").join(pairs.select(F.col("term_id").alias("via"), "covered"), "via")
        pairs = further.select("term_id", "covered").distinct().checkpoint(eager=True)
        known, n = n, pairs.count()
    return pairs


def category_tree_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Published records of each category and all its subcategories, by type and month.

    A record counts once for a category, however many links or subcategories lead to it.
    """
    terms = read_table(spark, data_dir, "terms")
    covered = covered_terms(terms)
    links = read_table(spark, data_dir, "post_terms").select(F.col("post_id").alias("id"), F.col("term_id").alias("covered"))
    held = links.join(covered, "covered").select("id", "term_id").distinct()
    month = [F.year("post_date").cast("int").alias("year"), F.month("post_date").cast("int").alias("month")]
    records = published(load_posts(spark, data_dir), None, settings).select("id", "post_type", *month)
    counts = held.join(records, "id").groupBy("term_id", "post_type", "year", "month").agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(terms.select("term_id", "name"), "term_id").select("term_id", "name", "post_type", "year", "month", "posts")


CATEGORY_TREE_COUNTS_SQL = f"""
WITH RECURSIVE cat AS (SELECT * FROM terms WHERE taxonomy = 'category'),
up(term_id, covered) AS (
  SELECT term_id, term_id FROM cat
  UNION SELECT p.term_id, up.covered FROM up JOIN cat c ON c.term_id = up.term_id JOIN cat p ON p.term_id = c.parent
),
pp AS ({PARSED_POSTS}),
h AS (SELECT DISTINCT up.term_id, l.post_id FROM up JOIN post_terms l ON l.term_id = up.covered)
SELECT h.term_id, cat.name, pp.post_type, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS posts
FROM h JOIN pp ON pp.id = h.post_id JOIN cat ON cat.term_id = h.term_id WHERE pp.post_status = 'publish' GROUP BY ALL
"""
