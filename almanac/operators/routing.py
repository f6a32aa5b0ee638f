"""Route whole tables of URLs to the dated archives they name.

``route`` classifies every row of a table of URLs (an access log, a sitemap, a list
of generated links) against the six dated archive routes.  The type segment must be
a registered type; that test is a left join to the type catalogue, which Spark
broadcasts when the catalogue's size is below its broadcast threshold and shuffles
otherwise.  No row is dropped: a URL that matches nothing keeps NULL route columns.

``route_with_rules`` adds the host's own ordered rules after the archive routes.
The rules are a configuration table (tens to thousands of rows, not data that
grows with traffic); they are read once and compiled into ordered
``CASE WHEN ... RLIKE`` chains of at most ``RULES_PER_CHAIN`` rules, one column per
chain, taken in order, so the first matching rule wins without joining requests to
rules, and no single generated expression grows with the rule count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.dates import week_bounds
from almanac.functions.routes import (
    archive_parts,
    normalize_path,
    page_number,
    period_end_of,
    period_start_of,
    query_text,
    query_value,
    rule_of,
    whole_match,
)
from almanac.settings import DEFAULT, Settings

ROUTE_COLUMNS = ["rule", "grain", "m", "post_type", "page", "period_start", "period_end"]

# Host rules compiled into one CASE chain; longer rule tables get several chains.
RULES_PER_CHAIN = 200


def route(df: DataFrame, types: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the archive route columns to every row of ``df``.

    ``types`` holds registered type names in ``post_type``.  Output: the columns of
    ``df`` followed by ``rule``, ``grain``, ``m``, ``post_type``, ``page``,
    ``period_start`` and ``period_end``, all NULL when no archive route matches.
    """
    # Each step is its own projection over the previous step's columns, so the
    # regular expressions and CASE chains run once per row instead of being
    # repeated inside every later expression (which would also overflow
    # generated code).  The parsed pieces leave a one-row generator: Catalyst
    # pushes a later filter on route columns (such as ``period_start IS NOT NULL``)
    # down through projections by inlining them, but not below a generator, so the
    # URL is still parsed only once.
    base = [F.col(c) for c in df.columns]
    with_path = df.select(*base, normalize_path(F.col(url_col)).alias("__path"))
    parts = archive_parts(F.col("__path"))
    pieces = F.struct(
        parts["y"].alias("__y"),
        parts["m_part"].alias("__mo"),
        parts["d_part"].alias("__d"),
        parts["type_segment"].alias("__t"),
        parts["page_part"].alias("__p"),
    )
    staged = with_path.select(*base, F.inline(F.array(pieces)))
    catalogue = types.select(F.col("post_type").alias("__type")).where(F.col("__type").isNotNull()).distinct()
    joined = staged.join(catalogue, staged["__t"] == catalogue["__type"], "left")
    ok = F.col("__type").isNotNull()
    y, mo, d, p = F.col("__y"), F.col("__mo"), F.col("__d"), F.col("__p")
    ruled = joined.select(
        *base,
        F.when(ok, rule_of(mo, d, p)).alias("rule"),
        F.when(ok, F.concat(y, F.coalesce(mo, F.lit("")), F.coalesce(d, F.lit("")))).alias("m"),
        F.col("__type").alias("post_type"),
        F.when(ok, page_number(p)).alias("page"),
        y, mo, d,
    )
    grained = ruled.select("*", F.regexp_replace(F.col("rule"), "_paged$", "").alias("grain"))
    started = grained.select(
        "*", F.when(F.col("grain").isNotNull(), period_start_of(F.col("grain"), y, mo, d)).alias("period_start")
    )
    return started.select(
        *base, *[F.col(c) for c in ROUTE_COLUMNS[:-1]],
        period_end_of(F.col("grain"), F.col("period_start")).alias("period_end"),
    )


def route_queries(df: DataFrame, types: DataFrame, url_col: str = "url", settings: Settings = DEFAULT) -> DataFrame:
    """Rows of ``df`` whose URL asks for an archive in query form, such as ``/?m=2014&w=23``.

    ``m`` names a year, month or day, ``w`` a week of the year ``m``, ``post_type`` a
    registered type (the default type if missing) and ``paged`` a page (1 if missing, empty
    or zero).  Rows that ask for anything else, or for a period that does not exist, are left
    out.  Output: the columns of ``df``, ``grain``, ``post_type``, ``page``, ``period_start``
    and ``period_end``.
    """
    base = [F.col(c) for c in df.columns]
    asked = df.select(*base, query_text(F.col(url_col)).alias("__query")).where(F.col("__query").isNotNull())
    q = F.col("__query")
    pieces = F.struct(*[query_value(q, name).alias(f"__{name}") for name in ("m", "w", "paged", "post_type")])
    # A one-row generator keeps later filters from repeating the expressions below it.
    staged = asked.select(*base, F.inline(F.array(pieces)))
    m, w, paged = F.col("__m"), F.col("__w"), F.col("__paged")
    valid = m.rlike(r"^([0-9]{4}|[0-9]{6}|[0-9]{8})\z") & F.coalesce(paged.rlike(r"^[0-9]{0,9}\z"), F.lit(True))
    valid = valid & (w.isNull() | ((F.length(m) == 4) & w.rlike(r"^[0-9]{1,2}\z")))
    grain = F.when(w.isNotNull(), "week").when(F.length(m) == 4, "year").when(F.length(m) == 6, "month").otherwise("day")
    year, month, day = F.substring(m, 1, 4), F.substring(m, 5, 2), F.substring(m, 7, 2)
    week_first, week_end = week_bounds(year.try_cast("int"), w.try_cast("int"), settings)
    start = F.when(F.col("grain") == "week", week_first).otherwise(period_start_of(F.col("grain"), year, month, day))
    named = staged.where(valid).select(*base, m, w, page_number(paged).alias("page"), F.coalesce("__post_type", F.lit(settings.default_type)).alias("__type"), grain.alias("grain"))
    dated = named.select(*base, "page", "__type", "grain", m, w, start.alias("period_start"))
    end = F.when(F.col("grain") == "week", week_end).otherwise(period_end_of(F.col("grain"), F.col("period_start")))
    found = dated.where(F.col("period_start").isNotNull()).withColumn("period_end", end)
    catalogue = types.select(F.col("post_type")).where(F.col("post_type").isNotNull()).distinct()
    joined = found.join(catalogue, found["__type"] == catalogue["post_type"])
    return joined.select(*base, "grain", "post_type", "page", "period_start", "period_end")


def host_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """(name, pattern) of the host rules in ascending ``rule_order``."""
    rows = rules.select("rule_order", "name", "pattern").orderBy("rule_order").collect()
    return [(r["name"], r["pattern"]) for r in rows]


def route_with_rules(
    df: DataFrame, types: DataFrame, rules: DataFrame | list[tuple[str, str]], url_col: str = "url"
) -> DataFrame:
    """Name the rule serving each row: archive routes first, then host rules in order.

    ``rules`` is a table with ``rule_order``, ``name`` and ``pattern`` (or the list
    ``host_rules`` returns).  A host rule matches when its regular expression matches
    the whole normalized path.  Output: the archive route columns plus
    ``served_by``, NULL when nothing matches.
    """
    ordered = rules if isinstance(rules, list) else host_rules(rules)
    with_path = df.withColumn("__served_path", normalize_path(F.col(url_col)))
    routed = route(with_path, types, url_col)
    path = F.col("__served_path")
    chains = []
    for i in range(0, len(ordered), RULES_PER_CHAIN):
        chain = None
        for name, pattern in ordered[i : i + RULES_PER_CHAIN]:
            test = path.rlike(whole_match(pattern))
            chain = F.when(test, F.lit(name)) if chain is None else chain.when(test, F.lit(name))
        chains.append(f"__served_{len(chains)}")
        routed = routed.withColumn(chains[-1], chain)
    served = F.coalesce(F.col("rule"), *[F.col(c) for c in chains])
    return routed.withColumn("served_by", served).drop("__served_path", *chains)
