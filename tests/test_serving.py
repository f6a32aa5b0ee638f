"""Queries behind requests, and the standing of media, on tables and on rows made up for the test."""

from __future__ import annotations

import re

import pytest

from almanac.operators.standing import inherited_standings
from almanac.plans.serving import filled_target, request_targets
from almanac.plans.traffic import route_precedence
from almanac.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_request_targets_equal_a_plain_walk(spark, request, folder):
    path = request.getfixturevalue(folder)
    rules = sorted(read_table(spark, path, "route_rules").select("rule_order", "name", "pattern", "target").collect())
    types = {r.post_type for r in read_table(spark, path, "post_types").select("post_type").collect()}

    def expected(url: str):
        way = re.sub(r"^/+|/+\Z", "", re.sub(r"(?s)[?#].*", "", re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", "", url)))
        hit = re.fullmatch(r"([0-9]*)(?:/([0-9]*))?(?:/([0-9]*))?/([^/]+)(/page/([0-9]*))?", way)
        if hit and hit[4] in types:
            return f"index.php?m={hit[1]}{hit[2] or ''}{hit[3] or ''}&post_type={hit[4]}" + (f"&paged={hit[6]}" if hit[5] else "")
        for _, _, pattern, target in rules:
            if match := re.fullmatch(pattern, way):
                return re.sub(r"\{([0-9]+)\}", lambda n: (match[int(n[1])] or "") if int(n[1]) <= match.re.groups else "", target)
        return None

    served = {r.request_id: r for r in route_precedence(spark, path).collect()}
    found = request_targets(spark, path).collect()
    assert len(found) == len(served)
    for r in found:
        assert (r.rule, r.query) == (served[r.request_id].rule, expected(served[r.request_id].url)), served[r.request_id].url


def test_targets_with_missing_groups_and_braces_in_the_path(spark):
    row = spark.createDataFrame([("a/{1}/x",)], "path string")
    fill = lambda target: row.select(filled_target(target, "(a)/([^/]+)/(y)?.*", row["path"])).first()[0]
    assert fill("q={2}&r={1}{3}{4}{99}&s={0}{x}") == "q={1}&r=a&s=a/{1}/x{x}"
    assert fill("") == ""


def test_standing_follows_parents_of_parents(spark):
    rows = [(1, "publish", 0), (2, "draft", 0), *[(k, "inherit", k - 1) for k in range(11, 30)], (10, "inherit", 1), (40, "inherit", 2)]
    rows += [(50, "inherit", 0), (51, "inherit", 999), (60, "inherit", 61), (61, "inherit", 60), (62, "inherit", 61), (63, "inherit", 63)]
    posts = spark.createDataFrame(rows, "id long, post_status string, post_parent long")
    want = {k: "publish" for k in [*range(10, 30), 50]} | {40: "draft"} | dict.fromkeys([51, 60, 61, 62, 63])
    assert dict(inherited_standings(posts).collect()) == want
