from __future__ import annotations

import json
import math
import uuid

import pytest

from paylens.functions import parse_date_text
from paylens.operators import shaping
from paylens.session import fresh_path
from paylens.sources import export, tables

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

# Made-up shop lines for the test: blank numbers, a tab-led city, a blank last field,
# a bad id, a non-numeric number and a short line.
SHOP_LINES = [
    "1,北京 ,10,20,4,12,2,food,drinks,奶茶",
    "2,\t上海,11,15,,,0,food,fast food,中式快餐",
    "3,杭州,12,8,3,0,1,retail,grocery,",
    ",北京,13,10,5,7,1,food,drinks,奶茶",
    "x5,深圳,14,30,2,1,0,food,drinks,奶茶",
    "6,深圳,14,thirty,2,1,0,food,drinks,奶茶",
    "7,深圳,14",
]


def _write_lines(spark, lines, name):
    path = fresh_path(spark, name)
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_json_export_omits_nulls(spark, odd_folder):
    df = export.run_export_json(spark, odd_folder)
    objs = [json.loads(r.json) for r in df.collect()]
    want = [r.asDict() for r in tables.shops(spark, odd_folder).collect()]
    def norm(d):
        return tuple(sorted((k, v) for k, v in d.items() if v is not None))

    assert sorted(map(norm, objs)) == sorted(map(norm, want))
    assert all(None not in o.values() for o in objs)


def test_title_cleaning_examples(spark):
    # Made-up titles for the test.
    titles = ["Hello world-News-Site", "ab-cdefg_site", "abcde-f", "abcd-efg", None, " \t", "x" * 30]
    df = spark.createDataFrame(list(enumerate(titles)), "content_id bigint, title string")
    got = {r.content_id: r for r in shaping.clean_content_titles(df).collect()}
    assert [got[i].clean_title for i in range(5)] == ["Hello world", "ab-cdefg", "abcde", "abcd-efg", ""]
    assert got[4].is_blank and got[5].is_blank and not got[0].is_blank
    assert got[6].short_title == "X" + "x" * 21 + "..."
    assert got[1].display_title == "Ab-cdefg"


def test_category_tree_shares(spark):
    df = spark.createDataFrame(
        [("a", "b", "c"), ("a", "b", None), ("a", " ", None), ("d", "其它", "其它"), (None, "x", "y")],
        "cate_1_name string, cate_2_name string, cate_3_name string",
    )
    got = {tuple(r.path): (r.value, round(r.share, 4)) for r in shaping.category_tree(df).collect()}
    assert got == {
        ("a",): (3, 0.75),
        ("d",): (1, 0.25),
        ("a", "b"): (2, round(2 / 3, 4)),
        ("d", "其它"): (1, 1.0),
        ("a", "b", "c"): (1, 0.5),
        ("d", "其它", "其它"): (1, 1.0),
    }


def test_date_parameters():
    assert str(parse_date_text("2016.02.01")) == str(parse_date_text("20160201")) == "2016-02-01"
