"""Data shaping for the dashboards: cleaned content titles and the shop category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions import blank_to_null, clean_title, cut_text, first_upper, is_blank
from paylens.sources import tables

TITLE_WIDTH = 22


def clean_content_titles(detail: DataFrame, width: int = TITLE_WIDTH) -> DataFrame:
    """Per content item: title without site suffix, with a capital first letter, cut
    for display, and a flag for blank titles."""
    clean = clean_title("title")
    display = first_upper(clean)
    return detail.select(
        "content_id",
        clean.alias("clean_title"),
        display.alias("display_title"),
        cut_text(display, width).alias("short_title"),
        is_blank("title").alias("is_blank"),
    )


def category_tree(shops: DataFrame, min_size: float = 0.0) -> DataFrame:
    """The three category levels as tree nodes identified by their full path.

    Each shop is exploded into the nodes of its non-null prefix (at most three rows per
    shop), nodes are counted with one aggregation, and each node meets its parent in a
    join on the parent path; both sides hold one row per node, so the data after the
    first aggregation is bounded by the number of distinct category paths."""
    c1, c2, c3 = (blank_to_null(f"cate_{i}_name") for i in (1, 2, 3))
    paths = F.filter(
        F.array(
            F.when(c1.isNotNull(), F.array(c1)),
            F.when(c1.isNotNull() & c2.isNotNull(), F.array(c1, c2)),
            F.when(c1.isNotNull() & c2.isNotNull() & c3.isNotNull(), F.array(c1, c2, c3)),
        ),
        lambda p: p.isNotNull(),
    )
    nodes = (
        shops.select(F.explode(paths).alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("value"))
        .withColumn("level", F.size("path").cast("int"))
        .withColumn(
            "parent_path", F.when(F.col("level") > 1, F.slice("path", 1, F.col("level") - 1))
        )
    )
    parents = nodes.select(F.col("path").alias("parent_path"), F.col("value").alias("parent_value"))
    # Level-1 nodes have no parent; their share is of all shops with a node, the sum
    # over the level-1 nodes.
    level_total = F.sum("value").over(Window.partitionBy("level"))
    share = F.col("value") / F.coalesce(F.col("parent_value"), level_total)
    return (
        nodes.join(parents, "parent_path", "left")
        .select(
            "path",
            "level",
            "parent_path",
            F.col("path")[0].alias("root"),
            "value",
            F.least(F.greatest(share, F.lit(float(min_size))), F.lit(1.0)).alias("share"),
        )
    )


def run_clean_content_titles(spark: SparkSession, folder: str) -> DataFrame:
    return clean_content_titles(tables.read_table(spark, folder, "content_detail"))


def run_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    return category_tree(tables.shops(spark, folder))


_T = "nullif(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"

CATEGORY_TREE_SQL = f"""
with s as (select {_T.format(c='cate_1_name')} as c1, {_T.format(c='cate_2_name')} as c2,
                  {_T.format(c='cate_3_name')} as c3 from shop_info),
n as (
  select [c1] as path, count(*) as value from s where c1 is not null group by 1
  union all
  select [c1, c2], count(*) from s where c1 is not null and c2 is not null group by 1
  union all
  select [c1, c2, c3], count(*) from s where c1 is not null and c2 is not null and c3 is not null group by 1
),
t as (select sum(value) as total from n where len(path) = 1)
select n.path, cast(len(n.path) as integer) as level,
       case when len(n.path) > 1 then n.path[1:len(n.path) - 1] end as parent_path,
       n.path[1] as root, n.value,
       least(greatest(n.value / coalesce(p.value, t.total), 0.0), 1.0) as share
from n cross join t
left join n p on p.path = case when len(n.path) > 1 then n.path[1:len(n.path) - 1] end
"""

CLEAN_CONTENT_TITLES_SQL = """
with c as (
  select content_id, title,
         regexp_replace(regexp_replace(coalesce(title, ''), '(?s)^(.{5}[^-]*)-.*$', '\\1'),
                        '(?s)^(.{5}[^_]*)_.*$', '\\1') as clean_title
  from content_detail
), d as (select *, upper(substr(clean_title, 1, 1)) || substr(clean_title, 2) as display_title from c)
select content_id, clean_title, display_title,
       case when length(display_title) > 22 then substr(display_title, 1, 22) || '...' else display_title end
         as short_title,
       title is null or regexp_full_match(title, '[\\x00-\\x20]*') as is_blank
from d
"""
